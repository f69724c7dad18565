"""The weekly calendar and its standard campaigns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions import weeks as week
from tillmart.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_struct,
    inline_structs,
)
from tillmart.labels import NO_CAMPAIGN
from tillmart.settings import Campaign, Settings
from tillmart.sources.schemas import calendar_dimension

# Primary campaign columns and their defaults for weeks without a campaign.
_NO_CAMPAIGN_DEFAULTS = {
    "campaign_name": NO_CAMPAIGN,
    "campaign_group": NO_CAMPAIGN,
    "campaign_priority": 999,
}
_DAY_COLUMNS = """
    report_date year_week_key year_label week_number observed_number week_key
    week_start week_end week_label n_days is_partial_week
""".split()


def business_weeks(days: DataFrame) -> DataFrame:
    """Map each ``report_date`` to its business week. ``observed_number`` skips weeks with no data."""
    week_starts_df = with_columns(days, week_start=week.week_start("report_date"))
    enriched_df = with_columns(
        week_starts_df,
        **week.week_columns("week_start"),
        observed_number="dense_rank() OVER (PARTITION BY year(week_start) ORDER BY week_start)",
    )
    return enriched_df.selectExpr(*_DAY_COLUMNS)


def campaign_windows(weeks: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Return each campaign's start and end dates for every ``year_label`` in ``weeks``."""
    windows = (
        named_struct(**_campaign_literals(campaign), start_date=start, end_date=end)
        for campaign in campaigns
        for start, end in _campaign_date_ranges(campaign)
    )
    years_df = weeks.select("year_label").distinct()
    return years_df.selectExpr("year_label", inline_structs(windows)).filter(
        "year(start_date) = year_label"
    )


def dim_calendar(weeks: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Build the calendar dimension, with one row per distinct ``week_start`` in ``weeks``."""
    calendar_df = with_columns(
        weeks.select("week_start").distinct(), **week.week_columns("week_start")
    )
    year_window = "OVER (PARTITION BY year_label)"
    calendar_df = with_columns(
        with_campaign_flags(calendar_df, campaigns),
        **_week_boundary_columns("start"),
        **_week_boundary_columns("end"),
        crosses_month="month(week_start) != month(week_end)",
        crosses_quarter="quarter(week_start) != quarter(week_end)",
        is_first_week_of_year=f"week_number = min(week_number) {year_window}",
        is_last_week_of_year=f"week_number = max(week_number) {year_window}",
    )
    return calendar_df.selectExpr(*calendar_dimension(campaigns).columns)


def campaign_weeks(weeks: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Return the campaign flags and primary campaign for each distinct week in ``weeks``."""
    distinct_df = weeks.select(
        "year_week_key", "year_label", "week_start", "week_end"
    ).distinct()
    return with_campaign_flags(distinct_df, campaigns).drop(
        "year_label", "week_start", "week_end"
    )


def with_campaign_flags(weeks: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Flag each campaign that overlaps the week; the lowest priority number is primary."""
    flags = {
        campaign.flag: " OR ".join(
            f"week_start <= {end} AND week_end >= {start}"
            for start, end in _campaign_date_ranges(campaign)
        )
        for campaign in campaigns
    }
    by_priority = sorted(
        campaigns, key=lambda campaign: (campaign.priority, campaign.name)
    )
    primary_exprs = {
        column: case_when(
            (
                (campaign.flag, _campaign_literals(campaign)[column])
                for campaign in by_priority
            ),
            literal(default),
        )
        for column, default in _NO_CAMPAIGN_DEFAULTS.items()
    }
    any_campaign = " OR ".join(flags) or "false"
    return with_columns(
        with_columns(weeks, **flags), is_campaign_week=any_campaign, **primary_exprs
    )


def reporting_weeks(spark: SparkSession, settings: Settings) -> DataFrame:
    """Generate all business weeks of the three reporting years with campaigns (at most 162 rows).

    Views use this as a lookup table to avoid scanning the fact table for its weeks.
    """
    period = settings.period
    start_date = date(period.last_year, 1, 1)
    end_date = date(period.next_year, 12, 31)
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    weeks_df = days_df.selectExpr(
        f"date_add({literal(start_date)}, int(id)) AS week_start"
    ).filter(f"week_start = {week.week_start('week_start')}")
    return with_campaign_flags(
        with_columns(weeks_df, **week.week_columns("week_start")), settings.campaigns
    )


def _campaign_literals(campaign: Campaign) -> dict[str, str]:
    values = (campaign.name, campaign.group, campaign.priority)
    return dict(zip(_NO_CAMPAIGN_DEFAULTS, map(literal, values), strict=True))


def _campaign_date_ranges(campaign: Campaign) -> list[tuple[str, str]]:
    """Return the campaign's (start, end) dates as SQL expressions over ``year_label``."""
    if campaign.days_after_black_friday is not None:
        black_friday = week.weekday_on_or_before(
            "make_date(year_label, 11, 30)", weekday=4
        )
        date_expr = f"date_add({black_friday}, {campaign.days_after_black_friday})"
        return [(date_expr, date_expr)]
    return [
        (_make_date_expr(start), _make_date_expr(end))
        for start, end in campaign.periods
    ]


def _make_date_expr(date_str: str) -> str:
    *year, month, day = map(int, date_str.split("-"))
    return f"make_date({year[0] if year else 'year_label'}, {month}, {day})"


def _week_boundary_columns(boundary: str) -> dict[str, str]:
    date_col = f"week_{boundary}"
    year_month = f"year({date_col}) * 100 + month({date_col})"
    year_month_label = (
        f"concat(string(year({date_col})), '-', {week.month_short_name(date_col)})"
    )
    return {
        f"week_{boundary}_key": f"({year_month}) * 100 + day({date_col})",
        f"quarter_{boundary}_num": f"quarter({date_col})",
        f"quarter_{boundary}_label": f"concat('Q', string(quarter({date_col})))",
        f"month_{boundary}_num": f"month({date_col})",
        f"month_{boundary}_name": week.month_name(date_col),
        f"month_{boundary}_short_name": week.month_short_name(date_col),
        f"year_month_key_{boundary}": year_month,
        f"year_month_label_{boundary}": year_month_label,
        f"yearmonth_{boundary}": year_month,
        f"yearmonth_{boundary}_num": year_month,
        f"yearmonth_{boundary}_text": year_month_label,
    }
