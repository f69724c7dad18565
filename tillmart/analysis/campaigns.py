"""Sales metrics for standard campaigns and for custom campaigns, which may overlap and repeat."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.analysis.comparisons import prior_year_window
from tillmart.analysis.scenarios import YEAR_SCENARIO
from tillmart.functions.arithmetic import (
    money_growth,
    or_zero,
    safe_divide,
    sum_money,
    sum_product_units,
    sum_units,
)
from tillmart.functions.sql import with_columns, literal, named_struct, aggregate_by
from tillmart.functions.weeks import week_start
from tillmart.operators.lookups import is_broadcastable
from tillmart.operators.ordering import get_parallelism
from tillmart.settings import Campaign, Period
from tillmart.sources.scratch import checkpoint

_CAMPAIGN_KEYS = ["campaign_name", "campaign_year"]
# With about 160 distinct weeks, this ratio gives each task a few (week, salt) keys.
_TASKS_PER_SALT = 32


def explode_campaign_weeks(campaign_periods: DataFrame, period: Period) -> DataFrame:
    """Return one row per campaign and reporting week it overlaps, with an ``is_primary`` flag.

    Exploding each period into weeks turns a range join into an equi-join. Periods with a null
    date or an end date before the start date are dropped.
    """
    first_day = date(period.last_year, 1, 1)
    last_day = date(period.next_year, 12, 31)
    clipped_periods = with_columns(
        campaign_periods.filter("start_date <= end_date"),
        start_date=f"greatest(start_date, {literal(first_day)})",
        end_date=f"least(end_date, {literal(last_day)})",
    ).filter("start_date <= end_date")
    week_starts = (
        f"transform(sequence(start_date, end_date), day -> {week_start('day')})"
    )
    campaign_weeks = aggregate_by(
        with_columns(
            clipped_periods, week_start=f"explode(array_distinct({week_starts}))"
        ),
        [*_CAMPAIGN_KEYS, "week_start"],
        precedence="min(struct(campaign_priority, campaign_name, campaign_year))",
    )
    primary_by_week = aggregate_by(
        campaign_weeks, ["week_start"], first_in_line="min(precedence)"
    )
    return campaign_weeks.join(primary_by_week, "week_start").selectExpr(
        *_CAMPAIGN_KEYS, "week_start", "precedence = first_in_line AS is_primary"
    )


def campaign_sales(
    weekly_sales: DataFrame,
    product_labels: DataFrame,
    campaign_periods: DataFrame,
    period: Period,
) -> DataFrame:
    """Aggregate units and value by campaign, scenario and category.

    A week counts in full toward every campaign that overlaps it, but toward ``primary_value``
    only for its primary campaign.
    """
    # A year's weeks fit in one 64-bit bitmask, so counting distinct weeks needs no extra shuffle.
    years = range(period.last_year, period.next_year + 1)
    bitmask_columns = {f"weeks_of_{year}": year for year in years}
    product_totals = aggregate_by(
        _salted_join_on_week(
            weekly_sales, checkpoint(explode_campaign_weeks(campaign_periods, period))
        ),
        ["product_id", *_CAMPAIGN_KEYS, "scenario"],
        **{
            name: f"bit_or(if(year_label = {year}, shiftleft(1L, week_number), 0))"
            for name, year in bitmask_columns.items()
        },
        units=sum_product_units("units"),
        sales_value=sum_money("sales_value"),
        primary_value=sum_money("sales_value", "is_primary"),
    )
    return aggregate_by(
        product_totals.join(product_labels, "product_id"),
        [*_CAMPAIGN_KEYS, "scenario", "category"],
        n_weeks=" + ".join(
            f"bigint(bit_count(bit_or({name})))" for name in bitmask_columns
        ),
        n_products="count(*)",
        units=sum_units("units"),
        sales_value=sum_money("sales_value"),
        primary_value=or_zero(sum_money("primary_value")),
    )


def campaign_lift(
    weekly_sales: DataFrame, calendar: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Compute lift per product, year, scenario and standard campaign.

    Lift is the ratio of daily units in campaign weeks to daily units in non-campaign weeks, so 1
    means no effect. A week counts in full toward every campaign that overlaps it. Day counts cover
    all weeks in ``calendar``, including those where the product has no row. Sales value is compared
    with the same campaign's prior-year actuals, even if the campaign fell in different weeks.
    """
    flag_columns = [campaign.flag for campaign in campaigns]
    calendar = checkpoint(
        calendar.select("year_week_key", "year_label", "n_days", *flag_columns)
    )
    is_non_campaign = f"NOT ({' OR '.join(flag_columns)})"

    def build_campaign_array(**aggregators: Callable[[str], str]) -> str:
        structs = (
            named_struct(
                campaign_name=literal(campaign.name),
                **{
                    name: aggregator(campaign.flag)
                    for name, aggregator in aggregators.items()
                },
            )
            for campaign in campaigns
        )
        return f"array({', '.join(structs)})"

    def sum_days_if(condition: str) -> str:
        return f"int(sum(if({condition}, n_days, 0)))"

    def sum_units_if(condition: str) -> str:
        return or_zero(sum_product_units("units", condition))

    def sum_value_if(condition: str) -> str:
        return or_zero(sum_money("sales_value", condition))

    days_expr = build_campaign_array(campaign_days=sum_days_if)
    days_by_year = aggregate_by(
        calendar,
        ["year_label"],
        ordinary_days=sum_days_if(is_non_campaign),
        each=days_expr,
    )
    active_campaigns = days_by_year.selectExpr(
        "* EXCEPT (each)", "inline(each)"
    ).filter("campaign_days > 0")
    product_totals = aggregate_by(
        weekly_sales.join(broadcast(calendar.drop("year_label")), "year_week_key"),
        ["product_id", *YEAR_SCENARIO],
        ordinary_units=sum_units_if(is_non_campaign),
        each=build_campaign_array(
            campaign_units=sum_units_if, campaign_value=sum_value_if
        ),
    )
    campaign_totals = product_totals.selectExpr("* EXCEPT (each)", "inline(each)")
    yoy_df = with_columns(
        campaign_totals.join(
            broadcast(active_campaigns), ["year_label", "campaign_name"]
        ),
        prior=f"max(campaign_value) OVER ({prior_year_window(['product_id', 'campaign_name'])})",
    )
    daily_units = (
        safe_divide(f"{prefix}_units", f"{prefix}_days")
        for prefix in ("campaign", "ordinary")
    )
    return yoy_df.selectExpr(
        *YEAR_SCENARIO,
        "product_id",
        "campaign_name",
        "campaign_days",
        "ordinary_days",
        "campaign_units",
        "ordinary_units",
        f"{safe_divide(*daily_units)} AS lift",
        "campaign_value",
        "prior AS campaign_value_prior",
        f"{money_growth('campaign_value', 'prior')} AS campaign_value_growth",
    )


def _salted_join_on_week(
    weekly_sales: DataFrame, campaign_weeks: DataFrame
) -> DataFrame:
    """Join on ``week_start``, salting the key unless ``campaign_weeks`` can be broadcast.

    The join key has low cardinality, so an unsalted shuffle join would leave most tasks idle.
    """
    if is_broadcastable(campaign_weeks):
        return weekly_sales.join(broadcast(campaign_weeks), "week_start")
    max_salt = get_parallelism(weekly_sales.sparkSession) // _TASKS_PER_SALT + 1
    salted_df = with_columns(
        weekly_sales, salt=f"pmod(hash(product_id), {max_salt + 1})"
    )
    replicated_df = with_columns(
        campaign_weeks, salt=f"explode(sequence(0, {max_salt}))"
    )
    return salted_df.join(replicated_df, ["week_start", "salt"])
