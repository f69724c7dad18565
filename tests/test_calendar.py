from datetime import date, timedelta
from itertools import groupby

from tests.tables import create_df
from tillmart.operators import calendar
from tillmart.settings import CAMPAIGNS, DEFAULTS


def test_business_weeks_match_reference_implementation_over_fifty_years(spark):
    days = [date(1995, 1, 1) + timedelta(days=offset) for offset in range(18_263)]
    expected = {}
    for year, year_days in groupby(days, lambda day: day.year):
        by_monday = groupby(year_days, lambda day: day - timedelta(days=day.weekday()))
        for week_number, (_, week_days) in enumerate(by_monday, start=1):
            week = list(week_days)
            expected |= dict.fromkeys(
                week, (f"{year}_W{week_number:02}", week[0], week[-1], len(week))
            )

    weeks = calendar.business_weeks(
        create_df(spark, "report_date date", [(day,) for day in days])
    )
    actual = weeks.select(
        "report_date", "year_week_key", "week_start", "week_end", "n_days"
    )
    assert {day: tuple(week) for day, *week in actual.collect()} == expected
    assert expected[date(2012, 12, 31)][0] == "2012_W54"


def test_observed_number_skips_weeks_without_data(spark):
    days = create_df(
        spark, "report_date date", [(date(2025, 1, 1),), (date(2025, 1, 20),)]
    )
    first, second = calendar.business_weeks(days).orderBy("report_date").collect()
    assert (first.week_key, first.week_label) == (202501, "01/01/2025 - 05/01/2025")
    assert (second.week_number, second.observed_number) == (4, 2)


def test_campaign_windows_resolve_floating_holidays(spark):
    years = create_df(
        spark, "year_label int", [(2024,), (2025,), (2026,), (2029,), (2029,)]
    )
    windows = calendar.campaign_windows(years, CAMPAIGNS).collect()
    start_dates = {
        (row.campaign_name, row.year_label): row.start_date for row in windows
    }
    black_fridays = [
        start_dates["Black Friday", year] for year in (2024, 2025, 2026, 2029)
    ]
    assert [friday.day for friday in black_fridays] == [29, 28, 27, 30]
    assert start_dates["Cyber Monday", 2029] == date(2029, 12, 3)
    assert ("Semana Santa", 2029) not in start_dates
    assert len(windows) == 39


def test_primary_campaign_has_lowest_priority_number(spark):
    week = (
        calendar.reporting_weeks(spark, DEFAULTS)
        .filter("week_start = '2025-07-07'")
        .first()
    )
    assert week.is_rebajas_verano_week and week.is_prime_day_week
    assert week.campaign_name == "Rebajas Verano"


def test_campaigns_are_configurable_via_settings(spark):
    campaign = {"key": "fair", "name": "St. John's", "group": "Local", "priority": 1}
    periods = [["06-24", "06-24"], ["2025-12-30", "2026-01-02"]]
    settings = DEFAULTS.updated({"campaigns": [campaign | {"periods": periods}]})
    weeks = calendar.reporting_weeks(spark, settings).filter("is_fair_week").collect()
    assert sorted(week.week_key for week in weeks) == [
        202426,
        202526,
        202553,
        202601,
        202626,
    ]
    assert {week.campaign_name for week in weeks} == {"St. John's"}
