"""Weekly demand series and the seasonal index shared by all products.

Weeks here are full Monday-to-Sunday weeks, indexed from the one containing 1 January of last year,
so the year-over-year lag is always 52 weeks.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import or_zero, sum_product_units
from tillmart.functions.sql import with_columns, literal, aggregate_by
from tillmart.operators.partitioning import repartition_by_product
from tillmart.settings import Period
from tillmart.sources.scratch import checkpoint

WEEKS_PER_YEAR = 52
# Smoothing pseudo-count that shrinks each week's seasonal index toward 1.
_SEASON_PRIOR = 5


def week_index(day: date, period: Period) -> int:
    """Return the zero-based index of the week containing ``day``."""
    return (day - _first_monday(period)).days // 7


def build_weekly_demand(
    history: DataFrame, period: Period, end_date: date
) -> DataFrame:
    """Return one row per product and week from its first record to ``end_date``, zero-filling gaps.

    ``units`` is demand, so negative net sales are clipped to 0. ``season`` is the week's seasonal
    index across all products, relative to an average week. ``reported`` flags weeks with source
    records, ``last_week`` is the product's latest such week, and ``mean_units`` is its weekly mean
    through that week.
    """
    week_expr = (
        f"int(datediff(sale_date, {literal(_first_monday(period))}) div 7) AS week"
    )
    reported_weeks = aggregate_by(
        repartition_by_product(history.filter(f"sale_date <= {literal(end_date)}")),
        ["product_id", week_expr],
        units=f"greatest({or_zero(sum_product_units('units'))}, 0)",
    )
    # History spans two years, so each product's map has at most about 100 entries.
    series = aggregate_by(
        reported_weeks,
        ["product_id"],
        sales="map_from_entries(collect_list(struct(week, units)))",
        first_week="min(week)",
        last_week="max(week)",
        mean_units=f"{sum_product_units('units')} / (max(week) - min(week) + 1)",
    )
    n_weeks = week_index(end_date, period) + 1
    weekly_demand = with_columns(
        with_columns(
            checkpoint(series), week=f"explode(sequence(first_week, {n_weeks - 1}))"
        ),
        units="coalesce(sales[week], 0)",
        reported="sales[week] IS NOT NULL",
    ).drop("sales")
    seasonal_indices = _seasonal_indices(weekly_demand)
    index_literals = ", ".join(
        literal(seasonal_indices.get(week, 1.0)) for week in range(n_weeks)
    )
    return with_columns(
        weekly_demand,
        season=f"array({index_literals})[week]",
        seasons=f"array({index_literals})",
    )


def _seasonal_indices(weekly_demand: DataFrame) -> dict[int, float]:
    """Return actual over mean sales per week, normalized so that top sellers do not dominate."""
    actual = f"sum(units / (mean_units + 1)) + {_SEASON_PRIOR}"
    expected = f"sum(mean_units / (mean_units + 1)) + {_SEASON_PRIOR}"
    active_weeks = weekly_demand.filter("week <= last_week")
    return dict(
        aggregate_by(
            active_weeks, ["week"], index=f"round(({actual}) / ({expected}), 4)"
        ).collect()
    )


def _first_monday(period: Period) -> date:
    year_start = date(period.last_year, 1, 1)
    return year_start - timedelta(days=year_start.weekday())
