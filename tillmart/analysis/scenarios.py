"""The weekly fact table in long format, with one row per scenario, and its annual totals."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import ADJUSTED_SCALE, sum_money, sum_product_units
from tillmart.functions.sql import (
    case_when,
    literal,
    one_of,
    named_struct,
    aggregate_by,
)
from tillmart.labels import ACTUAL, SCENARIOS
from tillmart.operators.dimensions import PRODUCT_LABELS
from tillmart.settings import Period

# Measure columns of the long-format table.
MEASURES = ("units", "sales_value", "units_adjusted", "sales_value_adjusted")
YEAR_SCENARIO = ("year_label", "scenario")


def measure_columns(series: str) -> dict[str, str]:
    """Map each measure to its fact table column for the given series."""
    return {
        measure: f"{series}_{measure.removeprefix('sales_')}" for measure in MEASURES
    }


def measure_sums(sum_units_fn: Callable[..., str]) -> dict[str, str]:
    """Build a sum expression for each measure, given a per-product or cross-product unit sum."""
    return {
        "units": sum_units_fn("units"),
        "sales_value": sum_money("sales_value"),
        "units_adjusted": sum_units_fn("units_adjusted", steps=ADJUSTED_SCALE),
        "sales_value_adjusted": sum_money("sales_value_adjusted"),
    }


def scenario_weeks(
    fact_df: DataFrame, period: Period, keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot the fact table to one row per product, week and scenario.

    Last year and this year have actuals; next year has three forecast scenarios.
    """

    def scenario_struct(label: str, series: str) -> str:
        return named_struct(scenario=literal(label), **measure_columns(series))

    forecast_structs = ", ".join(
        scenario_struct(scenario.label, scenario.series) for scenario in SCENARIOS
    )
    is_actuals_year = one_of("year_label", [period.last_year, period.this_year])
    scenario_array = case_when(
        [
            (is_actuals_year, f"array({scenario_struct(ACTUAL, 'actual')})"),
            (next_year(period), f"array({forecast_structs})"),
        ]
    )
    week_cols = ("year_label", "week_number", "year_week_key", "week_start")
    return fact_df.selectExpr(
        "product_id", *week_cols, *keep, f"inline({scenario_array})"
    )


def with_product_labels(
    weekly_df: DataFrame, product_labels_df: DataFrame
) -> DataFrame:
    """Join each product's name, brand, category and supplier to the ``scenario_weeks`` output."""
    return weekly_df.join(product_labels_df, "product_id").selectExpr(
        "product_id",
        "year_label",
        "week_number",
        "scenario",
        "year_week_key",
        *PRODUCT_LABELS,
        *MEASURES,
    )


def annual_totals(weekly_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Sum the ``scenario_weeks`` measures by product, year and scenario."""
    measure_aggs = measure_sums(sum_product_units)
    return aggregate_by(
        weekly_df,
        ["product_id", *YEAR_SCENARIO],
        n_weeks="count(*)",
        **measure_aggs,
        **extra_aggs,
    )


def this_year(period: Period) -> str:
    """Return a SQL predicate for this year's long-format rows, which are all actuals."""
    return f"year_label = {period.this_year}"


def next_year(period: Period) -> str:
    """Return a SQL predicate for next year's long-format rows, which are all forecasts."""
    return f"year_label = {period.next_year}"
