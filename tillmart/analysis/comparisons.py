"""Year-over-year comparisons of actuals and forecasts against prior-year actuals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.analysis.scenarios import (
    MEASURES,
    YEAR_SCENARIO,
    annual_totals,
    measure_sums,
    measure_columns,
    scenario_weeks,
)
from tillmart.functions.arithmetic import (
    ADJUSTED_SCALE,
    UNIT_SCALE,
    safe_divide,
    sum_money,
    sum_product_units,
    sum_units,
    units_change,
)
from tillmart.functions.sql import with_columns, literal, named_struct, aggregate_by
from tillmart.labels import ACTUAL
from tillmart.operators.dimensions import PRODUCT_LABELS
from tillmart.settings import Period

_WEEK_DETAIL_COLUMNS = """
    year_week_key week_label week_start week_end is_partial_week
    is_campaign_week campaign_name campaign_group
""".split()
_COMPARISON_COLUMNS = [
    "year_label",
    "week_number",
    "scenario",
    *_WEEK_DETAIL_COLUMNS,
    "year_week_key_prior",
    "week_label_prior",
    "period_label",
    *(
        measure + suffix
        for measure in MEASURES
        for suffix in ("", "_prior", "_change", "_growth")
    ),
]
CATEGORY_DETAIL_COLUMNS = ("category", "category_family", "category_format")


def prior_year_window(keys: Sequence[str]) -> str:
    """Return a window spec covering rows with the same ``keys`` exactly one year earlier."""
    window_frame = "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return f"PARTITION BY {', '.join(keys)} ORDER BY year_label {window_frame}"


def with_prior_year(
    df: DataFrame, keys: Sequence[str], columns: Iterable[str], period: Period
) -> DataFrame:
    """Add prior-year values by ``keys`` as ``<column>_prior`` and filter to this and next year.

    A prior year has one row of actuals per key, which all three forecast scenarios share. A window
    partitioned by the keys retrieves it without a second scan.
    """
    prior_exprs = {
        f"{column}_prior": f"max({column}) OVER ({prior_year_window(keys)})"
        for column in columns
    }
    return with_columns(df, **prior_exprs).filter(f"year_label >= {period.this_year}")


def with_changes(yoy_df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Add ``_change`` and ``_growth`` columns for each measure, plus ``period_label``.

    All added columns are null when there is no prior-year row.
    """
    dtypes = dict(yoy_df.dtypes)
    change_exprs = {}
    for measure in measures:
        if dtypes[measure].startswith("decimal"):
            change = f"CAST({measure} - {measure}_prior AS {dtypes[measure]})"
        else:
            scale = ADJUSTED_SCALE if measure.endswith("_adjusted") else UNIT_SCALE
            change = units_change(measure, f"{measure}_prior", scale)
        change_exprs[f"{measure}_change"] = change
        change_exprs[f"{measure}_growth"] = safe_divide(change, f"{measure}_prior")
    label_parts = (
        f"string(year_label - 1), {literal(ACTUAL)}, 'vs', string(year_label), scenario"
    )
    return with_columns(
        yoy_df,
        **change_exprs,
        period_label=_null_if_no_prior(f"concat_ws(' ', {label_parts})"),
    )


def compared_weeks(fact: DataFrame, period: Period) -> DataFrame:
    """Return ``scenario_weeks`` for this and next year with the same week's prior-year actuals.

    This is ``with_prior_year`` optimized for the largest table. It computes one lag per fact row,
    before scenarios are unpivoted, and reuses the fact table's partitioning by product.
    """
    actuals_struct = named_struct(
        year_label="year_label", week_number="week_number", **measure_columns("actual")
    )
    lag_expr = f"lag({actuals_struct}) OVER (PARTITION BY product_id ORDER BY week_number, year_label)"
    is_prior_year = (
        "previous.year_label = year_label - 1 AND previous.week_number = week_number"
    )
    prior_exprs = {
        f"{name}_prior": f"if({is_prior_year}, previous.{name}, NULL)"
        for name in MEASURES
    }
    yoy_df = with_columns(with_columns(fact, previous=lag_expr), **prior_exprs)
    return scenario_weeks(
        yoy_df.filter(f"year_label >= {period.this_year}"), period, keep=prior_exprs
    )


def matched_totals(yoy_df: DataFrame) -> DataFrame:
    """Aggregate ``compared_weeks`` by year, including prior-year sales for matching weeks only."""
    return annual_totals(
        yoy_df,
        matched_units=sum_product_units("units_prior"),
        matched_value=sum_money("sales_value_prior"),
    )


def product_week_yoy(
    yoy_df: DataFrame, product_labels: DataFrame, reporting_weeks: DataFrame
) -> DataFrame:
    """Build the weekly year-over-year comparison per product, with labels and campaign details."""
    labelled_df = yoy_df.join(product_labels, "product_id")
    return _build_week_comparison(
        labelled_df, ["product_id", *PRODUCT_LABELS], reporting_weeks
    )


def category_week_yoy(
    weekly_sales: DataFrame,
    product_labels: DataFrame,
    categories: DataFrame,
    reporting_weeks: DataFrame,
    period: Period,
) -> DataFrame:
    """Compare weekly category totals year over year, regardless of changes in product mix."""
    totals = aggregate_by(
        weekly_sales.join(product_labels, "product_id"),
        ["category", "week_number", *YEAR_SCENARIO],
        **measure_sums(sum_units),
    )
    yoy_df = with_prior_year(totals, ["category", "week_number"], MEASURES, period)
    enriched_df = yoy_df.join(categories, "category")
    return _build_week_comparison(
        enriched_df, ["category_id", *CATEGORY_DETAIL_COLUMNS], reporting_weeks
    )


def with_week_details(
    yoy_df: DataFrame,
    reporting_weeks: DataFrame,
    own: Sequence[str],
    prior: Sequence[str],
) -> DataFrame:
    """Add calendar columns for each row's week (``own``) and its prior-year week (``prior``).

    The ``prior`` columns get a ``_prior`` suffix and are null when there is no prior-year row.
    """
    over_clause = "OVER (PARTITION BY week_number ORDER BY year_label)"
    join_keys = ["year_label", "week_number"]
    week_details = reporting_weeks.selectExpr(
        *join_keys,
        *own,
        *(f"lag({column}) {over_clause} AS {column}_prior" for column in prior),
    )
    joined_df = yoy_df.drop(*own).join(broadcast(week_details), join_keys, "left")
    return with_columns(
        joined_df, **{f"{c}_prior": _null_if_no_prior(f"{c}_prior") for c in prior}
    )


def _build_week_comparison(
    yoy_df: DataFrame, dimension_columns: Sequence[str], reporting_weeks: DataFrame
) -> DataFrame:
    prior_columns = ["year_week_key", "week_label"]
    enriched_df = with_week_details(
        yoy_df, reporting_weeks, own=_WEEK_DETAIL_COLUMNS, prior=prior_columns
    )
    return with_changes(enriched_df, MEASURES).selectExpr(
        *dimension_columns, *_COMPARISON_COLUMNS
    )


def _null_if_no_prior(expr: str) -> str:
    return f"if(units_prior IS NULL, NULL, {expr})"
