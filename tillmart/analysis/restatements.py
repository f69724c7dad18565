"""Changes to previously reported figures from late-arriving data, corrections and forecast reruns."""

from pyspark.sql import DataFrame

from tillmart.analysis.scenarios import scenario_weeks
from tillmart.functions.arithmetic import MONEY_TOTAL, or_zero, sum_money, rounded_value
from tillmart.functions.sql import (
    with_columns,
    case_when,
    literal,
    aggregate_by,
    union_all,
)
from tillmart.operators.fact import WEEKLY_COLUMNS
from tillmart.operators.partitioning import repartition_by_product
from tillmart.operators.preparation import VERSIONS
from tillmart.settings import Period

_KEY_COLUMNS = ["product_id", "year_week_key", "scenario"]
_METRIC_COLUMNS = ("units", "unit_price", "sales_value")
_EFFECT_COLUMNS = ("value_change", "price_effect", "units_effect")
# The first matching condition determines the change type; rows that match none are unchanged.
_CHANGE_TYPES = {
    "added": "in_before IS NULL",
    "removed": "in_after IS NULL",
    "revised": "NOT units_before <=> units_after",
    "repriced": "NOT unit_price_before <=> unit_price_after",
}


def diff_facts(before_df: DataFrame, after_df: DataFrame, period: Period) -> DataFrame:
    """Diff two weekly fact tables by product, week and scenario, with before and after metrics.

    ``value_change`` treats a missing row as 0. It splits into ``price_effect``, the price change
    applied to the old units (0 for added or removed rows), and ``units_effect``, the remainder.

    Both inputs must be unique by product and week. They are unioned and repartitioned by product
    before scenarios are unpivoted, which shuffles far less data than joining in long format.
    """
    versioned_facts = zip(VERSIONS, (before_df, after_df), strict=True)
    unioned_df = union_all(
        with_columns(fact_df.select(*WEEKLY_COLUMNS), version=literal(version))
        for version, fact_df in versioned_facts
    )
    weekly_df = scenario_weeks(
        repartition_by_product(unioned_df), period, keep=["unit_price", "version"]
    )
    pivot_aggs = {}
    for version in VERSIONS:
        version_filter = f"FILTER (WHERE version = {literal(version)})"
        pivot_aggs |= {
            f"{metric}_{version}": f"max({metric}) {version_filter}"
            for metric in _METRIC_COLUMNS
        }
        pivot_aggs[f"in_{version}"] = f"max(true) {version_filter}"
    # Group rows with a null key column by version too, so they never match across versions.
    null_key_discriminator = (
        "if(product_id IS NULL OR year_week_key IS NULL, version, NULL) AS alone"
    )
    value_change_expr = (
        f"{or_zero('sales_value_after')} - {or_zero('sales_value_before')}"
    )
    price_effect_expr = f"{rounded_value('units_before', 'unit_price_after', MONEY_TOTAL)} - sales_value_before"
    comparison_df = with_columns(
        aggregate_by(weekly_df, [*_KEY_COLUMNS, null_key_discriminator], **pivot_aggs),
        change_type=case_when(
            (condition, literal(name)) for name, condition in _CHANGE_TYPES.items()
        ),
        value_change=f"CAST({value_change_expr} AS {MONEY_TOTAL})",
        price_effect=f"CAST(if(in_before AND in_after, {price_effect_expr}, 0) AS {MONEY_TOTAL})",
    )
    effects_df = with_columns(
        comparison_df,
        units_effect=f"CAST(value_change - price_effect AS {MONEY_TOTAL})",
    )
    metric_cols = (
        f"{metric}_{version}" for metric in _METRIC_COLUMNS for version in VERSIONS
    )
    return effects_df.filter("change_type IS NOT NULL").select(
        *_KEY_COLUMNS, "change_type", *metric_cols, *_EFFECT_COLUMNS
    )


def summarize_changes(changes_df: DataFrame) -> DataFrame:
    """Count the rows and sum the effects from ``diff_facts`` by scenario and change type."""
    effect_aggs = {effect: sum_money(effect) for effect in _EFFECT_COLUMNS}
    return aggregate_by(
        changes_df, ["scenario", "change_type"], n_rows="count(*)", **effect_aggs
    )
