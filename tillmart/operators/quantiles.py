"""Percentiles of product metrics. Both operators return (metric, pct, n_values, threshold)."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillmart.functions.sql import (
    create_literal_df,
    with_columns,
    literal,
    named_struct,
    inline_structs,
    aggregate_by,
)
from tillmart.operators.ordering import with_rank_stats

Percentiles = Mapping[str, Collection[int]]
Thresholds = dict[tuple[str, int], str]


def exact_quantiles(metrics: DataFrame, percentiles: Percentiles) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of each requested column, ignoring nulls.

    Spark's ``percentile`` collects every distinct value in one task. This ranks the values in
    parallel instead and keeps only the two around each percentile. ``metrics`` must have one row
    per ``product_id`` and is read more than once.
    """
    metric_structs = (
        named_struct(
            metric=literal(metric),
            value=f"double({metric})",
            pcts=_sorted_array_expr(pcts),
        )
        for metric, pcts in percentiles.items()
    )
    values_df = metrics.selectExpr("product_id", inline_structs(metric_structs)).filter(
        "value IS NOT NULL"
    )
    ranked_df = with_rank_stats(values_df, ["metric"], ["value", "product_id"])
    bounds_df = (
        with_columns(ranked_df, pct="explode(pcts)")
        .filter("position - 1 - (group_size - 1) * pct div 100 IN (0, 1)")
        .select("metric", "pct", "value", "group_size")
    )
    requested_df = create_literal_df(
        metrics.sparkSession,
        (
            {"metric": metric, "pct": pct}
            for metric, pcts in percentiles.items()
            for pct in pcts
        ),
    )
    fraction = "(max(group_size) - 1) * pct % 100 / 100"
    return aggregate_by(
        bounds_df.unionByName(requested_df, allowMissingColumns=True),
        ["metric", "pct"],
        n_values="coalesce(max(group_size), 0)",
        threshold=f"min(value) + (max(value) - min(value)) * ({fraction})",
    )


def approximate_quantiles(
    metrics: DataFrame, percentiles: Percentiles, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles in one pass with mergeable sketches (rank error <= ``1 / accuracy``)."""
    estimates = (
        named_struct(
            metric=literal(metric),
            pct=pct,
            n_values=f"count({metric})",
            threshold=f"percentile_approx(double({metric}), {pct / 100}, {accuracy})",
        )
        for metric, pcts in percentiles.items()
        for pct in sorted(pcts)
    )
    return metrics.selectExpr(inline_structs(estimates))


def compute_thresholds(metrics: DataFrame, percentiles: Percentiles) -> Thresholds:
    """Collect the exact percentiles as SQL literals keyed by (metric, pct), for use in rules."""
    rows = exact_quantiles(metrics, percentiles).collect()
    return {(row.metric, row.pct): f"double({literal(row.threshold)})" for row in rows}


def _sorted_array_expr(numbers: Collection[int]) -> str:
    return f"array({', '.join(map(str, sorted(numbers)))})"
