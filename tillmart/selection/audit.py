"""Validate a selected portfolio and compare it with the full product universe."""

from pyspark.sql import Column, DataFrame

from tillmart.errors import ValidationError
from tillmart.functions.arithmetic import or_zero, safe_divide, sum_money, sum_units
from tillmart.functions.sql import with_columns, aggregate_by, union_all
from tillmart.operators.dimensions import unpivot_dimensions_expr
from tillmart.selection.groups import MIN_TOTAL

_MIX_DIMENSIONS = {
    "cluster": "cluster_final",
    "category": "category",
    "profile": "profile",
}
_MAX_LISTED_CATEGORIES = 5


def require_valid_selection(selected_df: DataFrame, target_size: int) -> None:
    """Raise ``ValidationError`` if the selection has duplicates or exceeds ``target_size``."""
    n_rows, n_products = selected_df.selectExpr(
        "count(*)", "count(DISTINCT product_id)"
    ).first()
    if n_rows > n_products:
        raise ValidationError(
            f"The selection has {n_rows} rows for {n_products} products"
        )
    if n_rows > target_size:
        raise ValidationError(
            f"The selection has {n_rows} products for {target_size} places"
        )


def selection_summary(
    selected_df: DataFrame, metrics_df: DataFrame, target_size: int
) -> DataFrame:
    """Summarize the portfolio's size, coverage, totals, share of total value and mix in one row."""
    require_valid_selection(selected_df, target_size)
    totals_df = aggregate_by(
        selected_df,
        [],
        n_selected="count(*)",
        n_target=f"bigint({target_size})",
        n_categories="bigint(size(collect_set(category)))",
        n_clusters="bigint(size(collect_set(cluster_final)))",
        n_suppliers="bigint(size(collect_set(supplier)))",
        units_ty=or_zero(sum_units("units_ty")),
        value_ty=or_zero(sum_money("value_ty")),
        base_units_ny=or_zero(sum_units("base_units_ny")),
    )
    total_value = metrics_df.selectExpr(
        f"greatest({sum_money('value_ty')}, {MIN_TOTAL})"
    ).scalar()
    summary_df = with_columns(
        totals_df.withColumn("all_value", total_value),
        value_share=safe_divide("value_ty", "all_value"),
    )
    return summary_df.drop("all_value").withColumns(
        {
            "cluster_mix": _format_top_value_counts(
                selected_df, "cluster_final", target_size
            ),
            "category_mix": _format_top_value_counts(
                selected_df, "category", _MAX_LISTED_CATEGORIES
            ),
        }
    )


def selection_mix(selected_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Count all and selected products by cluster, category and profile, and selected by reason."""
    memberships_df = union_all(
        [
            metrics_df.selectExpr(
                unpivot_dimensions_expr(**_MIX_DIMENSIONS), "1 AS in_universe"
            ),
            selected_df.selectExpr(
                unpivot_dimensions_expr(**_MIX_DIMENSIONS, reason="reason"),
                "1 AS in_portfolio",
            ),
        ]
    )
    counts_df = aggregate_by(
        memberships_df,
        ["dimension", "member"],
        n_universe="sum(in_universe)",
        n_selected="count(in_portfolio)",
    )
    size_columns = {
        "universe_size": metrics_df.selectExpr("count(*)").scalar(),
        "portfolio_size": selected_df.selectExpr("count(*)").scalar(),
    }
    return with_columns(
        counts_df.withColumns(size_columns),
        universe_share=safe_divide("n_universe", "universe_size"),
        selected_share=safe_divide("n_selected", "portfolio_size"),
    ).drop(*size_columns)


def _format_top_value_counts(selected_df: DataFrame, column: str, limit: int) -> Column:
    """Format the most frequent values of ``column`` with their counts, e.g. ``1=30; 0=12``."""
    counts_df = aggregate_by(selected_df, [f"{column} AS name"], n="count(*)")
    top_values_expr = (
        f"slice(sort_array(collect_list(struct(-n AS rarity, name, n))), 1, {limit})"
    )
    formatted_expr = f"transform({top_values_expr}, entry -> concat(entry.name, '=', string(entry.n)))"
    return counts_df.selectExpr(f"array_join({formatted_expr}, '; ')").scalar()
