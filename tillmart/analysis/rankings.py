"""Rankings by sales value within each year and scenario, and their year-over-year changes."""

from pyspark.sql import DataFrame

from tillmart import labels
from tillmart.analysis.comparisons import with_changes, with_prior_year
from tillmart.analysis.scenarios import YEAR_SCENARIO
from tillmart.functions.arithmetic import safe_divide, sum_money, sum_units
from tillmart.functions.sql import with_columns, case_when, literal, aggregate_by
from tillmart.operators.dimensions import PRODUCT_LABELS
from tillmart.operators.ordering import with_rank_stats
from tillmart.settings import Period
from tillmart.sources.scratch import checkpoint

SUPPLIER_DETAIL_COLUMNS = """
    supplier country region_name supplier_type lead_time_days_sim min_order_sim
""".split()
_METRIC_COLUMNS = (
    "units",
    "sales_value",
    "value_rank",
    "value_share",
    "cumulative_share",
)


def rank_by_value(totals_df: DataFrame, entity_col: str) -> DataFrame:
    """Add rank, share, cumulative (Pareto) share and the number of entities ranked.

    Tied values share a rank; the cumulative share breaks ties by ``entity_col``.
    ``totals_df`` is read more than once.
    """
    ranked_df = with_rank_stats(
        totals_df, YEAR_SCENARIO, ["-sales_value", entity_col], amount="sales_value"
    )
    return ranked_df.selectExpr(
        *totals_df.columns,
        "rank AS value_rank",
        f"{safe_divide('sales_value', 'group_total')} AS value_share",
        f"{safe_divide('running_total', 'group_total')} AS cumulative_share",
        "group_size AS n_ranked",
    )


def product_ranking(ranks_df: DataFrame, product_labels_df: DataFrame) -> DataFrame:
    """Join each product's name, brand, category and supplier to the ranked annual totals."""
    labelled_df = ranks_df.join(product_labels_df, "product_id")
    return labelled_df.selectExpr(
        *YEAR_SCENARIO, "product_id", *PRODUCT_LABELS, *_METRIC_COLUMNS
    )


def supplier_ranks(
    totals_df: DataFrame, product_labels_df: DataFrame, suppliers_df: DataFrame
) -> DataFrame:
    """Aggregate annual product totals by supplier, join supplier details and rank by value."""
    supplier_totals_df = aggregate_by(
        totals_df.join(product_labels_df, "product_id"),
        ["supplier", *YEAR_SCENARIO],
        n_products="count(*)",
        units=sum_units("units"),
        sales_value=sum_money("sales_value"),
    )
    enriched_df = supplier_totals_df.join(suppliers_df, "supplier").selectExpr(
        *YEAR_SCENARIO,
        "provider_id",
        *SUPPLIER_DETAIL_COLUMNS,
        "n_products",
        "units",
        "sales_value",
    )
    return rank_by_value(checkpoint(enriched_df), "provider_id")


def supplier_ranking(ranks_df: DataFrame) -> DataFrame:
    """Return the published columns of ``supplier_ranks``."""
    return ranks_df.drop("n_ranked")


def rank_movement(ranking_df: DataFrame, entity_col: str, period: Period) -> DataFrame:
    """Compare this year's and next year's rankings with each entity's prior-year actuals.

    Changes are current minus prior, so a negative rank change means the entity moved up.
    """
    count_cols = [column for column in ranking_df.columns if column == "n_products"]
    comparison_df = with_prior_year(
        ranking_df, [entity_col], [*count_cols, *_METRIC_COLUMNS], period
    )
    status_conditions = {
        labels.RANK_UP: "value_rank < value_rank_prior",
        labels.RANK_DOWN: "value_rank > value_rank_prior",
        labels.RANK_SAME: "value_rank = value_rank_prior",
    }
    movement_df = with_columns(
        with_changes(comparison_df, ["units", "sales_value"]),
        **{
            f"{c}_change": f"{c} - {c}_prior"
            for c in (*count_cols, "value_rank", "value_share")
        },
        rank_status=case_when(
            (
                (condition, literal(status))
                for status, condition in status_conditions.items()
            ),
            literal(labels.RANK_NEW),
        ),
    )
    return movement_df.selectExpr(
        *(column for column in ranking_df.columns if column not in _METRIC_COLUMNS),
        *(column + suffix for column in count_cols for suffix in ("_prior", "_change")),
        *_METRIC_COLUMNS,
        *(f"{metric}_prior" for metric in _METRIC_COLUMNS),
        *(
            f"{metric}_change"
            for metric in _METRIC_COLUMNS
            if metric != "cumulative_share"
        ),
        "units_growth",
        "sales_value_growth",
        "rank_status",
        "period_label",
    )


def filtered_ranking(ranking_df: DataFrame) -> DataFrame:
    """Return each product's rank overall, within its category and within its supplier."""
    ranked_df = ranking_df.select(
        *YEAR_SCENARIO,
        "product_id",
        "category",
        "supplier",
        "sales_value",
        "value_rank",
    )
    for group_col, rank_col in (
        ("category", "category_rank"),
        ("supplier", "supplier_product_rank"),
    ):
        rank_stats_df = with_rank_stats(
            checkpoint(ranked_df),
            [*YEAR_SCENARIO, group_col],
            ["-sales_value", "product_id"],
        )
        ranked_df = rank_stats_df.selectExpr(*ranked_df.columns, f"rank AS {rank_col}")
    return ranked_df
