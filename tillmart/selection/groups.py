"""Rank the top categories and suppliers, and allocate portfolio quotas to clusters."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import or_zero, safe_divide, sum_money
from tillmart.functions.sql import with_columns, literal, named_struct, aggregate_by
from tillmart.operators.dimensions import unpivot_dimensions_expr
from tillmart.operators.ordering import top_k_per_group
from tillmart.settings import SelectionRules

# Lower bound on the denominator when computing a share of total value.
MIN_TOTAL = "0.000000001"


def top_groups(metrics_df: DataFrame, rules: SelectionRules) -> DataFrame:
    """Return the top categories and suppliers, ranked by this year's value.

    The ranking determines which products are eligible for most shortlists, which groups the
    portfolio must cover, and which category is dominant and therefore capped.
    """
    n_categories = max(rules.eligible_categories, rules.covered_categories)
    totals_df = aggregate_by(
        metrics_df.selectExpr(
            unpivot_dimensions_expr(category="category", supplier="supplier"),
            "value_ty",
        ),
        ["dimension", "member"],
        value_ty=or_zero(sum_money("value_ty")),
        n_products="count(*)",
    )
    ranked_df = top_k_per_group(
        totals_df,
        ["dimension"],
        ["-value_ty", "member"],
        max(n_categories, rules.covered_suppliers),
    )
    is_category = "dimension = 'category'"
    n_covered = (
        f"if({is_category}, {rules.covered_categories}, {rules.covered_suppliers})"
    )
    cap = f"int({literal(rules.dominant_category_cap)})"
    return ranked_df.filter(
        f"position <= if({is_category}, {n_categories}, {rules.covered_suppliers})"
    ).selectExpr(
        "dimension",
        "member",
        "position AS group_position",
        "value_ty",
        "n_products",
        f"position <= {n_covered} AS must_cover",
        f"if({is_category} AND position = 1, {cap}, NULL) AS product_cap",
    )


def cluster_quotas(metrics_df: DataFrame, rules: SelectionRules) -> DataFrame:
    """Allocate portfolio slots to clusters by value, subject to a minimum and maximum per cluster.

    Each cluster gets its minimum plus the integer part of its proportional share of the spare
    slots. Clusters with capacity then get one more each, by largest remainder, and any slots left
    fill clusters by descending value. The minimums alone may exceed the target size, and the
    maximums may leave it unmet.
    """
    max_per_cluster = int(Decimal(str(rules.max_cluster_share)) * rules.target_size)
    clusters_df = aggregate_by(
        metrics_df,
        ["cluster_final"],
        n_products="count(*)",
        value_ty=or_zero(sum_money("value_ty")),
        floor_places=f"least(count(*), {rules.min_per_cluster})",
    )
    totals_struct = named_struct(
        value=f"greatest({sum_money('value_ty')}, {MIN_TOTAL})",
        spare=f"int(greatest({rules.target_size} - sum(floor_places), 0))",
    )
    clusters_df = clusters_df.withColumn(
        "overall", clusters_df.selectExpr(totals_struct).scalar()
    )

    # Use decimal arithmetic so that equal remainders tie exactly.
    numerator = "overall.spare * value_ty"
    allocations_df = with_columns(
        clusters_df,
        room=f"greatest(least(n_products, {max_per_cluster}) - floor_places, 0)",
        remainder=f"pmod({numerator}, overall.value)",
        # Spare slots imply fewer clusters than slots. With none to allocate, each cluster gets its
        # own partition, so no window partition below exceeds the portfolio size.
        contest="if(overall.spare > 0, NULL, cluster_final)",
    )
    # With a near-zero total, a loss-making cluster's negative quotient would overflow a bigint.
    # The slots this frees are reallocated to it below, so its final quota is back in range.
    quotient = f"CAST(({numerator} - remainder) / overall.value AS DECIMAL(32, 0))"
    allocations_df = with_columns(allocations_df, gained=f"least({quotient}, room)")

    unallocated_slots = "overall.spare - sum(gained) OVER (PARTITION BY contest)"
    for requested_slots, order_by in (
        ("least(room - gained, 1)", "remainder DESC, value_ty DESC, cluster_final"),
        ("room - gained", "value_ty DESC, cluster_final"),
    ):
        preceding_slots = f"sum({requested_slots}) OVER (PARTITION BY contest ORDER BY {order_by}) - ({requested_slots})"
        extra_slots = f"greatest(least({requested_slots}, {unallocated_slots} - ({preceding_slots})), 0)"
        allocations_df = with_columns(allocations_df, gained=f"gained + {extra_slots}")

    return allocations_df.selectExpr(
        "cluster_final",
        "n_products",
        "value_ty",
        f"{safe_divide('value_ty', 'overall.value')} AS value_share",
        "int(floor_places + gained) AS quota",
    )
