"""Exact greedy admission of candidates, without a sequential scan of the whole catalog.

Each admission depends on the earlier ones. However, counts only increase, so once a scan rejects a
product it also rejects every later one in the same cluster and cap group (the capped category, or
all others). This allows two distributed top-k filters that never drop an admissible candidate:

1. Within a cluster and cap group, every product ranked ahead of an admitted one is also selected,
   so only the first ``quota`` rows are needed.
2. Among those rows, no cluster has more products ahead of an admitted one than it has selected, so
   only the first ``capacity`` rows per cap group are needed, the maximum total selection size.

The remaining row count is bounded by the rules rather than the data size (about 3,700 by default).
A single fold over those rows in ``turn`` order determines the admissions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.functions.sql import with_columns, case_when, one_of, aggregate_by
from tillmart.operators.ordering import top_k_per_group
from tillmart.selection.steps import Step, generate_candidates
from tillmart.settings import SelectionRules
from tillmart.sources.scratch import checkpoint

REASON_LIST_EXPR = "array_join(sort_array(collect_set(reason)), '; ')"

_CANDIDATE_STRUCT = """
    struct(turn, step_number, reason, product_id, cluster_final, category, supplier, quota, cap)
"""


def admit_products(
    products_df: DataFrame, steps: Sequence[Step], rules: SelectionRules
) -> DataFrame:
    """Apply the steps and return one row per admitted product, with its ``admission_number``.

    ``products_df`` must contain the metrics that the steps filter on, plus each product's cluster
    ``quota`` and category ``cap``. A null quota or cap means no limit.
    """
    capacity = max(
        rules.target_size,
        sum(step.limit or 0 for step in steps)
        + rules.covered_categories
        + rules.covered_suppliers,
    )
    is_relaxed = one_of("step_number", [step.number for step in steps if step.relaxed])
    candidates_df = with_columns(
        generate_candidates(products_df, steps),
        quota=f"if({is_relaxed}, {capacity}, least(quota, {capacity}))",
        cap=f"if({is_relaxed}, {capacity}, least(cap, {capacity}))",
    )
    cap_group_keys = ["step_number", "turn.walk", "cap"]
    ranked_df = top_k_per_group(
        candidates_df, [*cap_group_keys, "cluster_final"], ["turn"], capacity
    )
    pruned_df = top_k_per_group(
        ranked_df.filter("position <= quota"), cap_group_keys, ["turn"], capacity
    )

    is_admissible = f"""
        {_scan_continues_expr(steps, rules, "taken", "next")}
        AND NOT exists(taken, t -> t.product_id = next.product_id)
        AND {_count_matching_expr("taken", "next", "cluster_final")} < next.quota
        AND {_count_matching_expr("taken", "next", "category")} < next.cap
    """
    queue_df = pruned_df.selectExpr(
        f"sort_array(collect_list({_CANDIDATE_STRUCT})) AS queue"
    )
    admitted_array_df = queue_df.selectExpr(f"""aggregate(
            queue,
            slice(queue, 1, 0),
            (taken, next) -> if({is_admissible}, concat(taken, array(next)), taken)
        ) AS taken""")
    exploded_df = admitted_array_df.selectExpr("posexplode(taken) AS (index, admitted)")
    return checkpoint(
        exploded_df.selectExpr("admitted.*", "index + 1 AS admission_number")
    )


def criteria(
    products_df: DataFrame,
    admitted_df: DataFrame,
    steps: Sequence[Step],
    rules: SelectionRules,
    include_rejections: bool = True,
) -> DataFrame:
    """Return each admitted product with the reasons of all steps that evaluated it.

    A step evaluated a product if its scan was still active at the product's ``turn``. If
    ``include_rejections`` is false, steps that rejected it before its admission are excluded.
    """
    all_admissions = admitted_df.selectExpr(
        f"collect_list({_CANDIDATE_STRUCT})"
    ).scalar()
    entries_df = broadcast(admitted_df.selectExpr("product_id", "turn AS entry_turn"))
    candidates_df = generate_candidates(
        products_df.join(entries_df, "product_id"), steps
    ).withColumn("everyone", all_admissions)
    candidates_df = with_columns(
        candidates_df,
        next=_CANDIDATE_STRUCT,
        taken="filter(everyone, t -> t.turn < turn)",
    )
    evaluated_df = candidates_df.filter(
        _scan_continues_expr(steps, rules, "taken", "next")
    )
    if not include_rejections:
        evaluated_df = evaluated_df.filter("turn >= entry_turn")
    return aggregate_by(evaluated_df, ["product_id"], criteria=REASON_LIST_EXPR)


def _scan_continues_expr(
    steps: Sequence[Step], rules: SelectionRules, admitted: str, candidate: str
) -> str:
    """Build a predicate for whether the candidate's scan is active, given the ``admitted`` rows."""

    def continue_condition(step: Step) -> str:
        if step.limit is not None:
            return f"{_count_matching_expr(admitted, candidate, 'step_number')} < {step.limit}"
        if step.covers:
            return f"{_count_matching_expr(admitted, candidate, step.covers)} = 0"
        return f"size({admitted}) < {rules.target_size}"

    return case_when(
        (f"{candidate}.step_number = {s.number}", continue_condition(s)) for s in steps
    )


def _count_matching_expr(admitted: str, candidate: str, column: str) -> str:
    return f"size(filter({admitted}, t -> t.{column} = {candidate}.{column}))"
