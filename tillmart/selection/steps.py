"""Selection steps, each defined by a candidate filter, a sort order and a stop condition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillmart import labels
from tillmart.functions.arithmetic import round_for_comparison
from tillmart.functions.sql import with_columns, literal, named_struct, inline_structs
from tillmart.settings import Period, SelectionRules, Settings

GROWTH = round_for_comparison("units_growth_ty")
UPLIFT = round_for_comparison("forecast_growth")
BY_VALUE = ("-value_ty", "-units_ty")

# One decimal type represents money, units and rounded ratios exactly; its maximum sorts last.
_SORT_TYPE = "DECIMAL(38, 9)"
_MAX_SORT_VALUE = f"CAST('{'9' * 29}' AS {_SORT_TYPE})"


@dataclass(frozen=True)
class Step:
    """A scan of the products matching the ``test`` predicate, by ascending ``order``, nulls last.

    A shortlist stops after ``limit`` admissions. A step that ``covers`` a column runs one scan per
    top group and stops each once the group has a selected product. Any other step runs until the
    portfolio is full. A ``relaxed`` step ignores cluster quotas and the category cap.
    """

    number: int
    reason: str
    test: str = "true"
    order: Sequence[str] = BY_VALUE
    limit: int | None = None
    covers: str | None = None
    relaxed: bool = False

    def only(self, predicate: str) -> "Step":
        """Return a copy of this step restricted to products that also match ``predicate``."""
        return replace(self, test=f"({self.test}) AND {predicate}")


def sort_key(order_by: Sequence[str]) -> str:
    """Combine ``order_by`` into a single sort key expression with the same type for every step."""
    keys = (
        f"coalesce(try_cast({key} AS {_SORT_TYPE}), {_MAX_SORT_VALUE})"
        for key in order_by
    )
    return f"array({', '.join(keys)})"


def generate_candidates(products_df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Generate one row per qualifying (product, step) pair in a single pass.

    ``turn`` is the global sort key: step, then scan within the step, then order within the scan.
    """
    sort_keys = dict.fromkeys(sort_key(step.order) for step in steps)
    sort_key_columns = {key: f"place_{index}" for index, key in enumerate(sort_keys)}
    step_structs = (
        named_struct(
            step_number=step.number,
            reason=literal(step.reason),
            qualifies=step.test,
            walk=f"{step.covers}_position" if step.covers else "0",
            place=sort_key_columns[sort_key(step.order)],
        )
        for step in steps
    )
    keyed_df = with_columns(
        products_df, **{name: key for key, name in sort_key_columns.items()}
    )
    candidates_df = keyed_df.selectExpr(
        *products_df.columns, inline_structs(step_structs)
    ).filter("qualifies")
    return with_columns(
        candidates_df, turn="struct(step_number, walk, place, product_id)"
    )


def build_shortlist_steps(
    settings: Settings, rules: SelectionRules, value_thresholds: Mapping[int, str]
) -> list[Step]:
    """Build steps 1 to 6. ``value_thresholds`` maps the rules' percentiles to this year's value."""
    low = value_thresholds[rules.low_value_pct]
    mid = value_thresholds[rules.mid_value_pct]
    stable = value_thresholds[rules.stable_value_pct]
    high = value_thresholds[rules.high_value_pct]
    cv = round_for_comparison("cv")
    peak_share = round_for_comparison("peak_share")
    make_step = partial(_make_step, settings.period)
    core_step = make_step(1, test="value_ty > 0", limit=rules.core_limit)
    growth_step = make_step(
        2,
        test=f"units_ly > 0 AND units_ty > 0 AND {GROWTH} > {literal(rules.min_growth)} "
        f"AND value_ty BETWEEN {mid} AND {high}",
        order=[f"-{GROWTH}", "-value_ty"],
        limit=rules.growth_limit,
    )
    forecast_step = make_step(
        3,
        test=f"units_ty > 0 AND base_units_ny > 0 AND value_ty >= {low} "
        f"AND {UPLIFT} > {literal(rules.min_forecast_growth)}",
        order=[f"-{UPLIFT}", "-base_units_ny", "-value_ty"],
        limit=rules.forecast_limit,
    )
    stable_step = make_step(
        4,
        test=f"active_weeks >= {settings.profile.stable_min_weeks} AND value_ty >= {stable} "
        "AND cv IS NOT NULL",
        order=[cv, "-value_ty"],
        limit=rules.stable_limit,
    )
    seasonal_step = make_step(
        5,
        test=f"profile = {literal(labels.SEASONAL)} AND value_ty >= {low}",
        order=[f"-{peak_share}", f"-{cv}", "-value_ty"],
        limit=rules.seasonal_limit,
    )
    review_step = make_step(
        6,
        test=f"units_ty > 0 AND value_ty >= {mid} "
        f"AND ({GROWTH} <= {literal(rules.review_max_growth)} "
        f"OR {UPLIFT} <= {literal(rules.review_max_forecast_growth)})",
        order=["-value_ty", GROWTH, UPLIFT],
        limit=rules.review_limit,
    )
    return [
        core_step,
        growth_step,
        forecast_step,
        stable_step,
        seasonal_step,
        review_step,
    ]


def in_top_category(rules: SelectionRules) -> str:
    """Build a predicate for products in the top categories, to which most steps are restricted."""
    return f"category_position <= {rules.eligible_categories}"


def build_completion_steps(period: Period, rules: SelectionRules) -> list[Step]:
    """Build steps 7 to 11: cover top groups, then fill by value in three ever looser passes."""
    make_step = partial(_make_step, period)
    is_eligible = in_top_category(rules)
    is_top_supplier = f"supplier_position <= {rules.covered_suppliers}"
    return [
        make_step(
            7,
            test=f"category_position <= {rules.covered_categories}",
            covers="category",
        ),
        make_step(8, test=f"{is_top_supplier} AND {is_eligible}", covers="supplier"),
        make_step(9, test=is_eligible),
        make_step(10),
        make_step(11, relaxed=True),
    ]


def _make_step(period: Period, number: int, **details: Any) -> Step:
    years = {"this_year": period.this_year, "next_year": period.next_year}
    return Step(number, labels.ENTRY_REASONS[number].format(**years), **details)
