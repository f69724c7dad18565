"""Portfolio selection strategies: balanced, quota-only and Pareto."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.concurrency import locked_cached_property, run_concurrently
from tillmart.functions.sql import (
    with_columns,
    literal,
    named_struct,
    inline_structs,
    aggregate_by,
    union_all,
)
from tillmart.labels import PARETO_ENTRY_REASONS
from tillmart.operators.lookups import join_lookup
from tillmart.operators.ordering import top_k_overall, top_k_per_group, with_rank_stats
from tillmart.operators.quantiles import Thresholds, compute_thresholds
from tillmart.selection import admission, steps
from tillmart.selection.groups import cluster_quotas, top_groups
from tillmart.selection.steps import Step
from tillmart.settings import SelectionRules, Settings
from tillmart.sources.scratch import checkpoint

PORTFOLIO_COLUMNS = """
    product_id portfolio_position step_number reason product_name brand supplier category
    cluster_final units_ty value_ty base_units_ny
""".split()
TRACE_COLUMNS = """
    product_id product_name brand supplier category cluster_final units_ly units_ty value_ty
    units_growth_ty base_units_ny forecast_growth cv peak_share profile reason criteria
""".split()

_VALUE_ORDER = [steps.sort_key(steps.BY_VALUE), "product_id"]


class Selection(ABC):
    """Base selection strategy. ``metrics_df`` is read several times, so it should be materialized.

    ``thresholds`` optionally provides precomputed percentiles of ``value_ty``.
    """

    def __init__(
        self,
        metrics_df: DataFrame,
        settings: Settings,
        thresholds: Thresholds | None = None,
    ) -> None:
        self.spark = metrics_df.sparkSession
        self.metrics = metrics_df
        self.settings = settings
        self._limits = thresholds

    @property
    @abstractmethod
    def rules(self) -> SelectionRules:
        """The settings section that configures this strategy."""

    @property
    @abstractmethod
    def entries(self) -> DataFrame:
        """Admitted products with ``step_number`` and ``reason``, before the final size limit."""

    @property
    @abstractmethod
    def criteria(self) -> DataFrame:
        """Admitted products with the reasons of the steps that evaluated them."""

    @locked_cached_property
    def selected(self) -> DataFrame:
        """The top entries by value, limited to the target size, with all their metrics."""
        entries_df = self.entries.select("product_id", "step_number", "reason")
        selected_df = top_k_overall(
            self.metrics.join(entries_df, "product_id"),
            _VALUE_ORDER,
            self.rules.target_size,
        )
        return checkpoint(
            selected_df.withColumnRenamed("position", "portfolio_position")
        )

    @property
    def portfolio(self) -> DataFrame:
        """The selected products ranked by value, with the step that admitted each."""
        return self.selected.selectExpr(*PORTFOLIO_COLUMNS)

    @property
    def explained(self) -> DataFrame:
        """The selected products with all their metrics and their criteria."""
        criteria_df, selected_df = run_concurrently(
            self.spark, lambda: self.criteria, lambda: self.selected
        )
        return criteria_df.join(broadcast(selected_df), "product_id")

    @property
    def trace(self) -> DataFrame:
        """The selection reasons and supporting metrics for each selected product."""
        return self.explained.selectExpr(*TRACE_COLUMNS)

    @locked_cached_property
    def _shortlists(self) -> list[Step]:
        thresholds = self._limits or compute_thresholds(
            self.metrics, {"value_ty": self.rules.value_pcts}
        )
        value_thresholds = {
            pct: threshold for (_, pct), threshold in thresholds.items()
        }
        return steps.build_shortlist_steps(self.settings, self.rules, value_thresholds)

    @locked_cached_property
    def _with_group_positions(self) -> DataFrame:
        """The metrics with category and supplier ranks, which are null outside the top groups."""
        top_groups_df = checkpoint(top_groups(self.metrics, self.rules))
        categories_df = top_groups_df.filter("dimension = 'category'").selectExpr(
            "member AS category",
            "group_position AS category_position",
            "product_cap AS cap",
        )
        suppliers_df = top_groups_df.filter("dimension = 'supplier'").selectExpr(
            "member AS supplier", "group_position AS supplier_position"
        )
        with_category_df = self.metrics.join(
            broadcast(categories_df), "category", "left"
        )
        return with_category_df.join(broadcast(suppliers_df), "supplier", "left")


class BalancedSelection(Selection):
    """Six shortlists, then coverage and fill steps, under cluster quotas and a category cap."""

    _criteria_list_refusals = True

    @property
    def rules(self) -> SelectionRules:
        return self.settings.selection

    @property
    def entries(self) -> DataFrame:
        # Safe to broadcast because the rules bound the number of admissions.
        return broadcast(self._admitted)

    @property
    def criteria(self) -> DataFrame:
        return admission.criteria(
            self._products,
            self._admitted,
            self._steps,
            self.rules,
            self._criteria_list_refusals,
        )

    @property
    def pools(self) -> DataFrame:
        """The full shortlists: every qualifying product with its rank in each."""
        inputs = run_concurrently(
            self.spark, lambda: self._with_group_positions, lambda: self._pool_steps
        )
        candidates_df = steps.generate_candidates(*inputs).select(
            "step_number", "product_id", "reason", "turn"
        )
        return with_rank_stats(candidates_df, ["step_number"], ["turn"]).selectExpr(
            "step_number AS pool_number",
            "product_id",
            "reason",
            "position AS pool_position",
        )

    @property
    def pool_admissions(self) -> DataFrame:
        """The products admitted from a shortlist, each with its rank in that shortlist."""
        pools_df, entries_df = run_concurrently(
            self.spark, lambda: self.pools, lambda: self.entries
        )
        ranks_df = pools_df.selectExpr(
            "pool_number AS step_number", "product_id", "pool_position"
        )
        return ranks_df.join(entries_df, ["step_number", "product_id"]).select(
            "product_id",
            "admission_number",
            "step_number",
            "reason",
            "pool_position",
            "cluster_final",
            "category",
        )

    @locked_cached_property
    def _admitted(self) -> DataFrame:
        products_df, selection_steps = run_concurrently(
            self.spark, lambda: self._products, lambda: self._steps
        )
        return admission.admit_products(products_df, selection_steps, self.rules)

    @property
    def _pool_steps(self) -> list[Step]:
        core_step, *other_steps = self._shortlists
        return [
            core_step,
            *(step.only(steps.in_top_category(self.rules)) for step in other_steps),
        ]

    @property
    def _steps(self) -> list[Step]:
        return [
            *self._pool_steps,
            *steps.build_completion_steps(self.settings.period, self.rules),
        ]

    @locked_cached_property
    def _products(self) -> DataFrame:
        quotas_df = cluster_quotas(self.metrics, self.rules).select(
            "cluster_final", "quota"
        )
        join_inputs = run_concurrently(
            self.spark,
            lambda: self._with_group_positions,
            lambda: checkpoint(quotas_df),
        )
        return join_lookup(*join_inputs, "cluster_final")


class QuotaOnlySelection(BalancedSelection):
    """Balanced selection with a larger core shortlist, no review shortlist and no category cap."""

    _criteria_list_refusals = False

    @property
    def rules(self) -> SelectionRules:
        return self.settings.quota_only_selection


class ParetoSelection(Selection):
    """Coverage-first selection: shortlists without quotas, then the top product of each group."""

    @property
    def rules(self) -> SelectionRules:
        return self.settings.pareto_selection

    @property
    def entries(self) -> DataFrame:
        return top_k_per_group(self._picks, ["product_id"], ["step_number"], 1)

    @property
    def criteria(self) -> DataFrame:
        return aggregate_by(
            self._picks, ["product_id"], criteria=admission.REASON_LIST_EXPR
        )

    @locked_cached_property
    def _picks(self) -> DataFrame:
        """All picked (product, step) pairs. A product may rank first in several groups."""
        picks_df = checkpoint(
            union_all(
                run_concurrently(self.spark, self._shortlisted, self._group_bests)
            )
        )
        remaining_df = self.metrics.join(picks_df, "product_id", "left_anti")
        top_remaining_df = top_k_overall(
            remaining_df, _VALUE_ORDER, self.rules.target_size
        ).withColumn(
            "n_picked", picks_df.selectExpr("count(DISTINCT product_id)").scalar()
        )
        # Include the top remaining product in the final ranking even if the portfolio is full.
        fill_df = top_remaining_df.filter(
            f"position <= greatest({self.rules.target_size} - n_picked, 1)"
        )
        return picks_df.union(
            fill_df.selectExpr("product_id", "9", literal(PARETO_ENTRY_REASONS[9]))
        )

    def _shortlisted(self) -> DataFrame:
        core_step, growth_step, forecast_step, stable_step, seasonal_step, _ = (
            self._shortlists
        )
        this_year = self.settings.period.this_year
        shortlists = [
            replace(
                core_step, reason=PARETO_ENTRY_REASONS[1].format(this_year=this_year)
            ),
            growth_step,
            replace(forecast_step, order=[f"-{steps.UPLIFT}", "-value_ty"]),
            stable_step,
            seasonal_step,
        ]
        unconstrained_df = with_columns(
            self.metrics, quota="int(NULL)", cap="int(NULL)"
        )
        admitted_df = admission.admit_products(unconstrained_df, shortlists, self.rules)
        return admitted_df.select("product_id", "step_number", "reason")

    def _group_bests(self) -> DataFrame:
        top_supplier_expr = "if(supplier_position IS NULL, NULL, supplier)"
        memberships_expr = inline_structs(
            named_struct(
                step_number=number,
                reason=literal(PARETO_ENTRY_REASONS[number]),
                member=member,
            )
            for number, member in {
                6: "category",
                7: "cluster_final",
                8: top_supplier_expr,
            }.items()
        )
        memberships_df = self._with_group_positions.selectExpr("*", memberships_expr)
        top_products_df = top_k_per_group(
            memberships_df.filter("member IS NOT NULL"),
            ["step_number", "member"],
            _VALUE_ORDER,
            1,
        )
        return top_products_df.select("product_id", "step_number", "reason")


STRATEGIES: dict[str, type[Selection]] = {
    "balanced": BalancedSelection,
    "quota-only": QuotaOnlySelection,
    "pareto": ParetoSelection,
}
