"""Run the nine pipeline stages in order, each reading the outputs of its upstream stages."""

import logging
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from tillmart.errors import ConfigurationError, MissingInputError
from tillmart.plans import publishing, stages
from tillmart.selection.strategies import BalancedSelection, Selection
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.raw import Sources
from tillmart.sources.schemas import Star
from tillmart.sources.workspace import Workspace

log = logging.getLogger(__name__)

_PREPARED_OUTPUTS = (
    "prepare_sources/history",
    "prepare_sources/forecast",
    "prepare_sources/catalog",
)
_PORTFOLIO_OUTPUT = "select_portfolio/portfolio"
_ENRICHED_OUTPUTS = ("dim_category/categories", "dim_supplier/suppliers")

# Stages in execution order, mapped to the upstream outputs they read.
_STAGE_INPUTS = {
    "prepare_sources": (),
    "select_portfolio": _PREPARED_OUTPUTS,
    "weekly_fact": (*_PREPARED_OUTPUTS, _PORTFOLIO_OUTPUT),
    "dim_calendar": ("weekly_fact/fact",),
    "dim_product": (
        "prepare_sources/catalog",
        "select_portfolio/product_metrics",
        _PORTFOLIO_OUTPUT,
    ),
    "dim_supplier": ("dim_product/suppliers",),
    "dim_category": ("dim_product/categories",),
    "final_fact": ("weekly_fact/fact", "dim_product/products", *_ENRICHED_OUTPUTS),
    "publish_star": (
        *_ENRICHED_OUTPUTS,
        "final_fact/products",
        "dim_calendar/calendar",
        "final_fact/fact",
    ),
}
STAGES = tuple(_STAGE_INPUTS)


@dataclass(frozen=True)
class MartRun:
    """A single build of the data mart. Each stage is a stateless method of the same name.

    The star schema covers the selected portfolio by default, or every product if ``whole_catalog``
    is set. If ``products`` is given, its ``product_id`` values take precedence over both.
    """

    sources: Sources
    workspace: Workspace
    settings: Settings = DEFAULTS
    namespace: str = publishing.STAR_NAMESPACE
    strategy: type[Selection] = BalancedSelection
    whole_catalog: bool = False
    products: DataFrame | None = None
    strict: bool = False
    file_format: str = "parquet"

    def run(self, first_stage: str = STAGES[0], last_stage: str = STAGES[-1]) -> None:
        """Run ``first_stage`` through ``last_stage``, aborting on the first failed check."""
        if not {first_stage, last_stage} <= set(STAGES) or STAGES.index(
            first_stage
        ) > STAGES.index(last_stage):
            raise ConfigurationError(
                f"Name a first and a last stage of: {', '.join(STAGES)}"
            )
        for stage in STAGES[STAGES.index(first_stage) : STAGES.index(last_stage) + 1]:
            log.info("Stage %d of %d: %s", STAGES.index(stage) + 1, len(STAGES), stage)
            getattr(self, stage)()

    def published_star(self) -> Star:
        """Return the star schema published by the final stage."""
        return publishing.get_star_warehouse(self.workspace, self.namespace).star()

    def prepare_sources(self) -> DataFrame:
        """Clean, date-shift and align the daily history and the three forecasts."""
        return stages.prepare_sources(
            self.sources, self.workspace, self.settings, self.strict, self.file_format
        )

    def select_portfolio(self) -> DataFrame:
        """Compute metrics for every product and select the portfolio."""
        prepared_dfs = self._inputs("select_portfolio")
        return stages.select_portfolio(
            *prepared_dfs, self.workspace, self.settings, self.strategy
        )

    def weekly_fact(self) -> DataFrame:
        """Build the weekly fact table of actuals and forecasts."""
        *prepared_dfs, portfolio_df = self._inputs("weekly_fact")
        return stages.weekly_fact(
            *prepared_dfs, self.workspace, self.settings, self._scope(portfolio_df)
        )

    def dim_calendar(self) -> DataFrame:
        """Build the weekly calendar dimension, including campaigns."""
        (weekly_df,) = self._inputs("dim_calendar")
        return stages.dim_calendar(weekly_df, self.workspace, self.settings)

    def dim_product(self) -> DataFrame:
        """Build the product dimension and assign surrogate keys to its categories and suppliers."""
        catalog_df, metrics_df, portfolio_df = self._inputs("dim_product")
        return stages.dim_product(
            catalog_df, metrics_df, self.workspace, self._scope(portfolio_df)
        )

    def dim_supplier(self) -> DataFrame:
        """Add tax id, location, type and delivery terms to the suppliers."""
        (suppliers_df,) = self._inputs("dim_supplier")
        directory_df = self.sources.supplier_directory
        return stages.dim_supplier(
            suppliers_df, directory_df, self.workspace, self.settings
        )

    def dim_category(self) -> DataFrame:
        """Add family, format and display order to the categories."""
        (categories_df,) = self._inputs("dim_category")
        return stages.dim_category(
            categories_df, self.sources.category_attributes, self.workspace
        )

    def final_fact(self) -> DataFrame:
        """Add dimension keys to the fact table and prices to the product dimension."""
        return stages.final_fact(*self._inputs("final_fact"), self.workspace)

    def publish_star(self) -> DataFrame:
        """Validate the five star schema tables and publish them to the warehouse."""
        star = Star(*self._inputs("publish_star"))
        return publishing.publish_star(
            star, self.workspace, self.settings, self.namespace
        )

    def _inputs(self, stage: str) -> list[DataFrame]:
        input_dfs = self.workspace.read(*_STAGE_INPUTS[stage])
        self._require_current(stage)
        return input_dfs

    def _require_current(self, stage: str) -> None:
        """Raise if any stage upstream of ``stage`` is older than its own inputs.

        Surrogate keys are not stable across runs, so stale outputs could pass every key check and
        still map products to the wrong supplier.
        """
        finished_at = cache(self.workspace.finished_at)
        pending_stages = _get_upstream_stages(stage)
        while pending_stages:
            current = pending_stages.pop()
            for upstream in _get_upstream_stages(current):
                if not finished_at(upstream) or finished_at(upstream) > finished_at(
                    current
                ):
                    raise MissingInputError(
                        f"{upstream} has run since {current}; run {current} again"
                    )
                pending_stages.add(upstream)

    def _scope(self, portfolio_df: DataFrame) -> DataFrame | None:
        return (
            self.products
            if self.whole_catalog or self.products is not None
            else portfolio_df
        )


def _get_upstream_stages(stage: str) -> set[str]:
    return {output.split("/")[0] for output in _STAGE_INPUTS[stage]}
