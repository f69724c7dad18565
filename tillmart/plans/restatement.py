"""Restate the weekly fact by writing two versions of it and the diff between them."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillmart.analysis.restatements import summarize_changes, diff_facts
from tillmart.concurrency import run_concurrently
from tillmart.functions.sql import literal
from tillmart.operators import preparation
from tillmart.operators.fact import (
    WEEKLY_COLUMNS,
    weekly_fact,
    weekly_units,
    with_unit_price,
)
from tillmart.quality.keys import require_unique
from tillmart.settings import DEFAULTS, Period, Settings
from tillmart.sources.raw import Sources
from tillmart.sources.schemas import CORE_SOURCES, require_columns
from tillmart.sources.scratch import passing_scratch, stash
from tillmart.sources.workspace import Workspace


def restate_fact(
    sources: Sources,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    cut_off: datetime | None = None,
) -> DataFrame:
    """Write the fact as known before ``cut_off`` and as known now, then run ``compare_facts``.

    The cut-off is a load timestamp and defaults to the end of the history's final year. The
    earlier version is deduplicated and priced using only the rows loaded before the cut-off.
    """
    period = settings.period
    cut_off = cut_off or datetime(period.next_year - period.shift_years, 1, 1)
    sources.require(CORE_SOURCES)
    with workspace.stage("fact_versions") as outputs, passing_scratch():
        weekly_df = stash(_build_priced_versions(sources, period, cut_off))
        version_dfs = {
            name: weekly_df.filter(f"version = {literal(name)}")
            for name in preparation.VERSIONS
        }
        outputs.write_all(
            *((name, weekly_fact(df), "parquet") for name, df in version_dfs.items())
        )
    return compare_facts(outputs["before"], outputs["after"], workspace, settings)


def compare_facts(
    before_df: DataFrame,
    after_df: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the diff between two stored weekly facts, along with a summary, and return the diff.

    Raises if either fact has missing columns or duplicate product-week keys. Reruns overwrite
    the outputs.
    """

    def validate_fact(fact_df: DataFrame, table_name: str) -> None:
        require_columns(fact_df, WEEKLY_COLUMNS, table_name)
        require_unique(fact_df, ["product_id", "year_week_key"], table_name)

    with workspace.stage("fact_restatements") as outputs:
        run_concurrently(
            workspace.spark,
            partial(validate_fact, before_df, "The earlier fact"),
            partial(validate_fact, after_df, "The later fact"),
        )
        changes_df = outputs.write(
            "changes", diff_facts(before_df, after_df, settings.period)
        )
        outputs.write("summary", summarize_changes(changes_df), "csv")
        return changes_df


def _build_priced_versions(
    sources: Sources, period: Period, cut_off: datetime
) -> DataFrame:
    """Build priced weekly rows for both versions. Days identical in both are shuffled only once."""
    sales_df = preparation.clean_sales_records(sources.history, period)
    forecasts_df = preparation.forecast_reports(sources.forecasts, period)
    scenarios_df = preparation.deduplicate_and_pivot_scenarios(forecasts_df, cut_off)
    weekly_df = weekly_units(
        preparation.settle_history(sales_df, cut_off),
        preparation.combine_scenarios(scenarios_df, details=(), keep=["version"]),
        preparation.VERSIONS,
    )
    catalog_df = preparation.catalog_universe(sources.catalog)
    priced_df = with_unit_price(weekly_df, catalog_df, period, per=["version"])
    return priced_df.drop("price_steps", "n_prices", "avg_price_ty", "catalog_price")
