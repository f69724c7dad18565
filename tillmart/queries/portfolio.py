"""Queries for portfolio selection, its intermediate steps and its audit."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans import stages
from tillmart.plans.mart import Mart
from tillmart.selection import audit, groups
from tillmart.selection.strategies import (
    BalancedSelection,
    ParetoSelection,
    QuotaOnlySelection,
)
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.scratch import checkpoint
from tillmart.sources.workspace import Workspace

_ENTRY_COLUMNS = ("product_id", "portfolio_position", "step_number")


def top_groups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top categories and suppliers, which drive eligibility, coverage and the cap."""
    products = Mart.read(spark, folder, settings).described_products
    return groups.top_groups(products, settings.selection)


def cluster_quotas(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of portfolio slots allocated to each demand cluster."""
    products = Mart.read(spark, folder, settings).described_products
    values = checkpoint(products.select("cluster_final", "value_ty"))
    return groups.cluster_quotas(values, settings.selection)


def candidate_pools(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the six candidate pools for the full catalog, each ranked by its own criteria."""
    metrics = Mart.read(spark, folder, settings).product_metrics
    return BalancedSelection(metrics, settings).pools


def admit_candidates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select products from the candidate pools, subject to the quotas and the category cap."""
    metrics = Mart.read(spark, folder, settings).product_metrics
    return BalancedSelection(metrics, settings).pool_admissions


def select_portfolio(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 2 and return the balanced portfolio with each product's selection reason."""
    mart = Mart.read(spark, folder, settings)
    inputs = mart.layers(Mart.history_days, Mart.forecast_days, Mart.catalog)
    return stages.select_portfolio(*inputs, Workspace.scratch(spark), settings)


def selection_trace(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's selection reason, every selection step it matched and its metrics."""
    metrics = Mart.read(spark, folder, settings).product_metrics
    return BalancedSelection(metrics, settings).trace


def select_pareto(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select a coverage-first portfolio: the top products by value plus each group's best."""
    metrics = Mart.read(spark, folder, settings).product_metrics
    return ParetoSelection(metrics, settings).selected.select(
        *_ENTRY_COLUMNS, "value_ty"
    )


def select_quota_only(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select a portfolio using only cluster quotas, with no category cap."""
    metrics = Mart.read(spark, folder, settings).product_metrics
    return QuotaOnlySelection(metrics, settings).explained.select(
        *_ENTRY_COLUMNS, "reason", "criteria", "cluster_final", "category", "value_ty"
    )


def selection_mix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the portfolio's composition with the full catalog and report selection reasons."""
    metrics = Mart.read(spark, folder, settings).product_metrics
    return audit.selection_mix(BalancedSelection(metrics, settings).selected, metrics)


def selection_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the portfolio in one row: size, coverage, totals and share of total value."""
    metrics = Mart.read(spark, folder, settings).product_metrics
    selected = BalancedSelection(metrics, settings).selected
    return audit.selection_summary(selected, metrics, settings.selection.target_size)
