"""Queries for per-product metrics and their percentiles across the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import metrics
from tillmart.operators.quantiles import approximate_quantiles, exact_quantiles
from tillmart.plans.mart import Mart, Years
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.scratch import checkpoint


def annual_metrics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's units and value for both years, growth and most frequent cluster."""
    return Mart.read(spark, folder, settings).annual_metrics.selectExpr(
        *metrics.ANNUAL_COLUMNS
    )


def weekly_volatility(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the volatility of each product's weekly demand this year."""
    sales = Mart.read(spark, folder, settings, Years.THIS).sales_metrics
    return sales.selectExpr(*metrics.VOLATILITY_COLUMNS)


def forecast_uplift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's forecast units and the base scenario's uplift over this year."""
    return Mart.read(spark, folder, settings).forecast_uplift.selectExpr(
        *metrics.UPLIFT_COLUMNS
    )


def behaviour_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each product as seasonal, stable, growing or mixed, with the underlying metrics."""
    sales = Mart.read(spark, folder, settings).sales_metrics
    return metrics.with_profile(sales, settings.profile).selectExpr(
        *metrics.PROFILE_COLUMNS
    )


def product_metrics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the selection inputs: sales, volatility, forecast, profile and product attributes."""
    return Mart.read(spark, folder, settings).product_metrics


def metric_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact percentiles used as profile and selection thresholds."""
    metrics_df = checkpoint(_threshold_metrics(spark, folder, settings))
    return exact_quantiles(metrics_df, metrics.rule_percentiles(settings))


def approx_metric_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate the profile and selection thresholds in a single pass, without sorting."""
    metrics_df = _threshold_metrics(spark, folder, settings)
    return approximate_quantiles(metrics_df, metrics.rule_percentiles(settings))


def _threshold_metrics(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    mart = Mart.read(spark, folder, settings)
    enriched_metrics = metrics.with_catalog_attributes(mart.sales_metrics, mart.catalog)
    return enriched_metrics.select("product_id", *metrics.rule_percentiles(settings))
