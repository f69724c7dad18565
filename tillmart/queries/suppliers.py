"""Queries for the supplier page: exposure, concentration, dependency and review priority."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.analysis import details, reports, suppliers
from tillmart.plans.mart import Keep, Mart, Years
from tillmart.settings import DEFAULTS, Settings


def top_suppliers(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top suppliers by value this year."""
    mart = Mart.read(spark, path, settings, Years.THIS)
    inputs = mart.layers(Mart.annual_totals, Mart.product_labels, Mart.supplier_keys)
    return reports.top_suppliers(*inputs, mart.period, settings.top_k)


def supplier_exposure(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each supplier's product breakdown by class and its value at risk."""
    return Mart.read(spark, path, settings).supplier_exposure


def supplier_concentration(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each supplier's top product this year and its share of the supplier's value."""
    return Mart.read(spark, path, settings, Years.THIS).supplier_concentration


def supplier_dependency(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the level of dependency on each supplier, based on its rank this year."""
    graded_df = Mart.read(spark, path, settings, Years.THIS).graded_suppliers
    return graded_df.selectExpr(*suppliers.DEPENDENCY_COLUMNS)


def supplier_priority(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each supplier's review priority, based on dependency, value at risk and lead time."""
    assessed_df = Mart.read(spark, path, settings).assessed_suppliers
    return assessed_df.selectExpr(*suppliers.PRIORITY_COLUMNS)


def approx_lead_time_quartile(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the lead-time threshold at which a supplier is classified as slow."""
    mart = Mart.read(spark, path, settings, Years.THIS)
    inputs = mart.layers(Mart.fact, Mart.product_labels, Mart.dim_supplier)
    return suppliers.approximate_slow_lead_time(*inputs, mart.period, settings.risk)


def supplier_card(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each supplier's identity, terms, value, share, risk, rank, dependency and priority."""
    assessed_df = Mart.read(spark, path, settings).assessed_suppliers
    return assessed_df.selectExpr(*suppliers.SCORECARD_COLUMNS)


def supplier_products(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each supplier's products by value, with class, growth, forecast and rank."""
    mart = Mart.read(spark, path, settings, keep=Keep.DAYS)
    inputs = mart.layers(
        Mart.product_standings, Mart.product_traits, Mart.keyed_products
    )
    return reports.supplier_products(*inputs)


def supplier_detail(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return this year's product-week rows, enriched with supplier risk and product details."""
    mart = Mart.read(spark, path, settings, keep=Keep.BOTH)
    inputs = mart.layers(
        Mart.actual_week_yoy,
        Mart.product_records,
        Mart.assessed_suppliers,
        Mart.supplier_concentration,
    )
    return details.supplier_detail(*inputs, mart.period)
