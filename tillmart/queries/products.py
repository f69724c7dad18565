"""Queries for the product page: classification, annual summary, top campaign and benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.analysis import details, products, reports
from tillmart.plans.mart import Keep, Mart, Years
from tillmart.settings import DEFAULTS, Settings


def product_classification(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify products sold this year: consolidated leader, at-risk leader, emerging, lagging."""
    return Mart.read(spark, folder, settings).product_classification


def top_campaign(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's top campaign by sales value this year."""
    return Mart.read(spark, folder, settings, Years.THIS).top_campaigns


def product_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return attributes, three years' totals, growth, ranks, campaign and class per product."""
    records = Mart.read(spark, folder, settings, keep=Keep.BOTH).product_records
    return records.drop("class_description")


def category_benchmark(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's sales this year with its category's mean, maximum and top product."""
    inputs = Mart.read(spark, folder, settings).layers(Mart.fact, Mart.keyed_products)
    return products.category_benchmark(*inputs, settings.period)


def product_card(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return KPIs and a peer comparison for each product sold this year."""
    mart = Mart.read(spark, folder, settings, Years.LAST_AND_THIS)
    return reports.product_card(mart.matched_totals, mart.product_labels, mart.period)


def product_detail(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich the weekly YoY comparison with each product's annual summary, benchmarks and image."""
    mart = Mart.read(spark, folder, settings, keep=Keep.BOTH)
    images = mart.sources.product_images
    return details.product_detail(
        *mart.layers(Mart.product_week_yoy, Mart.product_records), images
    )
