"""Queries for weekly sales, rankings and year-over-year (YoY) comparisons."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.analysis import (
    campaigns,
    comparisons,
    details,
    progress,
    rankings,
    reports,
    revenue,
    scenarios,
)
from tillmart.plans.mart import Keep, Mart, Years
from tillmart.settings import DEFAULTS, Settings


def sales_base(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly fact table with product, category, supplier and calendar attributes."""
    mart = Mart.read(spark, folder, settings, keep=Keep.BOTH)
    inputs = mart.layers(
        Mart.fact_by_product, Mart.product_attributes, Mart.dim_calendar
    )
    return details.sales_base(*inputs)


def scenario_weeks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot the weekly fact table to one row per product, week and scenario."""
    mart = Mart.read(spark, folder, settings)
    return scenarios.with_product_labels(mart.scenario_weeks, mart.product_labels)


def product_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all products by value per year and scenario, with share and cumulative share."""
    return Mart.read(spark, folder, settings).product_ranking


def supplier_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all suppliers by value per year and scenario, with share and cumulative share."""
    return Mart.read(spark, folder, settings).supplier_ranking


def product_rank_movement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the YoY change in each product's units, value, rank and share."""
    mart = Mart.read(spark, folder, settings)
    return rankings.rank_movement(mart.product_ranking, "product_id", mart.period)


def supplier_rank_movement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the YoY change in each supplier's product count, units, value, rank and share."""
    mart = Mart.read(spark, folder, settings)
    return rankings.rank_movement(mart.supplier_ranking, "provider_id", mart.period)


def filtered_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's overall rank and its ranks within its category and its supplier."""
    return rankings.filtered_ranking(Mart.read(spark, folder, settings).product_ranking)


def product_week_yoy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's weekly actuals and forecasts with the same week a year earlier."""
    return Mart.read(spark, folder, settings).product_week_yoy


def product_week_yoy_classified(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly YoY comparison with each product's strategic class and annual metrics."""
    return Mart.read(spark, folder, settings, keep=Keep.WEEKS).classified_weeks


def category_week_yoy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each category's weekly actuals and forecasts with the same week a year earlier."""
    mart = Mart.read(spark, folder, settings)
    inputs = mart.layers(
        Mart.scenario_weeks,
        Mart.product_labels,
        Mart.dim_category,
        Mart.reporting_weeks,
    )
    return comparisons.category_week_yoy(*inputs, mart.period)


def custom_campaign_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actuals and forecasts per category for the weeks of user-defined campaigns."""
    mart = Mart.read(spark, folder, settings)
    periods = mart.sources.campaign_periods
    return campaigns.campaign_sales(
        mart.scenario_weeks, mart.product_labels, periods, mart.period
    )


def campaign_lift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return demand lift per product and standard campaign, and value versus its previous run."""
    mart = Mart.read(spark, folder, settings, keep=Keep.WEEKS)
    return campaigns.campaign_lift(
        mart.scenario_weeks, mart.dim_calendar, settings.campaigns
    )


def year_to_date(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's year-to-date totals with its prior-year actuals, by week."""
    mart = Mart.read(spark, folder, settings, keep=Keep.WEEKS)
    return progress.year_to_date(mart.scenario_weeks, mart.dim_calendar, mart.period)


def reconcile_yoy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile like-for-like growth with annual growth per category.

    The difference is attributed to new and lost products and weeks.
    """
    mart = Mart.read(spark, folder, settings)
    return progress.growth_bridge(mart.fact, mart.product_labels, mart.period)


def price_volume_bridge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return product revenue at actual prices, with growth split into volume and price effects."""
    mart = Mart.read(spark, folder, settings)
    return revenue.price_volume_bridge(mart.sales_days, mart.catalog, mart.period)


def executive_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return this year's value, units and growth, with the top category and the top product."""
    mart = Mart.read(spark, folder, settings, Years.LAST_AND_THIS)
    return reports.executive_kpis(mart.matched_totals, mart.product_labels, mart.period)


def weekly_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare this year's weekly sales with last year's, overall and per supplier."""
    mart = Mart.read(spark, folder, settings, Years.LAST_AND_THIS)
    inputs = mart.layers(Mart.compared_weeks, Mart.product_suppliers)
    return reports.weekly_trend(*inputs, mart.period)


def sales_by_dimension(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate this year's sales by category, by supplier and by brand."""
    mart = Mart.read(spark, folder, settings, Years.THIS)
    return reports.sales_by_dimension(
        mart.annual_totals, mart.product_labels, mart.period
    )


def sales_by_class(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return this year's value and product count by strategic class, overall and per supplier."""
    mart = Mart.read(spark, folder, settings)
    return reports.sales_by_class(
        *mart.layers(Mart.product_classification, Mart.product_suppliers)
    )
