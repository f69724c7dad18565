"""Queries for the forecast page, comparing next year's scenarios with this year's actuals."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.analysis import details, forecasts
from tillmart.plans.mart import Keep, Mart, Years
from tillmart.settings import DEFAULTS, Settings


def forecast_product(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return next year's totals, growth, rank and high-potential flag per product and scenario."""
    return Mart.read(spark, folder, settings, Years.THIS_AND_NEXT).forecast_products


def top_forecast_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top products by forecast value in each scenario."""
    mart = Mart.read(spark, folder, settings, Years.THIS_AND_NEXT)
    inputs = mart.layers(Mart.outlook, Mart.product_labels)
    return forecasts.top_forecast_products(*inputs, settings.top_k)


def scenario_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each scenario's totals, growth, value per unit and high-potential products."""
    mart = Mart.read(spark, folder, settings, Years.THIS_AND_NEXT)
    return forecasts.scenario_summary(mart.outlook)


def forecast_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast KPIs for every combination of scenario and supplier."""
    mart = Mart.read(spark, folder, settings, Years.THIS_AND_NEXT)
    inputs = mart.layers(Mart.matched_totals, Mart.product_suppliers)
    return forecasts.forecast_kpis(*inputs, mart.period, settings.classes)


def product_forecast_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast KPIs for every combination of scenario and product."""
    mart = Mart.read(spark, folder, settings, Years.THIS_AND_NEXT)
    inputs = mart.layers(Mart.matched_totals, Mart.keyed_products)
    return forecasts.product_forecast_kpis(*inputs, mart.period, settings.classes)


def forecast_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each scenario's forecast with this year's actuals, by week and by month."""
    mart = Mart.read(spark, folder, settings, Years.THIS_AND_NEXT)
    return forecasts.forecast_trend(mart.compared_weeks, mart.period)


def forecast_by_dimension(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each scenario's forecast by category, by supplier and by product."""
    mart = Mart.read(spark, folder, settings, Years.THIS_AND_NEXT)
    return forecasts.forecast_by_dimension(
        mart.annual_totals, mart.product_labels, mart.period
    )


def forecast_detail(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return next year's weekly product forecasts with annual product and scenario metrics."""
    mart = Mart.read(spark, folder, settings, keep=Keep.BOTH)
    inputs = mart.layers(
        Mart.product_week_yoy, Mart.product_attributes, Mart.forecast_products
    )
    totals = forecasts.scenario_summary(mart.forecast_products)
    return details.forecast_detail(*inputs, totals, mart.reporting_weeks, mart.period)
