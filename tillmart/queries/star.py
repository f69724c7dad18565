"""Queries that build and publish the weekly star schema: calendar, dimensions and fact table.

Each publishing query uses its own ``scratch_`` namespace and never overwrites production tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import calendar, fact
from tillmart.plans import dashboard, publishing, restatement, stages, views
from tillmart.plans.mart import Keep, Mart
from tillmart.plans.runner import MartRun
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.raw import Sources
from tillmart.sources.scratch import checkpoint
from tillmart.sources.workspace import Workspace


def business_weeks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each reported date with the keys, label and length of its business week."""
    return Mart.read(spark, folder, settings).business_weeks


def campaign_windows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date ranges of the standard campaigns for each year with data."""
    weeks = Mart.read(spark, folder, settings).business_weeks
    return calendar.campaign_windows(weeks, settings.campaigns)


def campaign_weeks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the standard campaigns that overlap each week with data, and its primary campaign."""
    weeks = Mart.read(spark, folder, settings).business_weeks
    return calendar.campaign_weeks(weeks, settings.campaigns)


def surrogate_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sequential surrogate key of each category and supplier."""
    return Mart.read(spark, folder, settings).surrogate_keys


def enrich_supplier(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich suppliers from the directory, filling missing values with rule-based defaults."""
    return Mart.read(spark, folder, settings).enriched_suppliers


def weekly_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate actual units by product and business week, using only the sales history."""
    return fact.aggregate_weekly_units(
        Mart.read(spark, folder, settings).history, "sale_date", ["units"]
    )


def weekly_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each scenario's units by product and business week, using only the forecasts."""
    daily_forecast = Mart.read(spark, folder, settings).forecast
    return fact.aggregate_weekly_units(
        daily_forecast, "forecast_date", fact.FORECAST_UNITS
    )


def weekly_fact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 3 for the whole catalog and return the weekly fact table."""
    mart = Mart.read(spark, folder, settings)
    inputs = mart.layers(Mart.sales_days, Mart.forecast_days, Mart.catalog)
    return stages.weekly_fact(*inputs, Workspace.scratch(spark), settings)


def dim_calendar(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 4 for the whole catalog and return the calendar dimension."""
    fact_df = Mart.read(spark, folder, settings).fact
    return stages.dim_calendar(fact_df, Workspace.scratch(spark), settings)


def dim_product(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 5 for the whole catalog and return the product dimension."""
    mart = Mart.read(spark, folder, settings)
    return stages.dim_product(
        mart.catalog, mart.product_traits, Workspace.scratch(spark)
    )


def dim_supplier(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 6 for the whole catalog and return the supplier dimension."""
    mart = Mart.read(spark, folder, settings)
    directory = mart.sources.supplier_directory
    return stages.dim_supplier(
        mart.supplier_keys, directory, Workspace.scratch(spark), settings
    )


def dim_category(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 7 for the whole catalog and return the category dimension."""
    mart = Mart.read(spark, folder, settings)
    attributes = mart.sources.category_attributes
    return stages.dim_category(mart.category_keys, attributes, Workspace.scratch(spark))


def product_price(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the product dimension with each product's single unit price from the fact table."""
    return Mart.read(spark, folder, settings, keep=Keep.DAYS).priced_products


def final_fact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 8 for the whole catalog and return the fact table with its dimension keys."""
    mart = Mart.read(spark, folder, settings, keep=Keep.BOTH)
    dimensions = (checkpoint(mart.dim_product), mart.category_keys, mart.supplier_keys)
    return stages.final_fact(
        mart.fact_by_product, *dimensions, Workspace.scratch(spark)
    )


def fact_restatements(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly measures restated after the history's last year, split by units and price."""
    sources = Sources.in_folder(spark, folder)
    return restatement.restate_fact(sources, Workspace.scratch(spark), settings)


def publish_star(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 9 for the whole catalog and return a summary of each published table."""
    star = Mart.read(spark, folder, settings, keep=Keep.BOTH).star
    return publishing.publish_star(
        star, Workspace.scratch(spark), settings, "scratch_star"
    )


def publish_views(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the star schema and its 12 views; return each view's size and control total."""
    mart = Mart.read(spark, folder, settings, keep=Keep.BOTH)
    warehouse = publishing.get_star_warehouse(
        Workspace.scratch(spark), "scratch_viewed_star"
    )
    publishing.load_star(mart.star, warehouse, settings)
    namespace = "scratch_views"
    views.publish_views(warehouse, mart.sources.product_images, settings, namespace)
    return views.compute_view_totals(spark, namespace)


def run_portfolio_mart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all nine stages for the selected portfolio and return the published fact table."""
    sources = Sources.in_folder(spark, folder)
    run = MartRun(sources, Workspace.scratch(spark), settings, "scratch_portfolio")
    run.run()
    return run.published_star().fact


def portfolio_dashboard(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the portfolio's star schema, write the dashboard from it and return its KPI rows."""
    sources = Sources.in_folder(spark, folder)
    run = MartRun(sources, Workspace.scratch(spark), settings, "scratch_dashboard")
    run.run()
    reports = dashboard.write_dashboard(run.published_star(), run.workspace, settings)
    return dashboard.union_headline_reports(reports)
