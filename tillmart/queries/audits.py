"""Data quality checks and control totals for the sources and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.calendar import dim_calendar
from tillmart.operators.preparation import deduplicate_and_pivot_scenarios
from tillmart.plans import publishing
from tillmart.plans.mart import Keep, Mart
from tillmart.quality import inputs, star, summaries
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.workspace import Workspace


def check_required_columns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing values in each required column; raise if a source lacks one of the columns."""
    return inputs.check_required_columns(Mart.read(spark, folder, settings).sources)


def check_duplicate_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the duplicate (product, date) keys in each daily source."""
    return inputs.check_duplicate_keys(Mart.read(spark, folder, settings).sources)


def check_join_cardinality(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each lookup table's join key is unique, so joins cannot fan out."""
    return inputs.check_join_cardinality(Mart.read(spark, folder, settings).sources)


def check_foreign_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report source rows with an unmatched product, category or supplier key."""
    mart = Mart.read(spark, folder, settings)
    return inputs.check_foreign_keys(mart.sources, mart.catalog)


def check_scenarios(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report, per product, the days with a missing scenario or out-of-order scenario values."""
    mart = Mart.read(spark, folder, settings)
    pivoted = deduplicate_and_pivot_scenarios(mart.forecast_reports.drop("cluster_id"))
    return mart.in_catalog(inputs.check_scenarios(pivoted, mart.period))


def check_prices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's resolved price, its source and whether it needs review."""
    mart = Mart.read(spark, folder, settings)
    return star.check_prices(mart.priced_weeks, mart.catalog)


def validate_star(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the star schema with checks disabled, then validate its keys, prices and periods."""
    tables = Mart.read(spark, folder, settings, keep=Keep.BOTH).star
    warehouse = publishing.get_star_warehouse(
        Workspace.scratch(spark), "scratch_unchecked"
    )
    publishing.load_star(tables, warehouse, settings, check=False)
    return star.validate_star(warehouse.star(), settings.period)


def reconcile_layers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile units and value across the daily data, the fact table and both rankings."""
    mart = Mart.read(spark, folder, settings, keep=Keep.BOTH)
    daily = mart.layers(Mart.history, Mart.forecast)
    rankings = mart.layers(Mart.product_ranking, Mart.supplier_ranking)
    return star.reconcile_layers(*daily, mart.scenario_weeks, *rankings)


def fact_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the weekly fact in one row: counts, date range, totals and partial weeks."""
    return summaries.fact_summary(Mart.read(spark, folder, settings).fact)


def dimension_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count non-null, distinct, duplicate and true values per column of the four dimensions."""
    mart = Mart.read(spark, folder, settings)
    weeks, products, suppliers, categories = mart.layers(
        Mart.business_weeks, Mart.dim_product, Mart.dim_supplier, Mart.dim_category
    )
    return summaries.column_summary(
        {
            "dim_calendar": dim_calendar(weeks, settings.campaigns),
            "dim_product": products,
            "dim_supplier": suppliers,
            "dim_category": categories,
        }
    )


def calendar_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the calendar in one row: weeks, years, partial weeks and weeks per campaign."""
    calendar = dim_calendar(
        Mart.read(spark, folder, settings).business_weeks, settings.campaigns
    )
    return summaries.calendar_summary(calendar, settings.campaigns)


def supplier_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """One row on the supplier dimension: how well its attributes are filled."""
    return summaries.supplier_summary(Mart.read(spark, folder, settings).dim_supplier)


def category_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the categories in one row: families, formats and duplicate display orders."""
    return summaries.category_summary(Mart.read(spark, folder, settings).dim_category)


def model_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the final star schema in one row: counts, duplicate keys, null keys and prices."""
    tables = Mart.read(spark, folder, settings, keep=Keep.BOTH).star
    dimensions = (tables.products, tables.categories, tables.suppliers)
    return summaries.model_summary(tables.fact, *dimensions)
