"""Queries for the cleaned source data."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators import preparation
from tillmart.plans import stages
from tillmart.plans.mart import Mart
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.raw import Sources
from tillmart.sources.schemas import CORE_SOURCES
from tillmart.sources.workspace import Workspace


def prepare_sources(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage 1 and return its summary of the prepared history and forecast."""
    sources = Sources.in_folder(spark, folder)
    return stages.prepare_sources(sources, Workspace.scratch(spark), settings)


def normalize_product_ids(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw product ID variant in the sources with its normalized ID."""
    sources = Mart.read(spark, folder, settings).sources
    sources.require(CORE_SOURCES)
    return preparation.count_id_variants(map(sources.read, CORE_SOURCES))


def catalog_universe(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned catalog, with one row per valid product."""
    return Mart.read(spark, folder, settings).catalog


def prepare_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return two years of sales, with one row per catalog product and reported date."""
    return preparation.finalize_history(Mart.read(spark, folder, settings).history)


def prepare_forecasts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest forecast for each scenario, catalog product and reported date."""
    mart = Mart.read(spark, folder, settings)
    return mart.in_catalog(preparation.deduplicate_forecasts(mart.forecast_reports))


def combine_scenarios(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the three daily forecasts into columns, keeping only the base scenario's dates."""
    mart = Mart.read(spark, folder, settings)
    pivoted = preparation.deduplicate_and_pivot_scenarios(mart.forecast_reports)
    return mart.in_catalog(preparation.combine_scenarios(pivoted))


def excluded_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the products excluded as missing from the catalog, and the sources they appear in."""
    mart = Mart.read(spark, folder, settings)
    history = mart.sources.history
    forecasts = mart.sources.forecasts
    return preparation.excluded_products(history, forecasts, mart.catalog, mart.period)
