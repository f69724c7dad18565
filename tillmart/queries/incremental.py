"""Queries that backfill incremental tables from empty, using streams or batch loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.mart import Mart
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.scratch import create_scratch_dir
from tillmart.streaming.actuals import WeeklyActuals, split_by_load_time
from tillmart.streaming.batches import StreamedTable
from tillmart.streaming.intake import IntakeAuditStream
from tillmart.streaming.scenarios import CombinedForecastStream
from tillmart.streaming.weekly_sales import WeeklySalesStream


def stream_weekly_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the sales history and return weekly units per product."""
    return _run_stream_and_read(
        WeeklySalesStream, Mart.read(spark, folder, settings), folder
    )


def stream_combine_scenarios(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the three scenarios and return the daily forecast pivoted by scenario."""
    return _run_stream_and_read(
        CombinedForecastStream, Mart.read(spark, folder, settings), folder
    )


def stream_intake_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the sales history and report the ingestion outcomes of its rows per load date."""
    return _run_stream_and_read(
        IntakeAuditStream, Mart.read(spark, folder, settings), folder
    )


def upsert_weekly_actuals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the sales history in three batches and return weekly actual units and value.

    Batches are split by load time: before, during and after the history's last December.
    """
    mart = Mart.read(spark, folder, settings)
    final_year = mart.period.this_year - mart.period.shift_years
    cutoffs = [date(final_year, 12, 1), date(final_year + 1, 1, 1)]
    table = WeeklyActuals(create_scratch_dir(spark), mart.catalog, mart.period)
    for batch_id, batch_df in enumerate(
        split_by_load_time(mart.sources.history, cutoffs), start=1
    ):
        table.apply_load(batch_df, batch_id)
    return table.read()


def _run_stream_and_read(
    table_cls: type[StreamedTable], mart: Mart, folder: str
) -> DataFrame:
    table = table_cls(create_scratch_dir(mart.spark), mart.catalog, mart.period)
    table.start(folder).awaitTermination()
    return table.read()
