"""Combine three forecast scenario streams into one table with a column per scenario."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart.operators import preparation
from tillmart.operators.preparation import FORECAST_KEY
from tillmart.settings import Period
from tillmart.sources import files
from tillmart.sources.schemas import FORECASTS, Table
from tillmart.sources.stored import MergeOnReadTable
from tillmart.streaming.batches import StreamedTable

_DAY_SCHEMA = """
    product_id string, forecast_date date, cluster_id string,
    base_units double, optimistic_units double, pessimistic_units double
"""


class CombinedForecastStream(StreamedTable):
    """One row per product and day in the base scenario. Each batch upserts only the affected days.

    Scenarios that arrive early stay in streaming state until the matching base record arrives.
    """

    def __init__(self, folder: str, catalog: DataFrame, period: Period) -> None:
        super().__init__(folder, catalog, period)
        self._days = MergeOnReadTable(
            self.spark, files.join(folder, "forecast"), _DAY_SCHEMA, FORECAST_KEY
        )

    def arrivals(self, open_source: Callable[[Table], DataFrame]) -> DataFrame:
        raw_streams = {
            scenario: open_source(table) for scenario, table in FORECASTS.items()
        }
        reports = preparation.forecast_reports(raw_streams, self.period)
        return preparation.combine_scenarios(
            preparation.deduplicate_and_pivot_scenarios(reports)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.append(batch_df, batch_id)
        self._days.compact_if_due()

    def read(self) -> DataFrame:
        return preparation.in_catalog(self._days.read(), self.catalog)
