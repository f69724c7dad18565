"""Weekly units per product from a stream of daily sales reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import (
    UNIT_SCALE,
    full_week_units,
    or_zero,
    to_scaled_int,
)
from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.functions.weeks import week_length, week_start, year_week_key
from tillmart.operators.preparation import HISTORY_KEY, in_catalog, clean_sales_records
from tillmart.settings import Period
from tillmart.sources import files
from tillmart.sources.schemas import HISTORY, Table
from tillmart.sources.stored import MergeOnReadTable
from tillmart.streaming.batches import StreamedTable

WEEK_KEY = ("product_id", "week_start")
_WEEK_SCHEMA = """
    product_id string, year_week_key string, week_start date, n_days_reported bigint,
    actual_units double, actual_units_adjusted double
"""


def deduplicate_and_aggregate_weeks(reports: DataFrame) -> DataFrame:
    """Deduplicate daily reports into ``days`` and sum ``actual_units`` per product and business week.

    A single aggregation keeps one report per weekday. When streaming, each new report therefore
    emits its entire week from state without reading a stored table.
    """
    value_columns = ", ".join(
        column for column in reports.columns if column not in HISTORY_KEY
    )
    keyed_reports = reports.selectExpr(
        "product_id",
        f"{week_start('sale_date')} AS week_start",
        "weekday(sale_date) AS weekday",
        f"struct({value_columns}) AS report",
    )
    dedup_exprs = ", ".join(
        f"max(report) FILTER (WHERE weekday = {day})" for day in range(7)
    )
    return with_columns(
        aggregate_by(
            keyed_reports, WEEK_KEY, days=f"array_compact(array({dedup_exprs}))"
        ),
        year_week_key=year_week_key("week_start"),
        actual_units=f"{fixed_point_sum_expr('days.units')} / {UNIT_SCALE}",
    )


def fixed_point_sum_expr(array_expr: str) -> str:
    """Build SQL to sum an array of four-decimal values as integers scaled by 10,000. Nulls count as 0."""
    return f"aggregate({array_expr}, 0L, (total, number) -> total + {or_zero(to_scaled_int('number'))})"


class WeeklySalesStream(StreamedTable):
    """One row per product and business week. Each batch upserts only the affected weeks.

    Products missing from the catalog are also stored, so their full history appears if added later.
    """

    def __init__(self, folder: str, catalog: DataFrame, period: Period) -> None:
        super().__init__(folder, catalog, period)
        self._weeks = MergeOnReadTable(
            self.spark, files.join(folder, "weeks"), _WEEK_SCHEMA, WEEK_KEY
        )

    def arrivals(self, open_source: Callable[[Table], DataFrame]) -> DataFrame:
        adjusted_units = full_week_units("actual_units", week_length("week_start"))
        reports = clean_sales_records(open_source(HISTORY), self.period).drop("price")
        return deduplicate_and_aggregate_weeks(reports).selectExpr(
            "product_id",
            "year_week_key",
            "week_start",
            "bigint(size(days)) AS n_days_reported",
            "actual_units",
            f"{adjusted_units} AS actual_units_adjusted",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._weeks.append(batch_df, batch_id)
        self._weeks.compact_if_due()

    def read(self) -> DataFrame:
        return in_catalog(self._weeks.read(), self.catalog)
