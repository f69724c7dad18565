"""A persisted table of weekly actual units and value, loaded incrementally from daily records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillmart.errors import MissingInputError
from tillmart.functions.arithmetic import mean_price, rounded_value
from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.operators.preparation import clean_sales_records
from tillmart.settings import Period
from tillmart.sources import files
from tillmart.sources.stored import MergeOnReadTable
from tillmart.streaming.batches import read_file_stream, start_foreach_batch
from tillmart.streaming.weekly_sales import (
    WEEK_KEY,
    deduplicate_and_aggregate_weeks,
    fixed_point_sum_expr,
)

_WEEK_SCHEMA = """
    product_id string, week_start date, year_week_key string, actual_units double, last_load int,
    price_steps bigint, n_prices bigint
"""
# Each price row stores per-week partial aggregates of its mean, so repricing does not need to read
# daily records or unchanged weeks.
_PRICE_SCHEMA = """
    product_id string, unit_price decimal(18,4),
    parts array<struct<week_start: date, price_steps: bigint, n_prices: bigint>>
"""
_OUTPUT_COLUMNS = (
    "product_id year_week_key actual_units unit_price actual_value last_load".split()
)
# Each task sorts all the records it reads. Spark assigns it a few dozen files at most, so this cap
# bounds task memory. A byte limit would not, because these rows are highly compressed.
_RECORDS_PER_FILE = 100_000


def split_by_load_time(
    raw_history: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split raw history into loads by ``loaded_at``, starting a new load at each cutoff date.

    ``cutoffs`` must be in ascending order. Rows with a null ``loaded_at`` go in the first load.
    """
    timestamps = [f"TIMESTAMP_NTZ '{cutoff.isoformat()}'" for cutoff in cutoffs]
    lower_bounds = ["true", *(f"loaded_at >= {timestamp}" for timestamp in timestamps)]
    upper_bounds = [*(f"loaded_at < {timestamp}" for timestamp in timestamps), "true"]
    first, *rest = (
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    )
    return [
        raw_history.filter(predicate)
        for predicate in (f"({first}) OR loaded_at IS NULL", *rest)
    ]


class WeeklyActuals:
    """Incremental weekly actuals in ``folder``, equivalent to a full rebuild from all applied loads.

    Prices are stored separately from the weekly rows. A load therefore writes only the weeks it has
    records for and one price per affected product, regardless of how many weeks that price revalues.
    """

    def __init__(self, folder: str, catalog: DataFrame, period: Period) -> None:
        self._spark = spark = catalog.sparkSession
        self._folder = folder
        self._catalog = catalog
        self._period = period
        self._weeks = MergeOnReadTable(
            spark, files.join(folder, "weeks"), _WEEK_SCHEMA, WEEK_KEY
        )
        self._prices = MergeOnReadTable(
            spark, files.join(folder, "prices"), _PRICE_SCHEMA, ["product_id"]
        )
        self._journal = files.join(folder, "reports")
        self._unfinished = files.join(folder, "_unfinished_load")

    def apply_load(self, raw_history: DataFrame, load_id: int) -> None:
        """Merge the raw rows of load ``load_id``. An interrupted load must be retried first.

        Records are appended to a journal, then streamed and deduplicated against the current state.
        A correction therefore replaces that day's record, and redelivered rows have no effect.
        """
        pending_load = files.read_marker(self._spark, self._unfinished)
        if pending_load and pending_load != str(load_id):
            raise MissingInputError(
                f"Load {pending_load} was interrupted; apply it again first"
            )
        files.write_marker(self._spark, self._unfinished, str(load_id))
        # Break ties between identical records by keeping the one from the earliest load.
        records = with_columns(
            clean_sales_records(raw_history, self._period),
            seniority=f"bigint({-load_id})",
        )
        writer = records.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
        writer.mode("append").parquet(self._journal)
        stream_df = read_file_stream(self._spark, self._journal, records.schema.toDDL())
        weekly_df = deduplicate_and_aggregate_weeks(stream_df).selectExpr(
            *WEEK_KEY,
            "year_week_key",
            "actual_units",
            "int(-array_min(days.seniority)) AS last_load",
            f"{fixed_point_sum_expr('days.price')} AS price_steps",
            "bigint(size(array_compact(days.price))) AS n_prices",
        )
        start_foreach_batch(
            weekly_df, self._apply_batch, self._folder
        ).awaitTermination()
        files.write_marker(self._spark, self._unfinished, "")

    def read(self) -> DataFrame:
        """Read the table as of the last completed load.

        ``last_load`` is the highest load ID among a week's deduplicated records.
        """
        batch_id = self._prices.latest_batch()
        priced_df = self._weeks.read(batch_id).join(
            self._prices.read(batch_id), "product_id"
        )
        return with_columns(
            priced_df, actual_value=rounded_value("actual_units", "unit_price")
        ).select(_OUTPUT_COLUMNS)

    def _apply_batch(self, weekly_df: DataFrame, batch_id: int) -> None:
        changed_df = self._weeks.append(weekly_df, batch_id)
        self._prices.append(
            self._repriced(changed_df, self._prices.read(batch_id - 1)), batch_id
        )
        self._weeks.compact_if_due()
        self._prices.compact_if_due()

    def _repriced(self, weekly_df: DataFrame, prices_df: DataFrame) -> DataFrame:
        """Recompute the unit price of each catalog product in ``weekly_df``.

        Uses the current year's mean price, falling back to the catalog price and then to 0.
        """
        year_filter = f"FILTER (WHERE year(week_start) = {self._period.this_year})"
        updated_parts_expr = (
            f"collect_list(struct(week_start, price_steps, n_prices)) {year_filter}"
        )
        updates_df = aggregate_by(weekly_df, ["product_id"], fresh=updated_parts_expr)
        joined_df = updates_df.join(
            prices_df.select("product_id", "parts"), "product_id", "left"
        )
        unchanged_parts_expr = "filter(parts, part -> NOT array_contains(fresh.week_start, part.week_start))"
        merged_df = with_columns(
            joined_df, parts=f"concat(coalesce({unchanged_parts_expr}, array()), fresh)"
        )
        sum_exprs = {
            name: f"aggregate(parts.{name}, 0L, (total, part) -> total + part)"
            for name in ("price_steps", "n_prices")
        }
        matched_df = merged_df.join(
            self._catalog.select("product_id", "catalog_price"), "product_id"
        )
        mean_expr = mean_price("price_steps", "n_prices")
        price_expr = f"if(n_prices > 0, {mean_expr}, coalesce(catalog_price, 0))"
        return with_columns(matched_df, **sum_exprs).selectExpr(
            "product_id", f"{price_expr} AS unit_price", "parts"
        )
