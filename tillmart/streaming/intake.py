"""Streaming audit counts of incoming history rows, per load date."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.functions.cleaning import clean_id
from tillmart.functions.sql import with_columns, case_when, literal, aggregate_by
from tillmart.operators.lookups import is_broadcastable, join_lookup
from tillmart.operators.preparation import is_reporting_day
from tillmart.settings import Period
from tillmart.sources import files
from tillmart.sources.schemas import HISTORY, Table
from tillmart.sources.scratch import passing_scratch, stash
from tillmart.sources.stored import SnapshotTable
from tillmart.streaming.batches import StreamedTable

# Order matters: each row is counted under the first outcome whose condition matches.
_OUTCOME_CONDITIONS = {
    "n_no_key": "product_id IS NULL OR is_blank OR in_period IS NULL",
    "n_out_of_period": "NOT in_period",
    "n_unknown_product": "is_unlisted",
    "n_accepted": "true",
}
_COUNT_COLUMNS = ("n_rows", *_OUTCOME_CONDITIONS, "n_late")
_AUDIT_SCHEMA = ", ".join(
    ["load_date date", *(f"{name} long" for name in (*_COUNT_COLUMNS, "batch"))]
)


def count_intake_outcomes(
    raw_history: DataFrame, catalog: DataFrame, period: Period
) -> DataFrame:
    """Count rows by outcome for each load date, plus accepted rows loaded more than a day late."""
    history_df = raw_history.selectExpr(
        "product_id",
        "date(loaded_at) AS load_date",
        f"{is_reporting_day(period)} AS in_period",
        "datediff(date(loaded_at), sale_date) > 1 AS is_late",
    )
    outcome = case_when(
        (condition, literal(name)) for name, condition in _OUTCOME_CONDITIONS.items()
    )
    return aggregate_by(
        with_columns(_with_invalid_id_flags(history_df, catalog), outcome=outcome),
        ["load_date"],
        n_rows="count(*)",
        **{
            name: f"count_if(outcome = {literal(name)})" for name in _OUTCOME_CONDITIONS
        },
        n_late="count_if(is_late AND outcome = 'n_accepted')",
    )


def _with_invalid_id_flags(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``is_blank`` and ``is_unlisted`` flags, which are false or null for valid raw IDs.

    If the catalog is too large to broadcast, join it to the distinct raw IDs, then join only the
    invalid IDs back to the rows. Task memory therefore scales with distinct IDs rather than row
    count, regardless of how many days are read.
    """
    catalog_ids = catalog.selectExpr("product_id AS clean_id", "true AS listed")

    def flag_ids(source_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        joined_df = with_columns(source_df, clean_id=clean_id("product_id")).join(
            lookup_df, "clean_id", "left"
        )
        flag_exprs = ("clean_id IS NULL AS is_blank", "listed IS NULL AS is_unlisted")
        return joined_df.selectExpr(*source_df.columns, *flag_exprs)

    if is_broadcastable(catalog_ids):
        return flag_ids(df, broadcast(catalog_ids))
    invalid_ids = stash(
        flag_ids(df.select("product_id").distinct(), catalog_ids).filter("is_unlisted")
    )
    return join_lookup(df, invalid_ids, "product_id", stored=True)


class IntakeAuditStream(StreamedTable):
    """Audit counts with one row per load date. Stores the latest batch ID so replays are idempotent."""

    def __init__(self, folder: str, catalog: DataFrame, period: Period) -> None:
        super().__init__(folder, catalog, period)
        self._counts = SnapshotTable(self.spark, files.join(folder, "counts"))

    def arrivals(self, open_source: Callable[[Table], DataFrame]) -> DataFrame:
        return open_source(HISTORY).select("product_id", "sale_date", "loaded_at")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_counts = self._stored()
        if not stored_counts.filter(f"batch >= {batch_id}").isEmpty():
            return
        with passing_scratch():
            counts = count_intake_outcomes(batch_df, self.catalog, self.period)
            counts = with_columns(counts, batch=f"bigint({batch_id})")
            agg_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS} | {
                "batch": "max(batch)"
            }
            merged_counts = aggregate_by(
                stored_counts.unionByName(counts), ["load_date"], **agg_exprs
            )
            self._counts.commit(self._counts.draft(merged_counts))

    def read(self) -> DataFrame:
        return self._stored().drop("batch")

    def _stored(self) -> DataFrame:
        path = self._counts.current_path()
        return self.spark.read.schema(_AUDIT_SCHEMA).parquet(*filter(None, [path]))
