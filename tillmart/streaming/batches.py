"""Shared Structured Streaming helpers for ingesting source files in micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmart.settings import Period
from tillmart.sources import files
from tillmart.sources.formats import read_table
from tillmart.sources.schemas import Table, require_columns

_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"
# Keep state on disk rather than on the JVM heap, and checkpoint only each batch's changes.
_DEFAULT_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


class StreamedTable(ABC):
    """Base class for a table in ``folder``, maintained from file streams and a static catalog."""

    def __init__(self, folder: str, catalog: DataFrame, period: Period) -> None:
        self.spark = catalog.sparkSession
        self.folder = folder
        self.catalog = catalog
        self.period = period

    def start(
        self,
        sources: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream the tables in the ``sources`` directory, resuming from the last checkpoint.

        The query stops after processing all available data, unless a trigger ``interval`` is set.
        """
        open_source = partial(_read_source_stream, self.spark, sources, files_per_batch)
        return start_foreach_batch(
            self.arrivals(open_source), self.apply_batch, self.folder, interval
        )

    @abstractmethod
    def arrivals(self, open_source: Callable[[Table], DataFrame]) -> DataFrame:
        """Build the streaming DataFrame. For aggregations, a batch holds only the updated groups."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""


def start_foreach_batch(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``apply_batch`` per batch, checkpointing in ``folder``.

    The number of state partitions is fixed at the session's shuffle partition count on first start.
    """
    conf = stream_df.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the original config can be restored afterwards.
    with _query_start_lock:
        unset_keys = [
            key for key in _DEFAULT_STATE_STORE_CONFIG if conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                conf.set(key, _DEFAULT_STATE_STORE_CONFIG[key])
            return writer.option(
                "checkpointLocation", files.join(folder, "offsets")
            ).start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def read_file_stream(
    spark: SparkSession, pattern: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files from a directory or glob pattern as a stream."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _read_source_stream(
    spark: SparkSession, sources: str, files_per_batch: int | None, table: Table
) -> DataFrame:
    """Read a source table as a stream with its declared schema."""
    file_name = f"{table.name}.parquet"
    # An explicit schema silently reads missing columns as null, so validate existing files first.
    try:
        require_columns(
            read_table(spark, files.join(sources, file_name)),
            table.required,
            table.name,
        )
    except AnalysisException as error:
        if error.getCondition() != _NO_FILES_ERROR_CLASS:
            raise
    # A file stream requires a directory or a glob. This glob also matches a single file.
    return read_file_stream(
        spark, files.join(sources, f"{{{file_name}}}"), table.ddl, files_per_batch
    )
