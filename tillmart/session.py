"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillmart.sources import files
from tillmart.sources.schemas import CORE_SOURCES
from tillmart.sources.scratch import create_scratch_dir

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs share their first stages, so generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONFIG = {
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep input splits small: a daily record takes about 5 bytes in Parquet but 100 in a sort.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}
_SOURCE_BYTES_PER_PARTITION = 16 * 1024**2
# Beyond this, tracking the partitions costs more than letting them spill.
_MAX_PARTITIONS = 100_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the given Spark ``settings``.

    Master, memory and the shared directory are left to ``spark-submit`` and the cluster. A new
    session checkpoints to its own subdirectory of the shared directory and deletes it on exit.
    """
    if spark := SparkSession.getActiveSession():
        return spark
    builder = SparkSession.builder.appName("tillmart")
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    spark.sparkContext.setCheckpointDir(create_scratch_dir(spark))
    return spark


def tune_shuffle_partitions(spark: SparkSession, sources: str) -> None:
    """Set the shuffle partition count from the source data size, unless already configured."""
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is None:
        table_names = ",".join(table.name for table in CORE_SOURCES)
        source_bytes = files.total_bytes(
            spark, files.join(sources, f"{{{table_names}}}.*")
        )
        n_partitions = min(source_bytes // _SOURCE_BYTES_PER_PARTITION, _MAX_PARTITIONS)
        spark.conf.set(
            config_key, max(n_partitions, spark.sparkContext.defaultParallelism)
        )
