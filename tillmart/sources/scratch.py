"""Materialization of intermediate results that are read more than once.

Results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss without recomputation.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmart.errors import ConfigurationError
from tillmart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_checkpoint_dir_lock = Lock()
# One cleanup callback per scratch directory in the innermost ``passing_scratch`` block.
_cleanup_callbacks: ContextVar[list[Callable[[], object]]] = ContextVar("removals")


@contextmanager
def passing_scratch() -> Iterator[list[Callable[[], object]]]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield callbacks
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


class CheckpointChain:
    """A chain of scratch tables, each derived from the previous one. Only the latest is retained.

    Only directories created by its own steps are deleted, never the initial ``table``.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self._remove_table = lambda: None

    def advance(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Materialize ``transform(table)``, then delete the previous table and any intermediates."""
        with passing_scratch() as callbacks:
            self.table = stash(transform(self.table))
            callbacks[-1], self._remove_table = self._remove_table, callbacks[-1]
        _cleanup_callbacks.get([]).append(self._remove_table)
        return self.table


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` and truncate its lineage. Best for a few rows per product."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stash(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table and read it back.

    Best for daily and weekly tables: Parquet is much smaller than a checkpoint and supports column
    pruning and predicate pushdown on dates.
    """
    spark = frame.sparkSession
    path = files.join(create_scratch_dir(spark), "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def create_scratch_dir(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty directory accessible to all executors.

    It is deleted when the application ends or, unless ``lasting`` is set, when the enclosing
    ``passing_scratch`` block exits.
    """
    path = files.join(get_checkpoint_dir(spark), f"scratch-{uuid4().hex}")
    cleanup = files.make_temporary_folder(spark, path)
    if not lasting:
        _cleanup_callbacks.get([]).append(cleanup)
    return path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir
            or urlparse(configured_dir).path.strip("./") in current_dir
        ):
            return current_dir
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir())
        return sc.getCheckpointDir()


def _create_local_temp_dir() -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="tillmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
