"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from tillmart.llm import ragged, worker_memory
from tillmart.sources import files
from tillmart.sources.scratch import create_scratch_dir

# Processing a slice needs about 50x its size in memory and is fastest when that fits in CPU cache.
SLICE_BYTES = 1024**2

type Batches = Iterable[pa.RecordBatch]

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes, which Spark strings may contain, with U+FFFD."""
    return make_valid_utf8(column).alias(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors first."""

    def process_partition(batches: Batches) -> Batches:
        has_output = False
        for batch in func(batches):
            has_output = True
            yield batch
        # Skip the release for empty partitions, which don't indicate what the next task will need.
        if has_output:
            worker_memory.release_idle_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``columns``, the first of which must be text."""

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        slices = iter_slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(array[rows] for array in arrays)) for rows in slices]
        )

    return apply_arrow_udf(apply_to_slices, result_type, *columns)


def apply_arrow_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole batches of ``columns``."""

    def compute(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        worker_memory.release_idle_memory()
        return result

    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return arrow_udf(compute, result_type).asNondeterministic()(*columns)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices that each cover about ``slice_bytes`` of ``texts``.

    Texts are never split, so a slice can exceed the limit by less than the size of its last text.
    """
    starts = ragged.lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    bounds = ragged.run_offsets(starts // slice_bytes).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def split_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``slice_bytes`` of the text ``column``."""
    for batch in batches:
        for rows in iter_slices(batch[column], slice_bytes):
            yield batch[rows]


def rebatch_by_size(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split like ``split_batches``, then combine small batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, column, min(target_bytes, SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch[column].nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Batches:
    """Regroup rows sorted by ``key`` into batches of about ``target_rows``, never splitting a key."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        key_starts = ragged.run_offsets(batch[key].to_numpy())[:-1]
        bounds = key_starts[ragged.run_offsets(key_starts // target_rows)[:-1]].tolist()
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch[start:end]
        remainder = [batch[start:] for start in bounds[-1:]]
    yield from remainder


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those that join later."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            _ship_modules(spark)
            _shipped_contexts.add(spark.sparkContext)


def _ship_modules(spark: SparkSession) -> None:
    root = Path(__file__).parents[1]
    if not root.is_dir():
        return  # Running from an archive, which spark-submit already distributes to the executors.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(root.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    path = files.join(
        create_scratch_dir(spark, lasting=True), f"{root.name}-modules.zip"
    )
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
