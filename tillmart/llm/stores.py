"""Binary file I/O from within tasks, on storage shared by all executors.

Spark has no writer for raw files, so tasks use Arrow filesystems: a shared mount, HDFS, S3, GCS or
Azure.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from tillmart.errors import ConfigurationError
from tillmart.sources import files


def resolve_empty_output_dir(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder, raising if it is not empty."""
    if files.glob_paths(spark, files.join(folder, "*")):
        raise ConfigurationError(f"{folder} is not empty; name a new folder")
    return files.qualify_path(spark, folder)


def open_input(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def read_parquet(address: str, predicate: pc.Expression) -> pa.Table:
    """Read the rows matching ``predicate`` from a small Parquet file or folder within a task."""
    filesystem, path = _resolve_filesystem(address)
    return pq.read_table(
        path,
        filesystem=filesystem,
        filters=predicate,
        partitioning=None,
        use_threads=False,
    )


@contextmanager
def complete_output(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``address`` once the write succeeds.

    A failed task leaves at most a hidden temporary file, and a retry simply writes the file again.
    """
    filesystem, path = _resolve_filesystem(address)
    folder, name = path.rsplit("/", 1)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:)?/+(.*)", address):
        return fs.LocalFileSystem(), f"/{local_match[1]}"
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", address))
