"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_FILES_TO_STAT = 16


def join(folder: str, *parts: str) -> str:
    """Join path parts, preserving a URI scheme such as ``s3a://``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required by a catalog."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def input_bytes(df: DataFrame) -> int:
    """Return the size of ``df``'s input files. A directory with many of them is counted in full."""
    paths_by_dir = defaultdict(list)
    for path in map(unquote, df.inputFiles()):
        paths_by_dir[path.rpartition("/")[0]].append(path)
    total = 0
    for directory, paths in paths_by_dir.items():
        for path in paths if len(paths) <= _MAX_FILES_TO_STAT else [f"{directory}/"]:
            file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
            total += file_system.getContentSummary(hadoop_path).getLength()
    return total


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small marker file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small marker file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a new directory that is deleted on exit, and return a callback to delete it sooner."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return lambda: file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
