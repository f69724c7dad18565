"""Read and write the mart's file formats: Parquet, and round-trip-safe CSV with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.errors import ConfigurationError, MissingInputError
from tillmart.sources import files

FORMATS = ("parquet", "csv")

# Standard CSV: embedded quotes are doubled, and whitespace and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default for this option drops NUL characters from strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_format(file_format: str) -> str:
    """Return ``file_format``, or raise ``ConfigurationError`` if it is unsupported."""
    if file_format not in FORMATS:
        raise ConfigurationError(
            f"Unknown format {file_format!r}; use {' or '.join(FORMATS)}"
        )
    return file_format


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to the directory ``path`` in overwrite mode. All CSV values are quoted."""
    writer = df.write.mode("overwrite").format(require_format(file_format))
    if file_format == "csv":
        writer = writer.options(**_CSV_OPTIONS, quoteAll=True)
    writer.save(str(path))


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a file or directory. Without a schema, CSV columns are strings named from the header.

    A CSV file with a mismatched header fails the read instead of being parsed incorrectly.
    ``multi_line`` allows line breaks in CSV values, but each file must then be read by one task.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"There is nothing at {path}")
    reader = spark.read.format(require_format(file_format))
    if file_format == "csv":
        reader = reader.options(
            **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
        )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(str(path))
