"""The raw inputs of the mart, conformed to their declared schemas."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmart.concurrency import run_concurrently
from tillmart.errors import MartError, MissingColumnsError, MissingInputError
from tillmart.functions.cleaning import is_finite
from tillmart.functions.sql import with_columns, case_when
from tillmart.labels import Scenario
from tillmart.operators.ordering import with_rank_stats
from tillmart.sources import files, schemas
from tillmart.sources.formats import FORMATS, read_table
from tillmart.sources.schemas import Table
from tillmart.sources.scratch import stash


class Sources:
    """The raw source tables, each opened lazily on first access.

    ``open_table`` maps a source name to a DataFrame. Use ``Sources(spark, spark.table)`` to read
    from a metastore and ``Sources.in_folder`` to read from files.
    """

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read sources from ``<name>.parquet`` or ``<name>.csv`` (file or directory) in ``folder``.

        Daily CSV sources must have one record per line, which keeps large files splittable.
        """
        daily_names = [table.name for table in schemas.DAILY_SOURCES]

        def open_table(name: str) -> DataFrame:
            for file_format in FORMATS:
                path = files.join(folder, f"{name}.{file_format}")
                if files.exists(spark, path):
                    return read_table(
                        spark, path, file_format, multi_line=name not in daily_names
                    )
            raise MissingInputError(f"{name} is not in {folder}")

        return cls(spark, open_table)

    def known_before(self, cutoff: datetime) -> "Sources":
        """Return these sources with the daily tables filtered to ``loaded_at < cutoff``."""
        daily_tables = {table.name: table for table in schemas.DAILY_SOURCES}
        cutoff_filter = f"loaded_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"

        def open_table(name: str) -> DataFrame:
            if name in daily_tables:
                return self.read(daily_tables[name]).filter(cutoff_filter)
            return self._open_table(name)

        return Sources(self.spark, open_table)

    def read(self, table: Table) -> DataFrame:
        """Return a source conformed to its declared schema."""
        if table.name not in self._opened:
            conform = conform_catalog if table is schemas.CATALOG else table.conform
            self._opened[table.name] = conform(self._open_table(table.name))
        return self._opened[table.name]

    def require(self, tables: Iterable[Table]) -> None:
        """Open the tables, raising a single error that lists all missing tables and columns."""

        def get_read_error(table: Table) -> MartError | None:
            try:
                self.read(table)
            except (MissingInputError, MissingColumnsError) as error:
                return error
            return None

        tasks = [
            partial(get_read_error, t) for t in tables if t.name not in self._opened
        ]
        if errors := [error for error in run_concurrently(self.spark, *tasks) if error]:
            raise type(errors[0])("; ".join(map(str, errors)))

    @property
    def history(self) -> DataFrame:
        return self.read(schemas.HISTORY)

    @property
    def forecasts(self) -> dict[Scenario, DataFrame]:
        self.require(schemas.FORECASTS.values())
        return {
            scenario: self.read(table) for scenario, table in schemas.FORECASTS.items()
        }

    @property
    def catalog(self) -> DataFrame:
        return self.read(schemas.CATALOG)

    @property
    def supplier_directory(self) -> DataFrame:
        return self.read(schemas.SUPPLIER_DIRECTORY)

    @property
    def category_attributes(self) -> DataFrame:
        return self.read(schemas.CATEGORY_ATTRIBUTES)

    @property
    def product_images(self) -> DataFrame:
        return self.read(schemas.PRODUCT_IMAGES)

    @property
    def campaign_periods(self) -> DataFrame:
        return self.read(schemas.CAMPAIGN_PERIODS)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every row of a catalog CSV into the declared schema, matching columns by header name.

    Strings are unchanged, except that empty strings become null. Only ``Product_ID`` is required;
    missing optional columns are null. Prices that are not finite numbers become null.
    """
    catalog = conform_catalog(read_table(spark, path, "csv"))
    return with_columns(
        catalog, precio_medio=case_when([(is_finite("precio_medio"), "precio_medio")])
    )


def conform_catalog(delivered: DataFrame) -> DataFrame:
    """Conform a catalog to its schema, generating a 1-based ``line_no`` if the column is missing.

    Rows are numbered by file path and then position in the file, regardless of how Spark partitions
    the input. The result is materialized so that line numbers are stable across reads.
    """
    catalog = schemas.CATALOG.conform(delivered)
    if "line_no" in map(str.lower, delivered.columns):
        return catalog
    sort_keys = {
        "file": "input_file_name()",
        "block": "input_file_block_start()",
        "row": "monotonically_increasing_id()",
    }
    keyed_df = stash(with_columns(catalog, delivery="0", **sort_keys))
    numbered_df = with_columns(
        with_rank_stats(keyed_df, ["delivery"], list(sort_keys)), line_no="position"
    )
    return stash(numbered_df.select(*catalog.columns))
