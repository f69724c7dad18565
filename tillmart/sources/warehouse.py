"""Session catalog tables that are published together and never expose partial writes."""

import json
from collections.abc import Mapping
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.concurrency import run_concurrently
from tillmart.errors import ConfigurationError, MissingInputError, ValidationError
from tillmart.functions.sql import literal
from tillmart.sources import files
from tillmart.sources.schemas import FACT, PRIMARY_KEYS, Star

# Enables partition pruning for week filters and row group skipping for product filters.
_PARTITION_AND_SORT_COLUMNS = {FACT.name: ("year_week_key", "product_id")}
_SLOTS = ("a", "b")


class StagedTable(NamedTuple):
    """Unpublished table data, written to whichever of the table's two slots is inactive."""

    slot: str
    rows: DataFrame


class Warehouse:
    """The Parquet tables of one namespace. New data is written under ``<folder>/<namespace>``.

    A manifest records each table's active directory, so writing it commits all staged tables
    atomically. Catalog entries are then updated one by one; if that is interrupted, the next call
    to ``star`` or ``stage`` completes the update.
    """

    def __init__(self, spark: SparkSession, namespace: str, folder: str) -> None:
        if not all(part.isidentifier() for part in namespace.split(".")):
            raise ConfigurationError(
                f"{namespace!r} is not a valid name for a namespace"
            )
        self.spark = spark
        self.namespace = namespace
        self.folder = files.qualify_path(spark, folder)
        self._root = files.join(self.folder, namespace)

    def create_namespace(self) -> None:
        """Create the namespace if it does not exist."""
        location = literal(self._root)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {location}"
        )

    def stage(self, tables: Mapping[str, DataFrame]) -> dict[str, StagedTable]:
        """Write each table to its inactive slot, where it is not visible to readers."""
        _, entries = self._manifest(self._root)
        slots = {
            name: _SLOTS[name in entries and entries[name]["slot"] == _SLOTS[0]]
            for name in tables
        }
        target_paths = {
            files.join(self._root, name, slot) for name, slot in slots.items()
        }
        if target_paths.intersection(map(self._location, tables)):
            self._follow_manifest(self._root)
        writes = (
            partial(self._write, name, df, slots[name]) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def publish(self, staged: Mapping[str, StagedTable]) -> None:
        """Commit the staged tables as a single generation and update the catalog."""
        generation, entries = self._manifest(self._root)
        for name, (slot, df) in staged.items():
            entries[name] = {"slot": slot, "schema": df.schema.jsonValue()}
        # Alternate between two files so an interrupted write leaves the previous generation intact.
        path = files.join(self._root, f"_manifest_{_SLOTS[generation % 2]}.json")
        files.write_marker(self.spark, path, json.dumps([generation + 1, entries]))
        self._follow_manifest(self._root)

    def has(self, name: str) -> bool:
        """Return whether the table has been published, from this directory or another."""
        return self._is_registered(name) or name in self._manifest(self._root)[1]

    def star(self) -> Star:
        """Return the five star schema tables from a single generation, raising if any is missing.

        In a session without a metastore, this also registers the tables.
        """
        locations = filter(None, map(self._location, PRIMARY_KEYS))
        root, *other_roots = {location.rsplit("/", 2)[0] for location in locations} or {
            self._root
        }
        if other_roots:
            raise ValidationError(
                f"{self.namespace} mixes tables of two folders; publish it again"
            )
        self._follow_manifest(root)
        if missing := [name for name in PRIMARY_KEYS if not self._is_readable(name)]:
            raise MissingInputError(
                f"{self.namespace} lacks the tables {', '.join(missing)}"
            )
        star = Star(*(self.spark.table(self._qualified(name)) for name in PRIMARY_KEYS))
        return star._replace(fact=star.fact.select(*FACT.columns))

    def _write(self, name: str, df: DataFrame, slot: str) -> StagedTable:
        table = self._qualified(name)
        path = files.join(self._root, name, slot)
        if self._is_registered(name) and dict(self.spark.table(table).dtypes) != dict(
            df.dtypes
        ):
            raise ValidationError(f"{table} exists with other columns; drop it first")
        writer = df.write
        if layout := _PARTITION_AND_SORT_COLUMNS.get(name):
            sorted_df = df.hint("rebalance", layout[0]).sortWithinPartitions(*layout)
            writer = sorted_df.write.partitionBy(layout[0])
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
        return StagedTable(
            slot, self.spark.read.schema(df.schema).parquet(path).select(df.columns)
        )

    def _manifest(self, root: str) -> tuple[int, dict[str, dict]]:
        """Return the latest committed generation in ``root``, with each table's slot and schema."""
        manifests = [(0, {})]
        for slot in _SLOTS:
            text = files.read_marker(
                self.spark, files.join(root, f"_manifest_{slot}.json")
            )
            with suppress(json.JSONDecodeError):
                manifests.append(tuple(json.loads(text or "")))
        return max(manifests, key=lambda manifest: manifest[0])

    def _follow_manifest(self, root: str) -> None:
        for name, entry in self._manifest(root)[1].items():
            table = self._qualified(name)
            path = files.join(root, name, entry["slot"])
            location = self._location(name)
            if location is None and files.exists(self.spark, path):
                self._create(name, path, StructType.fromJson(entry["schema"]))
            elif location not in (None, path):
                self._move(table, path)

    def _create(self, name: str, path: str, schema: StructType) -> None:
        self.create_namespace()
        session, partition_clause = self.spark, ""
        if layout := _PARTITION_AND_SORT_COLUMNS.get(name):
            # Use partition discovery, as catalog-managed partitions would not follow SET LOCATION.
            session = self.spark.newSession()
            partition_clause = f"PARTITIONED BY ({layout[0]})"
            session.conf.set("spark.sql.hive.manageFilesourcePartitions", False)
        session.sql(
            f"CREATE TABLE {self._qualified(name)} ({schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {literal(path)}"
        )

    def _move(self, table: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(path)}")
        self.spark.catalog.refreshTable(table)

    def _is_registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _is_readable(self, name: str) -> bool:
        location = self._location(name)
        return location is not None and files.exists(self.spark, location)

    def _location(self, name: str) -> str | None:
        if not self._is_registered(name):
            return None
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self._qualified(name)} AS JSON"
        )
        return json.loads(description.first()[0])["location"]

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"
