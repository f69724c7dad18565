"""Updatable Parquet tables with crash-safe writes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmart.errors import MissingInputError
from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.sources import files
from tillmart.sources.formats import read_table, write_table

_SLOTS = ("a", "b")
_GENERATION_MARKER = "_generation"
_COMPLETE_MARKER = "_complete"


class PendingSnapshot(NamedTuple):
    """A snapshot that has been written but not yet committed."""

    path: str
    generation: int
    rows: DataFrame


class SnapshotTable:
    """A table that is fully overwritten on each write and can be safely rebuilt from its own rows.

    Writes alternate between two directories. The generation marker is written last and commits the
    snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def generation(self) -> int:
        """Return the generation of the latest committed snapshot, or 0 if there is none."""
        return max(self._slots())[0]

    def current_path(self) -> str | None:
        """Return the path of the latest committed snapshot, if any."""
        generation, path = max(self._slots())
        return path if generation else None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        if path := self.current_path():
            return read_table(self._spark, path)
        raise MissingInputError(f"No table has been written to {self._folder}")

    def draft(self, df: DataFrame) -> PendingSnapshot:
        """Write ``df`` as the next snapshot without committing it."""
        (_, path), (generation, _) = sorted(self._slots())
        write_table(df, path)
        return PendingSnapshot(
            path, generation + 1, read_table(self._spark, path, schema=df.schema)
        )

    def commit(self, pending: PendingSnapshot) -> None:
        """Commit a pending snapshot, making it the current one."""
        files.write_marker(
            self._spark,
            files.join(pending.path, _GENERATION_MARKER),
            str(pending.generation),
        )

    def _slots(self) -> list[tuple[int, str]]:
        paths = [files.join(self._folder, slot) for slot in _SLOTS]
        markers = [
            files.read_marker(self._spark, files.join(path, _GENERATION_MARKER))
            for path in paths
        ]
        return [
            (int(marker or 0), path)
            for marker, path in zip(markers, paths, strict=True)
        ]


class MergeOnReadTable:
    """A table with one row per ``key``, stored as a base snapshot plus per-batch upserts.

    Each batch writes only its own rows to ``changes/<batch>`` and is committed by a marker file.
    Compacted change directories are never read again, but are retained as a change log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = f"{schema}, batch bigint"
        self._key = list(key)
        self._changes = files.join(folder, "changes")
        self._snapshot = SnapshotTable(spark, files.join(folder, "snapshot"))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's upserted rows. Replaying the batch overwrites them."""
        path = files.join(self._changes, str(batch_id))
        write_table(with_columns(df, batch=f"bigint({batch_id})"), path)
        files.write_marker(self._spark, files.join(path, _COMPLETE_MARKER), "")
        return self._rows([path]).drop("batch")

    def latest_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return max([self._snapshot.generation() - 1, *self._batches()])

    def read(self, through: int | None = None) -> DataFrame:
        """Return the latest row per key, ignoring uncompacted changes after batch ``through``.

        Only the changes are aggregated; the base rows are just anti-joined against them.
        """
        paths = self._paths(through)
        base_df = self._rows(paths[:1]).drop("batch")
        if len(paths) < 2:
            return base_df
        value_columns = ", ".join(
            column for column in base_df.columns if column not in self._key
        )
        latest_expr = f"max_by(struct({value_columns}), batch)"
        changed_df = aggregate_by(self._rows(paths[1:]), self._key, latest=latest_expr)
        unchanged_df = base_df.join(changed_df, self._key, "left_anti")
        return unchanged_df.unionByName(
            changed_df.select(*self._key, "latest.*")
        ).select(base_df.columns)

    def compact(self) -> None:
        """Merge the changes into a new snapshot, so that reads are a plain scan again."""
        if len(self._paths()) > 1:
            batch_id = self.latest_batch()
            pending = self._snapshot.draft(self.read(batch_id))
            self._snapshot.commit(pending._replace(generation=batch_id + 1))

    def compact_if_due(self) -> None:
        """Compact once two or more change batches together exceed the size of the base.

        This limits write amplification: compaction writes at most twice the size of the changes.
        """
        sizes = [files.total_bytes(self._spark, path) for path in self._paths()]
        if len(sizes) > 2 and sum(sizes[1:]) > sizes[0]:
            self.compact()

    def _batches(self) -> list[int]:
        markers = files.glob_paths(
            self._spark, files.join(self._changes, "*", _COMPLETE_MARKER)
        )
        return sorted(int(marker.split("/")[-2]) for marker in markers)

    def _paths(self, through: int | None = None) -> list[str]:
        """Return the paths of the snapshot and the uncompacted batches, oldest first."""
        start_id = self._snapshot.generation()
        batch_ids = (
            n
            for n in self._batches()
            if n >= start_id and (through is None or n <= through)
        )
        snapshot_paths = filter(None, [self._snapshot.current_path()])
        return [
            *snapshot_paths,
            *(files.join(self._changes, str(batch_id)) for batch_id in batch_ids),
        ]

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
