"""Storage for the outputs that pipeline stages pass to downstream stages."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.concurrency import run_concurrently
from tillmart.errors import MissingInputError
from tillmart.sources import files
from tillmart.sources.formats import read_table, write_table
from tillmart.sources.scratch import create_scratch_dir

_MANIFEST = "_manifest.json"


class StageOutputWriter:
    """Writes the output tables of a running stage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._read_back: dict[str, DataFrame] = {}
        self.entries: dict[str, dict] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return an output of this stage, read back from storage."""
        return self._read_back[name]

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the output ``name`` and return it, read back from storage."""
        path = files.join(self._folder, name)
        write_table(df, path, file_format)
        self.entries[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        self._read_back[name] = read_table(self._spark, path, file_format, df.schema)
        return self[name]

    def write_all(self, *outputs: tuple[str, DataFrame, str]) -> None:
        """Write independent ``(name, df, file_format)`` outputs concurrently."""
        run_concurrently(
            self._spark, *(partial(self.write, *output) for output in outputs)
        )


class Workspace:
    """Stage outputs, stored as ``<folder>/<stage>/<output>``.

    A stage's manifest lists its outputs with their formats and schemas. It is cleared when the
    stage starts writing and populated once validation passes, so downstream stages never read
    partial or invalid outputs, or a mix of old and new ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty temporary workspace that is deleted when the application ends."""
        return cls(spark, create_scratch_dir(spark))

    @contextmanager
    def stage(self, stage: str) -> Iterator[StageOutputWriter]:
        """Yield a writer for a stage's outputs and commit them if the block exits without error."""
        manifest_path = files.join(self.folder, stage, _MANIFEST)
        files.write_marker(self.spark, manifest_path, "{}")
        writer = StageOutputWriter(self.spark, files.join(self.folder, stage))
        yield writer
        manifest = {
            "finished_at": datetime.now(UTC).isoformat(),
            "outputs": writer.entries,
        }
        files.write_marker(self.spark, manifest_path, json.dumps(manifest))

    def finished_at(self, stage: str) -> datetime | None:
        """Return when the stage's current outputs were committed, or None if it has none."""
        timestamp = self._manifest(stage).get("finished_at")
        return timestamp and datetime.fromisoformat(timestamp)

    def read(self, *outputs: str) -> list[DataFrame]:
        """Read outputs named ``<stage>/<output>``, raising an error that lists any missing ones."""
        output_dfs = {output: self._find(output) for output in outputs}
        missing = [output for output, df in output_dfs.items() if df is None]
        if missing:
            raise MissingInputError(
                f"{self.folder} lacks {', '.join(missing)}; run the earlier stages first"
            )
        return list(output_dfs.values())

    def _manifest(self, stage: str) -> dict:
        text = files.read_marker(self.spark, files.join(self.folder, stage, _MANIFEST))
        return json.loads(text or "{}")

    def _find(self, output: str) -> DataFrame | None:
        stage, name = output.split("/")
        entry = self._manifest(stage).get("outputs", {}).get(name)
        path = files.join(self.folder, output)
        if entry is None or not files.exists(self.spark, path):
            return None
        return read_table(
            self.spark, path, entry["format"], StructType.fromJson(entry["schema"])
        )
