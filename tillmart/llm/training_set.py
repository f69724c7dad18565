"""Run the corpus pipeline and persist its outputs: cleaned texts, a report and shards.

    <output>/<stage>/table     each stage's output; the last one is the packing layout
    <output>/report/stages     the row count and text bytes after each stage
    <output>/shards            the token ids in training order, for ``ShardSet.open``

An interrupted run resumes from the first unfinished stage.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmart.errors import ConfigurationError
from tillmart.functions.arithmetic import or_zero
from tillmart.functions.sql import literal, union_all
from tillmart.llm import packing, queries, ragged
from tillmart.llm.shards import (
    Sequences,
    ShardLayout,
    ShardSet,
    validate_id_width,
    write_shards,
)
from tillmart.llm.tasks import apply_arrow_udf
from tillmart.sources import files
from tillmart.sources.scratch import passing_scratch
from tillmart.sources.workspace import Workspace

type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def build_training_set(
    stages: Sequence[Stage],
    tables_dir: str,
    workspace: Workspace,
    vocabulary: str,
    layout: ShardLayout = ShardLayout(),
) -> ShardSet:
    """Apply ``stages`` to the documents in ``tables_dir`` and write the result as shards.

    The last stage must return a packing layout, with checksums, that matches ``vocabulary`` and
    the sequence length of ``layout``. Raises ``ConfigurationError`` if the workspace was started
    with different input tables or settings.
    """
    spark = workspace.spark
    shards_dir = files.join(workspace.folder, "shards")
    validate_id_width(vocabulary, layout)
    results = {"documents": queries.read(spark, tables_dir, "documents")}
    _record_or_validate_run(
        workspace, _build_run_metadata(spark, stages, tables_dir, vocabulary, layout)
    )
    docs, is_rebuilding = results["documents"], False
    for name, stage in stages:
        is_rebuilding = is_rebuilding or workspace.finished_at(name) is None
        if is_rebuilding:
            if files.exists(spark, shards_dir):
                raise ConfigurationError(
                    f"{shards_dir} was made from an earlier result of {name}"
                )
            with passing_scratch(), workspace.stage(name) as writer:
                writer.write("table", stage(spark, docs, tables_dir))
        docs = results[name] = workspace.read(f"{name}/table")[0]

    if not ShardSet.is_complete(spark, shards_dir):
        with workspace.stage("report") as writer:
            writer.write("stages", _build_stage_report(results), "csv")
        *_, cleaned_df, packing_df = results.values()
        write_shards(
            _build_sequences(packing_df, cleaned_df, vocabulary, layout),
            shards_dir,
            layout,
            resume=True,
        )
    return ShardSet.open(files.qualify_path(spark, shards_dir))


def _build_run_metadata(
    spark: SparkSession,
    stages: Sequence[Stage],
    tables_dir: str,
    vocabulary: str,
    layout: ShardLayout,
) -> dict:
    input_glob = files.join(tables_dir, "{documents,benchmark}.parquet")
    return {
        "tables": files.qualify_path(spark, tables_dir),
        "input_bytes": files.total_bytes(spark, input_glob),
        "stages": [name for name, _ in stages],
        "vocabulary": sha256(vocabulary.encode()).hexdigest(),
        **asdict(layout),
    }


def _record_or_validate_run(workspace: Workspace, metadata: dict) -> None:
    path = files.join(workspace.folder, "_run.json")
    if not (saved_json := files.read_marker(workspace.spark, path)):
        files.write_marker(workspace.spark, path, json.dumps(metadata, indent=2))
    elif changed := [
        name
        for name, value in json.loads(saved_json).items()
        if metadata[name] != value
    ]:
        raise ConfigurationError(
            f"{workspace.folder} was started with other {', '.join(changed)}"
        )


def _build_stage_report(results: dict[str, DataFrame]) -> DataFrame:
    def summarize_stage(step: int, name: str, df: DataFrame) -> DataFrame:
        n_bytes = (
            or_zero("sum(octet_length(text))")
            if "text" in df.columns
            else "bigint(NULL)"
        )
        labels = f"{step} AS step", f"{literal(name)} AS stage"
        return df.selectExpr(*labels, "count(*) AS n_rows", f"{n_bytes} AS text_bytes")

    return union_all(
        summarize_stage(n, *result) for n, result in enumerate(results.items())
    ).orderBy("step")


def _build_sequences(
    packing_df: DataFrame, docs: DataFrame, vocabulary: str, layout: ShardLayout
) -> Sequences:
    config = packing.PackingRules(capacity=layout.sequence_length)
    pieces_df = packing.materialize_layout(packing_df, docs, vocabulary, config)
    stored_ids = apply_arrow_udf(partial(_to_storage_dtype, layout), "binary", "ids")
    n_sequences = packing_df.selectExpr(or_zero("max(sequence_id) + 1")).first()[0]
    return Sequences(pieces_df.withColumn("ids", stored_ids), n_sequences)


def _to_storage_dtype(layout: ShardLayout, ids: pa.Array) -> pa.Array:
    data, offsets = ragged.from_bytes(ids)
    downcast_ids = data.view(packing.ID_DTYPE).astype(layout.id_type)
    return ragged.to_bytes(downcast_ids, offsets // packing.ID_DTYPE.itemsize)
