"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Writes each stage's table, a report and the token shards to OUTPUT, and resumes an interrupted run.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Stages handle texts of any length without
truncation and return no rows for empty input. All but the last preserve the input columns,
regardless of their names.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillmart.errors import MartError
from tillmart.llm import decontamination, quality, queries, simhash, substrings
from tillmart.llm.shards import ShardSet
from tillmart.llm.tokenizing import read_vocabulary
from tillmart.llm.training_set import build_training_set
from tillmart.session import build_session
from tillmart.sources.scratch import CheckpointChain
from tillmart.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. Documents
    exactly at the threshold are kept.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of SimHash matches.

    Null IDs sort last, and only one row is kept among duplicates or ties. Texts with no words
    form a single component.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated spans of at least 35 words, and drop documents left with no words.

    Duplicate rows count as separate occurrences. Null and empty texts pass through unchanged.
    """
    deduplicated_df = substrings.remove_repeats(docs)
    if length_type := dict(docs.dtypes).get("n_chars"):
        return deduplicated_df.withColumn("n_chars", length("text").cast(length_type))
    return deduplicated_df


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of an item in the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document segment.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, checkpointing each result as Parquet.

    Checkpoints are temporary, and each is released once the next is written.
    """
    checkpoints = CheckpointChain(queries.read(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpoints.advance(partial(stage, spark, sf_dir=sf_dir))
    return checkpoints.table


def build(spark: SparkSession, sf_dir: str, output: str) -> ShardSet:
    """Like ``run``, but save every stage's result and the training shards to ``output``."""
    vocabulary = read_vocabulary(queries.TRAINING_TOKENIZER)
    return build_training_set(STAGES, sf_dir, Workspace(spark, output), vocabulary)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    try:
        build(build_session(), *sys.argv[1:])
    except MartError as stop:
        sys.exit(f"corpus_pipeline: {stop}")
