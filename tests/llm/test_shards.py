import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, explode, lit
from tokenizers import Tokenizer

from tests.llm.brute_force import feistel_permute
from tests.llm.corpora import sorted_rows, edge_case_rows, table
from tillmart.errors import ConfigurationError, MissingInputError, ValidationError
from tillmart.llm import packing
from tillmart.llm.feistel import FeistelPermutation
from tillmart.llm.queries import training_shards
from tillmart.llm.shards import (
    Sequences,
    ShardLayout,
    ShardSet,
    concatenate_documents,
    write_shards,
)

LAYOUT = ShardLayout(sequence_length=128, sequences_per_shard=300, key=5)
# Use an out-of-vocabulary token ID so document boundaries are unambiguous.
END = 65_000


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 1000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, key=1)
    slots = spark.range(size).select("id", permutation.forward(col("id")).alias("slot"))
    rows = slots.withColumn("back", permutation.backward(col("slot"))).collect()
    assert sorted(row.slot for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)
    assert all(row.slot == feistel_permute(row.id, size, key=1) for row in rows)


def test_different_keys_give_uncorrelated_permutations_on_large_domain(spark):
    size = 3 * 10**11
    slots = (FeistelPermutation(size, key).forward(col("id")) for key in (1, 2))
    columns = np.array(spark.range(3000).select("id", *slots).collect()).T
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.06
    assert (
        columns[1].mean() == pytest.approx(size / 2, rel=0.05) and columns.max() < size
    )


def test_edge_case_rows_round_trip_and_reads_are_resumable(
    spark, byte_vocabulary, tmp_path
):
    docs = table(spark, edge_case_rows())
    sequences, positions = concatenate_documents(docs, byte_vocabulary, END, LAYOUT)
    write_shards(sequences, str(tmp_path), LAYOUT)
    shards = ShardSet.open(str(tmp_path))
    rows = sorted(shards.read(spark).collect())
    assert shards.n_shards > 2 and [row.slot for row in rows] == list(
        range(sequences.count)
    )
    contents = [path.read_bytes() for path in sorted(tmp_path.glob("*.bin"))]
    assert all(contents[row.shard][row.byte_offset :][:256] == row.ids for row in rows)

    unshuffled_rows = sorted(rows, key=lambda row: row.sequence_id)
    stream = np.frombuffer(b"".join(row.ids for row in unshuffled_rows), "<u2")
    actual = [
        (doc_id, stream[start:][:n].tolist())
        for doc_id, start, n in positions.collect()
    ]
    encode = Tokenizer.from_str(byte_vocabulary).encode
    expected = [
        (doc_id, [*encode(text or "").ids, END]) for doc_id, text in edge_case_rows()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    n_tokens = sum(len(ids) for _, ids in expected)
    assert stream[n_tokens:].tolist() == [END] * (-n_tokens % 128)

    assert [ids.tobytes() for ids in shards.sequences(450)] == [
        row.ids for row in rows[450:]
    ]
    assert sorted(shards.read(spark, 450).collect()) == rows[450:]
    with pytest.raises(ConfigurationError, match="not empty"):
        write_shards(sequences, str(tmp_path), LAYOUT)
    (tmp_path / "shard-00000001.bin").write_bytes(contents[1][:-2])
    with pytest.raises(ValidationError):
        list(shards.sequences())


def test_shard_files_are_independent_of_partitioning(
    spark, spark_setting, byte_vocabulary, tmp_path
):
    def build_shard_files(partitions):
        docs = table(spark, edge_case_rows()).repartition(partitions)
        folder = tmp_path / str(partitions)
        with spark_setting("spark.sql.shuffle.partitions", partitions):
            sequences, _ = concatenate_documents(docs, byte_vocabulary, END, LAYOUT)
            write_shards(sequences, str(folder), LAYOUT)
        return {path.name: path.read_bytes() for path in folder.iterdir()}

    assert build_shard_files(1) == build_shard_files(17)


def test_shard_files_are_identical_when_input_splits_change_between_passes(
    spark, spark_setting, byte_vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillmart.llm.shards._BLOCK_ROWS", 64)
    monkeypatch.setattr("tillmart.llm.shards._BUCKET_ROWS", 200)
    ids, texts = zip(
        *edge_case_rows(),
        *((n % 400, f"text {n % 400}") for n in range(900)),
        strict=True,
    )
    path = tmp_path / "documents.parquet"
    pq.write_table(pa.table({"doc_id": ids, "text": texts, "_metadata": ids}), path, 50)

    def build_shard_files(*split_bytes):
        docs = spark.read.parquet(str(path))
        folder = tmp_path / f"{split_bytes[0]}"
        count_pass_conf, write_pass_conf = (
            spark_setting("spark.sql.files.maxPartitionBytes", size)
            for size in split_bytes
        )
        with count_pass_conf:
            sequences, _ = concatenate_documents(
                docs, byte_vocabulary, END, LAYOUT, is_stored=True
            )
        with write_pass_conf:
            write_shards(sequences, str(folder), LAYOUT)
        return {path.name: path.read_bytes() for path in folder.iterdir()}

    assert build_shard_files(20_000, 10**8) == build_shard_files(10**8, 20_000)


def test_writes_packed_sequences(spark, byte_vocabulary, tmp_path):
    pieces = packing.tokenize_into_pieces(
        table(spark, edge_case_rows()), byte_vocabulary
    )
    packed_df = packing.assemble_sequences(packing.pack_pieces(pieces)).select(
        "sequence_id", "ids"
    )
    expected = dict(packed_df.collect())
    shards = write_shards(
        Sequences(packed_df, len(expected)), str(tmp_path), ShardLayout(id_bytes=4)
    )
    assert dict(shards.read(spark).select("sequence_id", "ids").collect()) == expected


@pytest.mark.parametrize(
    ("numbers", "size"), [([0, 0, 1], 256), ([0, 1], 256), ([0, 1, 2], 255)]
)
def test_invalid_sequences_fail_without_writing_manifest(
    spark, tmp_path, numbers, size
):
    df = spark.range(1).select(explode(lit(numbers)), lit(bytes(size)))
    with pytest.raises(PythonException, match="ValidationError"):
        write_shards(Sequences(df.toDF("sequence_id", "ids"), 3), str(tmp_path), LAYOUT)
    with pytest.raises(MissingInputError):
        ShardSet.open(str(tmp_path))


def test_empty_input_produces_no_shards(spark, byte_vocabulary, tmp_path):
    sequences, _ = concatenate_documents(table(spark, []), byte_vocabulary, END)
    shards = write_shards(sequences, str(tmp_path))
    assert shards.read(spark).collect() == list(shards.sequences()) == []


def test_query_assigns_one_slot_per_sequence(
    spark, corpus_folder, documents, byte_vocabulary
):
    encode = Tokenizer.from_str(byte_vocabulary).encode
    n_tokens = sum(len(encode(row.text)) + 1 for row in documents.collect())
    rows = training_shards(spark, corpus_folder).collect()
    assert len(rows) == -(-n_tokens // 1024)
    for column in ("slot", "sequence_id"):
        assert sorted(row[column] for row in rows) == list(range(len(rows)))
