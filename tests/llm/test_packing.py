import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import sorted_rows, edge_case_rows, table
from tillmart.errors import ValidationError
from tillmart.llm.bin_slack import best_subset_sum, plan_patterns
from tillmart.llm.packing import (
    PackingRules,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tillmart.llm.queries import packed_pieces


def total_length(pieces):
    return sum(length * count for length, count in pieces.items())


def assert_contiguous(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
@settings(deadline=None)
def test_best_subset_sum_is_optimal(available, capacity):
    choices = product(*(range(count + 1) for count in available.values()))
    sums = (
        total_length(dict(zip(available, counts, strict=True))) for counts in choices
    )
    chosen = best_subset_sum(available, capacity)
    assert chosen <= Counter(available)
    assert total_length(chosen) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
@settings(deadline=None)
def test_plan_uses_every_piece_once_with_bounded_pattern_count(histogram):
    patterns = list(plan_patterns(histogram, 64))
    used = Counter()
    for pieces, repeats in patterns:
        assert total_length(pieces) <= 64
        used.update({length: count * repeats for length, count in pieces.items()})
    assert used == Counter(histogram) and len(patterns) <= 4 * len(histogram)


def test_plan_packs_tighter_than_first_fit_decreasing():
    assert list(plan_patterns({4: 2, 3: 4}, 10)) == [(Counter({4: 1, 3: 2}), 2)]


def test_edge_case_rows_round_trip_through_packed_sequences(spark, byte_vocabulary):
    config = PackingRules(64, pad_id=9)
    tokenizer = Tokenizer.from_str(byte_vocabulary)
    packed_df = pack_pieces(
        tokenize_into_pieces(table(spark, edge_case_rows()), byte_vocabulary, config),
        config,
    )
    assert_contiguous(packed_df.collect(), 64)
    actual = []
    for sequence in assemble_sequences(packed_df, config).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (64 - sequence.n_tokens)
        actual += [
            (d.doc_id, d.start, ids[d.offset :][: d.length]) for d in sequence.documents
        ]
    expected = []
    for doc_id, text in edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, spark_setting):
    pieces = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 40, id % 97 + 1) AS length"
    )
    name_collision_df = pieces.selectExpr("*", "'x' AS offset", "'y' AS rank")
    layouts = []
    for partitions in (2, 23):
        with spark_setting("spark.sql.shuffle.partitions", partitions):
            packed_df = pack_pieces(
                name_collision_df.repartition(partitions), PackingRules(128)
            )
            layouts.append(sorted(packed_df.collect()))
    assert layouts[0] == layouts[1]
    assert (
        len(assert_contiguous(layouts[0], 128))
        < 1.02 * sum(p.length for p in layouts[0]) / 128
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, byte_vocabulary):
    assert (
        pack_pieces(tokenize_into_pieces(table(spark, []), byte_vocabulary)).collect()
        == []
    )
    with pytest.raises(ValidationError, match="3 pieces"):
        pack_pieces(spark.sql("SELECT explode(array(NULL, 0, 1025, 5)) AS length"))


def test_query_matches_reference_tokenizer_with_minimal_padding(
    spark, corpus_folder, documents, byte_vocabulary
):
    encode = Tokenizer.from_str(byte_vocabulary).encode
    ids = {
        row.doc_id: np.array([*encode(row.text).ids, 0], "<u4")
        for row in documents.collect()
    }
    pieces = packed_pieces(spark, corpus_folder).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = assert_contiguous(pieces, 1024)
    assert (
        sequence_lengths.total()
        == sum(map(len, ids.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
