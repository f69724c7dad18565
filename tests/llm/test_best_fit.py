import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import sorted_rows, create_docs_with_ids, edge_case_rows, table
from tillmart.errors import ConfigurationError, ValidationError
from tillmart.llm.best_fit import BestFitRules, OpenBins, pack_best_fit, split_documents
from tillmart.llm.queries import best_fit_pieces


def reference_best_fit(lengths, capacity, max_open_bins):
    """Run best-fit by linear scan over [free space, bin ID] entries, most recently used first."""
    bins, next_bin_id = [], 0
    for length in lengths:
        candidates = [entry for entry in bins if entry[0] >= length]
        if candidates:
            bins.remove(best_bin := min(candidates, key=lambda entry: entry[0]))
        else:
            best_bin = [capacity, next_bin_id]
            next_bin_id = next_bin_id + 1
        yield best_bin[1], capacity - best_bin[0]
        if best_bin[0] > length:
            bins.insert(0, [best_bin[0] - length, best_bin[1]])
        if len(bins) > max_open_bins:
            bins.remove(min(bins, key=lambda entry: entry[0]))


def validated_fill_ratio(packed_rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the fill ratio."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / len(sequence_lengths) / capacity


def reference_pieces(vocabulary, rows, capacity):
    tokenizer = Tokenizer.from_str(vocabulary)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_idx, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


@given(st.lists(st.integers(1, 12)), st.integers(1, 5))
def test_bitset_placement_matches_linear_scan(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    assert list(map(bins.place, lengths)) == list(
        reference_best_fit(lengths, 12, max_open_bins)
    )


def test_fullest_bin_is_closed_first():
    bins = OpenBins(10, limit=2)
    assert list(map(bins.place, [8, 6, 7, 2])) == [(0, 0), (1, 0), (2, 0), (2, 7)]


def test_edge_case_rows_are_split_from_end_and_fully_packed(spark, byte_vocabulary):
    config = BestFitRules(capacity=64, open_bins=4, wave_pieces=50, lane_pieces=400)
    rows = [*edge_case_rows(), (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    pieces_df = split_documents(table(spark, rows), byte_vocabulary, config)
    packed_rows = pack_best_fit(pieces_df, config).collect()
    expected = reference_pieces(byte_vocabulary, rows, 64)
    assert sorted_rows(piece[:5] for piece in packed_rows) == sorted_rows(expected)
    assert validated_fill_ratio(packed_rows, 64) > 0.99


def test_packing_is_dense_and_independent_of_partitioning(spark, spark_setting):
    rng = random.Random(3)
    config = BestFitRules(100, 0, 100, wave_pieces=400, lane_pieces=1500)
    rows = [(rng.randint(1, 100), i, "x", "x", "x") for i in range(4000)]
    rows += [(7, None, None, None, None)] * 2000
    pieces_df = spark.createDataFrame(
        rows, "length int, lane int, draw string, count string, offset string"
    )
    packed_rows = pack_best_fit(pieces_df, config).collect()
    with spark_setting("spark.sql.shuffle.partitions", 3):
        repartitioned_rows = pack_best_fit(pieces_df.repartition(5), config).collect()
    assert sorted_rows(piece[:4] for piece in packed_rows) == sorted_rows(
        row[:4] for row in rows
    )
    assert (
        sorted_rows(repartitioned_rows) == sorted_rows(packed_rows)
        and validated_fill_ratio(packed_rows, 100) > 0.98
    )
    # Duplicate rows are distributed across all four packing partitions (lanes).
    assert (
        len({piece.sequence_id >> 36 for piece in packed_rows if piece.lane is None})
        == 4
    )


def test_handles_empty_input_and_rejects_invalid_lengths_and_config(
    spark, byte_vocabulary
):
    assert (
        pack_best_fit(
            split_documents(create_docs_with_ids(spark, []), byte_vocabulary)
        ).collect()
        == []
    )
    with pytest.raises(ValidationError, match="3 pieces"):
        pack_best_fit(
            spark.createDataFrame([[0], [None], [2049], [2048]], "length long")
        )
    with pytest.raises(ConfigurationError):
        BestFitRules(open_bins=0)


def test_best_fit_query_matches_tokenizer_output(
    spark, corpus_folder, documents, byte_vocabulary
):
    packed_rows = best_fit_pieces(spark, corpus_folder).collect()
    pieces = reference_pieces(
        byte_vocabulary, documents.select("doc_id", "text").collect(), 2048
    )
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    assert sorted_rows(piece[:5] for piece in packed_rows) == sorted_rows(expected)
    assert validated_fill_ratio(packed_rows, 2048) > 0.995
