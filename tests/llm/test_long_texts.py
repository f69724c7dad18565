"""Long texts match whole-text results, and peak memory grows little with text length."""

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.llm import brute_force
from tests.llm.corpora import create_docs_with_ids
from tillmart.llm import languages, shards, simhash, substrings
from tillmart.llm.span_hashes import xxh64_spans
from tillmart.llm.tasks import SLICE_BYTES
from tillmart.llm.token_pieces import iter_token_pieces
from tillmart.llm.tokenizing import TOKEN_SLICE_BYTES, Encoder


def generate_long_words(seed, n_words):
    """Generate random words of about 40 characters, so relatively few span several slices."""
    rng = random.Random(seed)
    return [f"Word{rng.getrandbits(rng.randint(60, 220)):x}" for _ in range(n_words)]


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_span_hashes_match_xxhash_at_every_length(seed):
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 1000, np.uint8)
    lengths = rng.permutation(np.append(np.repeat(range(100), 130), range(100, 300)))
    starts = rng.integers(0, len(data) - lengths + 1)
    expected = [
        xxh64_intdigest(data[start:][:n], seed)
        for start, n in zip(starts, lengths, strict=True)
    ]
    assert xxh64_spans(data, starts, starts + lengths, seed).tolist() == expected


def test_long_text_fingerprint_matches_brute_force(spark):
    texts = [
        " ".join(generate_long_words(0, 60_000)),
        " ".join(c * 700_000 for c in "aBcDeFgH"),
        "a b",
    ]
    actual = (
        create_docs_with_ids(spark, texts)
        .select("doc_id", simhash.fingerprint("text"))
        .collect()
    )
    assert [bits % 2**64 for _, bits in sorted(actual)] == list(
        map(brute_force.fingerprint, texts)
    )


def test_finds_repeats_across_slice_boundaries(spark):
    words = generate_long_words(1, 60_000)
    boundary = int(
        np.searchsorted(np.cumsum([len(word) + 1 for word in words]), SLICE_BYTES)
    )
    texts = [
        " ".join([*words, *words[100:150]]),
        " ".join(words[boundary - 20 : boundary + 15]),
        "\n".join(
            [*generate_long_words(2, 5_000), *words[boundary + 500 : boundary + 30_000]]
        ),
    ]
    actual = sorted(
        substrings.remove_repeated_substrings(
            create_docs_with_ids(spark, texts)
        ).collect()
    )
    expected = list(brute_force.words_outside_repeats(texts, 35))
    assert [row.text.split() for row in actual] == expected
    assert [row.n_words - row.n_removed for row in actual] == list(map(len, expected))


def test_multi_slice_text_is_contiguous_in_token_stream(spark, byte_vocabulary):
    phrase = " international understanding matters"
    end_id = 9
    repeats = [3, TOKEN_SLICE_BYTES // len(phrase) + 1000, 5]
    docs = create_docs_with_ids(spark, [phrase * times for times in repeats])
    sequences, positions = shards.concatenate_documents(docs, byte_vocabulary, end_id)
    pieces = sorted(sequences.rows.select("sequence_id", "offset", "ids").collect())
    layout = shards.ShardLayout()
    ids = Tokenizer.from_str(byte_vocabulary).encode(phrase).ids
    ordered_doc_ids = [row.doc_id for row in positions.orderBy("first_token").collect()]
    expected = [
        token
        for doc_id in ordered_doc_ids
        for token in (*ids * repeats[doc_id], end_id)
    ]
    expected += [end_id] * (-len(expected) % layout.sequence_length)
    assert (
        b"".join(piece.ids for piece in pieces)
        == np.array(expected, layout.id_type).tobytes()
    )
    starts = [
        piece.sequence_id * layout.sequence_length + piece.offset for piece in pieces
    ]
    lengths = [len(piece.ids) // layout.id_bytes for piece in pieces]
    assert np.diff([*starts, len(expected)]).tolist() == lengths


def test_peak_memory_growth_stays_within_limits(spark, byte_vocabulary):
    encoder = Encoder(byte_vocabulary, SLICE_BYTES)
    model = languages.train_language_model(
        create_docs_with_ids(spark, ["one two", "eins zwei"], lang=["a", "b"])
    )
    spans = pa.array([[{"start": 5, "end": 50}]])

    def count_passages(texts):
        batches = [pa.record_batch({"document": [0], "text": texts})]
        passages = substrings._generate_passages(
            substrings.SubstringDedupConfig(), SimpleNamespace(value=None), batches
        )
        return sum(map(len, passages))

    def count_pieces(texts):
        docs = pa.record_batch({"doc_id": [0], "text": texts})
        return sum(map(len, iter_token_pieces(encoder, docs, end_id=0, capacity=1024)))

    def measure_peak_memory(func, n_slices):
        texts = pa.array(["one two three 4 " * (n_slices * SLICE_BYTES // 16)])
        tracemalloc.start()
        func(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    # Each function is paired with its allowed memory growth, in bytes per extra byte of text.
    for func, max_growth in [
        (
            lambda texts: simhash._compute_fingerprints(simhash.SimHashConfig(), texts),
            0.1,
        ),
        (
            lambda texts: languages._predict_languages(
                SimpleNamespace(value=model), texts
            ),
            0.2,
        ),
        (count_passages, 0.1),
        (encoder.count, 0.1),
        (count_pieces, 0.1),
        (lambda texts: encoder.encode(texts, end_id=0), 1.3),
        (lambda texts: substrings._remove_spans(texts, spans), 1.3),
    ]:
        assert (
            measure_peak_memory(func, 12) - measure_peak_memory(func, 4)
            < max_growth * 8 * SLICE_BYTES
        )
