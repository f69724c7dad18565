import json
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import sorted_rows, edge_case_rows, table
from tillmart.errors import ConfigurationError, MissingInputError
from tillmart.llm.byte_ranks import build_rank_encoding
from tillmart.llm.queries import document_tokens
from tillmart.llm.token_counts import PairMerger, count_tokens
from tillmart.llm.tokenizing import (
    ChunkCache,
    Encoder,
    get_encoder,
    iter_text_slices,
    read_vocabulary,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c\x7f\x85\xa0 ᠎  ​　﻿́",
    *"'s 'S 'll ' a aa the The 12 ½ ΑΣ İ ß ﬁ 語 🙂 ! ... </w> <| |>".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" ") | st.text()).map(
        "".join
    ),
    min_size=1,
)
cached_tokenizer = cache(Tokenizer.from_str)
cached_encoder = cache(Encoder)


def reference_token_ids(vocabulary, text):
    return cached_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


@cache
def merging_cache(vocabulary):
    return ChunkCache(PairMerger(vocabulary).encode)


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_pair_merger_matches_reference_tokenizer(
    word_vocabulary, byte_vocabulary, texts
):
    for vocabulary in (word_vocabulary, byte_vocabulary):
        expected = [reference_token_ids(vocabulary, text) for text in texts]
        chunks = merging_cache(vocabulary).split(pa.array(texts, pa.string()))
        assert chunks.ids.take(chunks.order).flatten().to_pylist() == sum(expected, [])
        assert chunks.token_counts().tolist() == list(map(len, expected))


@given(TEXTS)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_whole_text_encoding(byte_vocabulary, texts):
    expected = [[*reference_token_ids(byte_vocabulary, text), 7] for text in texts]
    ids, counts = get_encoder(byte_vocabulary).encode(
        pa.array(texts, pa.string()), end_id=7
    )
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(TEXTS, st.sampled_from([1, 9]))
@settings(deadline=None, max_examples=200)
def test_sliced_encoding_matches_whole_text_encoding(
    byte_vocabulary, word_vocabulary, texts, slice_bytes
):
    column = pa.array(texts, pa.string())
    encoder = cached_encoder(byte_vocabulary, slice_bytes)
    expected = [[*reference_token_ids(byte_vocabulary, text), 7] for text in texts]
    ids, counts = encoder.encode(column, end_id=7)
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (encoder.count(column) + 1).tolist() == counts.tolist()
    merger_counts = merging_cache(word_vocabulary).count(column, slice_bytes)
    assert merger_counts.tolist() == [
        len(reference_token_ids(word_vocabulary, text)) for text in texts
    ]


def test_word_longer_than_slice_is_not_split(byte_vocabulary):
    text = f"one {'ab' * 70_000} two three"
    actual = [
        (text_slice.texts[0].as_py(), text_slice.ends)
        for text_slice in iter_text_slices(pa.array([text]), 10)
    ]
    assert actual == [(text.removesuffix(" two three"), False), (" two three", True)]
    ids, counts = get_encoder(byte_vocabulary).encode(
        pa.array([], pa.string()), end_id=0
    )
    assert len(ids) == len(counts) == 0


def test_token_ids_do_not_depend_on_next_row(byte_vocabulary):
    short_texts = [
        "".join(text) for size in range(4) for text in product("a \n\xa0", repeat=size)
    ]
    expected = {
        text: [*reference_token_ids(byte_vocabulary, text), 0] for text in short_texts
    }
    texts = [text for pair in product(short_texts, repeat=2) for text in pair]
    ids, _ = Encoder(byte_vocabulary).encode(pa.array(texts), end_id=0)
    assert ids.tolist() == [token for text in texts for token in expected[text]]


def test_rank_encoding_matches_reference_for_every_supported_character(byte_vocabulary):
    assert build_rank_encoding(
        cached_tokenizer(byte_vocabulary), json.loads(byte_vocabulary)["model"]
    )
    texts = [f"{c}a{c}s 1{c}2 !{c}! {c}{c}  {c}'s{c}\n" for c in map(chr, range(0x900))]
    ids, _ = Encoder(byte_vocabulary).encode(pa.array(texts), end_id=0)
    assert ids.tolist() == [
        i for text in texts for i in (*reference_token_ids(byte_vocabulary, text), 0)
    ]


@pytest.mark.parametrize(
    ("tokens", "merges"),
    [(["bc", "ab", "abc"], ["b c", "a b", "ab c"]), (["ab", "bc"], ["b c", "a b"])],
    ids=["a token that its text never reaches", "ids out of merging order"],
)
def test_falls_back_when_vocabulary_is_incompatible_with_rank_encoding(
    byte_vocabulary, tokens, merges
):
    tokenizer_config = json.loads(byte_vocabulary) | {"added_tokens": []}
    base_tokens = [
        token for token in tokenizer_config["model"]["vocab"] if len(token) == 1
    ]
    tokenizer_config["model"] |= {
        "vocab": {t: i for i, t in enumerate(base_tokens + tokens)},
        "merges": merges,
    }
    vocabulary = json.dumps(tokenizer_config)
    assert (
        build_rank_encoding(cached_tokenizer(vocabulary), tokenizer_config["model"])
        is None
    )
    ids, _ = Encoder(vocabulary).encode(pa.array(["abc abc"]), end_id=0)
    assert ids.tolist() == [*reference_token_ids(vocabulary, "abc abc"), 0]


def test_other_tokenizers_fall_back_to_whole_text_encoding(word_vocabulary):
    ids, _ = Encoder(word_vocabulary).encode(pa.array(["It's  Over", None]), end_id=0)
    assert ids.tolist() == [*reference_token_ids(word_vocabulary, "It's  Over"), 0, 0]


def test_edge_case_token_counts_match_reference_tokenizer(spark, word_vocabulary):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(word_vocabulary, text)),
        )
        for doc_id, text in edge_case_rows()
    ]
    actual = count_tokens(table(spark, edge_case_rows()), word_vocabulary).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
    assert count_tokens(table(spark, []), word_vocabulary).collect() == []


def test_rejects_unsupported_or_missing_vocabulary(word_vocabulary, tmp_path):
    byte_fallback_config = json.loads(word_vocabulary)
    byte_fallback_config["model"]["byte_fallback"] = True
    with pytest.raises(ConfigurationError, match="plain BPE"):
        PairMerger(json.dumps(byte_fallback_config))
    with pytest.raises(MissingInputError):
        read_vocabulary("absent.json", str(tmp_path))


def test_query_counts_tokens_for_every_document(
    spark, corpus_folder, documents, word_vocabulary
):
    rows = documents.select("doc_id", "text").collect()
    counts = {
        doc_id: len(reference_token_ids(word_vocabulary, text)) for doc_id, text in rows
    }
    actual_df = document_tokens(spark, corpus_folder).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert sorted(actual_df.collect()) == sorted(
        (doc_id, n, n > 2048) for doc_id, n in counts.items()
    )
