import random
import re
from collections import Counter

import duckdb
import pytest

from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import (
    sorted_rows,
    create_docs_with_ids,
    edge_case_rows,
    generate_text,
    table,
)
from tillmart.llm.collocations import (
    TOP_COLLOCATIONS_SQL,
    CollocationConfig,
    score_collocations,
    top_collocations,
)
from tillmart.llm.phrase_counts import (
    PhraseConfig,
    count_phrases,
    build_chunk_dictionary,
)
from tillmart.llm.queries import phrase_collocations


def reference_counts(texts, langs, max_words):
    counts = Counter()
    for text, lang in zip(texts, langs, strict=True):
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(window)) for window in sliding_windows(words, size)
                )
    return +counts


def reference_collocations(counts, lang, min_count, top_k):
    frequent = {
        p: n
        for (phrase_lang, p), n in counts.items()
        if phrase_lang == lang and n >= min_count
    }
    rows = []
    for phrase, n in frequent.items():
        words, containing_phrases = phrase.split(" "), (
            p for p in frequent if f" {phrase} " in f" {p} "
        )
        if len(words) > 1 and all(
            2 * frequent[p] < n for p in containing_phrases if p != phrase
        ):
            splits = ((words[:k], words[k:]) for k in range(1, len(words)))
            split_counts = [
                [frequent[" ".join(part)] for part in split] for split in splits
            ]
            left, right = min(
                split_counts, key=lambda pair: 10**6 * n * n // (pair[0] * pair[1])
            )
            rows.append(
                (phrase, n, left, right, frequent[""], 10**6 * n * n // (left * right))
            )
    rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
    return [(lang, rank, *row) for rank, row in enumerate(rows[:top_k], 1)]


def generate_small_vocab_text(seed, n_words):
    """Generate text from a small vocabulary, using every word separator and phrase delimiter."""
    rng = random.Random(seed)
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r", " . "]
    words = rng.choices(
        ["a", "A", "b", "É", "é", "x-y", " "], [9, 3, 6, 3, 2, 1, 1], k=n_words
    )
    return "".join(word + rng.choice(separators) for word in words)


@pytest.mark.parametrize(("max_words", "modulus"), [(2, 3), (3, 1), (3, 24), (5, 2)])
def test_counts_each_occurrence_once_regardless_of_chunk_boundaries(
    spark, max_words, modulus
):
    # The last two texts span several segments, and one of them has no phrase delimiters.
    texts = [
        generate_small_vocab_text(1, 500),
        "one two",
        " ".join(["Go on"] * 400_000),
        generate_small_vocab_text(2, 1_000_000),
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    langs = [[None, "und", "", "xx"][i % 4] for i in range(len(rows))]
    config = PhraseConfig(
        max_words, min_count=1, trigger_modulus=modulus, bucket_bytes=300_000
    )
    actual = count_phrases(table(spark, rows, lang=langs), config).toArrow().to_pylist()
    expected = reference_counts([text for _, text in rows], langs, max_words)
    assert {(row["lang"], row["phrase"]): row["count"] for row in actual} == expected
    assert len(actual) == len(expected)


def test_counts_are_correct_with_many_buckets(spark):
    texts = [generate_text(seed, 2000, vocabulary=50) for seed in range(6)]
    langs = ["xx", "yy"] * 3
    config = PhraseConfig(min_count=3, bucket_bytes=40)
    actual = count_phrases(
        create_docs_with_ids(spark, texts, lang=langs), config
    ).collect()
    expected = [
        (*key, n) for key, n in reference_counts(texts, langs, 3).items() if n >= 3
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_repeated_passage_yields_same_chunks_regardless_of_prefix(spark):
    passage = " ".join(f"w{i}" for i in range(600))
    texts = [f"{'x ' * i}{passage} {i}" for i in range(1, 21)]
    chunks = build_chunk_dictionary(
        create_docs_with_ids(spark, texts, lang=["xx"] * 20)
    ).collect()
    words_by_frequency = Counter()
    for chunk in chunks:
        words_by_frequency[chunk.frequency] += len(chunk.chunk.split()) - chunk.overlap
    assert words_by_frequency[20] > 500
    assert sum(frequency * n for frequency, n in words_by_frequency.items()) == len(
        " ".join(texts).split()
    )


@pytest.mark.parametrize(("max_words", "top"), [(3, 2000), (4, 25)])
def test_scores_splits_and_ranks_match_reference(spark, max_words, top):
    nested_text = "new york city. " * 12 + "new york, " * 12
    tied_text = "p q. r s. ü t. " * 10
    texts = [generate_small_vocab_text(3, 3000), nested_text, tied_text, None]
    langs = ["xx", "xx", None, "yy"]
    config = CollocationConfig(PhraseConfig(max_words), top=top)
    actual = top_collocations(
        create_docs_with_ids(spark, texts, lang=langs), config
    ).collect()
    counts = reference_counts(texts, langs, max_words)
    expected = [
        row
        for lang in ("xx", "und")
        for row in reference_collocations(counts, lang, 10, top)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert {row.phrase for row in actual if "york" in row.phrase} == {"new york city"}


def test_scores_are_exact_beyond_64_bits(spark):
    count, left, right = 10**15, 10**15 + 1, 10**15
    rows = [("xx", "a b", count), ("xx", "a", left), ("xx", "b", right)]
    counts_df = spark.createDataFrame(rows, "lang string, phrase string, count long")
    assert score_collocations(counts_df).collect() == [
        ("xx", "a b", count, left, right, 999_999)
    ]


def test_empty_input_returns_no_collocations(spark):
    assert top_collocations(create_docs_with_ids(spark, [], lang=[])).collect() == []


def test_query_matches_reference_sql(spark, corpus_folder):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_folder}/documents.parquet").create_view("documents")
    expected = conn.sql(TOP_COLLOCATIONS_SQL).fetchall()
    actual = phrase_collocations(spark, corpus_folder).collect()
    assert expected and sorted_rows(actual) == sorted_rows(expected)
