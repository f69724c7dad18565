import hashlib
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sliding_windows, words_of, words_outside_repeats
from tests.llm.corpora import (
    sorted_rows,
    create_docs_with_ids,
    edge_case_rows,
    generate_text,
    table,
)
from tillmart.llm import substrings
from tillmart.llm.fm_index import FMIndex, WaveletTree
from tillmart.llm.queries import WORDS_OUTSIDE_REPEATS_SQL, substring_dedup
from tillmart.llm.substrings import (
    SubstringDedupConfig,
    remove_repeated_substrings,
    remove_repeats,
)


def assert_matches_brute_force(spark, rows, config):
    deduped_rows = remove_repeated_substrings(table(spark, rows), config).collect()
    remaining_words = words_outside_repeats(
        [text for _, text in rows], config.window_words
    )
    expected = [
        (doc_id, len(words_of(text)), len(words_of(text)) - len(remaining), remaining)
        for (doc_id, text), remaining in zip(rows, remaining_words, strict=True)
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduped_rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.booleans()), min_size=1
    ),
    st.integers(1, 3),
)
@settings(deadline=None)
def test_matching_statistics_agree_with_brute_force(passages, min_count):
    symbols = np.unique(sum((words for words, _ in passages), []), return_inverse=True)[
        1
    ]
    lengths = [len(words) for words, _ in passages]
    offsets = np.cumsum([0, *lengths])
    index = FMIndex(
        symbols, offsets, np.array([is_duplicated for _, is_duplicated in passages])
    )

    def count_occurrences(pattern):
        return sum(
            sliding_windows(w, len(pattern)).count(pattern) * (1 + dup)
            for w, dup in passages
        )

    expected = [
        sum(
            count_occurrences(tuple(words[start:end])) >= min_count
            for start in range(end)
        )
        for words, _ in passages
        for end in range(1, len(words) + 1)
    ]
    starts = np.repeat(offsets[:-1], lengths)
    ends = np.arange(1, len(symbols) + 1)
    assert (
        index.matching_statistics(symbols, starts, ends, min_count).tolist() == expected
    )


def test_wavelet_tree_compresses_skewed_sequence():
    symbols = np.random.default_rng(0).permutation(
        np.repeat(range(256), [200_000, *[50] * 255])
    )
    assert 8 * WaveletTree(symbols).nbytes < 3 * len(symbols)


def test_removes_only_full_window_repeats_and_handles_edge_cases(spark):
    shared = generate_text(1, 35)
    short = generate_text(2, 34)
    self_repeated = generate_text(3, 40)
    texts = [
        f"{generate_text(20, 50)} one {shared} two {short} three",
        f"four {' '.join(shared.split())} five {short} six",
        f"{self_repeated} seven {self_repeated}",
        "a b c d e f g " * 6,
        "h i j k l m n " * 5,
        "same " * 36,
        "alone " * 35,
    ]
    assert_matches_brute_force(
        spark, [*edge_case_rows(), *enumerate(texts, 100)], SubstringDedupConfig()
    )


@pytest.mark.parametrize(
    ("window", "anchor", "crowd"), [(9, 2, 20), (9, 3, 100), (6, 6, 20)]
)
def test_matches_brute_force_with_skewed_anchors_and_many_indexes(
    spark, spark_setting, window, anchor, crowd
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(window * 20)
    ]
    config = SubstringDedupConfig(
        window, anchor, passages_per_anchor=crowd, passages_per_index=100
    )
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        assert_matches_brute_force(spark, list(enumerate(texts)), config)


def test_passage_shared_by_all_documents_does_not_skew_indexes(spark, monkeypatch):
    shared = generate_text(1, 60)
    config = SubstringDedupConfig(passages_per_anchor=50)
    texts = [
        f"{generate_text(100 + n, 30)} {shared} {generate_text(-1000 - n, 30)}"
        for n in range(400)
    ]
    original_fn = substrings._passages_to_index
    captured = []
    monkeypatch.setattr(
        substrings,
        "_passages_to_index",
        lambda df: captured.append(original_fn(df)) or captured[0],
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), config)
    anchor_counts = captured[0].selectExpr("inline(wanted)").groupBy("anchor").count()
    assert (
        max(row["count"] for row in anchor_counts.collect())
        <= config.passages_per_anchor
    )


def test_remove_repeats_preserves_other_columns_and_whitespace(spark):
    shared = generate_text(1, 50)
    clean = f"  {generate_text(2, 100)}\n\n"
    docs = create_docs_with_ids(
        spark, [f"before\t{shared}\nafter\n", shared, clean, None, ""]
    )
    deduped_df = remove_repeats(docs)
    rows = {row.doc_id: row for row in deduped_df.collect()}
    assert deduped_df.dtypes == docs.dtypes and rows[0]["spans"] == "spans"
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        0: "before\tafter\n",
        2: clean,
        3: None,
        4: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(table(spark, [])).collect() == []


def test_query_matches_brute_force_and_reference_sql(spark, corpus_folder, documents):
    ids, texts = zip(*documents.select("doc_id", "text").collect(), strict=True)
    deduped_texts = (
        " ".join(words).encode() for words in words_outside_repeats(texts, 35)
    )
    expected = dict(
        zip(
            ids,
            (hashlib.sha256(text).hexdigest() for text in deduped_texts),
            strict=True,
        )
    )
    actual = substring_dedup(spark, corpus_folder).collect()
    assert {row.doc_id: row.kept_sha256 for row in actual} == expected

    conn = duckdb.connect().register("documents", documents.toArrow())
    assert sorted_rows(actual) == sorted_rows(
        conn.sql(WORDS_OUTSIDE_REPEATS_SQL).fetchall()
    )
