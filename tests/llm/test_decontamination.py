import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from tests.llm.brute_force import find_best_match, edit_distance
from tests.llm.corpora import (
    sorted_rows,
    create_docs_with_ids,
    edge_case_rows,
    generate_text,
    table,
)
from tillmart.llm import ragged
from tillmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_seeds,
    find_candidate_segments,
)
from tillmart.llm.edit_distance import best_match, find_matches_within_distance
from tillmart.llm.item_index import (
    ContaminationConfig,
    build_benchmark_index,
    find_rarest_ngrams,
)
from tillmart.llm.queries import benchmark_leaks
from tillmart.llm.tasks import SLICE_BYTES

SEQUENCES = st.lists(st.integers(2, 4), min_size=1, max_size=70)


def to_ragged_array(lists):
    values = np.array([value for seq in lists for value in seq], np.uint64)
    return values, ragged.lengths_to_offsets([len(seq) for seq in lists])


def generate_text_fast(rng, n_words):
    """Generate synthetic text with Zipf-like word frequencies, for large tables."""
    return " ".join(f"w{int(5000 ** rng.random())}" for _ in range(n_words))


def brute_force_leaks(texts, benchmark):
    """Map each (doc_id, item_id) matching within 20% edits to (edits, end word, item length)."""
    vocab = {}
    encoded = [
        [
            np.array([vocab.setdefault(w, len(vocab)) for w in plain(text)])
            for text in corpus
        ]
        for corpus in (texts, benchmark)
    ]
    return {
        (doc_id, item_id): (*match, len(item))
        for doc_id, text in enumerate(encoded[0])
        for item_id, item in enumerate(encoded[1])
        if (match := find_best_match(item, text, len(item) // 5))
    }


def detect_leaks(spark, texts, benchmark, config=ContaminationConfig()):
    leaks = find_contamination(
        create_docs_with_ids(spark, texts), items(spark, benchmark), config
    ).collect()
    leaks_by_pair = {
        leak[:2]: (leak.edits, leak.end_word, leak.item_words) for leak in leaks
    }
    assert len(leaks_by_pair) == len(leaks)
    return leaks_by_pair


def plain(text):
    return re.findall(r"[a-z0-9]+", text)


def items(spark, texts):
    return table(spark, list(enumerate(texts)), id_column="item_id")


def apply_edits(text, n_edits, seed):
    rng, words = random.Random(seed), plain(text)
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + n_removed] = plain(generate_text(rng.random(), n_added))
    return " ".join(words)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70), st.lists(st.integers(0, 2))
)
@settings(deadline=None)
def test_best_match_finds_span_with_minimum_edit_distance(pattern, text):
    edits, start, end = best_match(pattern, text)
    assert edits == edit_distance(pattern, text, anywhere=True)
    assert edits == edit_distance(pattern, text[start:end])


@given(
    st.lists(
        st.tuples(SEQUENCES, st.lists(st.integers(2, 4)), st.integers(0, 70)),
        min_size=1,
    )
)
@settings(deadline=None)
def test_batched_search_matches_per_pair_search(cases):
    cases = [
        *cases,
        ([2, 3] * 32, [4, *[2, 3] * 40], 0),
        ([2, 3] * 33, [2, 3, 4] * 30, 40),
    ]
    patterns, texts, max_edits = zip(*cases, strict=True)
    per_pair_matches = [(i, *best_match(*case[:2])) for i, case in enumerate(cases)]
    actual = find_matches_within_distance(
        to_ragged_array(patterns), to_ragged_array(texts), np.array(max_edits)
    )
    assert list(map(tuple, actual.T)) == [
        match for match in per_pair_matches if match[1] <= max_edits[match[0]]
    ]


@given(st.lists(SEQUENCES, min_size=1), st.integers(0, 99))
def test_selects_required_number_of_disjoint_ngrams_per_item(patterns, percent):
    hashes, offsets = to_ragged_array(patterns)
    required_counts = np.diff(offsets) * percent // 100 + 1
    starts, sizes = find_rarest_ngrams(hashes, offsets, required_counts)
    assert (starts[1:] >= (starts + sizes)[:-1]).all()
    for bounds in (starts, starts + sizes - 1):
        assert (np.diff(np.searchsorted(bounds, offsets)) == required_counts).all()


@pytest.mark.parametrize("bucket_limit", [8, 0])
def test_edited_copies_meet_target_recall_without_false_positives(spark, bucket_limit):
    benchmark = [generate_text(1000 + i, 10 + i % 55) for i in range(110)]
    texts, expected = [], {}
    for i in range(660):
        item = benchmark[i % 110]
        max_edits = len(plain(item)) // 5
        edited_item = apply_edits(item, max_edits + 2 * (i % 4 == 0), i)
        texts.append(
            f"{generate_text(-i, i % 7 * 10)} {edited_item} {generate_text(5000 + i, i % 5)}"
        )
        if (
            edits := edit_distance(plain(item), plain(texts[-1]), anywhere=True)
        ) <= max_edits:
            expected[i, i % 110] = edits
    config = ContaminationConfig(bucket_limit=bucket_limit)
    leaks = find_contamination(
        create_docs_with_ids(spark, texts), items(spark, benchmark), config
    ).collect()
    actual = {(leak.doc_id, leak.item_id): leak.edits for leak in leaks}
    assert 450 < len(expected) < 660 and len(actual) == len(leaks)
    assert actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected)


def test_recall_against_brute_force_for_items_of_1_to_500_words(spark):
    lengths = [1, 2, 3, 4, 5, 7, 10, 20, 40, 64, 65, 100, 129, 300, 500]
    benchmark = [generate_text(2000 + length, length) for length in lengths]
    texts = []
    for i in range(20 * len(lengths)):
        item = benchmark[i % len(lengths)]
        edited_item = apply_edits(item, len(plain(item)) // 5, i)
        texts.append(
            f"{generate_text(-i, i % 7 * 10)} {edited_item} {generate_text(5000 + i, i % 4)}"
        )
    expected = brute_force_leaks(texts, benchmark)
    actual = detect_leaks(spark, texts, benchmark)
    assert actual.items() <= expected.items()
    for length in lengths:
        detected = [
            pair in actual for pair, match in expected.items() if match[2] == length
        ]
        assert len(detected) >= 20 and np.mean(detected) >= 0.95


def test_long_item_is_verified_over_its_full_length(spark):
    item = plain(generate_text(1, 300))
    edited_item = [
        "changed" if pos % 7 == 3 and pos < 280 else word
        for pos, word in enumerate(item)
    ]
    texts = [
        "before " + " ".join(words)
        for words in (edited_item, item[100:152], item[:239], item[60:])
    ]
    leaks = find_contamination(
        create_docs_with_ids(spark, texts), items(spark, [" ".join(item)])
    ).collect()
    assert sorted_rows(leaks) == [(0, 0, 40, 1, 301, 300), (3, 0, 60, 1, 241, 300)]


def test_detects_short_questions_and_unspaced_scripts(spark):
    benchmark = [
        "Who wrote the Iliad?",
        "中国的首都是哪个城市？",
        "กรุงเทพคือเมืองหลวง",
    ]
    texts = [
        "Q: who wrote the iliad",
        "请问中国的首都是哪座城市呢",
        "ว่ากรุงเทพคือเมืองหลวงไหม",
        "中国的城市",
    ]
    expected = {(0, 0): (0, 5, 4), (1, 1): (1, 12, 10), (2, 2): (0, 22, 19)}
    assert detect_leaks(spark, texts, benchmark) == expected


def test_matches_across_slice_boundaries_have_correct_offsets(spark):
    benchmark = [
        " ".join(plain(generate_text(seed, n))) for seed, n in ((1, 30), (2, 400))
    ]
    words_per_slice = SLICE_BYTES // 4
    text = f"{'the ' * (words_per_slice - 20)}{benchmark[0]} {'--- ' * (words_per_slice - 300)}{benchmark[1]}"
    expected = {
        (0, 0): (0, words_per_slice + 10, 30),
        (0, 1): (0, words_per_slice + 410, 400),
    }
    assert detect_leaks(spark, [text], benchmark) == expected


def generate_templated_corpus(n_template_words, n_unique_words, n_items):
    """Return 20 texts (ten with only the template, ten with an edited item) and the benchmark."""
    rng = random.Random(1)
    template = generate_text_fast(rng, n_template_words)
    benchmark = [
        f"{template} {generate_text_fast(rng, n_unique_words)}" for _ in range(n_items)
    ]
    texts = [
        f"{generate_text_fast(rng, 50)} {template} {generate_text_fast(rng, 50)}"
        for _ in range(10)
    ]
    for item in benchmark[:10]:
        # Apply all allowed edits to the words that distinguish this item from the others.
        words = item.split()
        for pos in rng.sample(
            range(n_template_words, len(words)), min(len(words) // 5, n_unique_words)
        ):
            words[pos] = "changed"
        texts.append(" ".join(words))
    return texts, benchmark


@pytest.mark.parametrize("shape", [(30, 15, 300), (150, 60, 40), (40, 5, 40)])
def test_shared_template_causes_no_false_negatives(spark, shape):
    texts, benchmark = generate_templated_corpus(*shape)
    expected = brute_force_leaks(texts, benchmark)
    assert len(expected) >= 10 and detect_leaks(spark, texts, benchmark) == expected


def test_template_covering_half_of_each_item_does_not_explode_candidate_pairs(spark):
    texts, benchmark = generate_templated_corpus(30, 30, 2000)
    index = build_benchmark_index(items(spark, benchmark))
    seeds_df = find_seeds(
        find_candidate_segments(create_docs_with_ids(spark, texts), index),
        index,
        ContaminationConfig(),
    )
    assert 10 <= seeds_df.count() < len(texts) * len(benchmark) / 10


def test_large_benchmark_scans_documents_once(spark, spark_setting):
    rng = random.Random(2)
    rows_read = spark.sparkContext.accumulator(0)
    benchmark = [generate_text_fast(rng, 20 + i % 40) for i in range(12_000)]
    texts = [f"{generate_text_fast(rng, 100)} {benchmark[i * 120]}" for i in range(100)]

    @udf("string")
    def count_reads(text):
        rows_read.add(1)
        return text

    docs_df = create_docs_with_ids(spark, texts).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        leaks = (
            find_contamination(docs_df, items(spark, benchmark))
            .select("doc_id", "item_id")
            .collect()
        )
    assert sorted(leaks) == [(i, i * 120) for i in range(100)]
    assert rows_read.value == len(texts)


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    question = "Wie groß ist die Straße, über die wir gehen?"
    long_item = generate_text(50, 300)
    benchmark = [None, "", "word", question, long_item, generate_text(7, 30)]
    rows = [
        *edge_case_rows(),
        (
            20,
            "Frage 1: WIE GROSS IST DIE “STRASSE” – ÜBER DIE WIR GEHEN!! Wie groß ist die",
        ),
        (21, "Straße über die wir gehen"),
        (22, " ".join(plain(long_item)[100:200])),
        (None, " ".join(plain(long_item)[20:])),
    ]
    docs_df = table(spark, rows)
    benchmark_df = items(spark, benchmark)
    leaks = find_contamination(docs_df, benchmark_df.union(benchmark_df)).collect()
    expected = [(4, 2, 0, 0, 1, 1), (20, 3, 0, 2, 11, 9), (None, 4, 20, 0, 280, 300)]
    assert sorted_rows(leaks) == sorted_rows([*expected, *[(7, 5, 0, 0, 30, 30)] * 2])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(rows) - 5


def test_empty_tables(spark):
    docs_df = create_docs_with_ids(spark, [generate_text(1, 30)])
    assert (
        find_contamination(
            create_docs_with_ids(spark, []), items(spark, [generate_text(1, 30)])
        ).collect()
        == []
    )
    assert drop_contaminated(docs_df, items(spark, [])).count() == 1


def test_query_finds_all_verbatim_items(spark, corpus_folder, documents):
    benchmark = spark.read.parquet(f"{corpus_folder}/benchmark.parquet").collect()
    texts = {row.doc_id: row.text.upper() for row in documents.collect()}
    expected = {
        (doc_id, item.item_id)
        for doc_id, text in texts.items()
        for item in benchmark
        if item.text.upper() in text
    }
    actual = {row[:2] for row in benchmark_leaks(spark, corpus_folder).collect()}
    assert expected and actual == expected


def test_unicode_variants_match_exactly_after_normalization(spark):
    item = "Define caf\u00e9 number 12"
    variants = [
        "De\ufb01ne cafe\u0301 number \uff11\uff12",
        "De\u00adfine caf\u00e9 num\u200dber 12",
        "Define cafe number 12",
    ]
    docs_df = spark.createDataFrame(enumerate(variants), "doc_id long, text string")
    leaks_df = find_contamination(
        docs_df, spark.createDataFrame([(7, item)], "item_id long, text string")
    )
    assert sorted(leaks_df.select("doc_id", "edits", "item_words").collect()) == [
        (0, 0, 4),
        (1, 0, 4),
    ]
