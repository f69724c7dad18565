import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.brute_force import statistics
from tests.llm.corpora import (
    sorted_rows,
    create_docs_with_ids,
    edge_case_rows,
    generate_text,
    table,
)
from tillmart.llm.covariance import (
    chi_square_quantile,
    regularize_covariance,
    estimate_robust_moments,
    find_mcd_subset,
)
from tillmart.llm.quality import QualityConfig, assess_quality, drop_low_quality
from tillmart.llm.queries import quality_outliers


def generate_corrupted_text(seed):
    """Generate synthetic low-quality text: all uppercase, with excessive punctuation."""
    return generate_text(seed, 200).upper().replace(" ", "!! ")


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_square_quantile(0.9999, 6) == pytest.approx(27.8563, abs=1e-4)


@pytest.mark.parametrize("seed", range(5))
def test_mcd_subset_minimizes_covariance_determinant(seed):
    vectors = np.random.default_rng(seed).normal(size=(12, 2)) * 10
    vectors[:3] += 90

    def determinant(subset):
        return np.linalg.det(
            regularize_covariance(np.cov(np.transpose(subset), bias=True))
        )

    min_determinant = min(map(determinant, combinations(vectors, 9)))
    assert determinant(find_mcd_subset(vectors, 9)) == pytest.approx(min_determinant)


def test_robust_moments_tolerate_20_percent_outliers():
    rng = np.random.default_rng(1)
    covariance = np.array([[400, 300], [300, 400]])
    vectors = rng.multivariate_normal([5, -5], covariance, 5000)
    vectors[:1000] = rng.normal([60, -60], 3, (1000, 2))
    _, center, estimate = estimate_robust_moments(vectors, 0.75)
    assert center == pytest.approx([5, -5], abs=1.5)
    assert estimate == pytest.approx(covariance, rel=0.15)


def test_edge_case_statistics_match_brute_force(spark):
    lines = "a b c a b c\n \nsame <|>\r\nsame <|>\nsame <|>\n\n \na b"
    rows = [
        *edge_case_rows(),
        (20, lines),
        (21, "a b c " * 30),
        (22, generate_text(1, 49)),
        (23, generate_text(1, 50)),
    ]
    nulls = [None] * len(rows)
    assessed = assess_quality(table(spark, rows, lang=nulls, source=nulls))
    expected = []
    for doc_id, text in rows:
        counts = statistics(text)
        failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        expected.append((doc_id, *counts.values(), failed, not failed))
    actual = assessed.select("doc_id", *statistics(""), "base_failed", "kept").collect()
    assert sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize("block_rows", [1000, 60])
def test_baseline_is_fitted_per_source_and_not_skewed_by_duplicates(spark, block_rows):
    clean_texts = [generate_text(seed, 100 + 5 * seed) for seed in range(150)]
    corrupted_texts = [generate_corrupted_text(seed) for seed in range(8)] + [
        generate_corrupted_text(8)
    ] * 300
    poster_texts = [generate_corrupted_text(seed) for seed in range(10, 40)]
    sources = (
        ["books"] * len(clean_texts + corrupted_texts)
        + ["posters"] * (len(poster_texts) + 1)
        + ["single"]
    )
    texts = [
        *clean_texts,
        *corrupted_texts,
        *poster_texts,
        generate_text(0, 200),
        generate_corrupted_text(0),
    ]
    docs = create_docs_with_ids(spark, texts, lang=["xx"] * len(texts), source=sources)
    filtered_df = drop_low_quality(docs, QualityConfig(block_rows=block_rows))
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        [*clean_texts, *poster_texts]
    )


def test_small_source_or_language_uses_parent_group_baseline(spark):
    sources = [f"of {size}" for size in (1, 3, 6) for _ in range(size)]
    rows = [
        *(
            (generate_text(seed, 200 + seed), "xx", "books", True)
            for seed in range(200)
        ),
        *(
            (generate_text(-1 - n, 200), "xx", f"good {source}", True)
            for n, source in enumerate(sources)
        ),
        *(
            (generate_corrupted_text(n), "xx", f"junk {source}", False)
            for n, source in enumerate(sources)
        ),
        (generate_text(300, 200).replace(" ", " # "), "xx", None, False),
        (generate_text(301, 200).replace(" ", " # "), "alone", "books", False),
        (generate_text(302, 200), None, "books", True),
    ]
    texts, langs, sources, expected = zip(*rows, strict=True)
    assessed = assess_quality(
        create_docs_with_ids(spark, texts, lang=langs, source=sources)
    )
    assert tuple(row.kept for row in sorted(assessed.collect())) == expected


def generate_sentences(seed, n_capitals, n_periods):
    """Generate 400 words, with `n_capitals` capitalized and `n_periods` followed by a period."""
    words = re.findall("[a-z]+", generate_text(seed, 400))
    words[:n_capitals] = map(str.title, words[:n_capitals])
    return " ".join(word + "." * int(i < n_periods) for i, word in enumerate(words))


def test_rejects_outliers_that_only_violate_feature_correlation(spark):
    texts = [
        generate_sentences(seed, 20 + seed % 60, 20 + seed % 60 + seed % 7)
        for seed in range(300)
    ]
    texts += [generate_sentences(1, 35, 65), generate_sentences(2, 65, 35)]
    docs = create_docs_with_ids(spark, texts, lang=["xx"] * 302, source=["books"] * 302)
    assert sorted(
        row.doc_id for row in assess_quality(docs).where("NOT kept").collect()
    ) == [300, 301]


@pytest.mark.parametrize(("block_rows", "tolerance"), [(1000, 1e-4), (200, 0.15)])
def test_mahalanobis_distances_match_single_fit_on_whole_group(
    spark, block_rows, tolerance
):
    rng = np.random.default_rng(4)
    counts = rng.multivariate_normal([100, 120], [[400, 360], [360, 400]], 600).astype(
        int
    )
    texts = [
        generate_sentences(seed, *pair)
        for seed, pair in enumerate(np.unique(counts, axis=0))
    ]
    features = ("n_capital_words", 0), ("n_marked_words", 0)
    nulls = [None] * len(texts)
    docs = create_docs_with_ids(spark, texts, lang=nulls, source=nulls)
    config = QualityConfig(features=features, block_rows=block_rows, trusted_rows=0)
    actual = assess_quality(docs, config).toPandas()
    vectors = actual[["n_capital_words", "n_marked_words"]].to_numpy() * 1e4
    _, center, covariance = estimate_robust_moments(vectors, 0.75)
    squared_distances = np.einsum(
        "ij,jk,ik->i", vectors - center, np.linalg.inv(covariance), vectors - center
    )
    assert actual.distance.to_numpy() == pytest.approx(
        squared_distances**0.5, rel=tolerance, abs=tolerance
    )


def test_multi_megabyte_text_statistics_match_brute_force(spark):
    passage = generate_text(1, 30_000)
    texts = [
        "\n".join(passage.replace("a", char) for char in "abcdé#EFGHIJK"),
        "y" * 3_000_000,
    ]
    assessed = assess_quality(
        create_docs_with_ids(spark, texts, lang=["xx"] * 2, source=["books"] * 2)
    )
    counts = assessed.orderBy("doc_id").select(*statistics("")).collect()
    assert [row.asDict() for row in counts] == list(map(statistics, texts))


@pytest.mark.parametrize("texts", [[], ["too short"]])
def test_keeps_no_rows_when_there_is_no_data_to_fit(spark, texts):
    assessed = assess_quality(
        create_docs_with_ids(spark, texts, lang=texts, source=texts)
    ).collect()
    assert [(row.kept, row.distance) for row in assessed] == [(False, None)] * len(
        texts
    )


def test_predictions_agree_with_held_out_labels(spark, corpus_folder):
    labels = spark.read.parquet(f"{corpus_folder}/labels.parquet")
    labeled_df = (
        quality_outliers(spark, corpus_folder)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    keep_rates = dict(
        labeled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15
