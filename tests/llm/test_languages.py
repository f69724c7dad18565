import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_docs_with_ids, edge_case_rows, table
from tillmart.errors import ConfigurationError
from tillmart.llm.languages import (
    LanguageIdConfig,
    identify_languages,
    train_language_model,
    compute_span_costs,
)
from tillmart.llm.mixtures import (
    LIKELIHOODS,
    fit_mixtures,
    quantize_log_likelihoods,
    select_mixtures,
)
from tillmart.llm.queries import language_mixtures

# Syllables of three synthetic languages.
SYLLABLES = {"aa": "ka ri to mu sa", "bb": "sch ung er lich te", "cc": "да ны ло ве ст"}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_language_text("aa", 20_000),
        generate_language_text("bb", 500),
        generate_language_text("cc", 500),
        None,
        "unlabelled",
    ]
    return train_language_model(
        create_docs_with_ids(spark, texts, lang=["aa", "bb", "cc", "dd", None])
    )


def test_fitted_shares_match_grid_search():
    costs = quantize_log_likelihoods(
        4 * np.log(np.random.default_rng(0).random((2, 50)))
    )
    shares, log_likelihoods = fit_mixtures(
        costs, np.array([20, 30]), np.ones((2, 2), bool)
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    for doc_index, spans in enumerate(np.split(LIKELIHOODS[costs], [20], axis=1)):
        grid_scores = np.log(grid * spans[0] + (1 - grid) * spans[1]).sum(axis=1)
        assert shares[0, doc_index] == pytest.approx(
            grid[grid_scores.argmax(), 0], abs=0.005
        )
        assert log_likelihoods[doc_index] == pytest.approx(grid_scores.max(), abs=0.001)


@pytest.mark.parametrize(("lead", "n_languages"), [(8.0, 1), (25.0, 2)])
def test_second_language_is_selected_only_if_gain_exceeds_penalty(lead, n_languages):
    log_likelihoods = np.array([[0.0] * 9 + [-lead], [-20.0] * 9 + [0.0], [-20.0] * 10])
    assert (
        np.count_nonzero(
            select_mixtures(
                quantize_log_likelihoods(log_likelihoods), np.array([10]), 10.0
            )
        )
        == n_languages
    )


def test_identifies_languages_and_shares_in_mixed_documents(spark, model):
    parts = {
        "cc": generate_language_text("cc", 200, 1),
        "bb": generate_language_text("bb", 150, 2),
        "aa": generate_language_text("aa", 60, 3),
    }
    texts = [
        " ".join(parts.values()),
        parts["bb"].upper(),
        generate_language_text("aa", 200_000, 4),
    ]
    mixed_doc, uppercase_doc, long_doc = sorted(
        identify_languages(create_docs_with_ids(spark, texts), model).collect()
    )
    total_bytes = len(texts[0].encode())
    expected = {
        language: len(text.encode()) / total_bytes for language, text in parts.items()
    }
    assert dict(mixed_doc.mixture) == pytest.approx(expected, abs=0.02)
    assert (mixed_doc.lang_pred, mixed_doc.score) == tuple(mixed_doc.mixture[0])
    assert (uppercase_doc.mixture, long_doc.mixture) == ([("bb", 1)], [("aa", 1)])


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (20, "12 + 34 🙂 ½"), (21, "語")]
    predictions = identify_languages(table(spark, rows), model).collect()
    assert model.languages == ["aa", "bb", "cc"] and len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        2,
        3,
        None,
        20,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def brute_force_language_shares(likelihoods, penalty):
    """Search all language subsets and return the shares with the highest penalized likelihood."""
    language_cost = penalty + np.log(likelihoods.shape[1]) / 2
    candidates = []
    indices = range(len(likelihoods))
    for subset in (
        combo for size in indices for combo in combinations(indices, size + 1)
    ):
        subset_probs = likelihoods[list(subset)]
        shares = np.full(len(subset), 1 / len(subset))
        for _ in range(300):
            shares = shares * (subset_probs / (shares @ subset_probs)).mean(axis=1)
        candidates.append(
            (
                np.log(shares @ subset_probs).sum() - language_cost * len(subset),
                subset,
                shares,
            )
        )
    return dict(zip(*max(candidates)[1:], strict=True))


def test_selected_languages_match_brute_force(spark, model):
    rng = random.Random(1)
    lengths = [0, 0, 2, 5, 8, 12, 20, 100]
    texts = [
        " ".join(
            [
                "ka",
                *(
                    generate_language_text(name, rng.choice(lengths), seed)
                    for name in SYLLABLES
                ),
            ]
        )
        for seed in range(80)
    ]
    predictions = sorted(
        identify_languages(create_docs_with_ids(spark, texts), model).collect()
    )
    assert {len(row.mixture) for row in predictions} == {1, 2, 3}
    for text, row in zip(texts, predictions, strict=True):
        costs, _ = compute_span_costs(model, pa.array([text]))
        best_shares = brute_force_language_shares(
            LIKELIHOODS[costs], model.rules.penalty
        )
        expected = {model.languages[i]: share for i, share in best_shares.items()}
        assert dict(row.mixture) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize("size", [1, 5, 64, 1000])
def test_span_costs_are_independent_of_chunk_size(model, size):
    text = f"  {generate_language_text('cc', 30).upper()} 12 ,,  İ🙂{' ' * 40}{generate_language_text('bb', 30)}"
    batch_costs, (n_spans, _) = compute_span_costs(model, pa.array([text, "another"]))
    assert np.array_equal(
        compute_span_costs(model, pa.array([text]), size)[0], batch_costs[:, :n_spans]
    )


def test_ties_break_by_language_name_and_oversized_model_raises(spark):
    docs_df = create_docs_with_ids(spark, ["the same words"] * 2, lang=["zz", "yy"])
    tied_model = train_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, tied_model).collect()
    } == {"yy"}
    for max_bytes in (30_000, tied_model.nbytes - 1):
        with pytest.raises(ConfigurationError, match="model_bytes"):
            train_language_model(docs_df, LanguageIdConfig(model_bytes=max_bytes))


def test_distinguishes_200_languages_without_shrinking_hash_tables(spark):
    def generate_synthetic_text(language, n_words, seed):
        language_rng = random.Random(language)
        rng = random.Random(seed)
        syllables = [
            "".join(language_rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
            for _ in range(12)
        ]
        return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))

    names = [f"l{i:03d}" for i in range(200)]
    large_model = train_language_model(
        create_docs_with_ids(
            spark, [generate_synthetic_text(name, 300, 0) for name in names], lang=names
        )
    )
    assert (
        len(next(large_model.tables())) == 3 * 2**17
        and large_model.nbytes < 12 * 1024**2
    )
    predictions_df = identify_languages(
        create_docs_with_ids(
            spark, [generate_synthetic_text(name, 20, 1) for name in names]
        ),
        large_model,
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == names


def test_empty_tables(spark, model):
    empty_df = create_docs_with_ids(spark, [], lang=[])
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        create_docs_with_ids(spark, ["words"]), train_language_model(empty_df)
    )
    assert predictions_df.collect() == [(0, "und", 0, [])]


def test_held_out_documents_meet_target_accuracy(spark, corpus_folder, documents):
    labels_df = documents.select("doc_id", "lang")
    rows = language_mixtures(spark, corpus_folder).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
