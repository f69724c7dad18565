"""Tests for invalid UTF-8, which Spark strings can hold, e.g. after casting a Latin-1 page."""

import pytest

from tests.llm.corpora import sorted_rows, generate_text
from tillmart.llm import queries

# Synthetic texts with invalid UTF-8: Latin-1, stray bytes, a surrogate and a truncated character.
ENDINGS = [b"", b" caf\xe9 noir", b" a\xff\x80b", b" \xed\xa0\x80 c", b" \xe6\x97"]
TEXTS = [
    generate_text(seed, 70).encode() + ending for seed, ending in enumerate(ENDINGS)
]


def corpus(spark, output_dir, text_expr):
    raw_df = spark.createDataFrame(
        enumerate(TEXTS), "doc_id long, bytes binary"
    ).coalesce(1)
    docs = raw_df.selectExpr(
        "doc_id", f"{text_expr} AS text", "'xx' AS lang", "'s' AS source"
    )
    tables = {
        "documents": docs,
        "pages": docs.selectExpr(
            "doc_id AS page_id", "'u' AS url", "'<article>' || text AS html"
        ),
        "benchmark": docs.selectExpr("doc_id AS item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    return corpus(spark, tmp_path_factory.mktemp("broken"), "string(bytes)")


@pytest.fixture(scope="module")
def mended(spark, tmp_path_factory):
    return corpus(spark, tmp_path_factory.mktemp("mended"), "make_valid_utf8(bytes)")


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.page_texts, "*"),
        (queries.benchmark_leaks, "*"),
        (queries.packed_pieces, "*"),
        (queries.best_fit_pieces, "*"),
        (queries.document_tokens, ["doc_id", "n_tokens"]),
    ],
)
def test_invalid_utf8_is_decoded_as_replacement_characters(
    spark, broken, mended, query, columns
):
    actual, expected = (
        query(spark, sf_dir).select(columns).collect() for sf_dir in (broken, mended)
    )
    assert len(actual) == len(TEXTS) and sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_outliers,
        queries.language_mixtures,
        queries.simhash_groups,
        queries.substring_dedup,
        queries.archived_pages,
    ],
)
def test_byte_level_operators_preserve_all_rows(spark, broken, query):
    assert sorted(row[0] for row in query(spark, broken).collect()) == list(
        range(len(TEXTS))
    )


def test_training_shards_accept_invalid_utf8(spark, broken, mended):
    actual, expected = (
        queries.training_shards(spark, sf_dir).count() for sf_dir in (broken, mended)
    )
    assert actual == expected > 0
