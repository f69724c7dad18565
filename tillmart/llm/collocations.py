"""Find collocations: phrases whose parts, at every split point, rarely occur without each other."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.llm.phrase_counts import PhraseConfig, count_phrases
from tillmart.operators.lookups import join_lookup
from tillmart.operators.ordering import with_rank_stats
from tillmart.sources.scratch import stash

_PHRASE_KEYS = ["lang", "phrase"]
_PART_KEYS = ["lang", "part"]
# Groups scores into roughly 200 log-scale buckets, each about 6% wide.
_SCORE_BUCKET = "floor(16 * ln(score + 1))"
# Broadcast limits: the maximum number of phrases, and the maximum bytes of language plus phrase.
_COMMON_PHRASES = 50_000
_COMMON_PHRASE_BYTES = 200

# DuckDB equivalent of ``top_collocations`` with the default config.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM worded, range(1, 4) AS sizes (size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10
), scored AS (
    SELECT cuts.lang, cuts.words, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), enclosed AS (
    SELECT lang, words[k:k + 1] AS words, max(a) AS longer FROM cuts WHERE len(cuts.words) = 3
    GROUP BY 1, 2
), kept AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM scored JOIN totals USING (lang) LEFT JOIN enclosed USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept
QUALIFY rank <= 2000
"""


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    ``phrases`` selects the candidates, and ``top`` is the number returned per language. A candidate
    is dropped if a longer one containing it has at least ``enclosed_percent`` percent of its count.
    """

    phrases: PhraseConfig = PhraseConfig()
    enclosed_percent: int = 50
    top: int = 2000


def top_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per language: lang, rank, phrase, a, l, r, n and score.

    See ``count_phrases`` for tokenization and the handling of irregular rows, and
    ``score_collocations`` for the columns; ``n`` is the language's total word count. Score ties are
    broken by higher frequency, then by UTF-8 byte order.
    """
    counts = stash(count_phrases(docs, config.phrases))
    scored = score_collocations(counts, config.enclosed_percent)
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    candidates = _prune_top_k_candidates(scored, totals, config.top)
    order_by = ["-score", "-a", "phrase"]
    ranked = with_rank_stats(candidates, ["lang"], order_by, rows_per_window=config.top)
    return ranked.filter(col("position") <= config.top).selectExpr(
        "lang", "position AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _prune_top_k_candidates(scored: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Keep phrases with fewer than ``k`` others in higher score buckets, and add language totals."""
    bucketed = stash(with_columns(scored, band=_SCORE_BUCKET))
    histogram = with_columns(
        aggregate_by(bucketed, ["lang", "band"], n_phrases="count(*)"),
        n_above="sum(n_phrases) OVER (PARTITION BY lang ORDER BY band DESC) - n_phrases",
    )
    cutoffs = aggregate_by(
        histogram.filter(col("n_above") < k), ["lang"], lowest_band="min(band)"
    )
    language_stats = stash(cutoffs.join(totals, "lang"))
    return stash(
        join_lookup(bucketed, language_stats, "lang").filter("band >= lowest_band")
    )


def score_collocations(counts: DataFrame, enclosed_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases in materialized ``counts``, except those subsumed by longer ones.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of its left and right parts at the
    lowest-scoring split (the earliest one on ties). ``score`` is a * a / (l * r) in millionths,
    rounded down using exact arithmetic.
    """
    candidates = counts.filter("contains(phrase, ' ')").selectExpr(
        *_PHRASE_KEYS, "count AS a", "split(phrase, ' ') AS words"
    )
    with_enclosing = candidates.join(
        _enclosing_counts(candidates), _PHRASE_KEYS, "left"
    )
    unsubsumed = with_enclosing.filter(
        f"longer IS NULL OR 100BD * longer < {enclosed_percent}BD * a"
    )
    left_expr = "slice(words, 1, cut)"
    right_expr = "slice(words, cut + 1, size(words))"
    parts = with_columns(
        unsubsumed, cut="explode(sequence(1, size(words) - 1))"
    ).selectExpr(
        *_PHRASE_KEYS,
        "a",
        "cut",
        f"posexplode(array(array_join({left_expr}, ' '), array_join({right_expr}, ' '))) AS (side, part)",
    )
    splits = aggregate_by(
        _join_part_counts(parts, counts).repartition(*_PHRASE_KEYS),
        [*_PHRASE_KEYS, "a", "cut"],
        l="max(count) FILTER (WHERE side = 0)",
        r="max(count) FILTER (WHERE side = 1)",
    )
    score_expr = "(1000000BD * a * a) div (CAST(l AS DECIMAL(19, 0)) * r)"
    min_splits = aggregate_by(
        splits,
        [*_PHRASE_KEYS, "a"],
        cut=f"min(struct({score_expr} AS score, cut, l, r))",
    )
    return min_splits.select(*_PHRASE_KEYS, "a", "cut.l", "cut.r", "cut.score")


def _enclosing_counts(candidates: DataFrame) -> DataFrame:
    """Return, as ``longer``, the highest count of a candidate extending each phrase by one word."""
    subphrases_expr = (
        "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    subphrases = with_columns(
        candidates.filter("size(words) > 2"), inner=f"explode({subphrases_expr})"
    )
    return aggregate_by(
        subphrases, ["lang", "array_join(`inner`, ' ') AS phrase"], longer="max(a)"
    )


def _join_part_counts(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each part to its count, broadcasting the most frequent parts to avoid join skew."""
    counts = counts.withColumnRenamed("phrase", "part")
    hot_key_threshold = (counts.agg(F.sum("count")).first()[0] or 0) // _COMMON_PHRASES
    is_short = f"octet_length(lang || part) <= {_COMMON_PHRASE_BYTES}"
    hot_counts = broadcast(counts.filter(f"count > {hot_key_threshold} AND {is_short}"))
    rare_parts = parts.join(hot_counts, _PART_KEYS, "left_anti").join(
        counts, _PART_KEYS
    )
    return parts.join(hot_counts, _PART_KEYS).unionByName(rare_parts)
