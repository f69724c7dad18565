"""Quality filtering of documents whose statistics are outliers for their language and source.

A minimum covariance determinant estimate, which unlike the sample mean and covariance is robust to
outliers, is fitted per *cohort*: each (language, source) pair, each language and the whole corpus.
A cohort's feature vectors are hashed into blocks of bounded size, each block is fitted within a
task, and the block moments are pooled. All vectors thus contribute, and no task holds a whole
source. Each fit is then shrunk towards that of its parent cohort, more strongly for small cohorts.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from tillmart.errors import ConfigurationError
from tillmart.llm import ragged
from tillmart.llm.covariance import (
    chi_square_quantile,
    regularize_covariance,
    estimate_robust_moments,
)
from tillmart.llm.tasks import Batches, map_batches, apply_arrow_udf, rebatch_by_key
from tillmart.llm.text_statistics import STATISTICS, text_statistics
from tillmart.operators.lookups import join_lookup
from tillmart.sources.scratch import stash

_MIN_RELATIVE_SPREAD = 1e-6


def _rate_feature(
    count_col: str, total_col: str, least_count: int = 1
) -> tuple[str, str]:
    """Return SQL for a rate and its resolution. A zero count only gives an upper bound on it."""
    resolution = f"if({count_col} = 0, sqrt({least_count} / ({total_col} + 1)), 0)"
    return f"sqrt({count_col} / ({total_col} + 1))", resolution


# Log and square root transforms make the ratios approximately normal.
FEATURES = (
    ("ln((word_chars + 1) / (n_words + 1))", "0"),
    _rate_feature("n_symbols", "word_chars"),
    _rate_feature("n_marked_words", "n_words"),
    _rate_feature("n_capital_words", "n_words"),
    _rate_feature("n_dup_lines", "n_lines"),
    _rate_feature("n_repeat_words", "n_words", least_count=6),
)


@dataclass(frozen=True)
class QualityConfig:
    """Quality settings. Texts under ``min_words`` or over ``max_repeat_percent`` always fail.

    A fit uses the most concentrated ``support`` fraction of a cohort, and would keep a ``coverage``
    fraction of normally distributed vectors. Texts under ``steady_words`` have noisier rates and
    get a wider threshold. ``features`` pairs each SQL expression over the text statistics with SQL
    for its resolution, which is the spread added during fitting. Without it, a single symbol would
    be an outlier in a cohort where most documents have none.

    The centre of a cohort with ``trusted_rows`` distinct vectors is shrunk halfway to its parent's.
    Shrinkage is almost total at half that size and negligible at twice that size. A task fits about
    ``block_rows`` vectors at a time.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    coverage: float = 0.9999
    features: tuple[tuple[str, str | float], ...] = FEATURES
    block_rows: int = 1000
    steady_words: int = 150
    trusted_rows: int = 16

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.coverage < 1):
            raise ConfigurationError(
                "support must be in [0.5, 1) and coverage in (0, 1)"
            )


def assess_quality(
    docs: DataFrame, rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return doc_id, text statistics, base_failed, kept and ``distance`` for each row of ``docs``.

    ``distance`` is the Mahalanobis distance, or null if the document failed the base checks, as
    null and empty texts do. The threshold is inclusive, and texts are never truncated. A null
    ``lang`` or ``source`` is treated as a regular value, and extra columns are not read. Vectors
    are deduplicated before fitting so that copies cannot bias a fit. Empty input gives no rows.
    """
    stats = stash(_with_text_statistics(docs, col("doc_id"), rules))
    scored = _apply_envelopes(stats, _fit_envelopes(stats, rules), rules)
    return scored.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame, rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, preserving all columns regardless of name.

    Statistics are computed twice, for fitting and for scoring, to avoid shuffling the texts.
    """
    envelopes = _fit_envelopes(_with_text_statistics(docs, col("doc_id"), rules), rules)
    scored = _apply_envelopes(
        _with_text_statistics(docs, struct("*").alias("row"), rules), envelopes, rules
    )
    return scored.filter("kept").select("row.*")


def _with_text_statistics(
    docs: DataFrame, passthrough_col: Column, rules: QualityConfig
) -> DataFrame:
    cohort = xxhash64(to_json(struct("lang", "source"))).alias("cohort")
    language = xxhash64(isnull("lang"), "lang").alias("language")
    with_counts = docs.select(
        passthrough_col, cohort, language, text_statistics("text").alias("counts")
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    stats = with_counts.select("*", "counts.*").drop("counts")
    return stats.withColumn("base_failed", too_short | too_repetitive)


def _feature_columns(rules: QualityConfig) -> list[Column]:
    return [expr(feature).cast("double") for feature, _ in rules.features]


def _fit_envelopes(stats: DataFrame, rules: QualityConfig) -> DataFrame:
    """Fit a ``center`` and flattened ``precision`` (inverse covariance) per language and source."""
    fits = stash(_fit_cohorts(stats, rules))

    def join_parent_fit(child_fits: DataFrame, level: str) -> DataFrame:
        parent_fits = fits.filter(col("level") == level).selectExpr(
            "cohort AS parent", "parent AS next_parent", f"fit AS {level}_fit"
        )
        joined = join_lookup(child_fits, parent_fits, "parent").drop("parent")
        return joined.withColumnRenamed("next_parent", "parent")

    nested_fits = join_parent_fit(
        join_parent_fit(fits.filter("level = 'source'"), "language"), "corpus"
    )
    envelope = apply_arrow_udf(
        partial(_shrink_envelopes, rules),
        "center array<double>, precision array<double>",
        "corpus_fit",
        "language_fit",
        "fit",
    )
    return stash(
        nested_fits.select("cohort", envelope.alias("envelope")).select(
            "cohort", "envelope.*"
        )
    )


def _fit_cohorts(stats: DataFrame, rules: QualityConfig) -> DataFrame:
    """Return a ``fit`` per cohort at each level: an array of size, mean and mean outer product."""
    resolutions = (expr(f"double({resolution})") for _, resolution in rules.features)
    vector = array(*_feature_columns(rules), *resolutions).alias("vector")
    cohorts = expr(
        "stack(3, 'source', cohort, language, 'language', language, 0L, 'corpus', 0L, 0L)"
    ).alias("level", "cohort", "parent")
    vectors = stash(stats.filter("NOT base_failed").select(cohorts, vector).distinct())
    cohort_sizes = stash(vectors.groupBy("level", "cohort", "parent").count())
    n_blocks = ceil(col("count") / rules.block_rows)
    block = xxhash64("cohort", pmod(xxhash64("vector"), n_blocks)).alias("block")
    with_sizes = join_lookup(
        vectors.select("cohort", "vector"),
        cohort_sizes.select("cohort", "count"),
        "cohort",
    )
    blocks = with_sizes.select(block, "cohort", "vector").repartition("block")
    block_fits = map_batches(
        blocks.sortWithinPartitions("block", "vector"),
        partial(_fit_blocks, rules),
        "cohort long, inliers long, moments array<double>",
    )

    n_features = len(rules.features)
    weighted_moments = (
        col("moments")[i] * col("inliers")
        for i in range(n_features + n_features * n_features)
    )
    moments = array(*(F.sum(term) / F.sum("inliers") for term in weighted_moments))
    pooled = (
        block_fits.groupBy("cohort")
        .agg(moments.alias("moments"))
        .join(cohort_sizes, "cohort")
    )
    fit = array_prepend("moments", col("count").cast("double")).alias("fit")
    return pooled.select("level", "cohort", "parent", fit)


def _fit_blocks(rules: QualityConfig, batches: Batches) -> Batches:
    """Yield each block's inlier count and moments: the mean, then the mean outer product."""
    for batch in rebatch_by_key(batches, "block", rules.block_rows):
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), 2, -1)
        starts = ragged.run_offsets(batch["block"].to_numpy())[:-1]
        inlier_counts, moments = [], []
        for block in np.split(vectors, starts[1:]):
            values, resolutions = block[:, 0], block[:, 1]
            min_spread = _MIN_RELATIVE_SPREAD * np.maximum(
                np.abs(np.median(values, axis=0)), 1
            )
            scale = np.sqrt((resolutions**2).mean(axis=0) + min_spread**2)
            n_inliers, center, covariance = estimate_robust_moments(
                values / scale, rules.support
            )
            center = center * scale
            covariance = regularize_covariance(covariance) * np.outer(scale, scale)
            inlier_counts.append(n_inliers)
            moments.append(np.append(center, covariance + np.outer(center, center)))
        cohorts = batch["cohort"].take(starts)
        yield pa.record_batch(
            {"cohort": cohorts, "inliers": inlier_counts, "moments": moments}
        )


def _shrink_envelopes(rules: QualityConfig, *nested_fits: pa.Array) -> pa.Array:
    """Shrink each fit towards its parent, from the corpus level down."""
    n_features = len(rules.features)

    def unpack_fits(fits: pa.Array) -> tuple[np.ndarray, ...]:
        flat = fits.flatten().to_numpy().reshape(len(fits), -1)
        n_rows = flat[:, :1, None]
        centers, second_moments = np.split(
            flat[:, 1:].reshape(-1, n_features + 1, n_features), [1], axis=1
        )
        center_weight = 1 / (1 + (rules.trusted_rows / n_rows) ** 6)
        # A covariance has several times as many parameters as a centre, so it needs more rows.
        cov_weight = (
            center_weight
            * n_rows
            / (n_rows + rules.trusted_rows * (n_features + 1) / 2)
        )
        return center_weight, cov_weight, centers, second_moments - centers.mT @ centers

    (_, cov_weight, center, covariance), *child_fits = map(unpack_fits, nested_fits)
    # The corpus has no parent, so account for its uncertainty by inflating each feature's variance.
    covariance = covariance + (1 / cov_weight - 1) * covariance * np.eye(n_features)
    for center_weight, cov_weight, child_center, child_covariance in child_fits:
        shift = child_center - center
        center = center + center_weight * shift
        # While neither centre dominates, widen the envelope to cover both.
        covariance += cov_weight * (child_covariance - covariance) + center_weight * (
            1 - center_weight
        ) * (shift.mT @ shift)
    row_offsets = np.arange(len(center) + 1)
    return ragged.to_struct(
        center=ragged.to_lists(center.ravel(), row_offsets * n_features),
        precision=ragged.to_lists(
            np.linalg.inv(covariance).ravel(), row_offsets * n_features * n_features
        ),
    )


def _apply_envelopes(
    stats: DataFrame, envelopes: DataFrame, rules: QualityConfig
) -> DataFrame:
    deviations = {
        f"offset_{axis}": feature - col("center")[axis]
        for axis, feature in enumerate(_feature_columns(rules))
    }
    pairs = enumerate(product(deviations, repeat=2))
    terms = (f"{left} * {right} * precision[{i}]" for i, (left, right) in pairs)
    distance = expr(f"if(base_failed, NULL, sqrt(abs({' + '.join(terms)})))")
    variance_factor = expr(f"greatest({rules.steady_words} / greatest(n_words, 1), 1)")
    threshold = sqrt(
        chi_square_quantile(rules.coverage, len(deviations)) * variance_factor
    )
    scored = join_lookup(stats, envelopes, "cohort").withColumns(deviations)
    scored = scored.withColumn("distance", distance)
    return scored.withColumn("kept", coalesce(col("distance") <= threshold, lit(False)))
