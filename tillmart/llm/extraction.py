"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Each token has features (``Clues``), such as the words in the surrounding class names, with weights
learned from labelled pages. The weights sum to the log-odds that the token is content. A word's
score is that probability and a tag's score is its logarithm, so words score positively, tags score
negatively, and tags that are rare in content are penalized most. A single linear scan then finds
the region of the page with the highest total score.
"""

import math
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillmart.llm import ragged
from tillmart.llm.clues import (
    INSIDE,
    first_guess,
    find_article_element,
    extract_token_features,
)
from tillmart.llm.markup import INLINE_ELEMENTS, Element, Page, Token, parse_html
from tillmart.llm.names import Clues
from tillmart.llm.tasks import Batches, sanitize_utf8, map_batches, apply_text_udf

_NUM_HASH_BUCKETS = 2**17
# Caps the tag penalty, so a few words can offset even a tag that is very rare in content.
_MIN_TAG_PROBABILITY = 0.02
# Hinge loss margin: the target log-odds of each labelled token's true class.
_MARGIN = 4.0
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class TokenWeights:
    """Learned ``corrections`` to the prior feature weights, indexed by feature hash."""

    corrections: np.ndarray
    markers: tuple[str, ...]

    def log_odds(self, clues: Clues) -> float:
        """Return the total weight of the features in ``clues``, such as "name=sidebar" or "tag=div"."""
        return first_guess(clues) + float(self.corrections[_slots(clues)].sum())

    def score(
        self, context_features: Clues, token_features: Clues, is_tag: bool
    ) -> float | None:
        """Score a tag or word, or return None if its context is classified as non-content."""
        if (log_odds := self.log_odds(context_features)) < 0:
            return None
        probability = 1 / (
            1 + math.exp(-max(log_odds + self.log_odds(token_features), -30))
        )
        return (
            math.log(max(probability, _MIN_TAG_PROBABILITY)) if is_tag else probability
        )


def train_weights(
    pages: DataFrame,
    markers: tuple[str, ...] = ("article", "articleBody", "main"),
    sample_pages: int = 10_000,
    labels: DataFrame | None = None,
) -> TokenWeights:
    """Train token weights on about ``sample_pages`` labelled pages, sampled by ``html`` hash.

    ``labels`` (page_id, text) provides the ground-truth main text and can override any prior.
    Without it, labels are inferred from an element, class or id in ``markers``: everything outside
    that element is non-content and everything inside is content, except for likely boilerplate,
    which stays unlabelled. Pages with a null label or html are ignored. If no pages are labelled,
    the priors are left unchanged.
    """
    if labels is None:
        labelled = pages.select("html", lit(None).cast("string").alias("text"))
    else:
        valid_labels = labels.select("page_id", "text").dropna().distinct()
        labelled = (
            pages.select("page_id", "html")
            .join(valid_labels, "page_id")
            .drop("page_id")
        )
    sample_bucket = pmod(xxhash64("html"), lit(max(labelled.count(), 1)))
    sample = (
        labelled.filter(sample_bucket < sample_pages).dropna(subset="html").distinct()
    )
    examples = map_batches(
        sample.select(sanitize_utf8("html"), sanitize_utf8("text")),
        partial(_build_training_examples, markers),
        "slots array<int>, guess double, is_content boolean, weight long",
    )
    aggregated = examples.groupBy("slots", "guess", "is_content").agg(
        F.sum("weight").alias("weight")
    )
    sorted_examples = (
        aggregated.withColumn("draw", xxhash64("*")).toArrow().sort_by("draw")
    )
    return TokenWeights(_fit(sorted_examples), markers)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return page_id, url and the ``text`` of the highest-scoring region for each row of ``pages``.

    Elements within the region that are classified as boilerplate, such as adverts or forms, are
    removed. Whitespace is collapsed, and blocks are joined with a single space. The text is empty
    for null, empty and boilerplate-only pages. Ties go to the first region. Pages are never
    truncated, and invalid UTF-8 bytes are replaced with U+FFFD. No other columns are read, and
    empty input returns no rows.
    """
    text = apply_text_udf(
        partial(_extract_text_batch, weights), "string", sanitize_utf8("html")
    )
    return pages.select("page_id", "url", text.alias("text"))


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and end of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_total = 0.0
    best_region = (0, 0)
    total = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            total, start = 0.0, end
        elif total > best_total:
            best_total, best_region = total, (start, end)
    return best_region


def _extract_text_batch(weights: TokenWeights, htmls: pa.Array) -> pa.Array:
    cached_score = lru_cache(maxsize=None)(weights.score)
    texts = []
    for html in htmls.to_pylist():
        page = parse_html(html or "")
        tokens = []
        scores = []
        features = extract_token_features(
            page, find_article_element(page, weights.markers)
        )
        for token, (context_features, token_features) in zip(
            page.tokens, features, strict=True
        ):
            if (
                score := cached_score(context_features, token_features, bool(token.tag))
            ) is not None:
                tokens.append(token)
                scores.append(score if token.tag else score * token.n_words)
        start, end = find_best_region(scores)
        texts.append(" ".join("".join(map(_render_token, tokens[start:end])).split()))
    return pa.array(texts, pa.string())


def _render_token(token: Token) -> str:
    return (
        " " if token.tag and token.element.name not in INLINE_ELEMENTS else token.text
    )


@lru_cache(maxsize=4096)
def _slots(clues: Clues) -> list[int]:
    return sorted(
        xxhash.xxh64_intdigest(feature.encode()) % _NUM_HASH_BUCKETS
        for feature in clues
    )


def _build_training_examples(markers: tuple[str, ...], batches: Batches) -> Batches:
    for batch in batches:
        weights = Counter()
        for html, text in zip(batch["html"], batch["text"], strict=True):
            example_counts = Counter(
                _extract_page_examples(parse_html(html.as_py()), text.as_py(), markers)
            )
            # Log-scale the per-page counts so that a long page cannot dominate training.
            weights.update(
                {
                    example: count.bit_length()
                    for example, count in example_counts.items()
                }
            )
        if weights:
            features, labels = zip(*weights, strict=True)
            yield pa.record_batch(
                {
                    "slots": pa.array(map(_slots, features), pa.list_(pa.int32())),
                    "guess": list(map(first_guess, features)),
                    "is_content": labels,
                    "weight": list(weights.values()),
                }
            )


def _extract_page_examples(
    page: Page, text: str | None, markers: tuple[str, ...]
) -> Iterator[tuple[Clues, bool]]:
    """Yield (features, is_content) training examples for the page's labelled tokens."""
    article = find_article_element(page, markers)
    labels = (
        _label_by_markers(page, article)
        if text is None
        else _label_by_text_alignment(page, text)
    )
    labels |= _label_tags(
        page, sorted(position for position in labels if labels[position])
    )
    # The marker alone would predict the labels, so also generate examples with the marker hidden.
    for marked_element in {article, None} if article or text is not None else ():
        for position, (context_features, token_features) in enumerate(
            extract_token_features(page, marked_element)
        ):
            # With the marker hidden, an article's own header would train all headers as content.
            if (
                text is None
                and labels.get(position)
                and first_guess(context_features) < 0
            ):
                continue
            if position in labels:
                yield context_features | token_features, labels[position]
            if labels.get(position):
                yield context_features, True


def _label_tags(page: Page, content_positions: list[int]) -> dict[int, bool]:
    """Label tags next to or between content words as content, unless nested in a non-content element."""
    labels = {}
    content_elements = {page.tokens[position].element for position in content_positions}
    for position, (element, tag, *_) in enumerate(page.tokens):
        if not tag:
            continue
        if not 0 < bisect(content_positions, position) < len(content_positions):
            labels[position] = (
                element in content_elements or element.parent in content_elements
            )
        elif bisect(content_positions, element.parent.first - 1) < bisect(
            content_positions, element.parent.end - 1
        ):
            labels[position] = True
    return labels


def _label_by_markers(page: Page, article: Element | None) -> dict[int, bool]:
    labels = {}
    for position, (context_features, _) in enumerate(
        extract_token_features(page, article) if article else ()
    ):
        is_inside = INSIDE <= context_features
        if page.tokens[position].n_words and not (
            is_inside and first_guess(context_features) < 0
        ):
            labels[position] = is_inside
    return labels


def _label_by_text_alignment(page: Page, text: str) -> dict[int, bool]:
    """Greedily align word runs to the ground truth, by length and then proximity to the longest match."""
    runs = {
        position: "".join(run.text.split())
        for position, run in enumerate(page.tokens)
        if run.n_words
    }
    unmatched_text, labels = "".join(text.split()), {}
    anchor = max(
        runs,
        key=lambda position: len(runs[position]) * (runs[position] in unmatched_text),
        default=0,
    )
    for position in sorted(
        runs, key=lambda position: (-len(runs[position]), abs(position - anchor))
    ):
        labels[position] = runs[position] in unmatched_text
        unmatched_text = unmatched_text.replace(runs[position], " ", 1)
    return labels


def _fit(examples: pa.Table) -> np.ndarray:
    """Fit corrections by minimizing L2-regularized squared hinge loss with scaled gradient descent."""
    feature_ids, offsets = ragged.from_lists(
        examples["slots"].combine_chunks(), np.int32
    )
    used_buckets, feature_ids = np.unique(feature_ids, return_inverse=True)
    priors = examples["guess"].to_numpy()
    weights = examples["weight"].to_numpy()
    signs = np.where(examples["is_content"].to_numpy(), 1.0, -1.0)
    example_ids = ragged.parent_indices(np.diff(offsets))
    coefficients = np.zeros(len(used_buckets))
    curvature = 1 + np.bincount(feature_ids, (weights * np.diff(offsets))[example_ids])
    for _ in range(_TRAINING_STEPS):
        log_odds = priors + ragged.sum_lists(
            coefficients[feature_ids], offsets, np.float64
        )
        residuals = weights * signs * np.maximum(_MARGIN - signs * log_odds, 0)
        coefficients += (
            np.bincount(feature_ids, residuals[example_ids]) - coefficients
        ) / curvature
    corrections = np.zeros(_NUM_HASH_BUCKETS, np.float32)
    corrections[used_buckets] = coefficients
    return corrections
