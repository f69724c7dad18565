"""Detect benchmark items in documents, verbatim or with word substitutions, insertions or deletions.

Documents are scanned once, regardless of benchmark size. Every item-sized window is a candidate
match; a prefilter skips those that share too few n-grams with the items to match. The rest are
hashed with CGK walks and joined to the items on the hash keys. Each collision is a seed, around
which the full item is verified by exact edit distance. Only text segments that have a key to look
up are materialized and shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import first, inline

from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.llm import ragged
from tillmart.llm.edit_distance import MAX_WORDS, find_matches_within_distance
from tillmart.llm.item_index import (
    CELL_WORDS,
    BenchmarkIndex,
    ContaminationConfig,
    build_benchmark_index,
    plain_words,
)
from tillmart.llm.keys import (
    DOCUMENT_KEY_TYPE,
    document_key,
    with_document_key,
    aggregate_per_key,
)
from tillmart.llm.segments import iter_segments
from tillmart.llm.tasks import Batches, sanitize_utf8, map_batches
from tillmart.sources.scratch import stash

_SEGMENT_KEY = ["document", "first_word"]
_CANDIDATE_SCHEMA = f"""
    document {DOCUMENT_KEY_TYPE}, first_word long, words array<long>,
    hits array<struct<key: long, cell: long>>
"""
_MATCH_SCHEMA = f"""
    document {DOCUMENT_KEY_TYPE}, n_rows long, item long,
    edits long, first_word long, end_word long, item_words long
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find the best match of each ``benchmark`` item (item_id, text) in each document containing it.

    Returns doc_id, item_id, edits, the match's first_word and end_word, and item_words. Ties go to
    the match that ends first. Words are case-insensitive runs of letters and digits, or single
    characters in scripts without spaces. Items and texts are never truncated. Very short items can
    match by chance, so filter on ``item_words`` to exclude such false positives.

    Null texts and texts without words never match, null ids are reported as null, and duplicate
    document rows produce duplicate results. No other columns are read, and empty input returns no
    rows. Invalid UTF-8 bytes act as word separators, like punctuation.
    """
    best_matches = aggregate_by(
        _find_matches(docs, build_benchmark_index(benchmark, rules), rules),
        ["document", "n_rows", "item_id"],
        best="min(struct(edits, end_word, first_word, item_words))",
    )
    columns = (
        f"best.{name}" for name in ("edits", "first_word", "end_word", "item_words")
    )
    exploded = with_columns(best_matches, row="explode(sequence(1, n_rows))")
    return exploded.select("document.doc_id", "item_id", *columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns regardless of name."""
    matches = _find_matches(docs, build_benchmark_index(benchmark, rules), rules)
    contaminated_keys = stash(matches.select("document").distinct())
    return (
        with_document_key(docs)
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )


def find_candidate_segments(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the segments that have ``hits`` to look up, with their word hashes in ``words``.

    A segment is either a whole text or a one-megabyte chunk of a longer text. Each chunk overlaps
    the previous one by the maximum match length.
    """
    scan = partial(
        _scan_for_candidates, docs.sparkSession.sparkContext.broadcast(index.screen)
    )
    return map_batches(
        docs.select(document_key(), sanitize_utf8("text")), scan, _CANDIDATE_SCHEMA
    )


def find_seeds(
    candidate_segments: DataFrame, index: BenchmarkIndex, rules: ContaminationConfig
) -> DataFrame:
    """Return the segment ranges (``start``, ``n_words``) in which to verify each ``item``."""
    collisions = candidate_segments.select(*_SEGMENT_KEY, inline("hits")).join(
        index.keys, "key"
    )
    position_bucket = f"(cell - offset) div greatest(item_words, {MAX_WORDS}) AS nearby"
    seeds = aggregate_by(
        collisions,
        [*_SEGMENT_KEY, "item", "item_words", position_bucket],
        low="min(cell - offset)",
        high=f"max(cell - offset) + {CELL_WORDS}",
    )
    # Pad the range: edits shift a match's boundaries, and a colliding window may only partly overlap it.
    padding = f"item_words * {rules.max_edit_percent} div 100 + least(item_words, {MAX_WORDS}) div 2"
    seeds_with_start = with_columns(seeds, start=f"greatest(low - ({padding}), 0)")
    n_words = f"greatest(high + item_words + {padding} - start, 0) AS n_words"
    return seeds_with_start.selectExpr(*_SEGMENT_KEY, "item", "start", n_words)


def _find_matches(
    docs: DataFrame, index: BenchmarkIndex, rules: ContaminationConfig
) -> DataFrame:
    candidate_segments = stash(find_candidate_segments(docs, index))
    unique_segments = aggregate_by(
        candidate_segments, _SEGMENT_KEY, words="first(words)", n_rows="count(*)"
    )
    patterns = aggregate_per_key(index.items, "item", pattern=first("pattern"))
    seeds = find_seeds(candidate_segments, index, rules).join(patterns, "item")
    candidates = seeds.join(unique_segments, _SEGMENT_KEY).selectExpr(
        "document",
        "n_rows",
        "item",
        "pattern",
        "first_word + start AS first_word",
        "slice(words, int(start) + 1, int(n_words)) AS words",
    )
    matches = map_batches(candidates, partial(_verify_candidates, rules), _MATCH_SCHEMA)
    return matches.join(index.items.select("item", "item_id"), "item")


def _scan_for_candidates(shared: Broadcast, batches: Batches) -> Batches:
    prefilter = shared.value
    hashes = np.empty(0, np.uint64)
    first_word = 0
    for batch in batches:
        for segment in iter_segments(batch["text"]):
            words = plain_words(segment.texts)
            if segment.first_word:
                overlap_start = max(len(hashes) - prefilter.longest_copy, 0)
                hashes = np.append(hashes[overlap_start:], words.hashes())
                first_word = first_word + overlap_start
                offsets = np.array([0, len(hashes)])
            else:
                hashes = words.hashes()
                first_word = 0
                offsets = words.offsets
            hits = prefilter.hits(hashes, offsets)
            columns = {
                "document": batch["document"][segment.rows],
                "first_word": np.full(len(hits), first_word),
                "words": ragged.to_lists(hashes.view(np.int64), offsets),
                "hits": hits,
            }
            yield pa.record_batch(columns).filter(hits.value_lengths().cast(pa.bool_()))


def _verify_candidates(rules: ContaminationConfig, batches: Batches) -> Batches:
    for batch in batches:
        patterns = ragged.from_lists(batch["pattern"], np.uint64)
        texts = ragged.from_lists(batch["words"], np.uint64)
        pattern_lengths = np.diff(patterns[1])
        matched_rows, edits, start, end = find_matches_within_distance(
            patterns, texts, rules.edits_allowed(pattern_lengths)
        )
        word_offset = batch["first_word"].to_numpy()[matched_rows]
        passthrough = {
            name: batch[name].take(matched_rows)
            for name in ("document", "n_rows", "item")
        }
        span = {"first_word": word_offset + start, "end_word": word_offset + end}
        yield pa.record_batch(
            {
                **passthrough,
                "edits": edits,
                **span,
                "item_words": pattern_lengths[matched_rows],
            }
        )
