"""Substring deduplication: remove every word sequence that occurs more than once in the corpus.

Querying every shard's index with every document would be quadratic in the corpus size, so the data
is partitioned by content. A window's *anchor* is the minimum hash of its shorter word n-grams, and
consecutive windows with the same anchor form a *passage*. Identical windows have the same anchor
and land in the same shard, whose FM-index finds the repeats. Passages are shuffled as 128 bits of
hashes until their anchor is known to occur twice, and even then only one copy of each passage
carries its text. Anchors in boilerplate would cause skew by collecting many distinct passages, so
for these *crowded* anchors each window becomes its own passage, anchored by a second hash of the
window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from tillmart.errors import ConfigurationError
from tillmart.functions.sql import aggregate_by
from tillmart.llm import ragged
from tillmart.llm.bit_tables import BlockedBloomFilter
from tillmart.llm.fm_index import FMIndex
from tillmart.llm.keys import DOCUMENT_KEY_TYPE, document_key, with_document_key
from tillmart.llm.segments import Segment, iter_segments
from tillmart.llm.tasks import Batches, map_batches, apply_text_udf, rebatch_by_key
from tillmart.llm.words import TokenizedTexts, ngram_hashes, mix64
from tillmart.sources.scratch import stash

_PASSAGE_KEY = ["anchor", "digest"]
_PASSAGE_SCHEMA = f"""
    document {DOCUMENT_KEY_TYPE}, first_word int, n_words int,
    anchor long, digest long, uses int, crowded boolean
"""
_DEDUP_RESULT_TYPE = """struct<
    text: string, n_words: long, n_removed: long,
    removed: array<struct<first_word: long, end_word: long>>
>"""


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``window_words`` is the minimum length of a repeat. The other settings affect only the execution
    plan, not the result. ``anchor_words`` is the length of the n-grams hashed to choose anchors.
    An anchor with more than ``passages_per_anchor`` distinct passages is treated as crowded,
    regardless of corpus size. Each FM-index holds about ``passages_per_index`` passages.
    """

    window_words: int = 35
    anchor_words: int = 12
    passages_per_anchor: int = 128
    passages_per_index: int = 8192

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window_words:
            raise ConfigurationError("anchor_words must lie between 1 and window_words")


def remove_repeated_substrings(
    docs: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs elsewhere, even in the same text.

    Returns one row per input row: doc_id, the remaining ``text``, n_words, n_removed and the
    ``removed`` word spans. Repeats are detected on the original input, so every occurrence is
    removed, and duplicate rows count as copies of each other. Null text stays null and has zero
    words; rows with a null id are kept. Long texts are processed in segments without truncation.
    Only doc_id and text are read, and empty input gives an empty result.
    """
    with_spans_df = _with_repeated_spans(docs.select("doc_id", "text"), rules)
    return with_spans_df.select(
        "row.doc_id", _deduplicated_text_column().alias("cut")
    ).select("doc_id", "cut.*")


def remove_repeats(
    docs: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as ``remove_repeated_substrings`` does, preserving the other columns.

    Documents that lose all their words are dropped. Remaining words keep their trailing whitespace.
    """
    deduped_df = _with_repeated_spans(docs, rules).select(
        "row", _deduplicated_text_column().alias("cut")
    )
    retained_df = deduped_df.filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    updated_df = retained_df.select(
        col("row").withField("text", col("cut.text")).alias("row")
    )
    return updated_df.select("row.*")


def _with_repeated_spans(docs: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Return each input ``row`` with the ``spans`` of its repeated words, which may overlap."""
    candidates = _find_candidate_passages(docs, rules)
    # Both joins use the same columns of ``keyed_df``, so the text is shuffled only once.
    keyed_df = with_document_key(docs)
    passages_df = map_batches(
        keyed_df.join(_passages_to_index(candidates), "document"),
        partial(_attach_passage_text, rules),
        "anchor long, digest long, has_copies boolean, passage string",
    )
    intervals_df = map_batches(
        passages_df.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_search_repeats, rules),
        "anchor long, digest long, start long, end long",
    )
    # Spans starting within one window of each other overlap, so merge them to keep the lists small.
    merged_df = aggregate_by(
        candidates.join(intervals_df, _PASSAGE_KEY),
        ["document", f"(first_word + start) div {rules.window_words} AS nearby"],
        start="min(first_word + start)",
        end="max(first_word + end)",
    )
    spans_df = aggregate_by(
        merged_df, ["document"], spans="collect_list(struct(start, end))"
    )
    return keyed_df.join(spans_df, "document", "left")


def _find_candidate_passages(docs: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Return the positions and hashes of passages whose anchor occurs more than once."""

    def scan_passages(crowded_anchors: BlockedBloomFilter | None) -> DataFrame:
        generate = partial(
            _generate_passages,
            rules,
            docs.sparkSession.sparkContext.broadcast(crowded_anchors),
        )
        return map_batches(
            docs.select(document_key(), "text"), generate, _PASSAGE_SCHEMA
        )

    # Identical passages are indexed once, so only distinct ones count toward a crowded anchor.
    distinct_df = aggregate_by(scan_passages(None), _PASSAGE_KEY, uses="sum(uses)")
    anchor_counts_df = aggregate_by(
        distinct_df, ["anchor"], all_uses="sum(uses)", n_passages="count(*)"
    )
    shared_anchors_df = stash(anchor_counts_df.filter("all_uses > 1").drop("all_uses"))
    crowded_anchors_df = shared_anchors_df.filter(
        col("n_passages") > rules.passages_per_anchor
    )
    # The Bloom filter has a bounded size. False positives only add rows.
    passages_df = scan_passages(
        BlockedBloomFilter.build(crowded_anchors_df.selectExpr("anchor AS key"))
    )
    candidates_df = passages_df.join(shared_anchors_df, "anchor", "left").filter(
        "crowded OR n_passages IS NOT NULL"
    )
    return stash(candidates_df.drop("uses", "n_passages"))


def _passages_to_index(candidates: DataFrame) -> DataFrame:
    """Deduplicate the candidate passages and group them by the document they first occur in."""
    distinct_df = candidates.groupBy(*_PASSAGE_KEY, "crowded").agg(
        (count("*") > 1).alias("has_copies"),
        F.min(struct("document", "first_word", "n_words")).alias("place"),
    )
    # A window anchored by its own hash can only match exact copies, so skip it if it has none.
    by_document = distinct_df.filter("has_copies OR NOT crowded").groupBy(
        "place.document"
    )
    passage_struct = struct(
        *_PASSAGE_KEY, "has_copies", "place.first_word", "place.n_words"
    )
    return by_document.agg(collect_list(passage_struct).alias("wanted"))


def _iter_word_segments(
    texts: pa.Array, rules: SubstringDedupConfig
) -> Iterator[tuple[Segment, TokenizedTexts]]:
    """Yield tokenized segments of ``texts``, overlapped so that each window is in exactly one."""
    for segment in iter_segments(texts, overlap=rules.window_words - 1):
        yield segment, TokenizedTexts.of(segment.texts)


def _generate_passages(
    rules: SubstringDedupConfig, crowded_anchors: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        for segment, words in _iter_word_segments(batch["text"], rules):
            text_indices, first_words, content_columns = _split_into_passages(
                words, crowded_anchors.value, rules
            )
            position_columns = {
                "document": batch["document"][segment.rows].take(text_indices),
                "first_word": (segment.first_word + first_words).astype(np.int32),
            }
            yield pa.record_batch(position_columns | content_columns)


def _split_into_passages(
    words: TokenizedTexts,
    crowded_anchors: BlockedBloomFilter | None,
    rules: SubstringDedupConfig,
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return each passage's text index, its word offset in that text, and its content columns."""
    grams_per_window = rules.window_words - rules.anchor_words + 1
    gram_hashes = mix64(ngram_hashes(words.hashes(), rules.anchor_words))
    window_starts, text_indices = words.window_starts(rules.window_words)
    anchors = _sliding_minimum(gram_hashes, grams_per_window)[window_starts]
    run_offsets = ragged.run_offsets(anchors, text_indices)
    anchors = anchors[run_offsets[:-1]]
    is_crowded = (
        crowded_anchors.may_hold(anchors)
        if crowded_anchors
        else np.zeros(len(anchors), bool)
    )
    # Only periodic text has the same anchor for more than ``grams_per_window`` consecutive windows.
    run_ids, offsets_in_run, n_windows = ragged.cut(
        np.diff(run_offsets), np.where(is_crowded, 1, grams_per_window)
    )
    first_windows = run_offsets[run_ids] + offsets_in_run
    anchors = anchors[run_ids]
    is_crowded = is_crowded[run_ids]
    first_words = window_starts[first_windows]
    n_words = n_windows + rules.window_words - 1

    def hash_passages(seeds: np.ndarray, selection: np.ndarray | slice) -> np.ndarray:
        starts = first_words[selection]
        last_offsets = n_words[selection] - rules.anchor_words
        for offset in range(
            0, grams_per_window + rules.window_words, rules.anchor_words
        ):
            seeds = mix64(
                seeds + gram_hashes[starts + np.minimum(offset, last_offsets)]
            )
        return seeds

    anchors[is_crowded] = hash_passages(anchors[is_crowded], is_crowded)
    # A passage containing a window twice is periodic, so the last n-gram of its first window recurs.
    last_grams = gram_hashes[window_starts + grams_per_window - 1]
    matches_first_window = last_grams == np.repeat(last_grams[first_windows], n_windows)
    content_columns = {
        "n_words": n_words.astype(np.int32),
        "anchor": anchors.view(np.int64),
        "digest": hash_passages(n_words.astype(np.uint64), slice(None)).view(np.int64),
        "uses": ragged.sum_lists(
            matches_first_window, ragged.lengths_to_offsets(n_windows), np.int32
        ),
        "crowded": is_crowded,
    }
    return (
        text_indices[first_windows],
        first_words - words.offsets[text_indices[first_windows]],
        content_columns,
    )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _attach_passage_text(rules: SubstringDedupConfig, batches: Batches) -> Batches:
    """Extract the text of each passage listed in the ``wanted`` column."""
    last_hash = None
    for batch in batches:
        # Duplicate rows are adjacent and list the same passages, so keep only the first.
        hashes = batch["document"].field("text_hash").to_pylist()
        batch = batch.filter(
            [
                current != previous
                for previous, current in pairwise([last_hash, *hashes])
            ]
        )
        texts, last_hash = batch["row"].field("text"), hashes[-1]
        for segment, words in _iter_word_segments(texts, rules):
            passage_lists = batch["wanted"][segment.rows]
            passages = pa.RecordBatch.from_struct_array(passage_lists.flatten())
            starts = np.repeat(
                words.offsets[:-1], passage_lists.value_lengths().to_numpy()
            )
            starts += passages["first_word"].to_numpy() - segment.first_word
            n_words = passages["n_words"].to_numpy()
            in_segment = (starts >= 0) & (starts + n_words <= words.offsets[-1])
            excerpts = words.excerpts(starts[in_segment], n_words[in_segment])
            segment_passages = passages.select([*_PASSAGE_KEY, "has_copies"]).filter(
                in_segment
            )
            yield segment_passages.append_column("passage", excerpts)


def _search_repeats(rules: SubstringDedupConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "anchor", rules.passages_per_index):
        words = TokenizedTexts.of(batch["passage"])
        has_copies = batch["has_copies"].to_numpy(zero_copy_only=False)
        passage_indices, starts, ends = _find_repeated_intervals(
            words, has_copies, rules.window_words
        )
        matches = batch.select(_PASSAGE_KEY).take(passage_indices)
        yield matches.append_column("start", pa.array(starts)).append_column(
            "end", pa.array(ends)
        )


def _find_repeated_intervals(
    words: TokenizedTexts, has_copies: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find repeats of at least ``threshold`` words by querying the passages' own FM-index.

    Returns the passage index, start and end of each repeated interval.
    """
    symbols = words.symbols()
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    index = FMIndex(symbols, words.offsets, has_copies)
    # Windows inside a passage's longest repeated suffix (often all of them) need no further query.
    suffix_lengths = index.matching_statistics(symbols, starts, ends, min_count=2)
    n_pending = words.counts - np.maximum(suffix_lengths, threshold)
    parents = ragged.parent_indices(n_pending)
    pending_ends = ragged.concat_ranges(starts + threshold, n_pending)
    pending_lengths = index.matching_statistics(
        symbols, starts[parents], pending_ends, min_count=2
    )

    match_lengths = np.concatenate([suffix_lengths, pending_lengths])
    is_repeat = match_lengths >= threshold
    passage_indices = np.concatenate([np.arange(len(ends)), parents])[is_repeat]
    match_ends = (
        np.concatenate([ends, pending_ends])[is_repeat] - starts[passage_indices]
    )
    return _merge_spans(
        passage_indices, match_ends - match_lengths[is_repeat], match_ends
    )


def _merge_spans(
    texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping word spans per text and return sorted text indices, starts and ends."""
    stride = int(ends.max(initial=0)) + 1
    starts, ends = ragged.merge_intervals(
        texts * stride + starts, texts * stride + ends
    )
    return starts // stride, starts % stride, ends % stride


def _deduplicated_text_column() -> Column:
    return apply_text_udf(_remove_spans, _DEDUP_RESULT_TYPE, "row.text", "spans")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    bounds = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    text_indices = ragged.parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    text_indices, starts, ends = _merge_spans(text_indices, *bounds)
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    (n_words, n_bytes), buffer = np.zeros((2, len(texts)), np.int64), bytearray()
    for rows, segment_texts, first_word in iter_segments(texts):
        words = TokenizedTexts.of(segment_texts)
        span_slice = slice(span_offsets[rows.start], span_offsets[rows.stop])
        local_spans = (
            text_indices[span_slice] - rows.start,
            starts[span_slice] - first_word,
            ends[span_slice] - first_word,
        )
        data, lengths = _bytes_outside_spans(words, *local_spans)
        buffer += data.data
        n_words[rows] += words.counts
        n_bytes[rows] += lengths
    deduped_texts = ragged.to_bytes(
        np.frombuffer(buffer, np.uint8), ragged.lengths_to_offsets(n_bytes), pa.string()
    )
    return ragged.to_struct(
        text=(
            pc.if_else(texts.is_valid(), deduped_texts, None)
            if texts.null_count
            else deduped_texts
        ),
        n_words=n_words,
        n_removed=ragged.sum_lists(ends - starts, span_offsets),
        removed=ragged.to_lists(
            ragged.to_struct(first_word=starts, end_word=ends), span_offsets
        ),
    )


def _bytes_outside_spans(
    words: TokenizedTexts, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes outside the word spans and their count per text.

    Spans that extend beyond their text are clipped.
    """
    word_starts = np.append(words.starts, len(words.data))

    def to_byte_offsets(word_positions: np.ndarray) -> np.ndarray:
        word_indices = words.offsets[texts] + np.clip(
            word_positions, 0, words.counts[texts]
        )
        return np.minimum(word_starts[word_indices], words.byte_offsets[texts + 1])

    byte_starts = to_byte_offsets(starts)
    byte_ends = to_byte_offsets(ends)
    bounds = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), word_starts[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(texts, np.arange(len(words.offsets)))
    n_removed_bytes = ragged.sum_lists(byte_ends - byte_starts, span_offsets)
    return words.data[keep_mask], np.diff(words.byte_offsets) - n_removed_bytes
