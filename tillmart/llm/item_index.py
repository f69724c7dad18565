"""Build a hash index of benchmark items as Spark tables, and find its keys in texts.

An item of up to 64 words is a single *probe*. A longer item is split into equal-sized probes, so
any copy contains at least one probe with no more than its share of the edits. A probe's keys are
sampled from its CGK walks; a probe too short to allow any edit has one key, the hash of its words.

Items that share a prompt template would all collide with every text containing that template. Such
*hot keys* are dropped from the table, and their items are also indexed by *rare n-grams*: one more
disjoint n-gram than the number of edits allowed, so every copy keeps at least one intact. A text
that matches a hot key is then looked up by the rare n-grams around that position. This prunes less
as the number of edits allowed approaches the number of words an item has outside its template.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmart.errors import ConfigurationError
from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.llm import ragged
from tillmart.llm.bit_tables import BitmaskTable, BlockedBloomFilter
from tillmart.llm.edit_distance import MAX_WORDS, CGKHasher, walks_for_recall
from tillmart.llm.tasks import Batches, sanitize_utf8, map_batches, apply_text_udf
from tillmart.llm.words import TokenizedTexts, ngram_hashes, mix64
from tillmart.sources.scratch import stash

# Hit positions are rounded down to cells of this size, so neighbouring windows yield one row.
CELL_WORDS = 32
_WINDOW_BATCH_SIZE = 512
_NGRAM_SIZES = (2, 3, 4)
_FILLER = np.uint64(0x5851F42D4C957F2D)
_KEY_SCHEMA = "key long, item long, item_words long, offset long"
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# The soft hyphen, the joiners and the byte-order mark, which are invisible within a word.
_INVISIBLE_CHARS_PATTERN = r"[\x{AD}\x{200C}\x{200D}\x{2060}\x{FEFF}]"
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for detecting near-copies of benchmark items.

    A copy may differ from its item by word edits up to ``max_edit_percent`` of the item's length.
    Hash tables are added until ``recall`` of the copies with that many random edits are found;
    verbatim copies are always found. A key shared by more than ``bucket_limit`` probes is treated
    as a hot key, which does not reduce recall.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    bucket_limit: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_percent <= 30 and 0 < self.recall < 1):
            raise ConfigurationError(
                "Use 0 to 30 percent of edits and a recall below 1"
            )

    def edits_allowed[T: (int, np.ndarray)](self, n_words: T) -> T:
        """Return the maximum edit distance for a copy of an item with ``n_words`` words."""
        return n_words * self.max_edit_percent // 100


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-cased runs of letters, marks and digits.

    In unspaced scripts, each character is a token. Decomposed accents, ligatures, full-width forms
    and invisible characters are normalized, as they are common in text from PDFs and web pages.
    """
    normalized = [normalize("NFKC", text or "") for text in texts.to_pylist()]
    texts = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), _INVISIBLE_CHARS_PATTERN, ""
    )
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    # Fold sharp s and final sigma, which do not round-trip through upper case.
    texts = pc.replace_substring(pc.replace_substring(texts, "ß", "ss"), "ς", "σ")
    data, offsets = ragged.from_bytes(texts)
    if data.max(initial=0) >= 0xE0:
        data, offsets = ragged.from_bytes(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS_PATTERN, r" \0 ")
        )
    cleaned = data.tobytes().translate(_PUNCTUATION_TO_SPACE)
    return TokenizedTexts.of_bytes(np.frombuffer(cleaned, np.uint8), offsets)


class _WindowHasher:
    """Computes the hash keys of probes and of probe-sized text windows."""

    def __init__(self, rules: ContaminationConfig) -> None:
        worst_case = MAX_WORDS, -(-MAX_WORDS * rules.max_edit_percent // 100)
        n_walks = walks_for_recall(*worst_case, rules.recall, rules.seed)
        self._hasher = CGKHasher(range(n_walks), rules.seed)
        self.rules = rules

    def __call__(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window indices, keys), with one window index per key."""
        is_exact = self.rules.edits_allowed(sizes) == 0
        yield np.flatnonzero(is_exact), _hash_ngrams(
            hashes, starts[is_exact], sizes[is_exact]
        )
        fuzzy_indices = np.flatnonzero(~is_exact)
        for batch_start in range(0, len(fuzzy_indices), _WINDOW_BATCH_SIZE):
            indices = fuzzy_indices[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            keys = self._hasher.keys(hashes, starts[indices], sizes[indices])
            yield np.repeat(indices, keys.shape[1]), keys.ravel()


@dataclass(frozen=True)
class CandidateFilter:
    """Prefilter that tasks use to select candidate keys; at most 64 MB for any benchmark.

    ``runs`` maps an n-gram to a bitmask with bit ``size - 1`` set if a probe of that size contains
    it. ``keys`` is a Bloom filter of all keys, plus the bitwise complement of each hot key. No copy
    exceeds ``longest_copy`` words.
    """

    window_keys: _WindowHasher
    sizes: list[int]
    runs: BitmaskTable
    keys: BlockedBloomFilter
    longest_copy: int

    def hits(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the candidate keys of each text, with their cells, given its word ``hashes``."""
        text_starts = offsets + MAX_WORDS * np.arange(1, len(offsets) + 1)
        padded = np.full(text_starts[-1], _FILLER)
        padded[ragged.concat_ranges(text_starts[:-1], np.diff(offsets))] = hashes
        starts, sizes = self._windows(padded)
        batches = self.window_keys(padded, starts, sizes)
        matches = np.hstack(
            [
                self._known(keys, starts[indices], text_starts)
                for indices, keys in batches
            ]
        )
        hot_matches = matches.compress(
            self.keys.may_hold(~matches[2].view(np.uint64)), axis=1
        )
        rare_matches = self._witnesses(
            padded, text_starts, text_starts[hot_matches[0]] + hot_matches[1]
        )
        text_indices, cells, keys = _deduplicate_columns(
            np.hstack([matches, *rare_matches])
        )
        hits = ragged.to_struct(key=keys, cell=cells)
        return ragged.to_lists(
            hits, np.searchsorted(text_indices, np.arange(len(offsets)))
        )

    def _known(
        self, keys: np.ndarray, starts: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return distinct (text index, cell, key) columns for ``keys`` in the Bloom filter."""
        in_filter = self.keys.may_hold(keys)
        # A window may start in the padding before its text.
        text_indices = np.searchsorted(text_starts, starts[in_filter] + MAX_WORDS) - 1
        cells = (
            (starts[in_filter] - text_starts[text_indices]) // CELL_WORDS * CELL_WORDS
        )
        return _deduplicate_columns(
            np.stack([text_indices, cells, keys[in_filter].view(np.int64)])
        )

    def _witnesses(
        self, hashes: np.ndarray, text_starts: np.ndarray, cells: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the unigram and bigram matches within a copy's length of the ``cells``."""
        radius = self.longest_copy + CELL_WORDS
        bounds = np.clip([cells - radius, cells + radius], 0, len(hashes))
        range_starts, range_ends = ragged.merge_intervals(*bounds)
        starts = ragged.concat_ranges(range_starts, range_ends - range_starts)
        starts = starts[hashes[starts] != _FILLER]
        for size in (1, 2):
            keys = _hash_ngrams(hashes, starts, np.full_like(starts, size))
            yield self._known(keys, starts, text_starts)

    def _windows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of windows sharing enough n-grams with same-sized probes."""
        positions = np.flatnonzero(hashes != _FILLER)
        ngram_matches = (
            {1: (positions, self.runs[hashes[positions]])} if 1 in self.sizes else {}
        )
        for n in _NGRAM_SIZES:
            masks = self.runs[ngram_hashes(hashes, n)[positions]]
            # A longer n-gram can only match where its prefix does.
            positions = positions[masks != 0]
            ngram_matches[n] = positions, masks[masks != 0]
        starts = [self._starts_of(size, ngram_matches) for size in self.sizes]
        sizes = np.repeat(
            np.array(self.sizes, np.int64), [len(group) for group in starts]
        )
        return np.concatenate([positions[:0], *starts]), sizes

    def _starts_of(
        self, size: int, ngram_matches: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return the starts of the windows of ``size`` words that pass the n-gram count filter.

        Each edit removes at most ``n`` of the probe's n-grams from the window over a copy.
        """
        starts = None
        for n in _ngram_sizes_for(size):
            min_hits = size - n + 1 - n * self.window_keys.rules.edits_allowed(size)
            positions, masks = ngram_matches[n]
            hits = positions[masks & np.uint64(1 << (size - 1)) != 0]
            if starts is None:
                earliest = hits[min_hits - 1 :] - (size - n)
                latest = hits[: len(earliest)]
                fits = earliest <= latest
                range_starts, range_ends = ragged.merge_intervals(
                    earliest[fits], latest[fits] + 1
                )
                starts = ragged.concat_ranges(range_starts, range_ends - range_starts)
            hits_start, hits_end = np.searchsorted(
                hits, [starts, starts + size - n + 1]
            )
            if not len(starts := starts[hits_end - hits_start >= min_hits]):
                break
        return starts


class BenchmarkIndex(NamedTuple):
    """The index tables of a benchmark and their candidate filter.

    ``items`` maps each ``item_id`` to its word hashes (``pattern``) and their hash (``item``).
    ``keys`` maps each ``key`` to a word ``offset`` in an ``item`` of ``item_words`` words. Items
    with identical words are indexed once.
    """

    items: DataFrame
    keys: DataFrame
    screen: CandidateFilter


def build_benchmark_index(
    benchmark_df: DataFrame, rules: ContaminationConfig = ContaminationConfig()
) -> BenchmarkIndex:
    """Index every item (item_id, text) that has a word, without collecting items to the driver."""
    pattern = apply_text_udf(_hash_words, "array<long>", sanitize_utf8("text")).alias(
        "pattern"
    )
    non_empty_df = benchmark_df.select(col("item_id").cast("long"), pattern).filter(
        "size(pattern) > 0"
    )
    items_df = stash(with_columns(non_empty_df.distinct(), item="xxhash64(pattern)"))
    unique_items_df = items_df.select("item", "pattern").dropDuplicates(["item"])
    stats_df = items_df.selectExpr("sum(size(pattern))", "max(size(pattern))").fillna(0)
    n_words, max_item_words = stats_df.first()

    window_keys = _WindowHasher(rules)
    keys_df = stash(
        map_batches(
            unique_items_df, partial(_generate_probe_keys, window_keys), _KEY_SCHEMA
        )
    )
    key_counts_df = keys_df.groupBy("key").count()
    hot_keys_df = stash(
        key_counts_df.filter(col("count") > rules.bucket_limit).select("key")
    )
    if not hot_keys_df.isEmpty():
        keys_df = stash(_replace_hot_keys(keys_df, hot_keys_df, unique_items_df, rules))

    ngrams_df = map_batches(
        items_df.select("pattern"), _generate_probe_ngrams, "key long, mask long"
    )
    ngram_table = BitmaskTable.build(ngrams_df, 4 * len(_NGRAM_SIZES) * n_words)
    size_mask = int(np.bitwise_or.reduce(ngram_table.masks))
    sizes = [size for size in range(1, MAX_WORDS + 1) if size_mask >> (size - 1) & 1]
    hot_markers_df = hot_keys_df.selectExpr("explode(array(key, ~key)) AS key")
    key_filter = BlockedBloomFilter.build(keys_df.select("key").union(hot_markers_df))
    longest_copy = max_item_words + rules.edits_allowed(max_item_words)
    candidate_filter = CandidateFilter(
        window_keys, sizes, ngram_table, key_filter, longest_copy
    )
    return BenchmarkIndex(items_df, keys_df, candidate_filter)


def _replace_hot_keys(
    keys_df: DataFrame,
    hot_keys_df: DataFrame,
    items_df: DataFrame,
    rules: ContaminationConfig,
) -> DataFrame:
    hot_items_df = aggregate_by(
        keys_df.join(hot_keys_df, "key"), ["item"], crowd="min(key)"
    )
    # Word frequencies are computed locally in each task, so co-locate items that share a hot key.
    sorted_items_df = items_df.join(hot_items_df, "item").orderBy("crowd", "item")
    rare_keys_df = map_batches(
        sorted_items_df, partial(_generate_rare_ngram_keys, rules), _KEY_SCHEMA
    )
    return keys_df.join(hot_keys_df, "key", "left_anti").union(rare_keys_df)


def _hash_words(texts: pa.Array) -> pa.Array:
    words = plain_words(texts)
    return ragged.to_lists(words.hashes().view(np.int64), words.offsets)


def _ngram_sizes_for(size: int) -> tuple[int, ...]:
    return _NGRAM_SIZES[: size - 1] or (1,)


def _hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    positions = ragged.concat_ranges(np.zeros_like(starts), sizes)
    terms = mix64(
        hashes[np.repeat(starts, sizes) + positions] + positions.astype(np.uint64)
    )
    return ragged.sum_lists(terms, ragged.lengths_to_offsets(sizes), np.uint64)


def _deduplicate_columns(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.take(np.lexsort(matrix[::-1]), axis=1)
    return matrix.take(ragged.run_offsets(*matrix)[:-1], axis=1)


def _compute_probe_spans(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of every probe of the items delimited by ``offsets``."""
    lengths = np.diff(offsets)
    counts = -(-lengths // MAX_WORDS)
    item_indices = ragged.parent_indices(counts)
    probe_indices = ragged.concat_ranges(np.zeros_like(counts), counts)
    start, end = (
        lengths[item_indices] * bound // counts[item_indices]
        for bound in (probe_indices, probe_indices + 1)
    )
    return offsets[item_indices] + start, end - start


def _generate_probe_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        hashes, offsets = ragged.from_lists(batch["pattern"], np.uint64)
        starts, sizes = _compute_probe_spans(offsets)
        masks = np.int64(1) << (sizes - 1)
        for n in (1, *_NGRAM_SIZES):
            counts = np.maximum(sizes - n + 1, 0) * ((sizes == 1) | (n > 1))
            keys = ngram_hashes(hashes, n)[ragged.concat_ranges(starts, counts)]
            yield pa.record_batch(
                {"key": keys.view(np.int64), "mask": np.repeat(masks, counts)}
            )


def _generate_probe_keys(window_keys: _WindowHasher, batches: Batches) -> Batches:
    for batch in batches:
        hashes, offsets = ragged.from_lists(batch["pattern"], np.uint64)
        starts, sizes = _compute_probe_spans(offsets)
        for probe_indices, keys in window_keys(hashes, starts, sizes):
            yield _build_key_batch(batch["item"], offsets, starts[probe_indices], keys)


def _generate_rare_ngram_keys(rules: ContaminationConfig, batches: Batches) -> Batches:
    for batch in batches:
        hashes, offsets = ragged.from_lists(batch["pattern"], np.uint64)
        starts, sizes = find_rarest_ngrams(
            hashes, offsets, rules.edits_allowed(np.diff(offsets)) + 1
        )
        yield _build_key_batch(
            batch["item"], offsets, starts, _hash_ngrams(hashes, starts, sizes)
        )


def find_rarest_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n_required: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of ``n_required`` disjoint unigrams or bigrams per item.

    A binary search minimizes the frequency of the most common n-gram selected for each item.
    """
    unigram_freq = _key_frequencies(hashes)
    bigram_freq = np.append(_key_frequencies(ngram_hashes(hashes, 2)), 0)
    bigram_freq[offsets[1:] - 1] = len(hashes) + 1
    item_indices = ragged.parent_indices(np.diff(offsets))

    def select_disjoint_ngrams(max_freq: np.ndarray) -> np.ndarray:
        """Return the size of the selected n-gram that starts at each word, or 0 if none does."""
        is_unigram = unigram_freq <= max_freq[item_indices]
        is_bigram = (
            (bigram_freq <= max_freq[item_indices])
            & ~is_unigram
            & ~np.roll(is_unigram, -1)
        )
        run_lengths = np.diff(ragged.run_offsets(is_bigram))
        return is_unigram + 2 * (
            is_bigram
            & (ragged.concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0)
        )

    low = np.zeros_like(n_required)
    high = np.full(len(n_required), len(hashes))
    while (high - low > 1).any():
        middle = (low + high) // 2
        has_enough = (
            ragged.counts(select_disjoint_ngrams(middle), offsets) >= n_required
        )
        low = np.where(has_enough, low, middle)
        high = np.where(has_enough, middle, high)

    sizes = select_disjoint_ngrams(high)
    by_rarity = np.lexsort(
        (np.where(sizes == 2, bigram_freq, unigram_freq), sizes == 0, item_indices)
    )
    starts = np.sort(by_rarity[ragged.concat_ranges(offsets[:-1], n_required)])
    return starts, sizes[starts]


def _key_frequencies(keys: np.ndarray) -> np.ndarray:
    _, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[codes]


def _build_key_batch(
    items: pa.Array, offsets: np.ndarray, starts: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    item_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "item": items.take(item_indices),
            "item_words": np.diff(offsets)[item_indices],
            "offset": starts - offsets[item_indices],
        }
    )
