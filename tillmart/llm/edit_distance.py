"""Locality-sensitive hashing and exact search for word-level edit distance."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np

from tillmart.llm.words import ngram_hashes, mix64

MAX_WORDS = 64
_STEPS_PER_WORD = 2
_TABLES_PER_WALK = 8
_SAMPLES_PER_TABLE = 3
_EXTRA_WALKS = 4
_CALIBRATION_TRIALS = 1000
_PAIR_BATCH_SIZE = 1024

type Ragged = tuple[np.ndarray, np.ndarray]


class CGKHasher:
    """Computes bit-sampling LSH keys over CGK embeddings of word sequences.

    At each step, a walk emits the word at its cursor, then advances or stays based on a random bit
    derived from the step and that word. Walks over similar sequences realign after an edit, so a
    small edit distance maps to a small Hamming distance. Each key combines a few sampled steps.
    """

    def __init__(self, walks: range, seed: int) -> None:
        rngs = [np.random.default_rng([seed, walk]) for walk in walks]
        n_steps = MAX_WORDS * _STEPS_PER_WORD
        sample_shape = (_TABLES_PER_WALK, _SAMPLES_PER_TABLE)
        self._coins = (
            np.array([rng.integers(0, 2**64, n_steps, np.uint64) for rng in rngs]) | 1
        )
        self._sampled = np.array([rng.random(sample_shape) for rng in rngs])

    def keys(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return LSH keys with one row per window of word ``hashes`` and one column per hash table."""
        positions = np.arange(MAX_WORDS + 1)
        words = hashes.take(starts[:, None] + positions, mode="clip")
        words = np.where(positions < lengths[:, None], words, np.uint64(0)).ravel()
        # Padding is 0, so its random bit is always 0 and the cursor never advances past it.
        rows = np.arange(len(starts))
        walks = np.arange(len(self._coins))
        cursors = np.repeat(rows[:, None] * len(positions), len(walks), axis=1)
        cursor_history = np.empty(
            (lengths.max() * _STEPS_PER_WORD, *cursors.shape), np.int32
        )
        for step in range(len(cursor_history)):
            cursor_history[step] = cursors
            cursors += (words[cursors] * self._coins[:, step]).view(np.int64) < 0

        tables = np.arange(len(walks) * _TABLES_PER_WALK).reshape(len(walks), -1)
        lengths = lengths[:, None, None]
        keys = (tables * len(positions) + lengths).astype(np.uint64)
        for fractions in np.moveaxis(self._sampled, -1, 0):
            steps = (fractions * lengths * _STEPS_PER_WORD).astype(np.int64)
            keys = mix64(
                keys + words[cursor_history[steps, rows[:, None, None], walks[:, None]]]
            )
        return keys.reshape(len(starts), -1)


@cache
def walks_for_recall(length: int, edits: int, recall: float, seed: int) -> int:
    """Estimate the number of walks needed to reach ``recall`` on copies with random ``edits``."""
    rng = np.random.default_rng(seed)
    originals = rng.integers(1, 2**64, (_CALIBRATION_TRIALS, length), np.uint64)
    copies = np.array(
        [_apply_random_edits(row.tolist(), edits, rng) for row in originals], np.uint64
    )
    missed = np.arange(_CALIBRATION_TRIALS)
    n_walks = 0
    while len(missed) > (1 - recall) * _CALIBRATION_TRIALS:
        hasher = CGKHasher(range(n_walks, n_walks + _EXTRA_WALKS), seed)
        windows = missed * length, np.full(len(missed), length)
        collisions = hasher.keys(originals.ravel(), *windows) == hasher.keys(
            copies.ravel(), *windows
        )
        missed = missed[~collisions.any(axis=1)]
        n_walks = n_walks + _EXTRA_WALKS
    return n_walks


def _apply_random_edits(
    words: list[int], edits: int, rng: np.random.Generator
) -> list[int]:
    """Randomly edit ``words``, then truncate or pad with random words to the original length."""
    length = len(words)
    random_words = rng.integers(1, 2**64, 2 * edits, np.uint64).tolist()
    for edit_type in rng.integers(3, size=edits):
        n_removed, n_added = ((1, 1), (1, 0), (0, 1))[edit_type]
        position = rng.integers(len(words))
        words[position : position + n_removed] = [random_words.pop()] * n_added
    return (words + random_words)[:length]


def find_matches_within_distance(
    patterns: Ragged, texts: Ragged, max_edits: np.ndarray
) -> np.ndarray:
    """Compute ``best_match`` for many pattern/text pairs, keeping matches within ``max_edits``.

    ``patterns`` and ``texts`` each hold word hashes and their offsets. Returns four rows: the
    indices of the matching pairs, their edit distances, starts and ends. Patterns that fit in a
    machine word are searched in vectorized batches, and longer ones individually.
    """
    pattern_lengths = np.diff(patterns[1])
    results = np.stack(
        [
            np.arange(len(pattern_lengths)),
            max_edits + 1,
            pattern_lengths,
            pattern_lengths,
        ]
    )
    short_pairs = np.flatnonzero(pattern_lengths <= MAX_WORDS)
    for batch_start in range(0, len(short_pairs), _PAIR_BATCH_SIZE):
        pairs = short_pairs[batch_start : batch_start + _PAIR_BATCH_SIZE]
        results[1:, pairs] = _match_short_patterns(patterns, texts, pairs)
    for pair in np.flatnonzero(pattern_lengths > MAX_WORDS):
        pattern, text = (
            values[offsets[pair] : offsets[pair + 1]]
            for values, offsets in (patterns, texts)
        )
        # Prefilter on bigrams: each edit changes at most two of the pattern's bigrams.
        missing_bigrams = np.isin(
            ngram_hashes(pattern, 2), ngram_hashes(text, 2), invert=True
        ).sum()
        if missing_bigrams <= 2 * max_edits[pair]:
            results[1:, pair] = best_match(pattern.tolist(), text.tolist())
    return results.compress(results[1] <= max_edits, axis=1)


def best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``text`` closest to ``pattern``.

    Ties are broken by earliest end, then by shortest span.
    """
    edits, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[:end][::-1][: len(pattern) + edits]
    )
    return edits, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    distances = _myers_distances(
        len(pattern), (word_masks.get(word, 0) for word in text)
    )
    return min((edits, end) for end, edits in enumerate(distances))


def _match_short_patterns(
    patterns: Ragged, texts: Ragged, pairs: np.ndarray
) -> list[np.ndarray]:
    (pattern_words, pattern_offsets), (text_words, text_offsets) = patterns, texts
    pattern_starts = pattern_offsets[pairs]
    pattern_lengths = pattern_offsets[pairs + 1] - pattern_offsets[pairs]
    text_starts = text_offsets[pairs]
    text_lengths = text_offsets[pairs + 1] - text_offsets[pairs]

    def find_best_ends(
        pattern_pos: np.ndarray,
        text_pos: np.ndarray,
        scan_lengths: np.ndarray,
        step: int,
    ) -> Ragged:
        # Patterns and texts use different padding values so that padding never matches.
        rows = _gather_padded(
            pattern_words, pattern_pos, pattern_lengths, step * np.arange(MAX_WORDS), 0
        )
        columns = _gather_padded(
            text_words, text_pos, scan_lengths, step * np.arange(scan_lengths.max()), 1
        ).T
        masks = (
            np.packbits(rows == column[:, None], bitorder="little")
            for column in columns
        )
        distance_iter = _myers_distances(
            pattern_lengths.astype(np.uint64), (mask.view("<u8") for mask in masks)
        )
        distances = np.array(list(distance_iter), np.int64)
        return distances.min(axis=0), distances.argmin(axis=0)

    edits, ends = find_best_ends(pattern_starts, text_starts, text_lengths, 1)
    _, match_lengths = find_best_ends(
        pattern_starts + pattern_lengths - 1,
        text_starts + ends - 1,
        np.minimum(ends, pattern_lengths + edits),
        -1,
    )
    return [edits, ends - match_lengths, ends]


def _gather_padded(
    values: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    steps: np.ndarray,
    padding: int,
) -> np.ndarray:
    gathered = values.take(starts[:, None] + steps, mode="clip")
    return np.where(np.abs(steps) < lengths[:, None], gathered, np.uint64(padding))


def _myers_distances[T: (int, np.ndarray)](
    pattern_length: T, match_masks: Iterable[T]
) -> Iterator[T]:
    """Yield the edit distance of the best span ending at each text position (Myers's algorithm).

    ``match_masks`` has one bitmask per text word, marking its positions in the pattern. Each column
    of the dynamic programming matrix is stored as bit vectors of positive and negative vertical
    deltas, in Python integers or uint64 arrays.
    """
    last_bit = pattern_length - 1
    vert_pos = column_mask = (2 << last_bit) - 1
    vert_neg, edits = 0, pattern_length
    yield edits
    for match_mask in match_masks:
        match_or_neg = match_mask | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & column_mask
        horiz_neg = vert_pos & diag_zero
        edits = edits + (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & column_mask
        vert_neg = horiz_pos << 1 & diag_zero & column_mask
        yield edits
