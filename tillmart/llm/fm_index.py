"""A compressed FM-index over one shard's passages, with vectorized multi-pattern search."""

from typing import NamedTuple

import numpy as np

from tillmart.llm import ragged


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones = ragged.lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return self._words.nbytes + self._ones.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class _WaveletLevel(NamedTuple):
    """All nodes at one depth, concatenated. Shallower leaves occupy the first ``finished`` positions."""

    bits: BitVector
    finished: int
    first_child: int
    shifts: np.ndarray


class WaveletTree:
    """A wavelet tree shaped by Shannon codes, storing a sequence within one bit per symbol of its entropy.

    Symbols must be numbered from 0 in descending order of frequency. Codes then increase with the
    symbols, so a root-to-leaf traversal ends at the position in the sorted sequence.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        frequencies = np.bincount(symbols)
        symbol_offsets = ragged.lengths_to_offsets(frequencies)
        bits_needed = np.frexp(-(-len(symbols) // frequencies) - 1)[1]
        self._lengths = np.maximum(bits_needed, 1).astype(np.uint8)
        self._depth = int(self._lengths[-1])
        self._codes = ragged.lengths_to_offsets(
            1 << (self._depth - self._lengths.astype(np.int64))
        )[:-1]
        self._levels = []
        partitioned_codes = self._codes[symbols]
        for depth in range(self._depth):
            remaining_bits = self._depth - depth - 1
            first_active = np.searchsorted(self._lengths, depth, "right")
            n_finished = int(symbol_offsets[first_active])
            codes = partitioned_codes[n_finished:].copy()
            prefixes = codes >> remaining_bits
            is_right = (prefixes & 1).astype(bool)
            bits = BitVector(is_right)

            children = np.arange(
                self._codes[first_active] >> remaining_bits,
                (self._codes[-1] >> remaining_bits) + 1,
            )
            parent_starts = (
                symbol_offsets[
                    np.searchsorted(self._codes, children >> 1 << (remaining_bits + 1))
                ]
                - n_finished
            )
            start_ranks = np.where(
                children & 1,
                bits.rank(parent_starts),
                parent_starts - bits.rank(parent_starts),
            )
            shifts = (
                symbol_offsets[np.searchsorted(self._codes, children << remaining_bits)]
                - start_ranks
            )
            self._levels.append(
                _WaveletLevel(
                    bits, n_finished, int(children[0]), shifts.astype(np.int32)
                )
            )

            ones_before = ragged.lengths_to_offsets(is_right)[:-1]
            ranks = np.where(is_right, ones_before, np.arange(len(codes)) - ones_before)
            partitioned_codes[ranks + shifts[prefixes - children[0]]] = codes

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        level_bytes = sum(
            level.bits.nbytes + level.shifts.nbytes for level in self._levels
        )
        return level_bytes + self._codes.nbytes + self._lengths.nbytes

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the symbol's rank at each position.

        ``positions`` has one column per symbol and any number of rows.
        """
        order = np.argsort(self._lengths[symbols], kind="stable")
        symbols = symbols[order]
        mapped_positions = positions[:, order]
        codes = self._codes[symbols]
        finished_counts = np.searchsorted(
            self._lengths[symbols], np.arange(self._depth), "right"
        )
        for depth, (level, first_active) in enumerate(
            zip(self._levels, finished_counts, strict=True)
        ):
            if first_active == len(symbols):
                break
            prefixes = codes[first_active:] >> (self._depth - depth - 1)
            level_positions = mapped_positions[:, first_active:] - level.finished
            ones_before = level.bits.rank(level_positions)
            ranks = np.where(prefixes & 1, ones_before, level_positions - ones_before)
            mapped_positions[:, first_active:] = (
                ranks + level.shifts[prefixes - level.first_child]
            )
        result = np.empty_like(mapped_positions)
        result[:, order] = mapped_positions
        return result


class FMIndex:
    """The Burrows-Wheeler transform of a set of passages, stored in a wavelet tree.

    Passage ``p`` is ``symbols[offsets[p]:offsets[p + 1]]``. A passage flagged in ``has_duplicates``
    is stored once but counted twice.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, has_duplicates: np.ndarray
    ) -> None:
        separator = symbols.max(initial=-1) + 1
        text = np.insert(symbols, offsets[1:], separator)
        self._numbers = np.argsort(np.argsort(-np.bincount(text), kind="stable"))
        text = self._numbers[text]
        lengths = np.diff(offsets) + 1
        order = _sort_rotations(text, depth=int(lengths.max()))
        self._size = len(text)
        self._transform = WaveletTree(text[order - 1])
        self._in_copied_passage = BitVector(np.repeat(has_duplicates, lengths)[order])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_count: int = 1,
    ) -> np.ndarray:
        """Return the longest suffix length of each ``symbols[start:end]`` with at least ``min_count`` matches.

        Backward search is vectorized across all spans, and each span is dropped once its match ends.
        """
        match_lengths = np.zeros(len(ends), np.int64)
        active_spans = np.flatnonzero(ends > starts)
        intervals = np.repeat([[0], [self._size]], len(active_spans), axis=1)
        length = 0
        while len(active_spans):
            length += 1
            position = ends[active_spans] - length
            intervals = self._transform.sorted_places(
                self._numbers[symbols[position]], intervals
            )
            weighted_start, weighted_end = intervals + self._in_copied_passage.rank(
                intervals
            )
            is_match = weighted_end - weighted_start >= min_count
            match_lengths[active_spans[is_match]] = length
            can_extend = is_match & (position > starts[active_spans])
            active_spans = active_spans[can_extend]
            intervals = intervals[:, can_extend]
        return match_lengths


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Argsort the rotations of ``text`` by their first ``depth`` symbols, using generalized prefix doubling."""
    ranks, prefix_length = text, 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = 63 // rank_bits
        keys = ranks.astype(np.int64)
        for part in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -part * prefix_length)
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks = np.empty_like(keys)
        ranks[order] = ragged.parent_indices(np.diff(ragged.run_offsets(keys[order])))
