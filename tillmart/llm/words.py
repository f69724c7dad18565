"""Vectorized word splitting and hashing on UTF-8 bytes, without creating Python strings."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from tillmart.llm import ragged

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``size`` hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:n_windows].copy()
    for shift in range(1, size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[shift : shift + n_windows]
    return ngrams


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and the words of text ``t`` start at ``offsets[t]``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.of_bytes(*ragged.from_bytes(texts))

    @classmethod
    def of_bytes(cls, data: np.ndarray, byte_offsets: np.ndarray) -> Self:
        """Split texts given as a flat byte buffer and per-text offsets."""
        in_word = np.zeros(len(data) + 2, bool)
        np.logical_not(is_whitespace(data), out=in_word[1:-1])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``size``-word window within a text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return ragged.concat_ranges(
            self.offsets[:-1], n_windows
        ), ragged.parent_indices(n_windows)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.data)
        first_block = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def as_array(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = ragged.lengths_to_offsets(self.ends - self.starts)
        return ragged.to_bytes(
            self.data[~is_whitespace(self.data)], offsets, pa.string()
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words, returning one integer code per word."""
        return self.as_array().dictionary_encode().indices.to_numpy()

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        offsets = ragged.lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], 0x20, np.uint8)
        data[in_word] = self.data[~is_whitespace(self.data)]
        return data, offsets

    def excerpts(self, first_word: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Extract ``n_words`` words from each ``first_word`` index, preserving inner whitespace."""
        lengths = self.ends[first_word + n_words - 1] - self.starts[first_word]
        data = self.data.data
        spans = zip(self.starts[first_word].tolist(), lengths.tolist(), strict=True)
        joined = b"".join([data[start : start + length] for start, length in spans])
        offsets = ragged.lengths_to_offsets(lengths)
        return ragged.to_bytes(np.frombuffer(joined, np.uint8), offsets, pa.string())
