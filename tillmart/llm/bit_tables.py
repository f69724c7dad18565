"""Probabilistic sketches of hash keys, at most 32 MB each, that tasks use to prefilter rows.

A sketch may return false positives, more often as it fills up, but never false negatives. It can
therefore save work without changing any result.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tillmart.functions.sql import aggregate_by

_FEWEST_SLOT_BITS, _MOST_SLOT_BITS = 14, 22
# The Bloom filter sets four bits per key, each indexed by the six key bits at one of these offsets.
_BIT_CHOICES = (40, 46, 52, 58)


@dataclass(frozen=True)
class BitmaskTable:
    """A hash table whose slots hold the bitwise OR of the 64-bit masks of their keys."""

    masks: np.ndarray

    @classmethod
    def build(cls, df: DataFrame, n_keys: int) -> Self:
        """Build a table sized for about ``n_keys`` keys from the ``key`` and ``mask`` columns."""
        slot_bits = min(max(n_keys.bit_length(), _FEWEST_SLOT_BITS), _MOST_SLOT_BITS)
        masks = np.zeros(2**slot_bits, np.int64)
        merged = aggregate_by(
            df, [f"key & {len(masks) - 1} AS slot"], mask="bit_or(mask)"
        ).toArrow()
        masks[merged["slot"].to_numpy()] = merged["mask"].to_numpy()
        return cls(masks.view(np.uint64))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.masks[keys.view(np.int64) & (len(self.masks) - 1)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A blocked Bloom filter of 64-bit hashes."""

    table: BitmaskTable

    @classmethod
    def build(cls, keys: DataFrame) -> Self:
        """Build a filter from the ``key`` column. ``keys`` is read twice, so materialize it first."""
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(key, {offset}) & 63))"
            for offset in _BIT_CHOICES
        )
        key_masks = keys.selectExpr("key", f"{' | '.join(bit_exprs)} AS mask")
        return cls(BitmaskTable.build(key_masks, keys.count()))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned key for membership. False means the key is definitely absent."""
        masks = self.table[keys]
        all_bits_set = np.uint64(1)
        for offset in _BIT_CHOICES:
            all_bits_set = all_bits_set & masks >> (
                keys >> np.uint64(offset) & np.uint64(63)
            )
        return all_bits_set.astype(bool)
