"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time."""

from collections.abc import Iterator

import numpy as np

from tillmart.llm import ragged

BITS = 64
_ALL_ONES = np.uint64(2**BITS - 1)
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(BITS + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 16_384


def find_component_roots(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within its bucket.

    Pairs are merged into a union-find forest as they are found, so a dense bucket never has all
    its pairs in memory.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, bucket_offsets, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def find_close_pairs(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that share a bucket and differ in at most ``radius`` bits."""
    planes = _to_bit_planes(fingerprints)
    next_rows = np.arange(1, len(fingerprints) + 1)
    ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    n_blocks = np.where(next_rows < ends, (ends - 1) // BITS - next_rows // BITS + 1, 0)
    all_rows = ragged.parent_indices(n_blocks)
    all_blocks = ragged.concat_ranges(next_rows // BITS, n_blocks)
    for start in range(0, len(all_rows), _COMPARISON_BATCH_SIZE):
        batch = slice(start, start + _COMPARISON_BATCH_SIZE)
        rows, blocks = all_rows[batch], all_blocks[batch]
        start_lane, end_lane = (
            np.clip(bound[rows] - blocks * BITS, 0, BITS) for bound in (next_rows, ends)
        )
        excluded = _LOW_LANE_MASKS[start_lane] | ~_LOW_LANE_MASKS[end_lane]
        active, match_masks = _lanes_within_radius(
            planes, fingerprints[rows], blocks, excluded, radius
        )
        hit, lane = np.nonzero(_unpack_bits(match_masks))
        yield rows[active][hit], blocks[active][hit] * BITS + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``lane`` of ``planes[p, block]`` is bit ``p`` of row ``64 * block + lane``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    columns = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(columns, axis=1, bitorder="little").view("<u8")


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    exceeded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block; return the unpruned query indices and their match masks.

    Each lane's distance is a bit-sliced counter stored across the rows of ``counters``. Counters
    are initialized so that mismatch number ``radius + 1`` overflows into ``exceeded``.
    """
    width = max(radius.bit_length(), 1)
    initial = 2**width - 1 - radius
    counters = np.zeros((width, len(queries)), np.uint64)
    counters[[digit for digit in range(width) if initial >> digit & 1]] = _ALL_ONES
    active = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[p, blocks] ^ (queries >> p & 1) * _ALL_ONES
            for p in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once, so only one carry has to be propagated.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        exceeded = exceeded | carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            can_match = exceeded != _ALL_ONES
            active, queries, blocks = (
                active[can_match],
                queries[can_match],
                blocks[can_match],
            )
            exceeded = exceeded[can_match]
            counters = counters[:, can_match]
    return active, ~exceeded
