"""XXH64 hashing of many spans of a byte array, vectorized over spans of equal length."""

from itertools import pairwise

import numpy as np
from xxhash import xxh64_intdigest

from tillmart.llm import ragged
from tillmart.llm.words import sliding_uint64

# The five primes from the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32
# Scalar hashing is faster for spans of _LONG bytes or more, or if fewer than _FEW share a length.
_LONG, _FEW = 255, 128


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``."""
    lengths = np.minimum(ends - starts, _LONG).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    uint64_view = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for run_start, run_end in pairwise(ragged.run_offsets(lengths[order]).tolist()):
        indices = order[run_start:run_end]
        length = int(lengths[order[run_start]])
        if length < _LONG and len(indices) >= _FEW:
            hashes[indices] = _xxh64_fixed_length(
                uint64_view, starts[indices], length, seed
            )
        else:
            spans = zip(starts[indices].tolist(), ends[indices].tolist(), strict=True)
            hashes[indices] = [
                xxh64_intdigest(data[start:end], seed) for start, end in spans
            ]
    return hashes


def _xxh64_fixed_length(
    uint64_view: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def init_accumulator(addend: int) -> np.ndarray:
        return np.array([(seed + addend) % 2**64], np.uint64)

    stripes_end = length - length % _STRIPE_BYTES
    state = init_accumulator(_P5)
    if stripes_end:
        lanes = [init_accumulator(addend) for addend in (_P1 + _P2, _P2, 0, -_P1)]
        for offset in range(0, stripes_end, 8):
            lanes[offset // 8 % 4] = _round(
                lanes[offset // 8 % 4], uint64_view[starts + offset]
            )
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _round(0, lane)) * _P1 + _P4
    state = state + length
    for offset in range(stripes_end, length - 7, 8):
        state = (
            _rotate_left(state ^ _round(0, uint64_view[starts + offset]), 27) * _P1
            + _P4
        )
    if tail_length := length % 8:
        tail = uint64_view[starts + length - tail_length]
        if tail_length >= 4:
            state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
            tail = tail >> 32
        for _ in range(tail_length % 4):
            state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
            tail = tail >> 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _round(lane: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(lane + values * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
