"""Split texts of any length into segments that can be processed in bounded memory.

Short texts are batched together. A long text is split at word boundaries into chunks that may
overlap, so that per-chunk counts add up to the count for the whole text.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm import ragged
from tillmart.llm.tasks import SLICE_BYTES
from tillmart.llm.words import TokenizedTexts


class Segment(NamedTuple):
    """The full ``texts`` of ``rows``, or a chunk of one row's text starting at ``first_word``."""

    rows: slice
    texts: pa.Array
    first_word: int


def iter_segments(
    texts: pa.Array, overlap: int = 0, size: int = SLICE_BYTES
) -> Iterator[Segment]:
    """Yield ``texts`` in order, in segments of about ``size`` bytes.

    Each chunk of a long text after the first starts with the last ``overlap`` words of the previous
    chunk, so every n-gram of ``overlap + 1`` words appears in exactly one segment.
    """
    for rows, is_long in iter_row_groups(texts, size):
        if is_long:
            yield from (
                Segment(rows, *chunk) for chunk in parts(texts[rows], overlap, size)
            )
        else:
            yield Segment(rows, texts[rows], 0)


def iter_row_groups(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[slice, bool]]:
    """Yield row slices of about ``size`` bytes, flagging those that are a single oversized text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    is_long = lengths > size
    bounds = ragged.run_offsets(
        ragged.lengths_to_offsets(lengths)[:-1] // size, is_long
    ).tolist()
    return (
        (slice(start, end), bool(is_long[start])) for start, end in pairwise(bounds)
    )


def parts(
    text: pa.Array, overlap: int = 0, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, int]]:
    """Yield zero-copy chunks of a single text, each with the index of its first word."""
    data = ragged.from_bytes(text)[0]
    first_word = 0
    window_size = size
    while len(data) > window_size:
        starts = TokenizedTexts.of_bytes(
            data[:window_size], np.array([0, window_size])
        ).starts
        # The last word in the window may be truncated, so defer it to the next chunk.
        n_consumed = len(starts) - 1 - overlap
        if n_consumed <= overlap:
            window_size *= 2
            continue
        yield _to_string_array(data[: starts[-1]]), first_word
        data = data[starts[n_consumed] :]
        first_word = first_word + n_consumed
        window_size = size
    yield _to_string_array(data), first_word


def split_at_char_boundaries(
    text: pa.Array, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a single text into chunks of about ``size`` bytes at UTF-8 character boundaries."""
    data = ragged.from_bytes(text)[0]
    while len(data):
        end = size
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield _to_string_array(data[:end])
        data = data[end:]


def _to_string_array(data: np.ndarray) -> pa.Array:
    return ragged.to_bytes(data, np.array([0, len(data)]), pa.string())
