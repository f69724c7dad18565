"""Split each document's token ids into pieces, streaming long documents to bound memory use."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillmart.llm import ragged
from tillmart.llm.segments import iter_row_groups
from tillmart.llm.tasks import Batches
from tillmart.llm.tokenizing import Encoder

ID_DTYPE = np.dtype("<u4")


def iter_token_pieces(
    encoder: Encoder,
    docs: pa.RecordBatch,
    end_id: int,
    capacity: int,
    rest_first: bool = False,
) -> Batches:
    """Tokenize each text, append ``end_id`` and split the ids into pieces of ``capacity`` tokens.

    The remainder comes last, or first if ``rest_first`` is set. Yields batches of doc_id, start,
    length, doc_tokens and the ``ids`` as bytes. Texts that span several encoder portions are
    tokenized twice: once to count tokens and compute the piece boundaries, then to stream the ids.
    """
    for rows, is_long in iter_row_groups(docs["text"], encoder.portion_bytes):
        texts = docs["text"][rows]
        if is_long:
            token_counts = encoder.count(texts) + 1
            stream = (portion.ids for portion in encoder.encode_portions(texts, end_id))
        else:
            ids, token_counts = encoder.encode(texts, end_id)
            stream = [ids]
        doc_indices, starts, lengths = ragged.cut(token_counts, capacity)
        if rest_first:
            ends = starts + (token_counts[doc_indices] - 1) % capacity + 1
            lengths = np.minimum(ends, capacity)
            starts = ends - lengths
        pieces = pa.record_batch(
            {
                "doc_id": docs["doc_id"][rows].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
            }
        )
        for piece_slice, id_bytes in _rechunk_stream(
            stream, ragged.lengths_to_offsets(lengths)
        ):
            yield pieces[piece_slice].append_column("ids", id_bytes)


def _rechunk_stream(
    stream: Iterable[np.ndarray], bounds: np.ndarray
) -> Iterator[tuple[slice, pa.Array]]:
    """Rechunk ids at ``bounds``, yielding the slice and bytes of the pieces each array completes."""
    buffer, first_piece = np.empty(0, ID_DTYPE), 0
    for ids in stream:
        buffer = np.concatenate([buffer, ids], dtype=ID_DTYPE)
        end_piece = (
            int(np.searchsorted(bounds, bounds[first_piece] + len(buffer), "right")) - 1
        )
        offsets = bounds[first_piece : end_piece + 1] - bounds[first_piece]
        yield slice(first_piece, end_piece), ragged.to_bytes(buffer, offsets)
        buffer = buffer[offsets[-1] :]
        first_piece = end_piece
