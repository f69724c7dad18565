"""Batch tokenization with a per-process cache of the token ids of each distinct word."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillmart.errors import ConfigurationError, MissingInputError
from tillmart.llm import ragged, worker_memory
from tillmart.llm.byte_ranks import compatible_text_mask, build_rank_encoding
from tillmart.llm.segments import iter_row_groups
from tillmart.llm.words import is_whitespace

# Larger slices deduplicate more words and amortize the cache scan, which runs once per slice.
TOKEN_SLICE_BYTES = 8 * 1024**2
_CACHE_BYTES = 48 * 1024**2
# Re-encoding a rare word with rank-based BPE is cheaper than scanning its cache entry every slice.
_CACHE_BYTES_WITH_RANKS = 16 * 1024**2
_CHUNKS_PER_CALL = 256
_SEARCH_BLOCK_BYTES = 64 * 1024
# Rank-based BPE takes quadratic time in the word length.
_MAX_RANK_ENCODE_BYTES = 256


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read the JSON of a ``tokenizers`` file in ``directory`` (default: ``TOKENIZER_DIR``).

    The JSON is shipped with the job, so executors do not need a copy of the file.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    if not (path := Path(directory, name)).is_file():
        raise MissingInputError(f"There is no tokenizer at {path}")
    return path.read_text(encoding="utf-8")


class Chunks(NamedTuple):
    """Dictionary-encoded chunks of a batch of texts.

    Text ``t`` consists of the chunks ``order[offsets[t]:offsets[t + 1]]``, which index ``ids``.
    """

    ids: pa.ListArray
    order: np.ndarray
    offsets: np.ndarray

    def token_counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return ragged.sum_lists(
            self.ids.value_lengths().to_numpy()[self.order], self.offsets
        )


class ChunkCache:
    """Splits texts into chunks (words with their leading space) and caches their token ids.

    ``encode`` maps an array of chunks to an array of token id lists. There is no eviction:
    frequent words tend to appear early, so a full cache simply stops growing.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._full_bytes = max_bytes
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def split(self, texts: pa.Array) -> Chunks:
        """Split ``texts`` into chunks with their token ids. A null text has no chunks."""
        data, text_offsets = ragged.from_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        # Trailing whitespace must not be attached to the first word of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        dict_array = ragged.to_bytes(
            data, chunk_offsets, pa.string()
        ).dictionary_encode()

        dict_indices = pc.index_in(self._chunks, dict_array.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        new_chunks = dict_array.dictionary.take(misses)
        new_ids = self._encode(new_chunks)
        ids = pa.concat_arrays([self._ids.filter(dict_indices.is_valid()), new_ids])
        if self._chunks.nbytes + self._ids.nbytes < self._full_bytes:
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, new_ids])

        id_rows = np.empty(len(ids), np.int32)
        id_rows[np.concatenate([hits, misses])] = np.arange(len(ids))
        return Chunks(
            ids,
            id_rows[dict_array.indices.to_numpy()],
            np.searchsorted(chunk_offsets, text_offsets),
        )

    def count(
        self, texts: pa.Array, slice_bytes: int = TOKEN_SLICE_BYTES
    ) -> np.ndarray:
        """Count the tokens in each text, using memory independent of the text length."""
        counts = np.zeros(len(texts), np.int64)
        for text_slice in iter_text_slices(texts, slice_bytes):
            counts[text_slice.rows] += self.split(text_slice.texts).token_counts()
        return counts


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking the last whitespace before each word."""
    next_bytes = data[1:]
    # Bytes C2 and E1 to E3 may start a non-ASCII whitespace character.
    is_visible = (
        (next_bytes > 0x20) & (next_bytes != 0xC2) & (next_bytes - np.uint8(0xE1) > 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(next_bytes)] = is_whitespace(data[:-1]) & is_visible
    return is_boundary


class TextSlice(NamedTuple):
    """The complete ``texts`` of a range of ``rows``, or one part of a single row's text.

    ``ends`` is false if the text continues in the next slice.
    """

    rows: slice
    texts: pa.Array
    ends: bool


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = TOKEN_SLICE_BYTES
) -> Iterator[TextSlice]:
    """Yield ``texts`` in order, in slices of about ``slice_bytes`` bytes.

    Longer texts are split only at ``ChunkCache`` chunk boundaries, so the parts produce the same
    token ids as the whole text. A single word is therefore never split, regardless of its length.
    """
    for rows, is_long in iter_row_groups(texts, slice_bytes):
        if not is_long:
            yield TextSlice(rows, texts[rows], ends=True)
            continue
        remaining = ragged.from_bytes(texts[rows])[0]
        while len(remaining):
            part, remaining = np.split(
                remaining, [_next_word_boundary(remaining, slice_bytes)]
            )
            text = ragged.to_bytes(part, np.array([0, len(part)]), pa.string())
            yield TextSlice(rows, text, ends=not len(remaining))


def _next_word_boundary(data: np.ndarray, position: int) -> int:
    for start in range(position, len(data), _SEARCH_BLOCK_BYTES):
        is_boundary = _word_boundary_mask(data[start : start + _SEARCH_BLOCK_BYTES + 1])
        if is_boundary.any():
            return start + int(is_boundary.argmax())
    return len(data)


def load_plain_tokenizer(vocabulary: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default, to avoid competing with other tasks for cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens match the raw text literally and contain no whitespace."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return all(
        token["content"].split() == [token["content"]]
        and not any(map(token.get, options))
        for token in config["added_tokens"]
    )


class EncodedSlice(NamedTuple):
    """The token ``ids`` of one slice of the texts in ``rows``, with per-text ``counts``."""

    rows: slice
    ids: np.ndarray
    counts: np.ndarray


class Encoder:
    """Produces the same ids as ``tokenizers`` does on whole texts, without adding special tokens.

    Plain byte-level BPE never merges across words, so it uses a ``ChunkCache`` and processes long
    texts ``slice_bytes`` at a time. Any other tokenizer encodes each text whole.
    """

    def __init__(self, vocabulary: str, slice_bytes: int = TOKEN_SLICE_BYTES) -> None:
        self.portion_bytes = slice_bytes
        self._tokenizer = load_plain_tokenizer(vocabulary)
        config = json.loads(vocabulary)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_cacheable = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
            and has_plain_added_tokens(config)
        )
        self._ranks = (
            build_rank_encoding(self._tokenizer, config["model"])
            if is_cacheable
            else None
        )
        cache_bytes = _CACHE_BYTES_WITH_RANKS if self._ranks else _CACHE_BYTES
        self._cache = (
            ChunkCache(self._encode_chunks, cache_bytes) if is_cacheable else None
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts, with ``end_id`` after each text.

        The counts include ``end_id``.
        """
        all_ids = bytearray()
        all_counts = np.zeros(len(texts), np.int64)
        for rows, ids, counts in self.encode_portions(texts, end_id):
            all_ids += ids.data
            all_counts[rows] += counts
        return np.frombuffer(all_ids, np.uint32), all_counts

    def encode_portions(self, texts: pa.Array, end_id: int) -> Iterator[EncodedSlice]:
        """Yield the same token ids as ``encode``, one slice at a time."""
        for text_slice in self._portions(texts):
            chunks = self._split(text_slice.texts)
            ids = chunks.ids.take(chunks.order).flatten().to_numpy()
            counts = chunks.token_counts()
            if text_slice.ends:
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
            yield EncodedSlice(text_slice.rows, ids, counts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        if self._cache:
            return self._cache.count(texts, self.portion_bytes)
        return self._split(texts).token_counts()

    def _portions(self, texts: pa.Array) -> Iterator[TextSlice]:
        if self._cache:
            yield from iter_text_slices(texts, self.portion_bytes)
        else:
            yield TextSlice(slice(None), texts, ends=True)

    def _split(self, texts: pa.Array) -> Chunks:
        if self._cache:
            return self._cache.split(texts)
        offsets = np.arange(len(texts) + 1)
        ids = [self._ids(text.as_py() or "", by_ranks=False) for text in texts]
        return Chunks(pa.array(ids, pa.list_(pa.uint32())), offsets[:-1], offsets)

    def _ids(self, text: str, by_ranks: bool) -> np.ndarray:
        if by_ranks:
            return self._ranks.encode_to_numpy(text, disallowed_special=())
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in concatenated batches, then split the ids using token byte lengths."""
        data, offsets = ragged.from_bytes(chunks)
        # A text's first chunk has no leading space to separate it from the previous chunk,
        # so it must start a new batch.
        is_batch_start = ~_word_boundary_mask(data)[offsets]
        is_batch_start[:-1] |= np.diff(offsets) == 1
        is_batch_start[::_CHUNKS_PER_CALL] = True
        by_ranks = compatible_text_mask(chunks, self._added) & (
            np.diff(offsets) <= _MAX_RANK_ENCODE_BYTES
        )
        by_ranks &= self._ranks is not None
        is_batch_start[ragged.run_offsets(by_ranks)] = True
        batch_texts = ragged.to_bytes(
            data, offsets[is_batch_start], pa.string()
        ).to_pylist()
        batch_ids = map(self._ids, batch_texts, by_ranks[is_batch_start[:-1]])
        ids = np.concatenate([np.empty(0, np.uint32), *batch_ids])
        token_offsets = ragged.lengths_to_offsets(self._token_bytes[ids])
        return ragged.to_lists(ids, np.searchsorted(token_offsets, offsets))


def get_encoder(vocabulary: str) -> Encoder:
    """Return this process's encoder, whose cache is reused across tasks."""
    return worker_memory.kept(Encoder, vocabulary)
