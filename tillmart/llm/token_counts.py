"""Exact token counts using vectorized, rank-synchronous BPE merges on ragged arrays."""

import json
import re
from collections import defaultdict
from functools import cache, cached_property, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from tillmart.errors import ConfigurationError
from tillmart.llm import ragged, worker_memory
from tillmart.llm.tasks import apply_text_udf, iter_slices
from tillmart.llm.tokenizing import (
    TOKEN_SLICE_BYTES,
    ChunkCache,
    has_plain_added_tokens,
    load_plain_tokenizer,
)

_NO_MERGE = np.iinfo(np.int32).max
_MERGE_SLICE_BYTES = 256 * 1024
# More merge rounds than any ordinary word needs.
_ROUNDS_BEFORE_SPLIT = 64
_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_PROBE_TEXT = "It's a  test,\n\n of 12 wörds .\n \tEnd.\nOf it "


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each row of ``docs``, including duplicates.

    Null text counts as empty. Long texts are split at word boundaries and counted in full. When
    pairs have the same rank, the leftmost merges first. Only doc_id and text are read, and empty
    input gives an empty result.
    """
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )


def token_count(text: Column | str, vocabulary: str) -> Column:
    """Count the tokens that ``tokenizers`` produces for a full text, without adding special tokens.

    ``vocabulary`` is the JSON of a BPE tokenizer that splits on whitespace. A special token that
    appears literally in the text counts as one token. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    PairMerger(vocabulary).require_agreement()
    text = make_valid_utf8(text)
    return apply_text_udf(
        partial(_counts, vocabulary), "long", text, slice_bytes=TOKEN_SLICE_BYTES
    )


class PairMerger:
    """Applies a vocabulary's BPE merges to many pre-tokens at once.

    Normalization and pre-tokenization are delegated to the tokenizer.
    """

    def __init__(self, vocabulary: str) -> None:
        config = json.loads(vocabulary)
        model = config["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ConfigurationError(
                f"Counting needs plain BPE, without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        if not config["pre_tokenizer"] or not has_plain_added_tokens(config):
            raise ConfigurationError(
                "Counting needs a pre-tokenizer and literal added tokens"
            )
        self._tokenizer = load_plain_tokenizer(vocabulary)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [token for token in ids if len(token) == 1]
        self._letter_ids = np.full((2, max(map(ord, alphabet)) + 2), -1, np.int32)
        for char in alphabet:
            self._letter_ids[:, ord(char)] = ids[char], ids.get(char + suffix, -1)
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = np.array(
            [(ids[left], ids[right]) for left, right in pairs], np.int32
        )
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int32)
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        self._ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def require_agreement(self) -> None:
        """Raise if word-by-word encoding differs from the tokenizer on a whitespace test string."""
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        chunks = ChunkCache(self.encode).split(pa.array([_PROBE_TEXT]))
        if chunks.ids.take(chunks.order).flatten().to_pylist() != expected:
            raise ConfigurationError("This tokenizer's tokens reach across white space")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text after applying all merges."""
        encoded_slices = [
            self._encode(texts[rows]) for rows in iter_slices(texts, _MERGE_SLICE_BYTES)
        ]
        return pa.chunked_array(encoded_slices, pa.list_(pa.uint32())).combine_chunks()

    def merge(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        max_rounds: int = _ROUNDS_BEFORE_SPLIT,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sequences of the given lengths; return the final symbols and their sequence ids.

        In each round, every sequence merges all occurrences of its lowest-ranked pair. Sequences
        with no mergeable pair are removed from the working arrays. Any still active after
        ``max_rounds`` are split at boundaries that no merge can cross, and the parts are merged
        recursively as independent sequences.
        """
        seq_ids = ragged.parent_indices(lengths).astype(np.int32)
        ranks = self._pair_ranks(symbols, seq_ids, np.arange(len(symbols)))
        done_symbols = [symbols[:0]]
        done_seq_ids = [seq_ids[:0]]
        for _ in range(max_rounds):
            if not len(symbols):
                break
            offsets = ragged.run_offsets(seq_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            done_symbols.append(symbols[~is_active])
            done_seq_ids.append(seq_ids[~is_active])

            # Pairs overlap in a run of identical symbols, so merge every other one from the left.
            pair_starts = np.flatnonzero((ranks == min_ranks) & is_active)
            run_lengths = np.diff(
                ragged.run_offsets(pair_starts - np.arange(len(pair_starts)))
            )
            pair_starts = pair_starts[
                ragged.concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[pair_starts], is_active[pair_starts + 1] = True, False
            merged_symbols = self._merged[ranks[pair_starts]]

            symbols, seq_ids, ranks, is_merged = (
                array[is_active] for array in (symbols, seq_ids, ranks, is_merged)
            )
            symbols[is_merged] = merged_symbols
            changed = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[changed] = self._pair_ranks(symbols, seq_ids, changed)
        if len(symbols):
            offsets = self._independent_parts(symbols, seq_ids)
            symbols, part_ids = self.merge(
                symbols, np.diff(offsets), max_rounds + max_rounds // 4 + 1
            )
            done_symbols.append(symbols)
            done_seq_ids.append(seq_ids[offsets[part_ids]])
        seq_ids = np.concatenate(done_seq_ids)
        order = np.argsort(seq_ids, kind="stable")
        return np.concatenate(done_symbols)[order], seq_ids[order]

    def _independent_parts(
        self, symbols: np.ndarray, seq_ids: np.ndarray
    ) -> np.ndarray:
        """Return the offsets of the subsequences that can be merged independently."""
        pair_keys = np.roll(symbols, 1).astype(np.int64) << 32 | symbols
        nearest_keys = self._seams.take(
            np.searchsorted(self._seams, pair_keys), mode="clip"
        )
        return ragged.run_offsets(seq_ids, np.cumsum(nearest_keys != pair_keys))

    @cached_property
    def _seams(self) -> np.ndarray:
        """Sorted keys of all adjacent symbols that a merge can join, directly or after other merges."""
        pairs_by_token = defaultdict(list)
        for token, pair in zip(
            self._merged.tolist(), self._merges.tolist(), strict=True
        ):
            pairs_by_token[token].append(pair)

        @cache
        def get_edge_tokens(token: int, side: int) -> set[int]:
            return {token}.union(
                *(get_edge_tokens(pair[side], side) for pair in pairs_by_token[token])
            )

        merges = self._merges.tolist()
        boundary_pairs = (
            product(get_edge_tokens(left, 1), get_edge_tokens(right, 0))
            for left, right in merges
        )
        return np.unique(
            np.fromiter(
                (a << 32 | b for pairs in boundary_pairs for a, b in pairs), np.int64
            )
        )

    def _pair_ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        indices = np.searchsorted(self._keys, keys)
        is_pair = (
            (next_positions > positions)
            & (seq_ids[next_positions] == seq_ids[positions])
            & (self._keys[indices] == keys)
        )
        return np.where(is_pair, self._ranks[indices], _NO_MERGE)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens, text_offsets, added_ids = self._pre_tokens(texts.to_pylist())
        offsets = ragged.lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        is_last = np.zeros(len(code_points), np.uint8)
        is_last[offsets[1:] - 1] = 1
        symbols = self._letter_ids[
            is_last, np.minimum(code_points, self._letter_ids.shape[1] - 1)
        ]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        in_vocab = symbols >= 0
        symbols, seq_ids = self.merge(
            symbols[in_vocab], ragged.sum_lists(in_vocab, offsets)
        )
        return ragged.to_lists(
            symbols.astype(np.uint32), np.searchsorted(seq_ids, text_offsets)
        )

    def _pre_tokens(
        self, texts: list[str]
    ) -> tuple[list[str], list[int], dict[int, int]]:
        """Return the pre-tokens, each text's offset into them, and added-token ids by position."""
        normalizer = self._tokenizer.normalizer
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer is not None else str
        pre_tokens, offsets, added_ids = [], [0], {}
        for text in texts:
            for part in self._added_pattern.split(text):
                if part in self._added:
                    added_ids[len(pre_tokens)] = self._added[part]
                    pre_tokens.append(part[0])
                else:
                    pre_tokens += [
                        pre_token for pre_token, _ in pre_tokenize(normalize(part))
                    ]
            offsets.append(len(pre_tokens))
        return pre_tokens, offsets, added_ids


def _get_merge_cache(vocabulary: str) -> ChunkCache:
    return ChunkCache(PairMerger(vocabulary).encode)


def _counts(vocabulary: str, texts: pa.Array) -> pa.Array:
    return pa.array(worker_memory.kept(_get_merge_cache, vocabulary).count(texts))
