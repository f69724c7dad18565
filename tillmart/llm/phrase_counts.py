"""Exact counts of frequent phrases (n-grams) using prefix-free parsing.

A *trigger* is a window of ``max_words - 1`` words whose hash is divisible by a modulus. Texts are
split into *chunks* that run from one trigger to the end of the next, so adjacent chunks overlap by
one trigger and every phrase is fully contained in some chunk. Boundaries are content-defined: a
repeated passage always yields the same chunks, which are deduplicated and weighted by their
frequency. A phrase that lies within an overlap is attributed to the earlier chunk.

Most distinct phrases are rare, and the overhead of a row each would exceed the phrase itself. Tasks
therefore pre-aggregate their counts and shuffle them as lists, one per hash bucket. Long lists are
compressed. A very large corpus has many buckets and thus short lists, which are processed in bulk.
"""

from collections.abc import Buffer, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from zstandard import ZstdCompressor, ZstdDecompressor

from tillmart.errors import ConfigurationError
from tillmart.llm import ragged
from tillmart.llm.segments import iter_segments
from tillmart.llm.tasks import SLICE_BYTES, Batches, rebatch_by_size, map_batches
from tillmart.llm.words import TokenizedTexts, ngram_hashes, mix64
from tillmart.operators.ordering import get_parallelism

UNDETERMINED = "und"
# Phrases never span these delimiters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes(
    0x0A if byte in _PHRASE_DELIMITERS else byte for byte in range(256)
).lower()
_BATCH_BYTES = 4 * SLICE_BYTES
_AGGREGATION_BUFFER_BYTES = 32 * SLICE_BYTES
_COMPRESSION_THRESHOLD_BYTES = 512
# Less text than this does not justify the overhead of a separate task.
_MIN_TASK_BYTES = SLICE_BYTES // 4
_PHRASE_LIST_COLUMNS = ["bucket", "phrases", "counts"]


@dataclass(frozen=True)
class PhraseConfig:
    """Settings for counting phrases of up to ``max_words`` words seen at least ``min_count`` times.

    On average one window in ``trigger_modulus`` is a trigger, and a bucket holds the phrases of up
    to ``bucket_bytes`` of text. These two settings affect the execution plan but not the result.
    """

    max_words: int = 3
    min_count: int = 10
    trigger_modulus: int = 24
    bucket_bytes: int = 4 * 1024**2

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.trigger_modulus, self.bucket_bytes) < 1
        ):
            raise ConfigurationError(
                "Phrases need two words or more, and positive settings"
            )


def build_chunk_dictionary(
    docs: DataFrame, rules: PhraseConfig = PhraseConfig()
) -> DataFrame:
    """Return each distinct ``chunk`` per ``lang`` with its ``frequency`` across all texts.

    ``overlap`` is the number of leading words shared with the previous chunk.
    """
    texts = docs.select(col("lang").cast("string"), "text").fillna(
        {"lang": UNDETERMINED}
    )
    chunks = map_batches(
        texts, partial(_parse_chunks, rules), "lang string, chunk string, overlap int"
    )
    return chunks.groupBy("lang", "chunk", "overlap").agg(count("*").alias("frequency"))


def count_phrases(docs: DataFrame, rules: PhraseConfig = PhraseConfig()) -> DataFrame:
    """Return each frequent ``phrase`` and its ``count`` per ``lang``, including overlapping matches.

    ASCII letters are lowercased. Spaces and tabs delimit words; ``.,;:!?`` and line breaks delimit
    phrases. Single words count as phrases, and the empty phrase holds the total word count. A null
    lang becomes "und". Null and empty texts are ignored, long texts are not truncated and duplicate
    rows are counted each time. Only lang and text are read, and empty input gives empty output.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = min(get_parallelism(docs.sparkSession), n_bytes // _MIN_TASK_BYTES + 1)
    n_buckets = n_tasks * (n_bytes // (n_tasks * rules.bucket_bytes) + 1)
    phrase_lists = map_batches(
        build_chunk_dictionary(docs, rules),
        partial(_generate_phrase_lists, rules, n_buckets),
        "bucket long, phrases binary, counts binary, is_compressed boolean, lang string",
    )
    # Assign buckets round-robin: with few, equal-sized buckets per task, hashing would cause skew.
    partitioned = phrase_lists.repartitionById(
        n_tasks, (col("bucket") % n_tasks).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("bucket", "lang", "is_compressed"),
        partial(_filter_frequent_phrases, rules.min_count),
        "lang string, phrase string, count long",
    )


def _parse_chunks(rules: PhraseConfig, batches: Batches) -> Batches:
    window_size = rules.max_words - 1
    for batch in batches:
        for segment in iter_segments(batch["text"], overlap=window_size):
            data, bounds = ragged.from_bytes(segment.texts)
            data = np.frombuffer(
                data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
            )
            words = TokenizedTexts.of_bytes(data, bounds)
            starts, ends, overlaps = _chunks(words, window_size, rules.trigger_modulus)
            if segment.first_word:
                # Treat words already counted in the previous segment as overlap.
                n_counted = np.searchsorted(
                    words.starts, TokenizedTexts.of(segment.texts).starts[window_size]
                )
                overlaps = np.clip(n_counted - starts, overlaps, ends - starts)
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            chunk_words = words.as_array().take(
                ragged.concat_ranges(starts, ends - starts)
            )
            chunks = pc.binary_join(
                ragged.to_lists(chunk_words, ragged.lengths_to_offsets(ends - starts)),
                " ",
            )
            langs = batch["lang"][segment.rows].take(text_indices)
            yield pa.record_batch(
                {"lang": langs, "chunk": chunks, "overlap": overlaps.astype(np.int32)}
            )


def _chunks(
    words: TokenizedTexts, window_size: int, modulus: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's start, end and overlap in words. Chunks don't overlap at a delimiter."""
    after_delimiter = np.zeros(len(words.starts) + 1, bool)
    after_delimiter[words.offsets] = True
    after_delimiter[
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
    ] = True
    triggers = np.flatnonzero(
        mix64(ngram_hashes(words.hashes(), window_size)) % np.uint64(modulus) == 0
    )
    # Skip triggers that touch a delimiter: they would produce a chunk that is entirely overlap.
    triggers = triggers[
        ~after_delimiter[triggers[:, None] + np.arange(window_size + 1)].any(axis=1)
    ]
    is_chunk_start = after_delimiter.copy()
    is_chunk_start[triggers] = True
    boundaries = np.flatnonzero(is_chunk_start)
    overlaps = np.where(after_delimiter[boundaries], 0, window_size)
    return boundaries[:-1], (boundaries + overlaps)[1:], overlaps[:-1]


def _generate_phrase_lists(
    rules: PhraseConfig, n_buckets: int, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches, "chunk", _BATCH_BYTES):
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(lang_ids, kind="stable")
        for rows in np.split(order, ragged.run_offsets(lang_ids[order])[1:-1]):
            lang = batch["lang"][rows[0]]
            for phrase_lists in _compress_long_lists(
                _bucket_phrases(batch.take(rows), rules.max_words, n_buckets)
            ):
                yield phrase_lists.append_column(
                    "lang", pa.repeat(lang, len(phrase_lists))
                )


def _compress_long_lists(batches: Batches) -> Batches:
    """Compress long phrase lists and flag them in an ``is_compressed`` column."""
    compress = ZstdCompressor(level=1).compress
    for batch in batches:
        is_long = (
            pc.binary_length(batch["phrases"]).to_numpy()
            >= _COMPRESSION_THRESHOLD_BYTES
        )
        buckets, *payloads = batch.filter(is_long).columns
        compressed = (
            pa.array(map(compress, column.to_pylist()), pa.binary())
            for column in payloads
        )
        parts = [
            batch.filter(~is_long),
            pa.record_batch([buckets, *compressed], _PHRASE_LIST_COLUMNS),
        ]
        yield pa.concat_batches(parts).append_column(
            "is_compressed", pa.array(np.sort(is_long))
        )


def _bucket_phrases(chunks: pa.RecordBatch, max_words: int, n_buckets: int) -> Batches:
    """Yield the distinct phrases of ``chunks`` per bucket, newline-delimited, with their counts."""
    words = TokenizedTexts.of(chunks["chunk"])
    encoded = words.as_array().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    positions = ragged.concat_ranges(np.zeros(len(chunks), np.int64), words.counts)
    is_past_overlap = positions >= np.repeat(chunks["overlap"].to_numpy(), words.counts)
    weights = np.repeat(chunks["frequency"].to_numpy(), words.counts) * is_past_overlap
    yield pa.record_batch(
        [[0], [b"\n"], [weights.sum().tobytes()]], _PHRASE_LIST_COLUMNS
    )

    hashes = TokenizedTexts.of(vocabulary).hashes()
    delimited_words = pa.concat_arrays(
        [pc.binary_join_element_wise(vocabulary, "", sep) for sep in " \n"]
    )
    for phrases, counts in _iter_weighted_phrases(
        word_ids, positions, weights, max_words
    ):
        keys = np.zeros(len(phrases), np.uint64)
        for column in phrases.T:
            keys = mix64(keys + hashes[column])
        buckets = (keys % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        phrases = phrases.take(order, axis=0)
        counts = counts[order]
        buckets = buckets[order]
        phrases[:, -1] += len(vocabulary)
        text, offsets = ragged.from_bytes(delimited_words.take(phrases.ravel()))
        line_offsets = offsets[:: phrases.shape[1]]
        bounds = ragged.run_offsets(buckets)
        payloads = ragged.to_bytes(text, line_offsets[bounds]), ragged.to_bytes(
            counts, bounds
        )
        yield pa.record_batch(
            [buckets[bounds[:-1]].astype(np.int64), *payloads], _PHRASE_LIST_COLUMNS
        )


def _iter_weighted_phrases(
    word_ids: np.ndarray, positions: np.ndarray, weights: np.ndarray, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield distinct phrases as word id rows, and counts weighted by last word."""
    last_indices = np.arange(len(word_ids))
    codes = word_ids
    for n_words in range(1, max_words + 1):
        if n_words > 1:
            fits_in_chunk = positions[last_indices] >= n_words - 1
            last_indices = last_indices[fits_in_chunk]
            extended_codes = (
                codes[fits_in_chunk].astype(np.int64) << 32
                | word_ids[last_indices - n_words + 1]
            )
            codes = pa.array(extended_codes).dictionary_encode().indices.to_numpy()
        counts = _sum_by_code(codes, weights[last_indices])
        representatives = np.empty(len(counts), np.int64)
        representatives[codes] = last_indices
        yield np.column_stack(
            [word_ids[representatives - lag] for lag in reversed(range(n_words))]
        ), counts


def _sum_by_code(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    totals = np.zeros(codes.max(initial=-1) + 1, np.int64)
    np.add.at(totals, codes, weights)
    return totals


def _filter_frequent_phrases(min_count: int, batches: Batches) -> Batches:
    for (lang, _), parts in groupby(_iter_decompressed_parts(batches), itemgetter(0)):
        lines, counts = _aggregate_bucket(payloads for _, payloads in parts)
        is_frequent = counts >= min_count
        phrases = pc.ascii_rtrim(lines.filter(is_frequent), "\n")
        langs = pa.repeat(lang, len(phrases))
        yield pa.record_batch(
            {"lang": langs, "phrase": phrases, "count": counts[is_frequent]}
        )


def _iter_decompressed_parts(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], list[Buffer]]]:
    """Yield ``(lang, bucket), [lines, counts]`` per compressed list or run of uncompressed ones."""
    decompress = ZstdDecompressor().decompress
    for batch in batches:
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        buckets = batch["bucket"].to_numpy()
        is_compressed = batch["is_compressed"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            ragged.run_offsets(lang_ids, buckets, is_compressed).tolist()
        ):
            key = batch["lang"][start].as_py(), int(buckets[start])
            columns = batch["phrases"][start:end], batch["counts"][start:end]
            if is_compressed[start]:
                for payloads in zip(
                    *(column.to_pylist() for column in columns), strict=True
                ):
                    yield key, list(map(decompress, payloads))
            else:
                yield key, [ragged.from_bytes(column)[0].data for column in columns]


def _aggregate_bucket(parts: Iterable[list[Buffer]]) -> tuple[pa.Array, np.ndarray]:
    """Sum a bucket's counts per line. Memory scales with distinct lines, not with input lists."""
    text = bytearray()
    counts = bytearray()
    limit = _AGGREGATION_BUFFER_BYTES
    for part_text, part_counts in parts:
        text += part_text
        counts += part_counts
        if len(text) > limit:
            lines, totals = _sum_line_counts(text, counts)
            text = bytearray(ragged.from_bytes(lines)[0].data)
            counts = bytearray(totals.data)
            limit = len(text) + _AGGREGATION_BUFFER_BYTES
    return _sum_line_counts(text, counts)


def _sum_line_counts(text: bytearray, counts: bytearray) -> tuple[pa.Array, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    offsets = np.append(0, np.flatnonzero(data == 0x0A) + 1)
    encoded = ragged.to_bytes(data, offsets, pa.string()).dictionary_encode()
    return encoded.dictionary, _sum_by_code(
        encoded.indices.to_numpy(), np.frombuffer(counts, np.int64)
    )
