"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split only if it exceeds the sequence capacity. The packing plan is computed from the
histogram of piece lengths, which has at most ``capacity`` rows. Each piece is then assigned a
position based on its rank among pieces of the same length.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmart.errors import ConfigurationError, ValidationError
from tillmart.llm.bin_slack import plan_patterns
from tillmart.llm.keys import with_prefix_sum
from tillmart.llm.tasks import Batches, sanitize_utf8, map_batches
from tillmart.llm.token_pieces import ID_DTYPE, iter_token_pieces
from tillmart.llm.tokenizing import get_encoder
from tillmart.operators.ordering import get_parallelism
from tillmart.sources.scratch import stash

_PIECE_KEY = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_SLICES_PER_TASK = 4
_SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


@dataclass(frozen=True)
class PackingRules:
    """Sequences hold ``capacity`` token ids. ``end_id`` ends a document; ``pad_id`` is padding."""

    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ConfigurationError("A sequence must hold at least one id")


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: str, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize documents and split each into full-length pieces plus a remainder.

    Returns doc_id, start, length, doc_tokens and ``ids`` as little-endian unsigned 32-bit integers.
    Null or empty text yields only the end id, and long text is never truncated. Null doc ids and
    duplicate rows are preserved. Only doc_id and text are read, and empty input gives empty output.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    return map_batches(
        docs.select(col("doc_id").cast("long"), sanitize_utf8("text")),
        partial(_tokenize_batches, vocabulary, rules),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Sequences are numbered consecutively from 0 and filled contiguously from offset 0. Pieces of
    equal ``length`` are ordered by a hash of their columns, so the layout is independent of
    partitioning. Raises ``ValidationError`` if a length is null or not between 1 and the capacity.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = stash(pieces.select("length", struct("*").alias("piece")))
    valid_length = when(col("length").between(1, rules.capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValidationError(
            f"{histogram[None]} pieces lack a length from 1 to {rules.capacity}"
        )

    slots = broadcast(
        pieces.sparkSession.createDataFrame(_slots(histogram, rules.capacity))
    )
    joined = _rank_within_length(rows, histogram, rules.capacity).join(slots, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` so that pieces can be packed without shuffling their token ids."""
    return pieces.withColumn("ids_crc32", crc32("ids")).select(*_PIECE_KEY, "ids")


def materialize_layout(
    layout: DataFrame,
    docs: DataFrame,
    vocabulary: str,
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Join token ids onto a ``layout`` packed from checksums; return sequence_id, offset and ids.

    The result has one row per piece of ``docs``, plus a padding row for each sequence that is not
    full. A piece that is no longer in ``docs`` produces no row, leaving a gap that the writer will
    reject.
    """
    join_key = struct(*_PIECE_KEY).alias("piece")
    pieces = with_checksums(tokenize_into_pieces(docs, vocabulary, rules)).select(
        join_key, "ids"
    )
    # Duplicate rows yield identical pieces. Deduplication and the join share a single shuffle.
    distinct_pieces = pieces.repartition("piece").distinct()
    token_rows = (
        layout.select(join_key, "sequence_id", "offset")
        .join(distinct_pieces, "piece")
        .drop("piece")
    )
    end_offsets = layout.groupBy("sequence_id").agg(F.sum("length").alias("offset"))
    n_pad_bytes = ((rules.capacity - col("offset")) * ID_DTYPE.itemsize).cast("int")
    padding = rpad(
        lit(b""), n_pad_bytes, lit(np.array(rules.pad_id, ID_DTYPE).tobytes())
    )
    return token_rows.unionByName(
        end_offsets.filter(n_pad_bytes > 0).withColumn("ids", padding)
    )


def assemble_sequences(
    packed_pieces: DataFrame, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Return one row per sequence with sequence_id, n_tokens, padded ``ids`` and ``documents``."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(rules.pad_id, ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, rules.capacity * ID_DTYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda entry: entry.dropFields("ids")).alias("documents"),
    )


def _tokenize_batches(
    vocabulary: str, rules: PackingRules, batches: Batches
) -> Batches:
    for batch in batches:
        yield from iter_token_pieces(
            get_encoder(vocabulary), batch, rules.end_id, rules.capacity
        )


def _rank_within_length(
    rows: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Rank the pieces of each length from 0, allocating tasks in proportion to piece count."""
    piece_counts = np.array(
        [histogram.get(length, 0) for length in range(capacity + 1)]
    )
    slices_per_length = (
        piece_counts
        / max(piece_counts.sum(), 1)
        * _SLICES_PER_TASK
        * get_parallelism(rows.sparkSession)
    )
    n_slices = lit(slices_per_length.astype(np.int32))[col("length").cast("int")]
    hashed = rows.withColumn("draw", xxhash64("piece"))
    ranked = with_prefix_sum(hashed, "length", lit(1), n_slices)
    return ranked.withColumnRenamed("total_before", "rank")


def _slots(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Map rank ranges to positions. The table is small, as a pattern nearly exhausts a length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + count * repeats
            slots.append(
                (length, next_rank[length], end_rank, count, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + count * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)
