"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into evenly sized buckets (*lanes*). Each lane is packed in one pass by
a task that keeps a bounded number of sequences open. A lane is processed in sub-buckets (*waves*),
each sorted by descending length so that short pieces fill the gaps left by long ones.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, struct, xxhash64

from tillmart.errors import ConfigurationError, ValidationError
from tillmart.llm.tasks import Batches, sanitize_utf8, map_batches
from tillmart.llm.token_pieces import iter_token_pieces
from tillmart.llm.tokenizing import get_encoder
from tillmart.sources.scratch import stash

_SEQUENCES_PER_LANE = 2**36


@dataclass(frozen=True)
class BestFitRules:
    """Settings for best-fit packing.

    Sequences hold up to ``capacity`` token ids, and ``end_id`` is the end-of-document token. Each
    lane keeps at most ``open_bins`` sequences open and has about ``lane_pieces`` pieces, processed
    in waves of about ``wave_pieces``.
    """

    capacity: int = 2048
    end_id: int = 0
    open_bins: int = 2048
    wave_pieces: int = 4096
    lane_pieces: int = 16_384

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.wave_pieces, self.lane_pieces) < 1:
            raise ConfigurationError(
                "The capacity, open bins, waves and lanes must be positive"
            )


class OpenBins:
    """Track up to ``limit`` open bins in a bitset: bit ``s`` marks a bin with ``s`` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._free_spaces = 0
        self._by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._n_open = 0
        self._n_started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin and return the bin id and the offset within it.

        Ties go to the most recently used bin. If no bin has room, a new one is opened. If that
        exceeds the open-bin limit, the fullest bin is closed permanently.
        """
        if self._free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id = self._n_started
            free_space = self._capacity
            self._n_started += 1
        if remaining := free_space - length:
            self._by_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._n_open += 1
        if self._n_open > self._limit:
            self._take_tightest(0)
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        candidates = self._free_spaces >> length
        free_space = length + (candidates & -candidates).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return bin_id, free_space


def split_documents(
    docs: DataFrame, vocabulary: str, rules: BestFitRules = BestFitRules()
) -> DataFrame:
    """Tokenize documents and split long ones into a leading remainder and full-capacity pieces.

    Reads only ``doc_id`` and ``text``. Returns doc_id, piece (zero-based), start, length and
    ``ids`` as little-endian uint32 values. Null or empty text yields only the end id, and long text
    is never truncated. Null doc ids and duplicate rows are preserved. Empty input yields no rows.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return map_batches(
        docs.select(col("doc_id").cast("long"), sanitize_utf8("text")),
        partial(_tokenize_into_pieces, vocabulary, rules),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(pieces: DataFrame, rules: BestFitRules = BestFitRules()) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Sequences are filled contiguously from offset 0, and their ids are opaque. Ties on ``length``
    are broken by a row hash, so the result does not depend on input partitioning. Duplicate rows
    are packed separately, and empty input yields no rows. Raises ``ValidationError`` if a length is
    null or not between 1 and the capacity.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_structs = stash(pieces.select(struct("*").alias("piece")))
    has_valid_length = col("piece.length").between(1, rules.capacity)
    n_pieces, n_valid = piece_structs.agg(
        count("*"), count_if(has_valid_length)
    ).first()
    if n_invalid := n_pieces - n_valid:
        raise ValidationError(
            f"{n_invalid} pieces lack a length from 1 to {rules.capacity}"
        )

    partitioned_df = _assign_lanes(piece_structs, n_pieces, rules).repartition("lane")
    sorted_df = partitioned_df.sortWithinPartitions(
        "lane", "wave", desc("piece.length"), "draw"
    )
    schema = piece_structs.selectExpr(
        "piece", "0L AS sequence_id", "0L AS offset"
    ).schema
    packed_df = map_batches(
        sorted_df.select("lane", "piece"), partial(_pack_lanes, rules), schema
    )
    return packed_df.select("piece.*", "sequence_id", "offset")


def _assign_lanes(
    piece_structs: DataFrame, n_pieces: int, rules: BestFitRules
) -> DataFrame:
    """Hash each piece to a lane and wave, salting duplicates with a copy number to avoid skew."""
    n_lanes = max(-(-n_pieces // rules.lane_pieces), 1)
    n_waves = max(-(-n_pieces // (n_lanes * rules.wave_pieces)), 1)
    piece_counts = piece_structs.groupBy("piece").count()
    # Explode in two steps to keep array sizes bounded when a row has many duplicates.
    copy_ranges = piece_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {rules.lane_pieces})) AS first"
    )
    copy_numbers = f"sequence(first, least(first + {rules.lane_pieces}, count) - 1)"
    salted_df = copy_ranges.selectExpr("piece", f"explode({copy_numbers}) AS copy")
    return salted_df.withColumn("draw", xxhash64("piece", "copy")).selectExpr(
        "piece",
        "draw",
        f"pmod(draw, {n_lanes}) AS lane",
        f"pmod(xxhash64(draw), {n_waves}) AS wave",
    )


def _pack_lanes(rules: BestFitRules, batches: Batches) -> Batches:
    current_lane, bins = None, None
    for batch in batches:
        lanes, placements = batch["lane"].to_numpy(), []
        lengths = batch["piece"].field("length").to_pylist()
        for lane, length in zip(lanes.tolist(), lengths, strict=True):
            if lane != current_lane:
                current_lane = lane
                bins = OpenBins(rules.capacity, rules.open_bins)
            placements.append(bins.place(length))
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        sequence_ids = lanes * _SEQUENCES_PER_LANE + bin_ids
        yield pa.record_batch(
            {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )


def _tokenize_into_pieces(
    vocabulary: str, rules: BestFitRules, batches: Batches
) -> Batches:
    for docs in batches:
        encoder = get_encoder(vocabulary)
        for pieces in iter_token_pieces(
            encoder, docs, rules.end_id, rules.capacity, rest_first=True
        ):
            piece_indices = pa.array(
                -(-pieces["start"].to_numpy() // rules.capacity), pa.int32()
            )
            yield pieces.drop_columns("doc_tokens").add_column(
                1, "piece", piece_indices
            )
