"""Write token sequences to shards in training order, so that a trainer can read sequentially.

A keyed permutation assigns each sequence a global *slot*. Each slot range is written as one file of
raw little-endian token ids with a fixed stride, so a reader can resume at any slot with a single
seek. ``manifest.json`` is written last and marks the folder as complete.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, lit, pmod, xxhash64

from tillmart.errors import ConfigurationError, MissingInputError, ValidationError
from tillmart.llm import ragged, stores
from tillmart.llm.feistel import FeistelPermutation
from tillmart.llm.keys import with_prefix_sum
from tillmart.llm.tasks import (
    SLICE_BYTES,
    Batches,
    sanitize_utf8,
    map_batches,
    split_batches,
)
from tillmart.llm.tokenizing import TOKEN_SLICE_BYTES, get_encoder, load_plain_tokenizer
from tillmart.operators.ordering import get_parallelism
from tillmart.sources import files
from tillmart.sources.scratch import create_scratch_dir, stash

_MANIFEST_FILE = "manifest.json"
# Token offsets are fetched one block of a file's rows at a time. Each bucket holds several blocks.
_BLOCK_ROWS, _BUCKET_ROWS = 32_768, 500_000
_ORIGIN_COLUMNS = ["block", "row", "draw"]


@dataclass(frozen=True)
class ShardLayout:
    """Shard format: sequences of ``sequence_length`` ids of ``id_bytes``, shuffled by ``key``."""

    sequence_length: int = 1024
    id_bytes: int = 2
    sequences_per_shard: int = 32_768
    key: int = 0

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (2, 4)
            or min(self.sequence_length, self.sequences_per_shard) < 1
        ):
            raise ConfigurationError(
                "Ids take 2 or 4 bytes, and lengths must be positive"
            )

    @property
    def id_type(self) -> np.dtype:
        """The NumPy dtype of a stored token id."""
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes


class Sequences(NamedTuple):
    """Token sequences as ``rows`` of ``sequence_id`` (0 to ``count - 1``) and binary ``ids``.

    Sequence ids have no gaps. If there is an ``offset`` column, a sequence may be split into
    several pieces, each starting at its offset.
    """

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class ShardSet:
    """A fully written folder of shards."""

    folder: str
    n_sequences: int
    layout: ShardLayout

    @classmethod
    def open(cls, folder: str) -> Self:
        """Load a folder's manifest. Neither this nor ``sequences`` requires a Spark session."""
        try:
            with stores.open_input(files.join(folder, _MANIFEST_FILE)) as stream:
                manifest = json.loads(stream.read())
        except FileNotFoundError:
            raise MissingInputError(
                f"{folder} holds no complete set of shards"
            ) from None
        return cls(str(folder), manifest.pop("n_sequences"), ShardLayout(**manifest))

    @staticmethod
    def is_complete(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a manifest."""
        return files.exists(spark, files.join(folder, _MANIFEST_FILE))

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.layout.sequences_per_shard)

    def path(self, shard: int) -> str:
        """Return the file path of a shard."""
        return files.join(self.folder, f"shard-{shard:08d}.bin")

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        shard_size = self.layout.sequences_per_shard
        return range(self.n_sequences)[shard * shard_size : (shard + 1) * shard_size]

    def sequences(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield each sequence's token ids in training order, starting at ``first_slot``."""
        for shard in range(
            first_slot // self.layout.sequences_per_shard, self.n_shards
        ):
            for _, block in self._blocks(shard, first_slot):
                yield from block

    def read(self, spark: SparkSession, first_slot: int = 0) -> DataFrame:
        """Read slot, sequence_id, shard, byte_offset and ids, starting at ``first_slot``."""
        shard_size = self.layout.sequences_per_shard
        shard_ids = spark.range(
            first_slot // shard_size, self.n_shards, 1, max(self.n_shards, 1)
        )
        rows = map_batches(
            shard_ids, partial(self._read, first_slot), "slot long, ids binary"
        )
        permutation = FeistelPermutation(self.n_sequences, self.layout.key)
        return rows.select(
            "slot",
            permutation.backward(col("slot")).alias("sequence_id"),
            expr(f"slot div {shard_size} AS shard"),
            expr(f"slot % {shard_size} * {self.layout.stride} AS byte_offset"),
            "ids",
        )

    def _read(self, first_slot: int, batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, block in self._blocks(shard, first_slot):
                yield pa.record_batch(
                    {"slot": np.array(slots), "ids": _rows_as_bytes(block)}
                )

    def _blocks(
        self, shard: int, first_slot: int
    ) -> Iterator[tuple[range, np.ndarray]]:
        slots = self.slots(shard)
        stride = self.layout.stride
        rows_per_read = SLICE_BYTES // stride + 1
        with stores.open_input(self.path(shard)) as stream:
            if stream.size() != len(slots) * stride:
                raise ValidationError(
                    f"{self.path(shard)} does not hold {len(slots)} sequences"
                )
            for row in range(
                max(first_slot - slots.start, 0), len(slots), rows_per_read
            ):
                block_slots = slots[row : row + rows_per_read]
                data = stream.read_at(len(block_slots) * stride, row * stride)
                yield block_slots, np.frombuffer(data, self.layout.id_type).reshape(
                    len(block_slots), -1
                )


def concatenate_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
    is_stored: bool = False,
) -> tuple[Sequences, DataFrame]:
    """Concatenate documents, each followed by ``end_id``, and split the stream into sequences.

    Also returns each document's doc_id, first_token (its offset in the stream) and n_tokens.
    Documents are ordered by a keyed hash of id and text, so the output is byte-identical under any
    partitioning. The last sequence is padded with ``end_id``. A null or empty text produces only
    ``end_id``, and long texts are not truncated. Rows with null ids and duplicate rows are kept,
    other columns are not read, and empty input produces no sequences. Invalid UTF-8 is replaced
    with U+FFFD.

    Texts are tokenized twice, once to count and once to split, and are never shuffled. Token
    offsets are keyed by source file and row index, so the two passes may use different file splits.
    Set ``is_stored`` if ``docs`` is a plain or filtered Parquet scan; otherwise it is materialized
    first.
    """
    validate_id_width(vocabulary, layout, end_id)
    spark = docs.sparkSession
    stored_docs = docs if is_stored else stash(docs.select("doc_id", "text"))
    metadata = stored_docs.metadataColumn("_metadata")
    texts = stored_docs.select(
        col("doc_id").cast("long"),
        xxhash64(
            metadata["file_path"], floor(metadata["row_index"] / _BLOCK_ROWS)
        ).alias("block"),
        metadata["row_index"].alias("row"),
        xxhash64(lit(layout.key), "doc_id", "text").alias("draw"),
        sanitize_utf8("text"),
    )
    sizes_schema = "doc_id long, block long, row long, draw long, n_tokens long"
    sizes = stash(map_batches(texts, partial(_count_tokens, vocabulary), sizes_schema))
    n_documents, total = sizes.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()

    stream = sizes.withColumn("stream", lit(0))
    doc_offsets = with_prefix_sum(
        stream, "stream", col("n_tokens"), lit(4 * get_parallelism(spark))
    )
    doc_offsets = stash(doc_offsets.withColumnRenamed("total_before", "first_token"))
    positions = _TokenOffsetStore.write(doc_offsets, n_documents)

    tokenize = partial(
        _tokenize_into_pieces, vocabulary, end_id, layout, positions, total
    )
    pieces = map_batches(texts, tokenize, "sequence_id long, offset long, ids binary")
    sequences = Sequences(pieces, -(-total // layout.sequence_length))
    return sequences, doc_offsets.select("doc_id", "first_token", "n_tokens")


def validate_id_width(vocabulary: str, layout: ShardLayout, *extra_ids: int) -> None:
    """Raise unless every vocabulary id and all ``extra_ids`` fit in ``layout.id_bytes``."""
    if (
        max(*extra_ids, *load_plain_tokenizer(vocabulary).get_vocab().values())
        >= 256**layout.id_bytes
    ):
        raise ConfigurationError(
            f"The ids of this vocabulary do not fit {layout.id_bytes} bytes"
        )


def write_shards(
    sequences: Sequences,
    folder: str,
    layout: ShardLayout = ShardLayout(),
    resume: bool = False,
) -> ShardSet:
    """Write ``sequences`` to a new ``folder`` in slot order, using a single shuffle.

    Empty input produces a manifest and no shards. A missing, duplicate or null sequence_id, or ids
    whose size differs from the stride, fail the job before the manifest is written. With
    ``resume``, the folder may contain shards from an interrupted write of the same sequences, as
    long as it has no manifest.
    """
    spark = sequences.rows.sparkSession
    is_resuming = resume and not ShardSet.is_complete(spark, folder)
    output_dir = (
        files.qualify_path(spark, folder)
        if is_resuming
        else stores.resolve_empty_output_dir(spark, folder)
    )
    shards = ShardSet(output_dir, sequences.count, layout)
    if sequences.count:
        slot = FeistelPermutation(sequences.count, layout.key).forward(
            col("sequence_id")
        )
        # Slots are contiguous, so partition ranges are balanced and known without sampling.
        shard = expr(f"int(slot div {layout.sequences_per_shard})")
        offset = col("offset") if "offset" in sequences.rows.columns else lit(0)
        slot_rows = sequences.rows.select(
            slot.alias("slot"), offset.alias("offset"), "ids"
        )
        partitioned = slot_rows.repartitionById(shards.n_shards, shard)
        sorted_rows = partitioned.sortWithinPartitions("slot", "offset")
        n_written = map_batches(
            sorted_rows, partial(_write_shard, shards), "shard long"
        ).count()
        if n_written != shards.n_shards:
            raise ValidationError(
                f"{n_written} of {shards.n_shards} shards were written"
            )
    manifest = json.dumps({"n_sequences": sequences.count, **asdict(layout)}, indent=2)
    with stores.complete_output(files.join(shards.folder, _MANIFEST_FILE)) as stream:
        stream.write(manifest.encode())
    return shards


def _rows_as_bytes(block: np.ndarray) -> pa.Array:
    return ragged.to_bytes(block.ravel(), np.arange(len(block) + 1) * block.shape[1])


@dataclass(frozen=True)
class _TokenOffsetStore:
    """Each document's first-token offset, stored so that tasks can look up any rows they read."""

    folder: str
    n_buckets: int

    @classmethod
    def write(cls, doc_offsets: DataFrame, n_documents: int) -> Self:
        folder = files.join(create_scratch_dir(doc_offsets.sparkSession), "positions")
        n_buckets = n_documents // _BUCKET_ROWS + 1
        rows = doc_offsets.select(
            *_ORIGIN_COLUMNS, "first_token", pmod("block", n_buckets).alias("bucket")
        )
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        return cls(folder, n_buckets)

    def attach(self, batches: Batches) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each batch's texts together with their offsets in the token stream."""
        load_block = lru_cache(maxsize=1)(self._block)
        for batch in batches:
            blocks, matches = batch["block"].to_numpy(), []
            for start, end in pairwise(ragged.run_offsets(blocks).tolist()):
                lookup = load_block(int(blocks[start]))
                matches.append(
                    lookup.take(pc.index_in(batch["row"][start:end], lookup["row"]))
                )
            doc_offsets = pa.concat_tables(matches)
            if doc_offsets["draw"].combine_chunks() != batch["draw"]:
                raise ValidationError(
                    "The documents changed between counting and cutting"
                )
            yield batch["text"], doc_offsets["first_token"].to_numpy()

    def _block(self, block: int) -> pa.Table:
        bucket_dir = files.join(self.folder, f"bucket={block % self.n_buckets}")
        return stores.read_parquet(bucket_dir, pc.field("block") == block)


def _count_tokens(vocabulary: str, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", TOKEN_SLICE_BYTES):
        n_tokens = get_encoder(vocabulary).count(batch["text"]) + 1
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(n_tokens))


def _tokenize_into_pieces(
    vocabulary: str,
    end_id: int,
    layout: ShardLayout,
    positions: _TokenOffsetStore,
    total: int,
    batches: Batches,
) -> Batches:
    """Tokenize documents and split their token ids at sequence boundaries."""
    for texts, doc_offsets in positions.attach(
        split_batches(batches, "text", TOKEN_SLICE_BYTES)
    ):
        cursors = doc_offsets.copy()
        for rows, ids, counts in get_encoder(vocabulary).encode_portions(texts, end_id):
            padding = np.where(
                cursors[rows] + counts == total, -total % layout.sequence_length, 0
            )
            pad_indices = np.repeat(np.cumsum(counts), padding)
            padded_ids = np.insert(ids.astype(layout.id_type), pad_indices, end_id)
            yield _split_at_sequence_boundaries(
                padded_ids, cursors[rows], counts + padding, layout.sequence_length
            )
            cursors[rows] += counts


def _split_at_sequence_boundaries(
    ids: np.ndarray, run_starts: np.ndarray, counts: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    """Split runs of ``counts`` ids at stream offsets ``run_starts`` into per-sequence pieces."""
    run_ends = run_starts + counts
    n_pieces = (run_ends - 1) // seq_len - run_starts // seq_len + 1
    parents = ragged.parent_indices(n_pieces)
    sequence_ids = ragged.concat_ranges(run_starts // seq_len, n_pieces)
    starts = np.maximum(run_starts[parents] - sequence_ids * seq_len, 0)
    ends = np.minimum(run_ends[parents] - sequence_ids * seq_len, seq_len)
    pieces = ragged.to_bytes(ids, ragged.lengths_to_offsets(ends - starts))
    return pa.record_batch(
        {"sequence_id": sequence_ids, "offset": starts, "ids": pieces}
    )


def _write_shard(shards: ShardSet, batches: Batches) -> Batches:
    shard = TaskContext.get().partitionId()
    layout = shards.layout
    slots, bytes_written = shards.slots(shard), 0
    integrity_error = ValidationError(
        f"Each sequence of shard {shard} must come once and be whole"
    )
    with stores.complete_output(shards.path(shard)) as stream:
        for batch in batches:
            data, bounds = ragged.from_bytes(batch["ids"])
            offsets = batch["offset"].to_numpy() * layout.id_bytes
            expected_positions = (
                batch["slot"].to_numpy() - slots.start
            ) * layout.stride + offsets
            overrun = offsets + np.diff(bounds) > layout.stride
            if (
                overrun.any()
                or (expected_positions != bytes_written + bounds[:-1]).any()
            ):
                raise integrity_error
            bytes_written += stream.write(data)
        if bytes_written != len(slots) * layout.stride:
            raise integrity_error
    yield pa.record_batch({"shard": [shard]})
