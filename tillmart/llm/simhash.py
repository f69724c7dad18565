"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Exact duplicates share a fingerprint and are compared only once. The bits are partitioned into
``max_distance + 1`` blocks. By the pigeonhole principle, two matching fingerprints agree on at
least one whole block, so only fingerprints in the same block bucket are compared. Oversized buckets
are split recursively on their remaining bits. No match is missed, and the bucket size that a task
holds in memory is bounded.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tillmart.errors import ConfigurationError
from tillmart.llm import ragged
from tillmart.llm.bit_planes import BITS, find_component_roots
from tillmart.llm.components import connected_components
from tillmart.llm.keys import document_key, with_document_key, aggregate_per_key
from tillmart.llm.segments import iter_segments
from tillmart.llm.span_hashes import xxh64_spans
from tillmart.llm.tasks import Batches, map_batches, apply_text_udf, rebatch_by_key
from tillmart.llm.words import TokenizedTexts
from tillmart.sources.scratch import stash

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BATCH_ROWS = 32_768
_BUCKET_KEY = ["mask", "bits"]


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Shingles of ``shingle_words`` words are hashed by XXH64 with ``seed``.

    Two fingerprints match if their Hamming distance is at most ``max_distance``. Buckets with more
    than ``bucket_limit`` fingerprints are split, which affects the query plan but not the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_limit: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ConfigurationError(
                "Shingles need a word, and a distance cannot be negative"
            )
        if self.bucket_limit < 2**self.max_distance:
            raise ConfigurationError("bucket_limit must be at least 2 ** max_distance")


def fingerprint(text: Column | str, rules: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle, and a
    text with no words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, rules), "long", text)


def find_near_duplicate_groups(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return doc_id, fingerprint, component_id and n_members for each row of ``docs``.

    component_id is the smallest doc_id in the connected component, and is null only if all of its
    ids are null. Null and empty texts have fingerprint 0 and are matched like any other. Long texts
    are processed in chunks without truncation. Duplicate rows are counted separately, other columns
    are not read, and empty input produces no rows.
    """
    members = _assign_components(docs, rules)
    groups = aggregate_per_key(
        members, "root", component_id=F.min("document.doc_id"), n_members=count("*")
    )
    return members.join(groups, "root").select(
        "document.doc_id", "fingerprint", "component_id", "n_members"
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by text hash, then arbitrarily. All input columns are preserved, regardless of
    their names.
    """
    sort_key = struct(isnull("document.doc_id"), "document")
    groups = _assign_components(docs, rules).groupBy("root")
    representatives = stash(groups.agg(F.min(sort_key)["document"].alias("document")))
    # Unlike a semi-join, an inner join lets dropDuplicates reuse the partitioning by document.
    retained = with_document_key(docs).join(representatives, "document")
    return retained.dropDuplicates(["document"]).select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the smallest in its connected component."""
    entries = _build_bounded_buckets(
        stash(fingerprints.select("fingerprint").distinct()), rules
    )
    buckets = entries.select(xxhash64(*_BUCKET_KEY).alias("bucket"), "fingerprint")
    edges = map_batches(
        buckets.repartition("bucket").sortWithinPartitions("bucket", "fingerprint"),
        partial(_find_spanning_edges, rules.max_distance),
        "node long, root long",
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(docs: DataFrame, rules: SimHashConfig) -> DataFrame:
    fingerprints = stash(
        docs.select(document_key(), fingerprint("text", rules).alias("fingerprint"))
    )
    members = fingerprints.join(
        cluster_fingerprints(fingerprints, rules), "fingerprint", "left"
    )
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _build_bounded_buckets(
    distinct_fingerprints: DataFrame, rules: SimHashConfig
) -> DataFrame:
    """Bucket fingerprints by ``bits`` under a ``mask`` so every matching pair shares a bucket."""
    entries, masks, bounded = (
        distinct_fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        refinements = (
            (lit(mask).cast("long"), _refine_mask(mask, rules)) for mask in masks
        )
        mask = explode(create_map(*chain.from_iterable(refinements))[col("mask")])
        entries = entries.select("fingerprint", mask.alias("mask"))
        entries = entries.withColumn("bits", expr("fingerprint & mask"))
        oversized = stash(
            entries.groupBy(_BUCKET_KEY)
            .count()
            .filter(col("count") > rules.bucket_limit)
        )
        # Masks derive only from the config, so this collect is small regardless of data size.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, bounded, entries)
        bounded.append(entries.join(oversized, _BUCKET_KEY, "left_anti"))
        entries = stash(entries.join(oversized, _BUCKET_KEY, "left_semi"))


def _refine_mask(mask: int, rules: SimHashConfig) -> Column:
    """Partition the unset bits of ``mask`` into blocks and return ``mask`` ORed with each block."""
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    n_blocks = rules.max_distance + 1
    block_masks = np.array(
        [sum(1 << bit for bit in free_bits[i::n_blocks]) for i in range(n_blocks)],
        np.uint64,
    )
    return lit(block_masks.view(np.int64) | mask)


def _find_spanning_edges(radius: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "bucket", _BATCH_ROWS):
        nodes = batch["fingerprint"].to_numpy()
        bucket_offsets = ragged.run_offsets(batch["bucket"].to_numpy())
        roots = nodes[
            find_component_roots(nodes.view(np.uint64), bucket_offsets, radius)
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _compute_fingerprints(rules: SimHashConfig, texts: pa.Array) -> pa.Array:
    votes = np.zeros((len(texts), BITS), np.int64)
    for segment in iter_segments(texts, overlap=rules.shingle_words - 1):
        votes[segment.rows] += _count_bit_votes(rules, TokenizedTexts.of(segment.texts))
    return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))


def _count_bit_votes(rules: SimHashConfig, words: TokenizedTexts) -> np.ndarray:
    """For each text and bit, count the shingle hashes with the bit set minus those without."""
    data, offsets = words.spaced()
    data[data - np.uint8(ord("A")) < 26] += ord("a") - ord("A")
    widths = np.minimum(words.counts, rules.shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ragged.concat_ranges(words.offsets[:-1], n_shingles)
    parents = ragged.parent_indices(n_shingles)
    hashes = xxh64_spans(
        data, offsets[starts], offsets[starts + widths[parents]] - 1, rules.seed
    )

    set_bit_counts = [
        np.bincount(parents * 256 + byte, minlength=len(widths) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - n_shingles[:, None]
