"""Represent conversations as paths of node ids, split into segments to bound row and task size.

Segments are numbered by the ``leg`` column. All but a conversation's last have the same number of
turns, and the last has fewer, possibly none. A segment starts at a *root* that represents all
preceding turns: the hash of a running sum of the earlier segments' hashes, which can be computed
in parallel over range partitions. Segments with the same root form a trie of bounded depth.
``merge_segment_tries`` attaches each such trie to its *junction*, the last node of the previous
segment.
"""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from tillmart.functions.sql import with_columns, aggregate_by, union_all
from tillmart.llm import ragged
from tillmart.llm.tasks import apply_arrow_udf
from tillmart.operators.lookups import join_lookup
from tillmart.operators.ordering import with_rank_stats
from tillmart.sources.scratch import stash

ID_BYTES = 16
# A 92-bit hash, so that a decimal can hold the sum of ten billion segments without overflow.
_SEGMENT_HASH_SQL = f"""
    CAST({2**28}BD * xxhash64(leg, ids) + pmod(xxhash64(~leg, ids), {2**28}) AS DECIMAL(28, 0))
"""


def split_long_conversations(
    turns_df: DataFrame, order_by: Sequence[str], turn_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized turns into those of short and long conversations (None if none is long).

    A conversation is long if it has at least ``turn_limit`` turns. Its turns get its ``n_turns``
    and a 1-based ``position`` by ``order_by``, without any one task sorting a whole conversation.
    """
    lengths_df = aggregate_by(turns_df, ["conv_id"], n_turns="count(*)")
    long_convs_df = stash(lengths_df.filter(col("n_turns") >= turn_limit))
    if long_convs_df.isEmpty():
        return turns_df, None
    joined_df = join_lookup(turns_df, long_convs_df, "conv_id")
    # Duplicate turns can take any order, so a materialized tiebreaker spreads them over tasks too.
    long_df = stash(
        with_columns(
            joined_df.dropna(subset="n_turns"), copy="monotonically_increasing_id()"
        )
    )
    ranked_df = with_rank_stats(long_df, ["conv_id"], [*order_by, "copy"])
    short_df = joined_df.filter("n_turns IS NULL").drop("n_turns")
    return short_df, ranked_df.select(*joined_df.columns, "position")


def split_into_segments(
    steps_df: DataFrame, conversations_df: DataFrame | None, leg_turns: int
) -> DataFrame:
    """Split materialized steps (conv_id, turn, id, size) and any extra conversations into segments.

    Returns one row per conv_id and 0-based ``leg``, with the ``path`` of nodes starting at its
    root, their ``sizes``, and its last node as ``ending``.
    """
    short_df, long_df = split_long_conversations(steps_df, ["turn", "id"], leg_turns)
    short_steps_df = short_df.selectExpr("conv_id", "struct(turn, id, size) AS step")
    if conversations_df is not None:
        short_steps_df = union_all(
            [
                short_steps_df,
                conversations_df.selectExpr("bigint(conv_id) AS conv_id").dropna(),
            ]
        )
    segments_df = with_columns(
        _collect_segment_steps(with_columns(short_steps_df, leg="0L")),
        leg_hash="0BD",
        running_total="0BD",
    )
    if long_df is not None:
        long_segments_df = stash(
            with_columns(
                _collect_segment_steps(_assign_segments(long_df, leg_turns)),
                leg_hash=_SEGMENT_HASH_SQL,
            )
        )
        cumulative_df = with_rank_stats(
            long_segments_df, ["conv_id"], ["leg"], amount="leg_hash"
        )
        short_segments_df = segments_df.join(
            long_segments_df.filter("leg = 0"), "conv_id", "left_anti"
        )
        segments_df = short_segments_df.unionByName(
            cumulative_df.select(segments_df.columns)
        )

    root_sql = _root_id_sql("running_total - leg_hash")
    next_root_sql = _root_id_sql("running_total")
    chained_df = segments_df.withColumn(
        "path", apply_arrow_udf(_chain_node_ids, "array<binary>", expr(root_sql), "ids")
    )
    junction_path_sql = (
        f"array_append(slice(path, 1, {leg_turns}), {_junction_id_sql(next_root_sql)})"
    )
    paths_df = chained_df.selectExpr(
        "conv_id",
        "leg",
        f"if(size(ids) = {leg_turns}, {junction_path_sql}, path) AS path",
        "array_prepend(sizes, 0L) AS sizes",
    )
    return with_columns(paths_df, ending="element_at(path, -1)")


def find_terminal_nodes(segments_df: DataFrame, leg_turns: int) -> DataFrame:
    """Return each conv_id with the ``node_id`` at which it ends in the merged trie."""
    node_id_sql = f"if(leg > 0 AND size(path) = 1, {_junction_id_sql('ending')}, ending) AS node_id"
    return segments_df.filter(size("path") <= leg_turns).selectExpr(
        "conv_id", node_id_sql
    )


def merge_segment_tries(
    nodes_df: DataFrame, segments_df: DataFrame, leg_turns: int
) -> DataFrame:
    """Merge the tries of the materialized segments into one, updating node depths and totals."""
    if segments_df.filter("leg > 0").isEmpty():
        return nodes_df
    nodes_df = stash(nodes_df)
    is_subtree_root = expr("leg > 0 AND depth = 0")
    subtree_totals_df = _compute_subtree_totals(
        nodes_df.filter(is_subtree_root), segments_df
    )
    increments_df = aggregate_by(
        with_columns(
            subtree_totals_df.join(segments_df, ["conv_id", "leg"]),
            node_id="explode(path)",
        ),
        ["node_id"],
        more_children="sum(if(node_id = ending, n_children, 0))",
        more_leaves="sum(more_leaves)",
        more_tokens="sum(more_tokens)",
    )
    return with_columns(
        nodes_df.filter(~is_subtree_root).join(increments_df, "node_id", "left"),
        depth=f"leg * {leg_turns} + depth",
        parent_id=f"if(leg > 0 AND depth = 1, {_junction_id_sql('parent_id')}, parent_id)",
        n_children="n_children + coalesce(more_children, 0)",
        n_leaves="n_leaves + coalesce(more_leaves, 0)",
        saved_tokens="saved_tokens + coalesce(more_tokens, 0)",
    )


def _compute_subtree_totals(roots: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return the totals of all tries below each junction, keyed by one segment that ends there.

    Each trie is attributed to its lowest conv_id. Everything below a junction is then attributed to
    later segments of the conversations passing through it, so a running sum covers any depth.
    """
    later_segments_df = segments_df.filter("leg > 0").selectExpr(
        "conv_id", "leg", "path[0] AS root"
    )
    # Subtract one leaf, as the junction was already counted as a leaf of its parent trie.
    amounts_sql = (
        "posexplode(array(coalesce(n_leaves - 1, 0), coalesce(saved_tokens, 0)))"
    )
    amounts_df = later_segments_df.join(roots, ["conv_id", "leg"], "left").selectExpr(
        *later_segments_df.columns, "n_children", f"{amounts_sql} AS (measure, amount)"
    )
    return aggregate_by(
        with_rank_stats(
            stash(amounts_df), ["conv_id", "measure"], ["-leg"], amount="amount"
        ),
        ["root"],
        conv_id="min(conv_id)",
        leg="min(leg) - 1",
        n_children="max(n_children)",
        more_leaves="sum(running_total) FILTER (WHERE measure = 0)",
        more_tokens="sum(running_total) FILTER (WHERE measure = 1)",
    )


def _root_id_sql(hash_sum_sql: str) -> str:
    return f"unhex(md5(string({hash_sum_sql})))"


def _junction_id_sql(root_sql: str) -> str:
    return f"unhex(md5({root_sql}))"


def _assign_segments(ranked_df: DataFrame, leg_turns: int) -> DataFrame:
    """Assign each step to a segment, adding a placeholder row in case the last segment is empty."""
    segment_sql = f"(position - 1) div {leg_turns} AS leg"
    steps_df = ranked_df.selectExpr(
        "conv_id", segment_sql, "struct(position, id, size) AS step"
    )
    last_turns_df = ranked_df.filter("position = n_turns")
    return union_all(
        [
            steps_df,
            last_turns_df.selectExpr("conv_id", f"n_turns div {leg_turns} AS leg"),
        ]
    )


def _collect_segment_steps(steps_df: DataFrame) -> DataFrame:
    segments_df = aggregate_by(
        steps_df, ["conv_id", "leg"], steps="sort_array(collect_list(step))"
    )
    return segments_df.selectExpr(
        "conv_id", "leg", "steps.id AS ids", "steps.size AS sizes"
    )


def _chain_node_ids(roots: pa.Array, turn_ids: pa.Array) -> pa.Array:
    def compute_child_id(parent_id: bytes, turn_id: bytes) -> bytes:
        return blake2b(parent_id + turn_id, digest_size=ID_BYTES).digest()

    id_buffer = bytearray()
    for root, turns in zip(roots.to_pylist(), turn_ids, strict=True):
        id_buffer += b"".join(accumulate(turns.as_py(), compute_child_id, initial=root))
    node_ids = ragged.to_bytes(
        np.frombuffer(id_buffer, np.uint8), np.arange(0, len(id_buffer) + 1, ID_BYTES)
    )
    return ragged.to_lists(
        node_ids, ragged.lengths_to_offsets(turn_ids.value_lengths().to_numpy() + 1)
    )
