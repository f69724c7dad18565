"""Build a burst trie of conversation prefixes to measure what a prefix cache would save.

Each conversation is encoded as a *path* of 128-bit prefix hashes, one per turn, so its text is
never shuffled. Identical paths are deduplicated and counted. All paths start in one container under
the root. An oversized container bursts: its head becomes a trie node, and its suffixes move to
child containers keyed by their next turn. The remaining containers are partitioned across tasks,
sorted, and scanned to build their nodes. Finally, their totals are rolled up into the burst heads
above them. Long conversations are split into segments (``legs``) of bounded length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.errors import ConfigurationError
from tillmart.functions.sql import with_columns, aggregate_by, union_all
from tillmart.llm import ragged
from tillmart.llm.legs import (
    split_into_segments,
    merge_segment_tries,
    find_terminal_nodes,
)
from tillmart.llm.tasks import Batches, map_batches, rebatch_by_key
from tillmart.operators.lookups import join_lookup
from tillmart.sources.scratch import stash

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "turn_tokens",
    "node_id",
    "parent_id",
)
_INITIAL_LEVELS = 4
_SUFFIX_BATCH_SIZE = 1024
_NODE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in NODE_COLUMNS[:-2]),
        *((name, pa.binary()) for name in NODE_COLUMNS[-2:]),
        ("leg", pa.int64()),
        ("heads_above", pa.list_(pa.binary())),
    ]
)


@dataclass(frozen=True)
class TrieConfig:
    """Settings for building the trie.

    ``turn_tokens`` is a SQL expression for the size of a turn, by default its text's UTF-8 length.
    A container bursts when it exceeds ``container_limit`` suffixes, and a segment holds up to
    ``leg_turns`` turns. Both affect the query plan, and ``leg_turns`` also changes the ids of deep
    nodes, but neither changes any other result.
    """

    turn_tokens: str = "octet_length(text)"
    container_limit: int = 256
    leg_turns: int = 256

    def __post_init__(self) -> None:
        if min(self.container_limit, self.leg_turns) < 1:
            raise ConfigurationError("A container must hold a suffix, and a leg a turn")


@dataclass(frozen=True)
class Trie:
    """A prefix trie of conversations.

    ``nodes`` has one row per distinct prefix, including the empty prefix, with:

    - ``node_id``, ``depth``, and ``conv_id``, the smallest id of the ``n_convs`` conversations that
      share the prefix;
    - ``parent_id`` and ``parent_conv_id``, both null for the root, and ``n_children``;
    - ``turn_tokens``, the size of the prefix's last turn;
    - the subtree totals ``n_leaves`` and ``saved_tokens``, the number of tokens saved by processing
      each prefix only once. Both include the node itself.

    ``endings`` maps each ``conv_id`` to the ``node_id`` of its full conversation.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    rules: TrieConfig = TrieConfig(),
) -> Trie:
    """Build the prefix trie of ``turns`` (conv_id, turn, role, text), ignoring other columns.

    ``conversations`` may list additional conv_ids, which have no turns and end at the root. Turns
    are ordered by ``turn``, nulls first, with ties broken by a hash of role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and rows with a null conv_id
    are dropped. Texts and conversations are never truncated. With no conversations, the trie has no
    nodes, not even a root.
    """
    segments = stash(
        split_into_segments(stash(_steps(turns, rules)), conversations, rules.leg_turns)
    )
    first_aggs = {name: f"first({name})" for name in ("leg", "path", "sizes")}
    paths = stash(
        aggregate_by(
            segments,
            ["ending"],
            conv_id="min(conv_id)",
            n_convs="count(*)",
            **first_aggs,
        )
    )
    heads, suffixes = _burst_containers(paths, rules.container_limit)
    partitioned = with_columns(
        suffixes, container="xxhash64(path[head_depth])"
    ).repartition("container")
    sorted_suffixes = partitioned.sortWithinPartitions("container", "path")
    container_nodes = stash(
        map_batches(
            sorted_suffixes, _build_container_nodes, from_arrow_schema(_NODE_SCHEMA)
        )
    )
    lower_nodes = container_nodes.where("heads_above IS NULL").drop("heads_above")
    upper_nodes = _build_upper_nodes(
        heads, container_nodes.where("heads_above IS NOT NULL"), paths
    )
    nodes = merge_segment_tries(
        lower_nodes.unionByName(upper_nodes), segments, rules.leg_turns
    )
    return Trie(
        nodes.select(*NODE_COLUMNS), find_terminal_nodes(segments, rules.leg_turns)
    )


def _steps(turns: DataFrame, rules: TrieConfig) -> DataFrame:
    """Replace each turn's role and text with a content hash (``id``) and a ``size``."""
    # The role's digest has a fixed length, so the concatenation of role and text is unambiguous.
    content_expr = "concat(sha2(coalesce(role, ''), 256), coalesce(text, ''))"
    return turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        f"unhex(left(sha2({content_expr}, 256), 32)) AS id",
        f"bigint(coalesce({rules.turn_tokens}, 0)) AS size",
    ).dropna(subset="conv_id")


def _burst_containers(paths: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Return the burst heads, and the paths extending past them with their ``head_depth``.

    Only suffixes in oversized containers continue to the next iteration. Each iteration doubles the
    depth covered, so a long shared prefix needs few iterations.
    """
    heads = []
    finished = []
    pending = paths
    start_depth = 0
    end_depth = _INITIAL_LEVELS
    while True:
        depth_expr = (
            f"explode(sequence({start_depth}L, least({end_depth}, size(path)) - 1))"
        )
        prefixes = with_columns(pending, depth=depth_expr).selectExpr(
            "ending",
            "conv_id",
            "n_convs",
            "leg",
            "depth",
            "path[depth] AS node_id",
            "get(path, int(depth) - 1) AS parent_id",
            "sizes[depth] AS turn_tokens",
        )
        containers = aggregate_by(
            prefixes,
            ["node_id", "parent_id", "leg", "depth", "turn_tokens"],
            conv_id="min(conv_id)",
            n_convs="sum(n_convs)",
            n_suffixes="count(*)",
        )
        heads.append(
            stash(containers.where(f"n_suffixes > {limit}").drop("n_suffixes"))
        )
        burst_heads = heads[-1].select("node_id", "depth")
        path_heads = join_lookup(
            prefixes.select("ending", "node_id"), burst_heads, "node_id"
        )
        depths = aggregate_by(
            path_heads,
            ["ending"],
            head_depth=f"coalesce(max(depth) + 1, {start_depth})",
        )
        reassigned = stash(
            pending.join(depths, "ending").where("head_depth < size(path)")
        )
        finished.append(reassigned.where(f"head_depth < {end_depth}"))
        pending = reassigned.where(f"head_depth = {end_depth}").drop("head_depth")
        if pending.isEmpty():
            return union_all(heads), union_all(finished)
        start_depth, end_depth = end_depth, 2 * end_depth


def _build_upper_nodes(
    heads: DataFrame, container_roots: DataFrame, paths: DataFrame
) -> DataFrame:
    """Return ``heads`` with subtree totals plus ``container_roots``, joined to their parents."""
    head_stats = heads.join(
        paths.select("conv_id", "leg", "path"), ["conv_id", "leg"]
    ).selectExpr(
        "slice(path, 1, int(depth) + 1) AS heads_above",
        "parent_id",
        "0L AS n_leaves",
        "(n_convs - 1) * turn_tokens AS saved_tokens",
    )
    totals = aggregate_by(
        with_columns(
            head_stats.union(container_roots.select(head_stats.columns)),
            node_id="explode(heads_above)",
        ),
        ["node_id"],
        n_children="count_if(parent_id = node_id)",
        n_leaves="sum(n_leaves)",
        saved_tokens="sum(saved_tokens)",
    )
    nodes = heads.join(totals, "node_id").unionByName(
        container_roots.drop("heads_above", "parent_conv_id")
    )
    parents = heads.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    return join_lookup(nodes, parents, "parent_id")


def _build_container_nodes(batches: Batches) -> Batches:
    return map(
        _build_node_batch, rebatch_by_key(batches, "container", _SUFFIX_BATCH_SIZE)
    )


def _build_node_batch(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie nodes for a batch of sorted ``suffixes`` that holds only complete containers.

    A *cell* is one element of the flattened paths. At each depth, a node's cells belong to adjacent
    suffixes. Its subtree consists of the nodes whose first cell lies between its own first cell and
    the end of its last path.
    """
    head_depths, conv_ids, counts = (
        suffixes[c].to_numpy() for c in ("head_depth", "conv_id", "n_convs")
    )
    sizes, offsets = ragged.from_lists(suffixes["sizes"], np.int64)
    ids = suffixes["path"].flatten()
    lengths = np.diff(offsets) - head_depths
    depths = ragged.concat_ranges(head_depths, lengths)
    depth_order = np.argsort(depths, kind="stable")
    cell_rows = ragged.parent_indices(lengths)[depth_order]
    cells = offsets[cell_rows] + depths[depth_order]
    id_words = ragged.from_bytes(ids)[0].view(np.uint64).reshape(len(ids), -1)
    runs = ragged.run_offsets(*id_words[cells].T)

    first_row = cell_rows[runs[:-1]]
    first_cell = cells[runs[:-1]]
    end_cell = offsets[cell_rows[runs[1:] - 1] + 1]
    depth = first_cell - offsets[first_row]
    is_container_root = depth == head_depths[first_row]
    node_of_cell = np.zeros(len(ids), np.int64)
    node_of_cell[cells] = ragged.parent_indices(np.diff(runs))
    parent = node_of_cell[first_cell - 1]
    conv_id = np.minimum.reduceat(conv_ids[cell_rows], runs[:-1])
    n_convs = ragged.sum_lists(counts[cell_rows], runs)
    n_children = np.bincount(parent[~is_container_root], minlength=len(parent))

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        cell_values = np.zeros(len(ids), np.int64)
        cell_values[first_cell] = values
        prefix_sums = ragged.lengths_to_offsets(cell_values)
        return prefix_sums[end_cell] - prefix_sums[first_cell]

    ancestor_ids = ids.take(
        ragged.concat_ranges(
            offsets[first_row[is_container_root]], depth[is_container_root]
        )
    )
    heads_above = ragged.to_lists(
        ancestor_ids, ragged.lengths_to_offsets(depth[is_container_root])
    )
    nodes = {
        "conv_id": conv_id,
        "depth": depth,
        "parent_conv_id": pa.array(conv_id[parent], mask=is_container_root),
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": sum_subtrees(n_children == 0),
        "saved_tokens": sum_subtrees((n_convs - 1) * sizes[first_cell]),
        "turn_tokens": sizes[first_cell],
        "node_id": ids.take(first_cell),
        "parent_id": ids.take(pa.array(first_cell - 1, mask=depth == 0)),
        "leg": suffixes["leg"].take(first_row),
        "heads_above": heads_above.take(
            pa.array(np.cumsum(is_container_root) - 1, mask=~is_container_root)
        ),
    }
    return pa.record_batch(nodes, _NODE_SCHEMA)
