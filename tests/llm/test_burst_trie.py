"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpora import sorted_rows
from tillmart.llm.burst_trie import NODE_COLUMNS, TrieConfig, build_trie
from tillmart.llm.digests import compute_id_digests
from tillmart.llm.legs import split_into_segments
from tillmart.operators.ordering import ROWS_PER_WINDOW_SETTING

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, rows):
    conflicting_cols = (
        f"'{name}' AS {name}" for name in ("step", "path", "depth", "node_id", "size")
    )
    return (
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .selectExpr("*", *conflicting_cols)
        .repartition(3)
    )


def reference_trie(conversations):
    """Yield the expected trie nodes for {conv_id: [(role, text)]} by enumerating all prefixes."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    sizes = {
        prefix: len(prefix[-1][1].encode()) if prefix else 0 for prefix in ids_by_prefix
    }
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        yield (
            min(ids),
            len(node),
            min(ids_by_prefix[node[:-1]]) if node else None,
            len(ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum((len(ids_by_prefix[prefix]) - 1) * sizes[prefix] for prefix in subtree),
            sizes[node],
        )


def assert_trie_matches(trie, conversations):
    nodes = {node.node_id: node for node in trie.nodes.collect()}
    assert trie.nodes.columns == list(NODE_COLUMNS)
    assert sorted_rows(row[:8] for row in nodes.values()) == sorted_rows(
        reference_trie(conversations)
    )
    assert all(
        nodes[n.parent_id].conv_id == n.parent_conv_id
        for n in nodes.values()
        if n.depth
    )
    terminal_nodes = {
        conv_id: nodes[node_id] for conv_id, node_id in trie.endings.collect()
    }
    reconstructed = {
        c: conversations[node.conv_id][: node.depth]
        for c, node in terminal_nodes.items()
    }
    assert reconstructed == conversations


@pytest.mark.parametrize(
    ("limit", "leg_turns"), [(1, 256), (7, 256), (1000, 256), (1, 1), (3, 4)]
)
def test_nodes_match_reference_across_container_and_segment_sizes(
    spark, limit, leg_turns
):
    rng = random.Random(5)
    sample_turns = [("user", "hi"), ("user", "größer"), ("assistant", "hi")]
    shared_prefix = [("system", f"rule {i}") for i in range(11)]
    conversations = {
        i
        - 50: shared_prefix[: rng.choice([0, 4, 11])]
        + rng.choices(sample_turns, k=rng.randint(1, 5))
        for i in range(200)
    }
    conversations |= {i: shared_prefix[:8] for i in range(1000, 1100)}
    rows = [
        (c, pos, *turn)
        for c, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    config = TrieConfig(container_limit=limit, leg_turns=leg_turns)
    assert_trie_matches(
        build_trie(create_turns_df(spark, rows), rules=config), conversations
    )


def test_skewed_conversations_are_numbered_in_slices(spark, spark_setting):
    # Conversation 2 diverges from 3 after 5,000 identical turns; 1 ends on a segment boundary.
    lengths = {1: 2560, 2: 5001, 3: 20_000}
    fork_depth = 5000
    rows = [
        (c, None, "user", "again")
        for c, n in lengths.items()
        for _ in range(n - (c == 2))
    ]
    turns_df = create_turns_df(spark, [*rows, (2, 0, "user", "enough")])
    with spark_setting(ROWS_PER_WINDOW_SETTING, 10):
        trie = build_trie(turns_df, conversations=turns_df)
    nodes = {node.node_id: node for node in trie.nodes.collect()}

    def expected_node_on_longest_path(depth):
        n_convs = 1 + (depth <= fork_depth) + (depth <= lengths[1])
        parent_conv_id = (
            3 - (depth - 1 <= fork_depth) - (depth - 1 <= lengths[1]) if depth else None
        )
        n_children = (depth < lengths[3]) + (depth == fork_depth)
        saved_tokens = 5 * sum(
            max(end - max(depth, 1) + 1, 0) for end in (fork_depth, lengths[1])
        )
        return (
            4 - n_convs,
            depth,
            parent_conv_id,
            n_convs,
            n_children,
            1 + (depth <= fork_depth),
            saved_tokens,
        )

    expected = [
        *map(expected_node_on_longest_path, range(lengths[3] + 1)),
        (2, fork_depth + 1, 2, 1, 0, 1, 0),
    ]
    assert sorted_rows(node[:7] for node in nodes.values()) == sorted_rows(expected)
    assert all(
        nodes[n.parent_id].depth == n.depth - 1 for n in nodes.values() if n.depth
    )
    assert {c: nodes[node_id].depth for c, node_id in trie.endings.collect()} == lengths


def test_segments_do_not_exceed_max_turns(spark):
    steps_df = spark.range(1000).selectExpr("7L AS conv_id", "id AS turn", "1L AS size")
    segments_df = split_into_segments(
        steps_df.selectExpr("*", "unhex(md5(string(turn))) AS id"), None, leg_turns=300
    )
    actual = segments_df.selectExpr("leg", "size(path) - 1").collect()
    assert sorted(actual) == [(0, 300), (1, 300), (2, 300), (3, 100)]


def test_handles_edge_case_rows_with_auto_broadcast_disabled(spark, spark_setting):
    long_text = "long " * 400_000
    rows = [
        (1, 5, "a", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "ab", ""),
        (3, 0, "user", long_text),
        (3, 0, "user", long_text),
        (4, 9, "user", long_text),
        (5, 0, "user", long_text + "!"),
        (None, 0, "user", "lost"),
    ]
    conversations_df = spark.createDataFrame([[1], [6], [6], [None]], "conv_id int")
    expected = {
        1: [("", ""), ("a", "b")],
        2: [("", ""), ("ab", "")],
        3: [("user", long_text)] * 2,
        4: [("user", long_text)],
        5: [("user", long_text + "!")],
        6: [],
    }
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        trie = build_trie(
            create_turns_df(spark, rows),
            conversations_df,
            TrieConfig(container_limit=1),
        )
        assert_trie_matches(trie, expected)


def test_tied_turns_sort_deterministically_and_token_counts_are_configurable(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 3, "b", "y"), (2, 3, "a", "x")]
    trie = build_trie(create_turns_df(spark, rows), rules=TrieConfig(turn_tokens="10"))
    nodes = trie.nodes.select("depth", "n_convs", "saved_tokens").collect()
    assert sorted(map(tuple, nodes)) == [(0, 2, 20), (1, 2, 20), (2, 2, 10)]


def test_empty_input_returns_no_nodes(spark):
    assert_trie_matches(build_trie(create_turns_df(spark, [])), {})


def test_large_group_digest_hashes_ids_in_numeric_order(spark):
    ids_df = spark.range(-5, 60_000).selectExpr(
        "id", "binary(if(id % 1000 = 0, 'few', 'most')) AS k"
    )
    groups = {
        b"few": range(0, 60_000, 1000),
        b"most": [n for n in range(-5, 60_000) if n % 1000],
    }
    expected = {
        k: sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in groups.items()
    }
    assert dict(compute_id_digests(ids_df, "k", "id").collect()) == expected
