import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import sorted_rows, edge_case_rows, generate_text, table
from tillmart.llm.bit_planes import find_close_pairs
from tillmart.llm.components import connected_components
from tillmart.llm.queries import simhash_groups
from tillmart.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)


def generate_similar_fingerprints(seed, count):
    """Generate four random fingerprints, then derive the rest by flipping 1-5 bits of earlier ones."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(4)]
    while len(values) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values[-40:]) ^ sum(1 << bit for bit in flipped_bits))
    return values


def brute_force_groups(rows):
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    roots = brute_force.components(
        range(len(rows)), brute_force.close_pairs(fingerprints, 3)
    )
    for index, (doc_id, _) in enumerate(rows):
        member_ids = (
            rows[other][0] for other, root in roots.items() if root == roots[index]
        )
        yield doc_id, fingerprints[index], min(
            (i for i in member_ids if i is not None), default=None
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_find_close_pairs_matches_brute_force_within_each_bucket(radius):
    values = generate_similar_fingerprints(radius, 350) * 2
    bucket_offsets = np.array([0, 1, 64, 129, 130, 700])
    bucket_ids = np.repeat(range(5), np.diff(bucket_offsets))
    batches = find_close_pairs(np.array(values, np.uint64), bucket_offsets, radius)
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    close_pairs = brute_force.close_pairs(values, radius)
    assert sorted(actual) == sorted(
        (a, b) for a, b in close_pairs if bucket_ids[a] == bucket_ids[b]
    )


def test_splitting_oversized_buckets_preserves_clusters(spark):
    unsigned = generate_similar_fingerprints(1, 1500)
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    edges = [(signed[a], signed[b]) for a, b in brute_force.close_pairs(unsigned, 3)]
    expected = {
        n: root
        for n, root in brute_force.components(signed, edges).items()
        if n != root
    }
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    assert (
        dict(
            cluster_fingerprints(
                fingerprints_df, SimHashConfig(bucket_limit=8)
            ).collect()
        )
        == expected
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(1000), 200)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(4000, 4500))]
    edge_table = pa.table(
        {"node": list(map(max, edges)), "root": list(map(min, edges))}
    )
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edge_table)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(30, 3000)
    near_duplicates = [
        (20, long_text),
        (21, f"{long_text} more"),
        (None, long_text.upper()),
        (22, "A b"),
        (23, "a\tB"),
    ]
    return [*edge_case_rows(), *near_duplicates, (24, "É"), (25, "é")]


def test_edge_case_groups_match_brute_force(spark, rows):
    grouped_rows = find_near_duplicate_groups(table(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped_rows
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_groups(rows))
    assert {row.n_members for row in grouped_rows if row.component_id == 20} == {3}


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs = table(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [1, 4, 5, 6, 7, 8, 8, None, None, -(2**63), 20, 22, 24, 25]
    assert sorted_rows(deduped_df.select("doc_id").collect()) == sorted_rows(
        zip(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.001"
    rows = (
        spark.read.parquet(str(folder / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [(i, f"{bits:016x}", root) for i, bits, root in brute_force_groups(rows)]
    assert sorted_rows(simhash_groups(spark, str(folder)).collect()) == sorted_rows(
        expected
    )
