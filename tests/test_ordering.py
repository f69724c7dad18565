import random
from itertools import accumulate

import numpy as np
import pytest

from tests.tables import create_df
from tillmart.operators import ordering
from tillmart.operators.quantiles import approximate_quantiles, exact_quantiles


@pytest.fixture(scope="module")
def rows():
    """Skewed rows with a hot key, a value in a third of the rows, null keys and tiny groups."""
    rng = random.Random(2)
    groups = ["hot"] * 12 + [None, None, "a", "b"]
    data = [
        (rng.choice(groups), rng.choice([5, 0, rng.randint(-9, 30)]), i)
        for i in range(900)
    ]
    return [*data, *((f"single {i}", 1, i) for i in range(20))]


def sorted_group_rows(rows, group):
    return sorted(
        (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
    )


@pytest.mark.parametrize("rows_per_window", [10, 200, 10_000])
def test_rank_stats_match_in_memory_sort(spark, spark_setting, rows, rows_per_window):
    expected = set()
    for group in {row[0] for row in rows}:
        group_rows = sorted_group_rows(rows, group)
        values = [value for _, value, _ in group_rows]
        for position, (row, cumsum) in enumerate(
            zip(group_rows, accumulate(values)), start=1
        ):
            rank = values.index(row[1]) + 1
            expected.add((*row, position, cumsum, rank, len(values), sum(values)))

    df = create_df(spark, "team string, value int, id int", rows)
    with spark_setting(ordering.ROWS_PER_WINDOW_SETTING, rows_per_window):
        ranked_df = ordering.with_rank_stats(
            df, ["team"], ["-value", "id"], amount="value"
        )
        actual = ranked_df.collect()
    assert (
        ranked_df.columns[3:]
        == "position running_total rank group_size group_total".split()
    )
    assert len(actual) == len(rows) and set(map(tuple, actual)) == expected


def test_large_tie_is_distributed_across_partitions(spark, spark_setting):
    tied_df = spark.range(40_000).selectExpr("1 AS team", "7 AS value", "id")
    with (
        spark_setting(ordering.ROWS_PER_WINDOW_SETTING, 1000),
        spark_setting("spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        ranked_df = ordering.with_rank_stats(tied_df, ["team"], ["-value", "id"])
        task_ranks_df = ranked_df.selectExpr("spark_partition_id() AS task", "rank")
        counts = task_ranks_df.groupBy("task", "rank").count().collect()
    assert {row.rank for row in counts} == {1}
    assert max(row["count"] for row in counts) < 40_000 / 3


@pytest.mark.parametrize("threshold", [1, 1000])
def test_top_k_per_group(spark, spark_setting, rows, threshold):
    df = create_df(spark, "team string, value int, id int", rows)
    with spark_setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold):
        actual = ordering.top_k_per_group(df, ["team"], ["-value", "id"], 3).collect()
    assert set(map(tuple, actual)) == {
        (*row, position)
        for group in {row[0] for row in rows}
        for position, row in enumerate(sorted_group_rows(rows, group)[:3], start=1)
    }


@pytest.fixture(scope="module")
def metrics(spark):
    rng = random.Random(3)
    data = [
        (str(i), rng.choice([None, 0.0, rng.gauss(0, 5)]), None) for i in range(700)
    ]
    return data, create_df(
        spark, "product_id string, spread double, unknown double", data
    )


@pytest.mark.parametrize("rows_per_window", [25, 10_000])
def test_exact_quantiles_match_numpy(spark_setting, metrics, rows_per_window):
    data, df = metrics
    values = [value for _, value, _ in data if value is not None]
    pcts = [0, 13, 25, 50, 90, 100]
    with spark_setting(ordering.ROWS_PER_WINDOW_SETTING, rows_per_window):
        quantiles_df = exact_quantiles(df, {"spread": pcts, "unknown": [50]})
        *actual, unknown_row = sorted(quantiles_df.collect())
    assert [row.threshold for row in actual] == pytest.approx(
        np.percentile(values, pcts), rel=1e-12
    )
    assert {row.n_values for row in actual} == {len(values)}
    assert tuple(unknown_row) == ("unknown", 50, 0, None)


def test_approximate_quantiles_have_rank_error_within_one_percent(metrics):
    data, df = metrics
    values = np.array([value for _, value, _ in data if value is not None])
    pcts_by_metric = {"spread": [10, 30, 75, 90], "unknown": [50]}
    *actual, unknown_row = sorted(
        approximate_quantiles(df, pcts_by_metric, accuracy=200).collect()
    )
    for row in actual:
        assert row.n_values == len(values)
        assert 100 * np.mean(values <= row.threshold) >= row.pct - 1
        assert 100 * np.mean(values < row.threshold) <= row.pct + 1
    assert tuple(unknown_row) == ("unknown", 50, 0, None)
