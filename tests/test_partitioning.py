"""Tests that repartitioning by product scales partition count, not size, with the input."""

import re

import pytest

from tests.tables import assert_matches_sql
from tillmart import queries
from tillmart.operators.partitioning import (
    BYTES_PER_TASK_SETTING,
    repartition_by_product,
)
from tillmart.sources import files


@pytest.mark.parametrize("n_files", [2, 20])
def test_partition_count_scales_with_input_bytes(
    spark, spark_setting, tmp_path, n_files
):
    def write_and_read(name):
        df = spark.range(2000, numPartitions=n_files).selectExpr("id AS product_id")
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    df1 = write_and_read("año 100%")
    df2 = write_and_read("a+b")
    n_tasks = spark.sparkContext.defaultParallelism + 8
    with spark_setting(BYTES_PER_TASK_SETTING, files.input_bytes(df1) // n_tasks):
        assert repartition_by_product(df1).rdd.getNumPartitions() == n_tasks
        assert (
            repartition_by_product(df1.union(df2)).rdd.getNumPartitions() == 2 * n_tasks
        )
    assert repartition_by_product(df1).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("name", ["weekly_trend", "annual_metrics"])
def test_large_daily_input_is_not_coalesced_into_few_partitions(
    spark, spark_setting, awkward_folder, awkward_db, capsys, name
):
    history_bytes = files.total_bytes(
        spark, files.join(awkward_folder, "daily_history.parquet")
    )
    n_tasks = spark.sparkContext.defaultParallelism + 8
    with spark_setting(BYTES_PER_TASK_SETTING, history_bytes // n_tasks):
        result_df = queries.by_name()[name](spark, awkward_folder)
    result_df.explain()
    (actual,) = re.findall(
        r"product_id#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert int(actual) >= n_tasks
    assert_matches_sql(result_df, awkward_db, name)


@pytest.mark.parametrize(
    "name",
    [
        "product_card",
        "model_summary",
        "product_summary",
        "sales_base",
        "executive_kpis",
        "annual_metrics",
    ],
)
def test_product_repartitions_of_large_daily_input_set_partition_count(
    spark, awkward_folder, monkeypatch, name
):
    df_class = type(spark.range(0))
    n_tasks = spark.sparkContext.defaultParallelism + 8
    calls = []
    original_repartition = df_class.repartition

    def spy_repartition(df, *args):
        calls.append(args)
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartition", spy_repartition)
    monkeypatch.setattr(files, "input_bytes", lambda _: n_tasks * 8 * 1024**2)
    queries.by_name()[name](spark, awkward_folder)
    assert set(calls) == {(n_tasks, "product_id", "week"), (n_tasks, "product_id")}
