"""Large daily sources are deduplicated in balanced partitions without changing the result."""

import re
import shutil
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.tables import assert_matches_sql, connect_duckdb
from tillmart import queries
from tillmart.operators import partitioning, preparation
from tillmart.operators.partitioning import BYTES_PER_TASK_SETTING, summarize_days
from tillmart.sources import files
from tillmart.sources.scratch import stash


def sorts_before_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"- (Sort|Exchange) ", plan)[-1] == "Sort"


def create_stored_reports(spark, day_offset_expr):
    """Materialize synthetic reports with conflicting versions, ties, exact duplicates and nulls."""
    df = spark.range(6000, numPartitions=2).selectExpr(
        "nullif(string(id % 3), '2') AS product_id",
        f"date_add(DATE '2025-01-01', int({day_offset_expr})) AS sale_date",
        "make_timestamp_ntz(2025, 1 + int(id % 7) % 2, 1, 0, 0, 0) AS loaded_at",
        "nullif(double(id % 11 % 3), 1) AS units",
        "nullif(string(id % 13 % 2), '0') AS cluster_id",
    )
    return stash(df)


@pytest.mark.parametrize("cut_off", [None, datetime(2025, 1, 15)])
def test_large_input_deduplicates_identically_without_pre_shuffle_sort(
    spark, spark_setting, cut_off
):
    reports_df = create_stored_reports(spark, "nullif(id % 400, 0)")
    baseline_df = preparation.settle_history(reports_df, cut_off)
    with spark_setting(BYTES_PER_TASK_SETTING, files.input_bytes(reports_df) // 4):
        repartitioned_df = preparation.settle_history(reports_df, cut_off)
    assert sorts_before_shuffle(baseline_df) and not sorts_before_shuffle(
        repartitioned_df
    )
    assert repartitioned_df.dtypes == baseline_df.dtypes
    assert sorted(map(str, repartitioned_df.collect())) == sorted(
        map(str, baseline_df.collect())
    )


def test_skewed_day_is_partially_aggregated_before_shuffle(spark, spark_setting):
    reports_df = create_stored_reports(spark, "if(id < 4000, 0, id % 400)")
    with spark_setting(BYTES_PER_TASK_SETTING, files.input_bytes(reports_df) // 4):
        assert sorts_before_shuffle(preparation.settle_history(reports_df))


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
def test_query_on_large_history_avoids_pre_shuffle_sort(
    spark, spark_setting, awkward_folder, awkward_db, monkeypatch, name
):
    has_pre_shuffle_sort = {}

    def summarize_days_spy(df, key, **measures):
        summary_df = summarize_days(df, key, **measures)
        has_pre_shuffle_sort[key] = sorts_before_shuffle(summary_df)
        return summary_df

    monkeypatch.setattr(preparation, "summarize_days", summarize_days_spy)
    history_bytes = files.total_bytes(
        spark, files.join(awkward_folder, "daily_history.parquet")
    )
    with spark_setting(BYTES_PER_TASK_SETTING, history_bytes // 10):
        assert_matches_sql(
            queries.by_name()[name](spark, awkward_folder), awkward_db, name
        )
    assert not has_pre_shuffle_sort[preparation.HISTORY_KEY]


@pytest.fixture(scope="module")
def busy_folder(awkward_folder, tmp_path_factory):
    """Edge-case sources with every fifth report copied into one high-volume week."""
    folder = shutil.copytree(
        awkward_folder, tmp_path_factory.mktemp("busy"), dirs_exist_ok=True
    )
    history = pq.read_table(folder / "daily_history.parquet")
    copies = history.take(list(range(0, len(history), 5)))
    days = pa.array([date(2024, 11, 25 + i % 6) for i in range(len(copies))])
    copies = copies.set_column(
        copies.column_names.index("sale_date"), "sale_date", days
    )
    pq.write_table(
        pa.concat_tables([history, copies]), folder / "daily_history.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    "name", ["product_summary", "executive_kpis", "annual_metrics"]
)
def test_query_avoids_pre_shuffle_sort_with_high_volume_week_across_products(
    spark, spark_setting, busy_folder, monkeypatch, name
):
    has_pre_shuffle_sort = {}

    def summarize_days_spy(df, key, **measures):
        summary_df = summarize_days(df, key, **measures)
        has_pre_shuffle_sort[key] = sorts_before_shuffle(summary_df)
        return summary_df

    monkeypatch.setattr(preparation, "summarize_days", summarize_days_spy)
    history_bytes = files.total_bytes(
        spark, files.join(busy_folder, "daily_history.parquet")
    )
    with spark_setting(BYTES_PER_TASK_SETTING, history_bytes // 10):
        result_df = queries.by_name()[name](spark, busy_folder)
    assert not has_pre_shuffle_sort[preparation.HISTORY_KEY]
    assert_matches_sql(result_df, connect_duckdb(busy_folder), name)


def first_operators_after_scan(df):
    """Return the first sort or shuffle after each scan, as "Sort" or the partition count."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    pattern = r"- (?:(Sort) |Exchange .*, (\d+)\), )"
    return [
        "".join(re.findall(pattern, segment)[-1])
        for segment in plan.split("FileScan")[:-1]
    ]


@pytest.mark.parametrize("cut_off", [None, datetime(2025, 1, 15)])
@pytest.mark.parametrize(
    ("day", "steps"),
    [
        pytest.param(
            "if(id < 3000, -30, id % 400)", ["40", "30"], id="half of all reports"
        ),
        pytest.param("if(id < 3000, NULL, id % 400)", ["40", "30"], id="no date"),
        pytest.param(
            "if(id < 900, -30, id % 400)", ["40", "9"], id="a small share but many"
        ),
        pytest.param("if(id < 600, -30, id % 400)", ["40"], id="busy but not crowded"),
        pytest.param("0", ["40", "60"], id="all reports"),
    ],
)
def test_only_skewed_weeks_are_repartitioned_separately_and_results_are_unchanged(
    spark, monkeypatch, cut_off, day, steps
):
    reports_df = create_stored_reports(spark, day)
    baseline_df = preparation.settle_history(reports_df, cut_off)
    monkeypatch.setattr(partitioning, "_CROWDED_WEEK_REPORTS", 250, raising=False)
    monkeypatch.setattr(partitioning, "_REPORTS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(
        partitioning, "_partitioned", lambda df, _, *by: df.repartition(40, *by)
    )
    monkeypatch.setattr(files, "input_bytes", lambda _: 1024**3)
    repartitioned_df = preparation.settle_history(reports_df, cut_off)
    assert first_operators_after_scan(repartitioned_df) == steps
    assert repartitioned_df.dtypes == baseline_df.dtypes
    assert sorted(map(str, repartitioned_df.collect())) == sorted(
        map(str, baseline_df.collect())
    )


@pytest.fixture(scope="module")
def crowded_folder(awkward_folder, tmp_path_factory):
    """Edge-case sources with every fifth report copied to one week of the most frequent product."""
    folder = shutil.copytree(
        awkward_folder, tmp_path_factory.mktemp("crowd"), dirs_exist_ok=True
    )
    history = pq.read_table(folder / "daily_history.parquet")
    hot_product_id = Counter(history["product_id"].to_pylist()).most_common(1)[0][0]
    copies = history.take(list(range(0, len(history), 5)))
    overrides = {
        "product_id": [hot_product_id] * len(copies),
        "sale_date": [date(2024, 11, 25 + i % 6) for i in range(len(copies))],
    }
    for column, values in overrides.items():
        copies = copies.set_column(
            copies.column_names.index(column), column, pa.array(values)
        )
    pq.write_table(
        pa.concat_tables([history, copies]), folder / "daily_history.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("name", ["executive_kpis", "annual_metrics"])
def test_query_avoids_pre_shuffle_sort_with_week_skewed_by_one_product(
    spark, spark_setting, crowded_folder, monkeypatch, name
):
    summaries_by_key = {}

    def summarize_days_spy(df, key, **measures):
        summaries_by_key[key] = summarize_days(df, key, **measures)
        return summaries_by_key[key]

    monkeypatch.setattr(preparation, "summarize_days", summarize_days_spy)
    monkeypatch.setattr(partitioning, "_REPORTS_PER_TASK", 100, raising=False)
    history_bytes = files.total_bytes(
        spark, files.join(crowded_folder, "daily_history.parquet")
    )
    with spark_setting(BYTES_PER_TASK_SETTING, history_bytes // 10):
        result_df = queries.by_name()[name](spark, crowded_folder)
    operators = first_operators_after_scan(summaries_by_key[preparation.HISTORY_KEY])
    assert [operator.isdigit() for operator in operators] == [True, True]
    assert_matches_sql(result_df, connect_duckdb(crowded_folder), name)
