"""Tests that every query expressible in SQL matches its reference SQL in DuckDB."""

import re
import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    reference_sql_rows,
    write_sources,
)
from tillmart import Mart, queries
from tillmart.operators.ordering import ROWS_PER_WINDOW_SETTING
from tillmart.plans import definitions

QUERIES = queries.by_name()
COLUMN_TYPES = tomllib.loads(Path(__file__).with_name("column_types.toml").read_text())
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def running(request, spark, awkward_folder):
    """Run the selected queries in a thread pool and yield their futures by query name.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, awkward_folder)
        return result_df, collect_rows(result_df)

    tests = (item for item in request.session.items if "running" in item.fixturenames)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & definitions.names()))
def test_query_matches_reference_sql(running, awkward_db, name, capsys):
    result_df, rows = running[name].result()
    assert_same_rows(rows, reference_sql_rows(awkward_db, name))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_rows_with_expected_schema(running, name):
    result_df, rows = running[name].result()
    assert rows
    if name in COLUMN_TYPES:
        assert result_df.dtypes == re.findall(
            r"(\w+) (\w+(?:\(\d+,\d+\))?)", COLUMN_TYPES[name]
        )


@pytest.mark.parametrize(
    "name",
    [
        "candidate_pools",
        "category_benchmark",
        "custom_campaign_sales",
        "dim_category",
        "filtered_ranking",
        "stream_intake_audit",
        "supplier_rank_movement",
    ],
)
def test_query_matches_when_planned_for_large_tables(
    spark, spark_setting, awkward_folder, awkward_db, name
):
    with (
        spark_setting(ROWS_PER_WINDOW_SETTING, 7),
        spark_setting("spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        assert_matches_sql(QUERIES[name](spark, awkward_folder), awkward_db, name)


@pytest.mark.parametrize(
    "name",
    [
        "check_foreign_keys",
        "check_join_cardinality",
        "check_required_columns",
        "dimension_summary",
        "executive_kpis",
        "fact_restatements",
        "fact_summary",
        "metric_quantiles",
        "price_volume_bridge",
        "reconcile_yoy",
        "stream_weekly_sales",
        "upsert_weekly_actuals",
        "validate_star",
    ],
)
def test_query_matches_on_empty_sources(spark, tmp_path, name):
    source_dir = write_sources(tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, source_dir), connect_duckdb(source_dir), name
    )


def test_current_year_query_pushes_down_date_filter_and_prunes_columns(
    spark, spark_setting, awkward_folder, capsys
):
    with spark_setting("spark.sql.maxMetadataStringLength", 1000):
        QUERIES["sales_by_dimension"](spark, awkward_folder).explain()
    plan = capsys.readouterr().out.splitlines()
    (scan,) = [line for line in plan if "FileScan" in line and "daily_history" in line]
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in scan
    assert "cluster_id" not in scan


def test_annual_totals_shuffle_large_daily_tables_twice(
    spark, spark_setting, awkward_folder, capsys
):
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        Mart.read(spark, awkward_folder).matched_totals.explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert sorted(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)) == [
        "product_id",  # deduplicated daily rows
        "product_id",  # product catalog
        "product_id, forecast_date",
        "product_id, sale_date",
    ]
    assert plan.count("FileScan") == 5
    # Only the catalog is filtered on its normalized ID, so daily IDs are not normalized twice.
    assert len(re.findall(r"- Filter .*RLIKE", plan)) == 1


def test_top_forecast_products_applies_group_limit_before_shuffle(
    spark, awkward_folder, capsys
):
    QUERIES["top_forecast_products"](spark, awkward_folder).explain()
    assert re.search(r"WindowGroupLimit .* Partial", capsys.readouterr().out)
