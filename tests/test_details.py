"""Query plan tests checking that detail tables build their wide rows after the last shuffle."""

import re

from tests.tables import assert_matches_sql
from tillmart.operators import fact
from tillmart.queries.forecasts import forecast_detail
from tillmart.queries.products import product_detail
from tillmart.queries.sales import sales_base
from tillmart.queries.star import final_fact
from tillmart.queries.suppliers import supplier_detail
from tillmart.sources import files


def shuffled_columns(df, capsys):
    df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_forecast_detail_joins_outlook_without_extra_shuffle(
    spark, spark_setting, awkward_folder, awkward_db, capsys
):
    detail_df = forecast_detail(spark, awkward_folder)
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        shuffled = shuffled_columns(detail_df, capsys)
        assert "product_id" in shuffled and "units_prior" not in shuffled
        assert_matches_sql(detail_df, awkward_db, "forecast_detail")


def sorted_columns(df, capsys):
    df.explain("formatted")
    inputs = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_product_detail_sorts_before_computing_value_columns(
    spark, awkward_folder, capsys
):
    columns = sorted_columns(product_detail(spark, awkward_folder), capsys)
    assert "actual_units" in columns and "actual_value" not in columns


def test_supplier_detail_pushes_down_filter_excluding_next_year(
    spark, awkward_folder, capsys
):
    supplier_detail(spark, awkward_folder).explain("formatted")
    assert "LessThanOrEqual(week_start,2025-12-31)" in capsys.readouterr().out


def test_sales_base_shuffles_narrow_rows_and_scales_partitions_with_input_size(
    spark, spark_setting, awkward_folder, awkward_db, monkeypatch, capsys
):
    n_partitions = spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(files, "input_bytes", lambda _: n_partitions * 8 * 1024**2)
    base_df = sales_base(spark, awkward_folder)
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        shuffled = shuffled_columns(base_df, capsys)
        assert "actual_units" in shuffled and "actual_value" not in shuffled
        assert base_df.rdd.getNumPartitions() == n_partitions
        assert_matches_sql(base_df, awkward_db, "sales_base")


def test_final_fact_shuffles_before_computing_value_columns(
    spark, spark_setting, awkward_folder, monkeypatch, capsys
):
    shuffled = set()
    original_final_fact = fact.final_fact

    def final_fact_spy(weeks, products):
        fact_df = original_final_fact(weeks, products)
        shuffled.update(shuffled_columns(fact_df, capsys))
        return fact_df

    monkeypatch.setattr(fact, "final_fact", final_fact_spy)
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", -1):
        final_fact(spark, awkward_folder)
    assert "actual_units" in shuffled and "actual_value" not in shuffled
