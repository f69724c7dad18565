"""Tests for filtering products that are not in the catalog out of stored daily tables."""

import pytest

from tests.tables import create_df
from tillmart.operators.preparation import drop_excluded_products


@pytest.mark.parametrize(("broadcast_limit", "is_shuffled"), [(100, False), (-1, True)])
def test_daily_rows_are_shuffled_only_if_excluded_products_cannot_be_broadcast(
    spark, spark_setting, capsys, broadcast_limit, is_shuffled
):
    daily_df = create_df(
        spark, "product_id string, units double", [("1", 1.0), ("gone", 2.0), ("", 3.0)]
    )
    catalog_df = spark.range(1000).selectExpr("string(id) AS product_id")
    excluded_df = create_df(spark, "product_id string", [("gone",)])
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        (filtered_df,) = drop_excluded_products([daily_df], catalog_df, excluded_df)
        filtered_df.explain()
        assert list(map(tuple, filtered_df.collect())) == [("1", 1)]
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
