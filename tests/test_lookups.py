import pytest

from tillmart.operators.lookups import is_broadcastable, join_lookup

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def products(spark):
    """Products with a skewed join key: half share one supplier, some are unmatched or null."""
    supplier_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 20 THEN id % 1100 END AS supplier"
    )
    return spark.range(20_000, numPartitions=8).selectExpr("id", supplier_expr)


@pytest.fixture(scope="module")
def suppliers(spark):
    return spark.range(1000).selectExpr(
        "id AS supplier", "repeat(string(id), 30) AS name"
    )


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_join_lookup_matches_left_join(spark_setting, products, suppliers, limit):
    expected = products.join(suppliers, "supplier", "left").select(
        "id", "supplier", "name"
    )
    with spark_setting(BROADCAST_THRESHOLD_KEY, limit):
        actual = join_lookup(products, suppliers, "supplier").collect()
    assert sorted(actual) == sorted(expected.collect())


def test_join_lookup_spreads_skewed_key_across_partitions(
    spark_setting, products, suppliers
):
    with (
        spark_setting(BROADCAST_THRESHOLD_KEY, "-1"),
        spark_setting("spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        partition_ids = join_lookup(products, suppliers, "supplier").selectExpr(
            "spark_partition_id() AS task"
        )
        max_partition_rows = max(
            row["count"] for row in partition_ids.groupBy("task").count().collect()
        )
    assert max_partition_rows < 20_000 / 3


@pytest.mark.parametrize(
    ("limit", "expected"),
    [("50k", False), ("200KB", True), ("1048576b", True), ("-1", False)],
)
def test_is_broadcastable_uses_session_broadcast_threshold(
    spark_setting, suppliers, limit, expected
):
    with spark_setting(BROADCAST_THRESHOLD_KEY, limit):
        assert is_broadcastable(suppliers) is expected
