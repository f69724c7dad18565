"""Tests for the transformations applied to every product-day row before portfolio selection."""

from datetime import date
from decimal import Decimal

from tillmart.operators.metrics import sales_metrics
from tillmart.settings import DEFAULTS


def test_most_frequent_cluster_is_computed_without_window_function(spark, capsys):
    rows = [
        ("split week", date(2025, 3, 4), "b", 1.0, 2.0),
        ("split week", date(2025, 3, 5), "c", 2.0, 4.0),
        ("split week", date(2025, 3, 12), "c", 5.0, None),
        ("split week", date(2024, 3, 5), "d", 1.0, 9.0),
        ("split week", date(2024, 9, 5), None, 6.0, 9.0),
        ("tie", date(2024, 3, 5), "y", 1.0, 1.0),
        ("tie", date(2024, 9, 5), "x", None, 1.0),
        ("unlabelled", date(2025, 3, 5), None, None, None),
    ]
    schema = "product_id string, sale_date date, cluster_id string, units double, price double"
    history = spark.createDataFrame(rows, schema)
    metrics = sales_metrics(
        history, DEFAULTS.period, DEFAULTS.profile, with_cluster=True
    )
    metrics.explain()
    assert "Window" not in capsys.readouterr().out
    columns = (
        "product_id sales_cluster units_ly n_weeks weekly_max avg_price_ty".split()
    )
    assert sorted(map(tuple, metrics.select(columns).collect())) == [
        ("split week", "c", 7.0, 2, 5.0, Decimal(3)),
        ("tie", "x", 1.0, 0, None, None),
        ("unlabelled", None, 0.0, 1, 0.0, None),
    ]
