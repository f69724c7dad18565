"""Tests for the intake audit, using synthetic sales and a catalog too large to broadcast."""

import re
from datetime import date

import pytest

from tests.tables import listing, sale, write_sources
from tillmart import Mart
from tillmart.streaming.intake import count_intake_outcomes


@pytest.mark.parametrize("broadcast_limit", [-1, 1000])
def test_intake_counts_are_grouped_only_by_load_date(
    spark, spark_setting, tmp_path, capsys, broadcast_limit
):
    ids = ["1", "1", " 01 ", "2.0", "unlisted", "unlisted", "nan", "", None]
    days = ["2024-12-31", "2024-06-03", "2024-02-29", None]
    folder = write_sources(
        tmp_path,
        product_catalog=[listing(i, str(i)) for i in range(200)],
        daily_history=[
            sale(product_id, day, 1.0) for product_id in ids for day in days
        ],
    )
    mart = Mart.read(spark, folder)
    with spark_setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        counts = count_intake_outcomes(mart.sources.history, mart.catalog, mart.period)
        counts.explain()
        assert list(map(tuple, counts.collect())) == [
            (date(2025, 1, 1), 36, 18, 6, 4, 8, 4)
        ]
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert set(re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)) == {"load_date"}
