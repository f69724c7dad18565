"""Tests for counting the distinct keys of a weekly table."""

import re

from tests.tables import create_df
from tillmart.quality.star import compute_key_stats


def test_distinct_key_count_is_exact_without_grouping_by_product_and_week(
    spark, capsys
):
    # Synthetic week keys, many of them deliberately malformed.
    weeks = [
        f"{year}_W{week_number:02}"
        for year in (2024, 2025)
        for week_number in range(70)
    ]
    weeks += [
        "2025_W",
        "2025_W1",
        "2025_W001",
        "2025_W01\n",
        "2025_W٠١",
        "01",
        "1",
        "",
        None,
    ]
    rows = [(product, week) for product in ("1", "2", None) for week in weeks]
    df = create_df(spark, "product_id string, year_week_key string", rows + rows[::3])
    key_stats = compute_key_stats(df.repartition(3), ["product_id", "year_week_key"])
    key_stats.explain()
    assert not re.search(
        r"keys=\[product_id#\d+, year_week_key#", capsys.readouterr().out
    )
    assert tuple(key_stats.first()) == (len(rows + rows[::3]), 2 * (len(weeks) - 1))
