"""Tests for year-to-date totals, using synthetic products and hand-computed expected values."""

from tests.tables import listing, prediction, sale, write_sources
from tillmart.queries.sales import year_to_date


def test_year_to_date_uses_single_window_and_fills_missing_weeks(
    spark, tmp_path, capsys
):
    source_dir = write_sources(
        tmp_path,
        product_catalog=[listing(1, "1"), listing(2, "2")],
        daily_history=[
            sale("1", "2023-01-17", 4.0),
            sale("1", "2024-01-08", 3.0),
            sale("2", "2024-01-01", 1.0),
            sale("2", "2024-01-15", -2.0),
        ],
        forecast_base=[prediction("1", "2025-01-14", 5.0)],
    )
    ytd_df = year_to_date(spark, source_dir)
    ytd_df.explain()
    assert capsys.readouterr().out.count("- Window") == 1
    actual_df = ytd_df.select(
        "product_id", "scenario", "week_number", "units_ytd", "value_ytd_prior"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("1", "Forecast base", 3, 5, 6),
        ("1", "Forecast optimista", 3, 0, 6),
        ("1", "Forecast pesimista", 3, 0, 6),
        ("1", "Real", 1, 0, 0),
        ("1", "Real", 2, 3, 0),
        ("1", "Real", 3, 3, 8),
        ("2", "Real", 1, 1, None),
        ("2", "Real", 2, 1, None),
        ("2", "Real", 3, -1, None),
    ]
