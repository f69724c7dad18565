"""Test the reports on a four-product dataset against hand-calculated expected values.

The table shows units in business weeks 1, 10 and 11. Week 1 of 2025 has five days; 2026 is the
base forecast.

    product  price  category  supplier   2024 W10  W11   2025 W01  W10   2026 W10  W11
    A        2      Bars      Acme              5    3          5   10         20    1
    B        1      Bars      Acme                                  30
    C        5      Gels      Zeta              0                    2               0
    D        4      Gels      Zeta                   1
"""

from datetime import date
from functools import cache, partial

import pytest

from tests.tables import (
    assert_same_rows,
    listing,
    prediction,
    collect_rows,
    sale,
    write_sources,
)
from tillmart import Keep, Mart, Workspace, cli, queries
from tillmart.concurrency import run_concurrently
from tillmart.plans import dashboard, publishing
from tillmart.settings import DEFAULTS
from tillmart.sources.scratch import checkpoint

ACME = "PRV_001"
ZETA = "PRV_002"
BASE = "scenario = 'Forecast base'"
ACTUAL_OR_BASE_FILTER = "scenario IN ('Real', 'Forecast base')"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    acme = {"categoria": "Bars", "proveedor": "Acme, Ltd"}
    zeta = {"categoria": "Gels", "proveedor": "Zeta Medical"}
    spring_campaign = ("Spring", "Own", 1, 2025, date(2025, 3, 9), date(2025, 3, 10))
    # Source dates are one year earlier than report dates. The supplier data is fictional.
    return write_sources(
        tmp_path_factory.mktemp("worked"),
        product_catalog=[
            listing(1, "A", nombre="Bar", **acme),
            listing(2, "B", nombre="Bar", **acme),
            listing(3, "C", nombre="Gel", **zeta),
            listing(4, "D", nombre="Old gel", precio_medio=4.0, **zeta),
        ],
        daily_history=[
            sale("A", "2023-03-05", 5.0),
            sale("A", "2023-03-12", 3.0),
            sale("A", "2024-01-02", 5.0),
            sale("A", "2024-03-05", 10.0),
            sale("B", "2024-03-05", 30.0, 1.0),
            sale("C", "2023-03-05", 0.0),
            sale("C", "2024-03-05", 2.0, 5.0),
            sale("D", "2023-03-12", 1.0),
        ],
        forecast_base=[
            prediction("A", "2025-03-05", 20.0),
            prediction("A", "2025-03-12", 1.0),
            prediction("C", "2025-03-12", 0.0),
        ],
        forecast_optimistic=[
            prediction("A", "2025-03-05", 25.0),
            prediction("B", "2025-03-05", 9.0),
        ],
        forecast_pessimistic=[prediction("A", "2025-03-05", 22.0)],
        supplier_directory=[
            {"provider_name_norm": "ACME LTD", "pais": " Francia ", "ciudad": "Lyon"},
            {"provider_name_norm": "ACME, LTD", "pais": "Italia"},
        ],
        product_images=[("A", "https://example.com/a.png", "A bar")],
        campaign_periods=[
            spring_campaign,
            spring_campaign,
            ("All year", "Own", 2, 2025, date(2025, 1, 1), date(2025, 12, 31)),
            ("Backwards", "Own", 0, 2025, date(2025, 3, 6), date(2025, 3, 4)),
        ],
    )


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a function that runs a query by name and caches the result."""
    return cache(lambda name: checkpoint(queries.by_name()[name](spark, folder)))


@pytest.fixture(scope="module")
def report(result):
    """Return a function that collects a query as sorted tuples, with optional filter and select."""

    def collect_sorted_rows(name, where="true", columns="*"):
        df = result(name).filter(where).select(columns.split())
        return sorted(map(tuple, df.collect()))

    return collect_sorted_rows


def test_executive_kpis_use_matched_weeks_for_growth_and_break_ties_by_id(report):
    assert report("executive_kpis") == [(70, 47, 10, 6.0, "Bars", 60, "A", "Bar", 30)]


def test_weekly_trend_scales_partial_weeks_and_leaves_missing_prior_year_null(report):
    assert report("weekly_trend") == [
        ("ALL", date(2025, 1, 1), 10, 14, None, None),
        ("ALL", date(2025, 3, 3), 60, 60, 10, 10),
        (ACME, date(2025, 1, 1), 10, 14, None, None),
        (ACME, date(2025, 3, 3), 50, 50, 10, 10),
        (ZETA, date(2025, 3, 3), 10, 10, 0, 0),
    ]


def test_category_yoy_compares_totals_regardless_of_product_mix(report):
    columns = "year_label category week_number sales_value sales_value_prior sales_value_growth"
    assert report("category_week_yoy", ACTUAL_OR_BASE_FILTER, columns) == [
        (2025, "Bars", 1, 10, None, None),
        (2025, "Bars", 10, 50, 10, 4.0),
        (2025, "Gels", 10, 10, 0, None),
        (2026, "Bars", 10, 40, 50, -0.2),
        (2026, "Bars", 11, 2, None, None),
        (2026, "Gels", 11, 0, None, None),
    ]


def test_category_benchmark_picks_leader_by_value_and_counts_unsold_products(report):
    columns = """product_id n_category_products category_mean_value leader_id leader_units
                 value_to_mean units_to_max"""
    assert report("category_benchmark", columns=columns) == [
        ("A", 2, 30, "A", 15, 1, 0.5),
        ("B", 2, 30, "A", 15, 1, 1),
        ("C", 2, 10, "C", 2, 1, 1),
        ("D", 2, 10, "C", 2, None, None),
    ]


def test_forecast_kpis_per_supplier_and_per_product(report):
    assert [row[1:] for row in report("forecast_kpis", BASE)] == [
        ("ALL", 42, 21, 20, 1.1, 2, 1),
        (ACME, 42, 21, 20, 1.1, 2, 1),
        (ZETA, 0, 0, None, None, None, 0),
    ]
    assert [row[1:] for row in report("product_forecast_kpis", BASE)] == [
        ("A", "Bar", ACME, 42, 21, 20, 1.1, 2, True),
        ("C", "Gel", ZETA, 0, 0, None, None, None, False),
    ]


def test_forecast_trend_rolls_up_weeks_to_months(report):
    assert [row[1:] for row in report("forecast_trend", BASE)] == [
        ("month", date(2026, 3, 1), 21, 42, 20),
        ("week", date(2026, 3, 2), 20, 40, 20),
        ("week", date(2026, 3, 9), 1, 2, None),
    ]


def test_supplier_exposure_counts_tied_products_as_leaders_and_lagging_value_as_at_risk(
    report,
):
    columns = (
        "provider_id n_products n_consolidated n_lagging at_risk_value at_risk_share"
    )
    assert report("supplier_exposure", columns=columns) == [
        (ACME, 2, 2, 0, 0, 0),
        (ZETA, 1, 0, 1, 10, 1),
    ]


def test_overlapping_campaigns_share_a_week_but_only_one_is_primary(report):
    assert report("custom_campaign_sales") == [
        ("All year", 2025, "Real", "Bars", 2, 2, 45, 60, 10),
        ("All year", 2025, "Real", "Gels", 1, 1, 2, 10, 0),
        ("Spring", 2025, "Real", "Bars", 1, 2, 40, 50, 50),
        ("Spring", 2025, "Real", "Gels", 1, 1, 2, 10, 10),
    ]


def test_supplier_enrichment_uses_first_match_and_falls_back_to_rules(report):
    columns = "match_key matched country region_name city supplier_type"
    assert report("enrich_supplier", columns=columns) == [
        (
            "ACME LTD",
            True,
            "Francia",
            "No aplica",
            "Lyon",
            "Distribuidor internacional",
        ),
        (
            "ZETA MEDICAL",
            False,
            "España",
            *["No disponible"] * 2,
            "Especializado / medical",
        ),
    ]


def test_missing_and_misordered_scenarios_are_counted_per_product(report):
    assert report("check_scenarios") == [
        ("A", 2, 0, 1, 1, 1, 0),
        ("B", 1, 1, 0, 1, 0, 0),
        ("C", 1, 0, 1, 1, 0, 0),
    ]


def test_detail_views_repeat_annual_metrics_on_weekly_rows(report):
    week_ten_filter = "week_number = 10 AND scenario = 'Real'"
    columns = (
        "product_id sales_value sales_value_prior value_ty rank_ty leader_id image_alt"
    )
    assert report("product_detail", week_ten_filter, columns) == [
        ("A", 20, 10, 30, 1, "A", "A bar"),
        ("B", 30, None, 30, 1, "A", None),
        ("C", 10, 0, 10, 3, "C", None),
    ]
    columns = (
        "product_id supplier_value_ty supplier_rank top_product_id top_product_share"
    )
    assert report("supplier_detail", week_ten_filter, columns) == [
        ("A", 60, 1, "A", 0.5),
        ("B", 60, 1, "A", 0.5),
        ("C", 10, 2, "C", 1),
    ]
    columns = "base_value optimistic_value month_label value_ny value_ty total_value_ty"
    assert report("forecast_detail", f"{BASE} AND product_id = 'A'", columns) == [
        (2, None, "Mar 2026", 42, 30, 40),
        (40, None, "Mar 2026", 42, 30, 40),
    ]


def test_ytd_totals_include_unmatched_prior_year_weeks_and_start_at_zero(report):
    columns = (
        "product_id year_label week_number units_ytd units_ytd_prior value_ytd_growth"
    )
    assert report(
        "year_to_date", f"product_id < 'C' AND {ACTUAL_OR_BASE_FILTER}", columns
    ) == [
        ("A", 2025, 1, 5, 0, None),
        ("A", 2025, 10, 15, 5, 2.0),
        ("A", 2026, 10, 20, 15, 1 / 3),
        ("A", 2026, 11, 21, 15, 0.4),
        ("B", 2025, 1, 0, None, None),
        ("B", 2025, 10, 30, None, None),
    ]


def test_new_and_lost_weeks_and_products_reconcile_total_and_matched_growth(report):
    assert [row[2:] for row in report("reconcile_yoy", ACTUAL_OR_BASE_FILTER)] == [
        ("Bars", 60, 20, 10, 30, 16, 10, 6, 0, 1, 0, 2.75, 5.0),
        ("Gels", 10, 10, 0, 0, 4, 0, 0, 4, 0, 1, 1.5, None),
        ("Bars", 42, 40, 2, 0, 60, 20, 10, 30, 0, 1, -0.3, 1.1),
        ("Gels", 0, 0, 0, 0, 10, 0, 10, 0, 0, 0, -1.0, None),
    ]


def test_campaign_lift_compares_units_per_day(report):
    columns = "product_id campaign_days ordinary_days lift campaign_value campaign_value_prior"
    winter_sales_filter = "year_label = 2025 AND campaign_name = 'Rebajas Invierno'"
    assert report("campaign_lift", winter_sales_filter, columns) == [
        ("A", 5, 7, 0.7, 10, None),
        ("B", 5, 7, 0, 0, None),
        ("C", 5, 7, 0, 0, None),
    ]


def test_dashboard_requires_only_published_star_schema(
    spark, folder, result, tmp_path, capsys
):
    command = ["dashboard", "--output", str(tmp_path), "--namespace", "worked_star"]
    assert cli.main(command) == 1
    assert "dim_producto, dim_calendario, fact_ventas" in capsys.readouterr().err

    workspace = Workspace(spark, tmp_path)
    star = Mart.read(spark, folder, keep=Keep.BOTH).star
    publishing.publish_star(star, workspace, DEFAULTS, "worked_star")
    assert cli.main(command) == 0
    names = [path.name for path in (tmp_path / "dashboard").iterdir() if path.is_dir()]
    outputs = dict(
        zip(names, workspace.read(*(f"dashboard/{n}" for n in names)), strict=True)
    )
    assert len(outputs) == 14
    expected_dfs = run_concurrently(spark, *(partial(result, name) for name in outputs))
    for actual_df, expected_df in zip(outputs.values(), expected_dfs, strict=True):
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))

    headlines = {
        row[:2]: row for row in dashboard.union_headline_reports(outputs).collect()
    }
    assert headlines["executive_kpis", "ALL"].value_ty == 70
    assert headlines["weekly_trend", "PRV_001|2025-01-01"].value_adjusted_ty == 14
    assert headlines["forecast_kpis", "Forecast base|ALL"].value_ty is None
