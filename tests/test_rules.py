"""Boundary tests for the business rules, using hand-computed expected values."""

from decimal import Decimal

import numpy as np
import pytest

from tests.tables import (
    create_df,
    listing,
    prediction,
    sale,
    reference_sql_rows,
    write_sources,
)
from tillmart import Mart, Settings
from tillmart.analysis import products, suppliers
from tillmart.analysis.rankings import rank_by_value, rank_movement
from tillmart.errors import ConfigurationError
from tillmart.operators import dimensions
from tillmart.queries.product_metrics import approx_metric_quantiles
from tillmart.queries.suppliers import approx_lead_time_quartile
from tillmart.settings import DEFAULTS, SUPPLY_TERMS

TOTALS_SCHEMA = "id string, year_label int, scenario string, units double, sales_value decimal(28,4)"


def build_ranking(spark, *values_by_year):
    rows = [
        (f"P{i}", year, "Real", 1.0, Decimal(value))
        for year, values in enumerate(values_by_year, start=2026 - len(values_by_year))
        for i, value in enumerate(values)
    ]
    return rank_by_value(create_df(spark, TOTALS_SCHEMA, rows), "id")


def test_ties_have_equal_rank_and_accumulate_share_in_id_order(spark):
    actual = build_ranking(spark, [50, 20, 20, 10]).orderBy("id").collect()
    assert [row.value_rank for row in actual] == [1, 2, 2, 4]
    assert [row.cumulative_share for row in actual] == [0.5, 0.7, 0.9, 1.0]


def test_shares_are_null_when_total_is_zero(spark):
    actual = (
        build_ranking(spark, [5, -5])
        .select("value_share", "cumulative_share")
        .collect()
    )
    assert set(map(tuple, actual)) == {(None, None)}


def test_rank_movement(spark):
    ranking_df = build_ranking(spark, [9, 8, 0], [8, 9, 7, 1])
    down, up, same, new = (
        rank_movement(ranking_df, "id", DEFAULTS.period).orderBy("id").collect()
    )
    assert (down.rank_status, down.value_rank_change) == ("Baja posiciones", 1)
    assert (up.rank_status, up.period_label) == (
        "Sube posiciones",
        "2024 Real vs 2025 Real",
    )
    assert (same.rank_status, same.sales_value_growth) == ("Mantiene posición", None)
    assert (new.rank_status, new.period_label, new.units_change) == (
        "Nuevo en ranking",
        None,
        None,
    )


def test_strategic_classes(spark):
    cases = {
        (3, -0.05 - 1e-12, None): "Líder consolidado",
        (3, None, -0.051): "Líder en riesgo",
        (1, -0.06, 0.5): "Líder en riesgo",
        (4, 0.01, 0.01): "Emergente",
        (4, 0.01, 1e-12): "Rezagado",
        (4, 0.5, None): "Rezagado",
        (None, None, None): None,
    }
    ddl = "rank_ty int, value_growth_ty double, value_growth_ny double, n_ranked_ty int"
    ranking_df = create_df(spark, ddl, [(*case, 9) for case in cases])
    actual = products.with_product_class(ranking_df, DEFAULTS.classes).collect()
    assert {tuple(row[:3]): row.product_class for row in actual} == cases


@pytest.mark.parametrize(
    ("values", "grades"),
    [(range(10, 0, -1), "AAAMMBBBBB"), ([9, 8, 7, 7, 7, 7, 1, 1, 0, 0], "AAAAAABBBB")],
)
def test_tied_suppliers_get_same_dependency_grade(spark, values, grades):
    graded_df = suppliers.with_dependency(
        build_ranking(spark, values), DEFAULTS.period, DEFAULTS.risk
    )
    assert (
        "".join(row.dependency[0] for row in graded_df.orderBy("id").collect())
        == grades
    )


def test_each_priority_rule(spark):
    # Inputs: dependency, lead time, leader-at-risk share, at-risk share. Expected: rule, priority.
    cases = [
        ("Alta", 3, 0.10, 0.10, 1, "Alta"),
        ("Alta", 3, 0.09, 0.70, 2, "Alta"),
        ("Alta", 9, 0.0, 0.50, 3, "Alta"),
        ("Baja", 3, 0.10, 0.90, 4, "Media"),
        ("Alta", 3, 0.0, 0.30 - 1e-12, 5, "Media"),
        ("Media", 3, 0.0, 0.50, 6, "Media"),
        ("Media", 9, None, None, 7, "Media"),
        ("Alta", 14, 0.0, 0.29, 8, "Baja"),
    ]
    rows = [(str(case[4]), *case[:4]) for case in cases]
    df = create_df(
        spark,
        "provider_id string, dependency string, lead_time_days_sim int, "
        "leader_at_risk_share double, at_risk_share double",
        rows,
    )
    graded_df = df.select(df.columns[:3])
    exposure_df = df.drop(*df.columns[1:3])
    actual = sorted(
        suppliers.with_priority(graded_df, exposure_df, DEFAULTS.risk).collect()
    )
    assert [(row.rule_number, row.priority) for row in actual] == [
        case[4:] for case in cases
    ]
    assert [row.needs_review for row in actual] == [True] * 3 + [False] * 5
    assert {row.lead_time_p75 for row in actual} == {9}
    assert len({row.priority_reason for row in actual}) == 8


def test_surrogate_keys_are_not_truncated_to_three_digits(spark):
    rows = [("n", "b", None, f"{i:04}") for i in range(1, 1002)]
    ddl = "product_name string, brand string, category string, supplier string"
    catalog_df = create_df(spark, ddl, rows)
    ids = dict(
        dimensions.surrogate_keys(catalog_df).select("member", "member_id").collect()
    )
    assert (ids["0001"], ids["1000"], ids["Desconocido"]) == (
        "PRV_001",
        "PRV_1000",
        "CAT_001",
    )


def test_supply_terms_are_derived_from_supplier_id(spark):
    attributes = "supplier tax_id country region_name province city".split()
    ddl = ", ".join(
        f"{column} string" for column in ["provider_id", "supplier_type", *attributes]
    )
    manufacturer = "Fabricante nacional"
    rows = [
        ("PRV_001", manufacturer),
        ("PRV_002", manufacturer),
        ("PRV_003", "Any other type"),
    ]
    actual = dimensions.dim_supplier(
        create_df(spark, ddl, rows), SUPPLY_TERMS
    ).collect()
    assert [tuple(row[-2:]) for row in sorted(actual)] == [(5, 350), (3, 150), (6, 300)]


def test_volatility_weeks_start_on_tuesday_and_include_zeros(spark, tmp_path):
    # After the year shift, these dates are Monday 6 January and the next three Tuesdays.
    units_by_day = {
        "2024-01-06": 0.0,
        "2024-01-07": 10.0,
        "2024-01-14": 30.0,
        "2024-01-21": None,
    }
    history = [sale("1", day, units) for day, units in units_by_day.items()]
    history += [sale("2", day, 0.1) for day in units_by_day]
    catalog = [listing(1, "1"), listing(2, "2")]
    source_dir = write_sources(tmp_path, daily_history=history, product_catalog=catalog)
    volatile, stable = (
        Mart.read(spark, source_dir).sales_metrics.orderBy("product_id").collect()
    )
    assert (volatile.n_weeks, volatile.active_weeks, volatile.peak_share) == (4, 2, 1.5)
    assert volatile.cv == pytest.approx(2**0.5)
    assert stable.weekly_std == 0


def test_period_and_campaign_setting_overrides(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        daily_history=[
            sale("1", "2028-02-29", 60.0, 1.0),
            sale("1", "2028-08-09", 40.0, 1.0),
        ],
        forecast_base=[prediction("1", "2029-03-01", 115.0)],
        product_catalog=[listing(1, "1")],
    )
    overrides = {
        "period": {"this_year": 2028, "shift_years": 0},
        "ordinary_weeks_compete": False,
    }
    mart = Mart.read(spark, source_dir, DEFAULTS.updated(overrides))
    base_row = mart.forecast_products.filter("scenario = 'Forecast base'").first()
    assert (base_row.value_ty, base_row.value_ny, base_row.high_potential) == (
        100,
        115,
        True,
    )
    assert tuple(mart.top_campaigns.first()) == ("1", "Agosto", 40)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('{"selection": {"targetsize": 10}}', "no setting targetsize"),
        ('{"selection": {"core_limit": "ten"}}', "wrong type"),
        ('{"selection": {"target_size": 0}}', "at least 1"),
        ('{"selection": 5}', "Cannot use"),
        (
            '{"campaigns": [{"key": "k", "name": "n", "group": "g", "priority": 1}]}',
            "no dates",
        ),
        ("{not json", "Cannot use"),
    ],
)
def test_invalid_settings_raise_configuration_error(tmp_path, text, message):
    (tmp_path / "settings.json").write_text(text)
    with pytest.raises(ConfigurationError, match=message):
        Settings.from_file(tmp_path / "settings.json")


def test_approx_lead_time_quartile(spark, awkward_folder, awkward_db):
    ranking = reference_sql_rows(awkward_db, "supplier_ranking")
    lead_times = np.array(
        [row["lead_time_days_sim"] for row in ranking if row["year_label"] == 2025]
    )
    n_suppliers, quartile = approx_lead_time_quartile(spark, awkward_folder).first()
    assert n_suppliers == len(lead_times) and quartile in lead_times
    assert (
        np.mean(lead_times <= quartile) >= 0.74
        and np.mean(lead_times < quartile) <= 0.76
    )


def test_approx_metric_quantiles(spark, awkward_folder, awkward_db):
    metric_rows = reference_sql_rows(awkward_db, "product_metrics")
    estimates = approx_metric_quantiles(spark, awkward_folder).collect()
    assert len(estimates) == 7
    for metric, pct, n_values, threshold in estimates:
        values = np.array(
            [float(row[metric]) for row in metric_rows if row[metric] is not None]
        )
        at_threshold = np.isclose(values, threshold, rtol=1e-9, atol=0)
        assert n_values == len(values)
        assert 100 * np.mean((values < threshold) | at_threshold) >= pct - 1
        assert 100 * np.mean((values < threshold) & ~at_threshold) <= pct + 1
