"""Tests that the distributed selection matches a brute-force reference implementation."""

import random
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from tests import selection_model as model
from tests.tables import assert_same_rows, create_df, collect_rows, reference_sql_rows
from tillmart.errors import ValidationError
from tillmart.queries import portfolio
from tillmart.selection import audit
from tillmart.selection.groups import cluster_quotas
from tillmart.selection.strategies import (
    BalancedSelection,
    ParetoSelection,
    QuotaOnlySelection,
)
from tillmart.settings import DEFAULTS, SelectionRules

METRICS_SCHEMA = """
    product_id string, product_name string, brand string, supplier string, category string,
    cluster_final string, units_ly double, units_ty double, value_ty decimal(28,4),
    units_growth_ty double, active_weeks bigint, cv double, peak_share double, profile string,
    base_units_ny double, forecast_growth double
"""
LIMITS = ("core", "growth", "forecast", "stable", "seasonal", "review")
STRICT_RULES = SelectionRules(
    target_size=40,
    **{f"{name}_limit": 1 for name in LIMITS},
    min_per_cluster=1,
    max_cluster_share=0.25,
    eligible_categories=3,
    covered_categories=8,
    covered_suppliers=6,
    dominant_category_cap=2,
)


def generate_products(seed, n_products, n_clusters):
    """Generate low-cardinality product metrics so ties, nulls and boundary values are common."""
    rng = random.Random(seed)

    def sample_skewed_key(n):
        return str(int(n * rng.random() ** 3))

    return [
        {
            "product_id": str(i),
            "product_name": "name",
            "brand": "brand",
            "supplier": sample_skewed_key(25),
            "category": sample_skewed_key(20),
            "cluster_final": sample_skewed_key(n_clusters),
            "units_ly": rng.choice([0.0, 5.0, 9.0]),
            "units_ty": rng.choice([0.0, 4.0, 6.5, 20.0]),
            "value_ty": rng.choice([None, Decimal(-2), *map(Decimal, range(15))]),
            "units_growth_ty": rng.choice(
                [None, -0.2, 0.0, 0.1, 0.1 + 1e-12, 0.3, 2.0]
            ),
            "active_weeks": rng.choice([None, 3, 39, 40, 52]),
            "cv": rng.choice([None, 0.2, 0.2 + 1e-12, 1.5]),
            "peak_share": rng.choice([None, 0.1, 0.6]),
            "profile": rng.choice(["Estacional/Irregular", "Estable", "Mixto"]),
            "base_units_ny": rng.choice([3.0, 30.0]),
            "forecast_growth": rng.choice([None, -0.5, 0.02, 0.05, 0.07, 0.4]),
        }
        for i in range(n_products)
    ]


def assert_selection_matches(df, expected):
    assert_same_rows(
        collect_rows(df), [{c: row[c] for c in df.columns} for row in expected]
    )


def entries(df):
    return df.select(
        "product_id", "portfolio_position", "step_number", "reason", "criteria"
    )


@pytest.mark.parametrize(
    ("seed", "n_products", "n_clusters", "rules"),
    [
        (1, 150, 3, STRICT_RULES),
        (2, 1500, 4, SelectionRules()),
        (3, 1500, 400, replace(STRICT_RULES, core_limit=20)),
        (4, 300, 2, SelectionRules(target_size=12, min_per_cluster=30)),
        (5, 25, 5, SelectionRules()),
    ],
    ids=["every step", "usual", "many clusters", "cut to size", "few products"],
)
def test_balanced_selection(spark, seed, n_products, n_clusters, rules):
    products = generate_products(seed, n_products, n_clusters)
    settings = replace(DEFAULTS, selection=rules)
    selection = BalancedSelection(create_df(spark, METRICS_SCHEMA, products), settings)
    reference = model.select_with_quotas(products, rules)
    assert_selection_matches(
        entries(selection.explained), reference.kept(rules.target_size)
    )
    assert_selection_matches(
        selection.pool_admissions, [p for p in reference.taken if p["step_number"] <= 6]
    )


def test_strict_rules_admit_products_at_every_step():
    admitted = model.select_with_quotas(
        generate_products(1, 150, 3), STRICT_RULES
    ).taken
    assert {product["step_number"] for product in admitted} == set(range(1, 12))


def test_quota_only_selection_omits_rejections(spark):
    products = generate_products(6, 200, 2)
    rules = replace(STRICT_RULES, dominant_category_cap=None)
    settings = replace(DEFAULTS, quota_only_selection=rules)
    expected = model.select_with_quotas(products, rules, list_refusals=False).kept(
        rules.target_size
    )
    assert expected != model.select_with_quotas(products, rules).kept(rules.target_size)
    selection = QuotaOnlySelection(create_df(spark, METRICS_SCHEMA, products), settings)
    assert_selection_matches(entries(selection.explained), expected)


@pytest.mark.parametrize("n_clusters", [3, 300])
def test_pareto_selection(spark, n_clusters):
    products = generate_products(7, 900, n_clusters)
    selected_df = ParetoSelection(
        create_df(spark, METRICS_SCHEMA, products), DEFAULTS
    ).selected
    expected = model.select_coverage_first(products, DEFAULTS.pareto_selection).kept(60)
    assert_selection_matches(
        selected_df.select("product_id", "portfolio_position", "step_number"), expected
    )


@pytest.mark.parametrize(
    ("clusters", "expected"),
    [
        ([(100, 70), (100, 15), (100, 10), (100, 5)], [30, 12, 10, 8]),
        ([(100, 1)] * 11, [6] * 11),
        ([(100, 1)] * 7, [9, 9, 9, 9, 8, 8, 8]),
        ([(100, 9), (2, 50)], [30, 2]),
        ([(100, 0), (100, 0), (100, 0)], [30, 23, 7]),
        ([(100, 8), (100, 3), (100, -1)], [30, 28, 2]),
        ([(100, 8), (100, -3), (100, -20)], [30, 30, 0]),
        ([(100, -(10**15)), (9, -7), (100, -(10**16))], [30, 9, 21]),
    ],
)
def test_cluster_quotas(spark, clusters, expected):
    products = [
        {
            "cluster_final": f"{cluster_id:02}",
            "value_ty": Decimal(value) if i == 0 else None,
        }
        for cluster_id, (size, value) in enumerate(clusters)
        for i in range(size)
    ]
    actual = cluster_quotas(
        create_df(spark, METRICS_SCHEMA, products), SelectionRules()
    ).collect()
    assert [row.quota for row in sorted(actual)] == expected
    reference_quotas = model.compute_quotas(products, SelectionRules())
    assert {row.cluster_final: row.quota for row in actual} == reference_quotas


@pytest.fixture(scope="module")
def measured(awkward_db):
    return reference_sql_rows(awkward_db, "product_metrics")


@pytest.fixture(scope="module")
def expected_portfolio(measured):
    return model.select_with_quotas(measured, DEFAULTS.selection).kept(60)


@pytest.mark.parametrize(
    "query", [portfolio.select_portfolio, portfolio.selection_trace]
)
def test_portfolio_from_raw_sources(spark, awkward_folder, expected_portfolio, query):
    assert_selection_matches(query(spark, awkward_folder), expected_portfolio)


def test_quota_only_and_pareto_selections_from_raw_sources(
    spark, awkward_folder, measured
):
    quota_only = model.select_with_quotas(
        measured, DEFAULTS.quota_only_selection, list_refusals=False
    )
    assert_selection_matches(
        portfolio.select_quota_only(spark, awkward_folder), quota_only.kept(60)
    )
    pareto = model.select_coverage_first(measured, DEFAULTS.pareto_selection)
    assert_selection_matches(
        portfolio.select_pareto(spark, awkward_folder), pareto.kept(60)
    )


def test_quotas_and_admissions_from_raw_sources(spark, awkward_folder, measured):
    quotas_df = portfolio.cluster_quotas(spark, awkward_folder).select(
        "cluster_final", "quota"
    )
    assert dict(quotas_df.collect()) == model.compute_quotas(
        measured, DEFAULTS.selection
    )
    admitted = model.select_with_quotas(measured, DEFAULTS.selection).taken
    pool_admissions = [product for product in admitted if product["step_number"] <= 6]
    assert_selection_matches(
        portfolio.admit_candidates(spark, awkward_folder), pool_admissions
    )


def test_summary_and_mix(spark):
    products = generate_products(8, 400, 4)
    selected = model.select_with_quotas(products, SelectionRules()).kept(60)
    metrics_df = create_df(spark, METRICS_SCHEMA, products)
    selected_df = create_df(spark, f"{METRICS_SCHEMA}, reason string", selected)

    def format_counts(column):
        counts = sorted(
            Counter(p[column] for p in selected).items(), key=lambda c: (-c[1], c[0])
        )
        return [f"{name}={count}" for name, count in counts]

    def sum_value(rows):
        return sum(product["value_ty"] or 0 for product in rows)

    summary = audit.selection_summary(selected_df, metrics_df, 60).first()
    assert (summary.n_selected, summary.n_categories) == (
        60,
        len(format_counts("category")),
    )
    assert summary.value_ty == sum_value(selected)
    assert summary.value_share == pytest.approx(
        float(sum_value(selected) / sum_value(products))
    )
    assert summary.cluster_mix == "; ".join(format_counts("cluster_final"))
    assert summary.category_mix == "; ".join(format_counts("category")[:5])

    expected = {
        ("reason", reason, None, n, None, n / 60)
        for reason, n in Counter(product["reason"] for product in selected).items()
    }
    for column in ("cluster_final", "category", "profile"):
        for member, n_total in Counter(product[column] for product in products).items():
            n = sum(product[column] == member for product in selected)
            expected.add(
                (
                    column.removesuffix("_final"),
                    member,
                    n_total,
                    n,
                    n_total / 400,
                    n / 60,
                )
            )
    assert (
        set(map(tuple, audit.selection_mix(selected_df, metrics_df).collect()))
        == expected
    )


def test_empty_input_returns_empty_selection(spark):
    metrics_df = create_df(spark, METRICS_SCHEMA, [])
    summary_df = audit.selection_summary(
        BalancedSelection(metrics_df, DEFAULTS).selected, metrics_df, 60
    )
    assert tuple(summary_df.first()) == (0, 60, 0, 0, 0, 0, 0, 0, 0, "", "")


@pytest.mark.parametrize(
    ("ids", "message"), [("aa", "2 rows for 1"), ("abc", "for 2 places")]
)
def test_invalid_selection_raises_validation_error(spark, ids, message):
    with pytest.raises(ValidationError, match=message):
        audit.require_valid_selection(
            create_df(spark, "product_id string", [(i,) for i in ids]), 2
        )
