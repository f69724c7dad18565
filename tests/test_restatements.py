"""Tests for restatements and the price-volume bridge, using hand-computed synthetic cases."""

import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import compress, product

import pytest

from tests.tables import evaluate_expression, listing, prediction, sale, write_sources
from tillmart import Mart, Workspace, cli
from tillmart.analysis.restatements import diff_facts
from tillmart.errors import MissingColumnsError, ValidationError
from tillmart.functions.arithmetic import rounded_quotient
from tillmart.functions.sql import with_columns
from tillmart.operators import preparation
from tillmart.plans.restatement import compare_facts, restate_fact
from tillmart.queries.sales import price_volume_bridge
from tillmart.settings import DEFAULTS
from tillmart.sources.raw import Sources

CHANGES_PATH = "fact_restatements/changes"


@pytest.fixture(scope="module")
def restated(spark, tmp_path_factory):
    """A workspace holding the diff between the fact table as of 1 July and its current version."""
    output_dir = tmp_path_factory.mktemp("restated")
    source_dir = write_sources(
        output_dir / "sources",
        product_catalog=[listing(1, "1"), listing(2, "2")],
        daily_history=[
            sale("1", "2023-03-01", 10.0, 9.0, loaded="2023-03-02"),
            sale("1", "2024-06-03", 4.0, 2.0, loaded="2024-06-04"),
            sale("01", "2024-06-03", 3.0, 3.0, loaded="2024-07-01"),
            sale("1", "2024-06-10", 1.0, 3.0, loaded="2024-08-01"),
            sale("2", "2024-06-03", 1.0, 7.0, loaded="2024-06-04"),
            sale("2", "2024-06-03", 1.0, 7.0, loaded="2024-08-01"),
        ],
        forecast_base=[prediction("2", "2025-02-03", 5.0, loaded="2024-06-01")],
        forecast_optimistic=[prediction("2", "2025-02-03", 6.0, loaded="2024-12-01")],
    )
    options = [
        "--sources",
        source_dir,
        "--output",
        str(output_dir),
        "--cut-off",
        "2024-07-01",
    ]
    assert cli.main(["restate_fact", *options]) == 0
    return Workspace(spark, output_dir)


def test_changes_are_listed_with_price_and_volume_effects(restated):
    changes_df, summary_df = restated.read(CHANGES_PATH, "fact_restatements/summary")
    assert sorted(map(tuple, changes_df.collect())) == [
        ("1", "2024_W09", "Real", "repriced", 10, 10, 2, 3, 20, 30, 10, 10, 0),
        ("1", "2025_W23", "Real", "revised", 4, 3, 2, 3, 8, 9, 1, 4, -3),
        ("1", "2025_W24", "Real", "added", None, 1, None, 3, None, 3, 3, 0, 3),
        (
            "2",
            "2026_W06",
            "Forecast optimista",
            "revised",
            0,
            6,
            7,
            7,
            0,
            42,
            42,
            0,
            42,
        ),
    ]
    assert sum(row.value_change for row in summary_df.collect()) == 56


def test_compare_facts_diffs_any_stored_versions_and_overwrites_on_rerun(
    restated, tmp_path
):
    def compare_versions(*versions):
        fact_paths = (
            f"{restated.folder}/fact_versions/{version}" for version in versions
        )
        assert cli.main(["compare_facts", *fact_paths, "--output", str(tmp_path)]) == 0
        return Workspace(restated.spark, tmp_path).read(CHANGES_PATH)[0]

    (removed,) = (
        compare_versions("after", "before").filter("change_type = 'removed'").collect()
    )
    assert removed[1:] == (
        "2025_W24",
        "Real",
        "removed",
        1,
        None,
        3,
        None,
        3,
        None,
        -3,
        0,
        -3,
    )
    assert compare_versions("after", "after").isEmpty()


def test_compare_facts_rejects_duplicate_keys_and_missing_columns(restated, tmp_path):
    (fact_df,), workspace = restated.read("fact_versions/after"), Workspace(
        restated.spark, tmp_path
    )
    with pytest.raises(ValidationError, match="later fact has 1 surplus"):
        compare_facts(
            fact_df, fact_df.union(fact_df.filter("year_label = 2024")), workspace
        )
    with pytest.raises(MissingColumnsError, match="unit_price"):
        compare_facts(fact_df.drop("unit_price"), fact_df, workspace)
    assert workspace.finished_at("fact_restatements") is None


def test_restate_fact_builds_both_versions_in_one_pass(spark, tmp_path, monkeypatch):
    cut_off = datetime(2025, 1, 1)
    load_times = [None, datetime(2024, 12, 31), cut_off]
    load_time_subsets = [
        list(compress(load_times, mask)) for mask in product([0, 1], repeat=3)
    ]
    history, base, optimistic = [], [], []
    for i, (first_times, second_times) in enumerate(
        product(load_time_subsets, repeat=2)
    ):
        product_id = str(i)
        for n, loaded_at in enumerate(first_times):
            history.append(
                (*sale(product_id, "2024-06-03", 9.0 - n, 5.0 - n)[:-1], loaded_at)
            )
            base.append(
                (*prediction(product_id, "2025-02-03", 9.0 - n)[:-1], loaded_at)
            )
        for n, loaded_at in enumerate(second_times):
            history.append(
                (*sale(product_id, "2024-06-04", 1.0 + n, None)[:-1], loaded_at)
            )
            optimistic.append(
                (*prediction(product_id, "2025-02-03", 10.0 + n)[:-1], loaded_at)
            )
    source_dir = write_sources(
        tmp_path / "sources",
        product_catalog=[listing(i, str(i), precio_medio=1.5) for i in range(64)],
        daily_history=history,
        forecast_base=base,
        forecast_optimistic=optimistic,
    )
    sources = Sources.in_folder(spark, source_dir)
    workspace = Workspace(spark, tmp_path)
    calls, original = [], preparation.settle_history
    with monkeypatch.context() as patch:
        patch.setattr(
            preparation,
            "settle_history",
            lambda *args: calls.append(args) or original(*args),
        )
        restate_fact(sources, workspace, cut_off=cut_off)
    assert len(calls) == 1
    versions = workspace.read("fact_versions/before", "fact_versions/after")
    for fact_df, snapshot in zip(
        versions, (sources.known_before(cut_off), sources), strict=True
    ):
        assert sorted(fact_df.collect()) == sorted(Mart(snapshot).fact.collect())


def test_diff_facts_uses_one_shuffle_and_never_matches_null_keys(restated, capsys):
    (fact_df,) = restated.read("fact_versions/after")
    null_key_df = with_columns(fact_df, product_id="nullif(product_id, '1')")
    changes_df = diff_facts(null_key_df, null_key_df, DEFAULTS.period)
    changes_df.explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
    assert (
        sorted(row.change_type for row in changes_df.collect())
        == ["added"] * 3 + ["removed"] * 3
    )


def test_price_volume_bridge_uses_daily_prices_and_decomposes_growth(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        product_catalog=[
            listing(1, "1"),
            listing(2, "2", precio_medio=0.0001),
            listing(3, "3"),
        ],
        daily_history=[
            sale("1", "2023-03-01", 1.0, 2.0),
            sale("1", "2023-03-02", 2.0, None),
            sale("1", "2024-03-01", 4.0, 3.0),
            sale("1", "2024-09-01", 1.0, 5.0),
            # Each weekly value rounds to zero at four decimal places, but the annual total does not.
            *(sale("2", f"2024-0{month}-01", -0.3, None) for month in (1, 2)),
            sale("3", "2023-03-01", None, None),
            sale("unlisted", "2023-03-01", 1.0),
        ],
    )
    min_amount = Decimal("0.0001")
    volume_effect = Decimal("6.6667")
    assert sorted(map(tuple, price_volume_bridge(spark, source_dir).collect())) == [
        ("1", 3, 5, 10, 17, 12, 20, 2, 3, 7, volume_effect, 7 - volume_effect),
        (
            "2",
            0,
            -0.6,
            0,
            -min_amount,
            0,
            0,
            0,
            min_amount,
            -min_amount,
            -min_amount,
            0,
        ),
        ("3", *[0] * 11),
    ]


def test_high_precision_quotients_round_once_half_away_from_zero(spark):
    magnitudes = [
        (0, 7),
        (5, 2),
        (7, 3),
        (10**18 - 1, 2 * 10**18),
        (10**37 + 5 * 10**11, 10**12),
    ]
    pairs = [
        (a * sign_a, b * sign_b)
        for a, b in magnitudes
        for sign_a in (1, -1)
        for sign_b in (1, -1)
    ]
    quotient = rounded_quotient(
        "CAST(a AS DECIMAL(38, 0))", "CAST(b AS DECIMAL(19, 0))"
    )
    actual = evaluate_expression(
        spark, quotient, "a string, b string", [tuple(map(str, p)) for p in pairs]
    )
    assert actual == [
        int(Fraction(a, b) + Fraction(1 if a * b > 0 else -1, 2)) for a, b in pairs
    ]
