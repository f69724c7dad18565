import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.tables import evaluate_expression, create_df, listing, sale, write_sources
from tillmart.functions import arithmetic
from tillmart.queries.audits import fact_summary, reconcile_layers
from tillmart.queries.sales import executive_kpis


def to_money(fraction):
    unscaled = int(abs(fraction) * 10_000 + Fraction(1, 2))
    return Decimal(unscaled if fraction >= 0 else -unscaled).scaleb(-4)


def test_sum_units_is_exact_regardless_of_partitioning(spark):
    units_df = create_df(
        spark, "units double", [(0.1,), (0.2,), (-0.3,), (0.0001,)] * 1000
    )
    for partitions in (1, 7):
        total_df = units_df.repartition(partitions).selectExpr(
            arithmetic.sum_units("units")
        )
        assert total_df.first()[0] == 0.1


def test_values_are_rounded_once_after_exact_multiplication(spark):
    rng = random.Random(1)
    cases = [
        (
            Decimal(rng.randint(-bound, bound)) / 10_000,
            Decimal(rng.randint(0, bound)) / 10_000,
            days,
        )
        for bound in (50, 5000, 10**10)
        for days in range(1, 8)
        for _ in range(40)
    ]
    cases += [
        (Decimal("0.5"), Decimal("0.0001"), 7),
        (Decimal("-1"), Decimal("0.0001"), 2),
    ]
    value_expr = arithmetic.rounded_value("units", "price")
    full_week_expr = arithmetic.full_week_value(
        arithmetic.exact_value("units", "price"), "days"
    )
    results = evaluate_expression(
        spark,
        f"array({value_expr}, {full_week_expr})",
        "units double, price decimal(18,4), days int",
        [(float(units), price, days) for units, price, days in cases],
    )
    exact = [(Fraction(units) * Fraction(price), days) for units, price, days in cases]
    assert results == [
        [to_money(value), to_money(value * 7 / days)] for value, days in exact
    ]


def test_mean_price_rounds_half_away_from_zero(spark):
    cases = [(total, count) for total in range(-12, 13) for count in range(1, 7)]
    mean_expr = arithmetic.mean_price("total", "n")
    *results, empty_mean = evaluate_expression(
        spark, mean_expr, "total bigint, n bigint", [*cases, (None, 0)]
    )
    assert results == [
        to_money(Fraction(total, count * 10_000)) for total, count in cases
    ]
    assert empty_mean is None


@pytest.mark.parametrize("ansi", [True, False])
def test_rounded_value_raises_on_overflow(spark, spark_setting, ansi):
    value_expr = arithmetic.rounded_value("units", "price")
    with spark_setting("spark.sql.ansi.enabled", ansi), pytest.raises(
        Exception, match="not fit"
    ):
        evaluate_expression(
            spark,
            value_expr,
            "units double, price decimal(18,4)",
            [(1e9, Decimal(10**6))],
        )


def test_ceil_share_of_count_has_no_floating_point_error(spark):
    assert evaluate_expression(
        spark, arithmetic.ceil_share_of_count(0.07, "n"), "n bigint", [100, 101]
    ) == [7, 8]


@pytest.mark.parametrize("partitions", [3, 11])
def test_catalog_totals_stay_exact_beyond_a_trillion_units(
    spark, spark_setting, tmp_path, partitions
):
    rng = random.Random(2)
    days = [f"2024-{month:02}-{day:02}" for month in range(1, 13) for day in (3, 4, 17)]
    unscaled_units = {
        (product, day): rng.randrange(5 * 10**13)
        for product in range(80)
        for day in days
    }
    folder = write_sources(
        tmp_path,
        daily_history=[
            sale(str(p), day, count / 1e4, 0.01)
            for (p, day), count in unscaled_units.items()
        ],
        product_catalog=[listing(product, str(product)) for product in range(80)],
    )
    expected_total = float(Fraction(sum(unscaled_units.values()), 10_000))
    assert expected_total > 1e12
    with (
        spark_setting("spark.sql.shuffle.partitions", partitions),
        spark_setting("spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        (reconciliation,) = reconcile_layers(spark, folder).collect()
        assert (
            reconciliation.consistent and reconciliation.daily_units == expected_total
        )
        assert fact_summary(spark, folder).first().actual_units == expected_total
        assert executive_kpis(spark, folder).first().units_ty == expected_total
