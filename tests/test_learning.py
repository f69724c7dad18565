"""Tests that the ML models outperform naive baselines on held-out data, without data leakage."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.tables import (
    connect_duckdb,
    listing,
    sale,
    reference_sql_rows,
    write_sources,
)
from tillmart import Keep, Mart
from tillmart.functions.sql import with_columns
from tillmart.learning.clusters import HOLDOUT_CONDITION, predict_clusters
from tillmart.learning.forecast import backtest_forecast, forecast_demand
from tillmart.queries.models import learn_product_clusters, learn_weekly_forecast


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return Mart.read(spark, str(data_dir / "sf0.01"), keep=Keep.DAYS)


@pytest.fixture(scope="module")
def clusters(mart):
    return predict_clusters(mart.history, mart.catalog, mart.period).collect()


@pytest.fixture(scope="module")
def backtest(mart):
    return backtest_forecast(mart.history, mart.period).collect()


def test_cluster_model_beats_majority_class_baseline_on_holdout(clusters):
    labelled = [row for row in clusters if row.known_cluster is not None]
    train_label_counts = Counter(
        row.known_cluster for row in labelled if not row.held_out
    )
    held_out = [row for row in labelled if row.held_out]
    model_correct = sum(row.predicted_cluster == row.known_cluster for row in held_out)
    baseline_correct = sum(
        train_label_counts.most_common(1)[0][0] == row.known_cluster for row in held_out
    )
    assert model_correct - baseline_correct >= 0.10 * len(held_out)
    assert {row.predicted_cluster for row in clusters} <= set(train_label_counts)


def test_holdout_labels_and_history_clusters_do_not_leak_into_predictions(
    mart, clusters
):
    catalog = with_columns(
        mart.catalog,
        catalog_cluster=f"if({HOLDOUT_CONDITION}, 'other', catalog_cluster)",
    )
    predictions = predict_clusters(
        mart.history.drop("cluster_id"), catalog, mart.period
    ).collect()
    assert {(row[0], row[3]) for row in predictions} == {
        (row[0], row[3]) for row in clusters
    }


@pytest.mark.parametrize(
    "known", [[None, None, None], [None, "a", None], [None, "a", "b"]]
)
def test_cluster_model_handles_little_or_no_training_data(spark, tmp_path, known):
    folder = write_sources(
        tmp_path,
        daily_history=[
            sale("10", "2024-12-31", None, None),
            sale("11", "2024-01-01", -3.0),
            sale("12", "2024-01-01", 50.0),
            sale("13", "2023-01-01", 1.0),
        ],
        product_catalog=[
            listing(i, str(i), cluster_catalogo=cluster)
            for i, cluster in enumerate([*known, "last year only"], start=10)
        ],
    )
    predictions = sorted(learn_product_clusters(spark, folder).collect())
    assert [row.held_out for row in predictions] == [True, False, False]
    assert {row.predicted_cluster for row in predictions} <= (
        set(known) - {None} or {None}
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(backtest):
    total_abs_error = sum(
        abs(row.predicted_units - row.actual_units) for row in backtest
    )
    assert total_abs_error < 0.85 * sum(
        abs(row.naive_units - row.actual_units) for row in backtest
    )
    assert total_abs_error < 0.85 * sum(abs(row.actual_units) for row in backtest)
    assert min(row.predicted_units for row in backtest) >= 0


def test_backtest_actual_and_naive_units_match_weekly_sales(data_dir, backtest):
    weekly_sales = reference_sql_rows(
        connect_duckdb(data_dir / "sf0.01"), "stream_weekly_sales"
    )
    units_by_key = {
        (row["product_id"], row["year_week_key"]): row["actual_units"]
        for row in weekly_sales
    }
    for product, week, actual, naive, _ in backtest:
        assert actual == units_by_key.get((product, f"2025_W{week}"), 0)
        assert naive == units_by_key.get((product, f"2024_W{week}"), 0)


def test_rows_after_cutoff_do_not_leak_into_predictions(mart, backtest):
    history = with_columns(
        mart.history, units="if(sale_date > '2025-10-05', units * 9 + 1, units)"
    )
    predictions = backtest_forecast(
        history.filter("sale_date < '2025-12-01'"), mart.period
    ).collect()
    assert {(*row[:2], row[4]) for row in predictions} == {
        (*row[:2], row[4]) for row in backtest
    }


def test_backtest_includes_only_products_seen_by_cutoff(spark, tmp_path):
    history = [
        sale("1", "2023-10-07", 2.5),
        sale("1", "2024-10-06", -1.0),
        sale("2", "2024-10-05", None),
        sale("3", "2024-10-06", 8.0),
    ]
    catalog = [listing(i, str(i)) for i in (1, 2, 3)]
    folder = write_sources(tmp_path, daily_history=history, product_catalog=catalog)
    predictions = sorted(learn_weekly_forecast(spark, folder).collect())
    assert [row[:2] for row in predictions] == [
        (p, week) for p in "12" for week in range(41, 53)
    ]
    assert predictions[0][2:4] == (-1.0, 2.5)
    assert all(row[2:] == (0, 0, 0) for row in predictions[1:12])


def test_forecast_is_robust_to_outliers(mart):
    history_with_outliers = with_columns(
        mart.history, units="if(xxhash64(product_id, sale_date) % 500 = 0, 1e7, units)"
    )
    predictions = (
        backtest_forecast(history_with_outliers, mart.period)
        .select("predicted_units")
        .collect()
    )
    assert all(0 <= row.predicted_units < 1e10 for row in predictions)


def test_forecast_learns_baseline_correction_from_single_growing_product(
    spark, tmp_path
):
    mondays = (date(2023, 1, 2) + timedelta(weeks=week) for week in range(92))
    history = [
        sale("1", day.isoformat(), 10.0 + week) for week, day in enumerate(mondays)
    ]
    folder = write_sources(
        tmp_path, daily_history=history, product_catalog=[listing(1, "1")]
    )
    mart = Mart.read(spark, folder)
    for horizon in (4, 12):
        weeks = forecast_demand(
            mart.history, mart.period, date(2025, 10, 5), horizon
        ).collect()
        assert len(weeks) == horizon
        assert all(week.expected_units > 1.05 * week.baseline_units for week in weeks)


def test_cluster_model_handles_one_cluster_per_product(spark, mart):
    products = spark.range(15_000).selectExpr("string(id) AS product_id", "id")
    history = with_columns(
        products, sale_date="DATE '2025-03-01' + int(id % 200)", units="double(id)"
    )
    catalog = with_columns(products, catalog_cluster="concat('own-', product_id)")
    predictions = predict_clusters(history, catalog, mart.period).collect()
    assert len(predictions) == 15_000
    assert {row.predicted_cluster for row in predictions} <= {
        r[1] for r in predictions if not r.held_out
    }
