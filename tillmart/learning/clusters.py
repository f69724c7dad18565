"""Predict missing catalog demand clusters from product sales behaviour.

Each feature is discretized into quantile bins, and every pair and triple of features forms a grid.
In each grid, the labelled products in a product's cell vote on its cluster. The model is a lookup
table of the most frequent cluster per cell, so it scales to as many clusters as there are products.
"""

from datetime import date
from itertools import combinations
from math import tau

from pyspark.sql import DataFrame

from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.learning.demand import WEEKS_PER_YEAR, build_weekly_demand
from tillmart.operators.lookups import join_lookup
from tillmart.operators.quantiles import compute_thresholds
from tillmart.settings import Period
from tillmart.sources.scratch import checkpoint

# Selects the products held out of training for model evaluation.
HOLDOUT_CONDITION = "right(product_id, 1) IN ('0', '5')"
_BIN_EDGES = (20, 40, 60, 80)
# The zero-feature grid has a single cell, which guarantees every product at least one vote.
_GRID_SIZES = (0, 2, 3)
# Smoothing pseudo-count, in units, that shrinks the seasonal features of sparse series toward 0.
_SHAPE_PRIOR = 30
_COLUMNS = ("product_id", "known_cluster", "held_out", "predicted_cluster")


def build_behaviour_features(history: DataFrame, period: Period) -> DataFrame:
    """Compute per-product volume, regularity, market peak response and seasonality features."""
    weekly_demand = build_weekly_demand(
        history, period, date(period.this_year, 12, 31)
    ).filter("week <= last_week")
    smoothed_total = f"(sum(units) + {_SHAPE_PRIOR})"
    residual = "(units - mean_units * season)"
    angle = f"week * {tau / WEEKS_PER_YEAR}D"
    annual_power = f"pow(sum({residual} * cos({angle})), 2) + pow(sum({residual} * sin({angle})), 2)"
    features = {
        "volume": "ln(avg(units) + 0.05)",
        "regularity": "avg(if(units > 0, 1D, 0D))",
        "lifetime": "ln(count(*))",
        # Subtract Poisson noise: its variance equals the mean and its spectral power the total.
        "unevenness": "sqrt(greatest(var_pop(units) - avg(units), 0)) / (avg(units) + 0.5)",
        "yearly_wave": f"sqrt(greatest({annual_power} - sum(units), 0)) / {smoothed_total}",
        "peak_response": f"sum({residual} * (season - 1)) / {smoothed_total}",
    }
    return aggregate_by(
        weekly_demand,
        ["product_id"],
        **{name: f"round({value}, 6)" for name, value in features.items()},
    )


def predict_clusters(
    history: DataFrame,
    catalog: DataFrame,
    period: Period,
    holdout_condition: str = HOLDOUT_CONDITION,
) -> DataFrame:
    """Predict the cluster of every product with history this year; null if there are no labels.

    Trains on products that have a catalog cluster and do not match ``holdout_condition``. Features
    use only sale dates and units. ``history`` is scanned twice.
    """
    features = build_behaviour_features(history, period)
    active_ids = (
        history.filter(f"year(sale_date) = {period.this_year}")
        .select("product_id")
        .distinct()
    )
    labels = catalog.selectExpr("product_id", "catalog_cluster AS known_cluster")
    products = checkpoint(
        with_columns(
            features.join(active_ids, "product_id").join(labels, "product_id"),
            held_out=holdout_condition,
        )
    )
    product_cells = _assign_grid_cells(products, features.columns[1:])
    cell_clusters = _top_cluster_per_cell(
        product_cells.filter("known_cluster IS NOT NULL AND NOT held_out")
    )
    votes = join_lookup(
        product_cells.select("product_id", "cell"), cell_clusters, "cell"
    ).dropna()
    scores = aggregate_by(votes, ["product_id", "cluster"], score="sum(weight)")
    top_cluster = "min(struct(-score, cluster)).cluster"
    predictions = aggregate_by(scores, ["product_id"], predicted_cluster=top_cluster)
    return products.join(predictions, "product_id", "left").selectExpr(*_COLUMNS)


def _assign_grid_cells(products: DataFrame, features: list[str]) -> DataFrame:
    """Return one row per product and grid. The digits of ``cell`` encode the grid and its bins."""
    edges = compute_thresholds(products, dict.fromkeys(features, _BIN_EDGES))
    bins = {
        feature: " + ".join(
            f"if({feature} > {edges[feature, pct]}, 1, 0)" for pct in _BIN_EDGES
        )
        for feature in features
    }
    grids = (grid for size in _GRID_SIZES for grid in combinations(features, size))
    cells = []
    for grid_id, grid in enumerate(grids):
        digits = (
            f"{feature} * {10**position}" for position, feature in enumerate(grid)
        )
        cells.append(" + ".join([str(grid_id * 10 ** max(_GRID_SIZES)), *digits]))
    return with_columns(
        with_columns(products, **bins), cell=f"explode(array({', '.join(cells)}))"
    )


def _top_cluster_per_cell(train_df: DataFrame) -> DataFrame:
    """Return each cell's most frequent ``cluster``, weighted by its smoothed odds in that cell."""
    counts = aggregate_by(train_df, ["cell", "known_cluster"], n="count(*)")
    return checkpoint(
        aggregate_by(
            counts,
            ["cell"],
            cluster="min(struct(-n, known_cluster)).known_cluster",
            weight="1000 * max(n) div (sum(n) - max(n) + 2)",
        )
    )
