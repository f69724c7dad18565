"""Seasonal weekly demand forecasting and backtesting.

A single Poisson regression is fitted across all products. Its features are the product's demand
level, recent momentum, market seasonality, product seasonality, peak response and time since its
last record. Training examples come from earlier forecast origins in the same history.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame

from tillmart.errors import ConfigurationError
from tillmart.functions.arithmetic import or_zero, sum_product_units
from tillmart.functions.sql import with_columns, literal, named_struct, aggregate_by
from tillmart.functions.weeks import week_number
from tillmart.learning.demand import WEEKS_PER_YEAR, build_weekly_demand, week_index
from tillmart.settings import Period
from tillmart.sources.scratch import checkpoint

# Features that correct the baseline (level * market seasonality). All but "silence" are log-scale.
_FEATURES = ("level", "market", "momentum", "own_season", "peak_response", "silence")
# Half-lives, in weeks, of the exponentially weighted long-term and recent demand levels.
_LEVEL_HALF_LIFE, _RECENT_HALF_LIFE = 26, 4
# Product seasonality is estimated from this many weeks on either side of the same week last year.
_SEASON_WINDOW_RADIUS = 4
_PEAK_SEASON_THRESHOLD = 1.25
# Smoothing pseudo-count, in units, that shrinks ratios estimated from sparse data toward 1.
_RATIO_PRIOR = 4
_FIT_ITERATIONS = 3


@dataclass(frozen=True)
class FitConfig:
    """Regularization and clipping settings for fitting the baseline correction.

    ``prior_evidence`` is the ridge penalty, expressed as an equivalent number of units sold. It
    shrinks every coefficient toward 0 and matters most on sparse data. During training, outlier
    weeks are capped at ``freak_factor * (expected + 1)``. A forecast differs from its baseline by
    at most a factor of ``exp(max_correction)``.
    """

    prior_evidence: float = 10.0
    freak_factor: float = 8.0
    max_correction: float = 3.0


def backtest_forecast(
    history: DataFrame,
    period: Period,
    cutoff_week: int = 40,
    horizon: int = 12,
    config: FitConfig = FitConfig(),
) -> DataFrame:
    """Forecast the weeks after this year's business week ``cutoff_week`` from data up to then.

    Returns one row per forecast week and product seen by the cutoff, with the actual units, the
    seasonal naive forecast (same week number last year) and the prediction. ``history`` is scanned
    twice.
    """
    if not 1 <= cutoff_week < cutoff_week + horizon <= WEEKS_PER_YEAR:
        raise ConfigurationError("The back-tested weeks must be among weeks 2 to 52")
    year_start = date(period.this_year, 1, 1)
    cutoff_date = year_start + timedelta(
        days=7 * cutoff_week - 1 - year_start.weekday()
    )

    def sum_week_units(year: int, weeks_ahead: int) -> str:
        is_target_week = f"year = {year} AND week = {cutoff_week + weeks_ahead}"
        return or_zero(sum_product_units("units", is_target_week))

    outcomes = (
        named_struct(
            weeks_ahead=weeks_ahead,
            actual_units=sum_week_units(period.this_year, weeks_ahead),
            naive_units=sum_week_units(period.last_year, weeks_ahead),
        )
        for weeks_ahead in range(1, horizon + 1)
    )
    actuals = aggregate_by(
        with_columns(history, year="year(sale_date)", week=week_number("sale_date")),
        ["product_id"],
        first_day="min(sale_date)",
        outcomes=f"array({', '.join(outcomes)})",
    ).filter(f"first_day <= {literal(cutoff_date)}")
    predictions = forecast_demand(history, period, cutoff_date, horizon, config)
    return (
        actuals.selectExpr("product_id", "inline(outcomes)")
        .join(predictions, ["product_id", "weeks_ahead"])
        .selectExpr(
            "product_id",
            f"weeks_ahead + {cutoff_week} AS week_number",
            "actual_units",
            "naive_units",
            "predicted_units",
        )
    )


def forecast_demand(
    history: DataFrame,
    period: Period,
    cutoff_date: date,
    horizon: int,
    config: FitConfig = FitConfig(),
) -> DataFrame:
    """Forecast each product's demand for the ``horizon`` weeks after ``cutoff_date`` (a Sunday).

    ``expected_units`` is the mean; use it for aggregation. ``predicted_units`` is the median, which
    minimizes absolute error and is usually 0 for slow movers. ``baseline_units`` is the mean before
    the correction, which is trained on earlier origins that have at least a year of history.
    """
    cutoff_index = week_index(cutoff_date, period)
    origins = [
        cutoff_index,
        *range(cutoff_index - horizon, WEEKS_PER_YEAR - 2, -horizon),
    ]
    examples = checkpoint(
        _build_examples(
            build_weekly_demand(history, period, cutoff_date), origins, horizon
        )
    )
    correction = _fit_correction(examples.filter(f"origin < {cutoff_index}"), config)
    forecast = with_columns(
        examples.filter(f"origin = {cutoff_index}"),
        expected_units=f"round(exp(baseline + {correction}), 2)",
    )
    # The median of a Poisson distribution is approximately floor(mean + 1/3).
    return forecast.selectExpr(
        "product_id",
        "weeks_ahead",
        "round(exp(baseline), 2) AS baseline_units",
        "expected_units",
        "double(floor(expected_units + 0.3D)) AS predicted_units",
    )


def _build_examples(
    weekly_demand: DataFrame, origins: list[int], horizon: int
) -> DataFrame:
    """Build point-in-time features and the outcome for each product, origin and week ahead."""

    def sum_to_origin(value: str, condition: str = "true") -> str:
        return f"sum(if(week <= origin AND {condition}, {value}, 0))"

    def deseasonalized_rate(weight: str) -> str:
        return f"({sum_to_origin(f'units * {weight}')} + 0.1) / ({sum_to_origin(f'season * {weight}')} + 0.1)"

    def log_lift(condition: str) -> str:
        expected = f"{sum_to_origin('season', condition)} * {deseasonalized_rate('1')}"
        return f"ln(({sum_to_origin('units', condition)} + {_RATIO_PRIOR}) / ({expected} + {_RATIO_PRIOR}))"

    def build_target(weeks_ahead: int) -> str:
        prior_year_week = f"origin + {weeks_ahead - WEEKS_PER_YEAR}"
        return named_struct(
            weeks_ahead=weeks_ahead,
            market=f"ln(coalesce(max(get(seasons, {prior_year_week})), 1))",
            own_season=log_lift(
                f"abs(week - ({prior_year_week})) <= {_SEASON_WINDOW_RADIUS}"
            ),
            outcome=f"sum(if(week = origin + {weeks_ahead}, units, 0))",
        )

    demand_by_origin = with_columns(
        weekly_demand, origin=f"explode(array({', '.join(map(str, origins))}))"
    )
    origin_features = aggregate_by(
        demand_by_origin.filter(f"first_week <= origin AND week <= origin + {horizon}"),
        ["product_id", "origin"],
        usual=deseasonalized_rate(f"pow(0.5, (origin - week) / {_LEVEL_HALF_LIFE})"),
        recent=deseasonalized_rate(f"pow(0.5, (origin - week) / {_RECENT_HALF_LIFE})"),
        peak_lift=log_lift(f"season > {_PEAK_SEASON_THRESHOLD}"),
        silent_weeks="origin - max(if(reported AND week <= origin, week, NULL))",
        targets=f"array({', '.join(map(build_target, range(1, horizon + 1)))})",
    )
    return with_columns(
        origin_features.selectExpr("*", "inline(targets)").drop("targets"),
        level="ln(usual)",
        momentum="ln((recent + 0.3) / (usual + 0.3))",
        peak_response="peak_lift * market",
        silence="least(silent_weeks * usual / 20, 1)",
        baseline="ln(usual) + market",
    )


def _fit_correction(train_df: DataFrame, config: FitConfig) -> str:
    """Fit the log-scale correction and return it as a SQL expression; 0 without training data.

    Uses iteratively reweighted least squares (IRLS) with a ridge penalty, one aggregation per
    iteration. MLlib's Poisson solver diverges on a few outlier weeks, so outcomes are capped here.
    """
    terms, correction = ("1D", *_FEATURES), "0D"
    cross_products = (
        f"sum(weight * {left} * {right})"
        for left in terms
        for right in (*terms, "label")
    )
    normal_equations = f"array({', '.join(map(or_zero, cross_products))})"
    for _ in range(_FIT_ITERATIONS):
        fitted_df = with_columns(
            with_columns(train_df, correction=correction),
            mean="exp(baseline + correction)",
        )
        capped_outcome = f"least(outcome, {literal(config.freak_factor)} * (mean + 1))"
        weighted_df = with_columns(
            fitted_df,
            label=f"correction + {capped_outcome} / mean - 1",
            weight="mean / sqrt(usual + 1)",
        )
        sums = np.reshape(
            weighted_df.selectExpr(normal_equations).first()[0], (len(terms), -1)
        )
        ridge = config.prior_evidence * np.eye(len(terms))
        coefs = np.linalg.lstsq(sums[:, :-1] + ridge, sums[:, -1])[0].round(4).tolist()
        linear_predictor = " + ".join(
            f"{term} * {literal(coef)}" for term, coef in zip(terms, coefs, strict=True)
        )
        limit = literal(config.max_correction)
        correction = f"greatest(least({linear_predictor}, {limit}), -{limit})"
    return correction
