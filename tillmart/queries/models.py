"""Queries that train models on the prepared sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.learning.clusters import predict_clusters
from tillmart.learning.forecast import backtest_forecast
from tillmart.plans.mart import Keep, Mart
from tillmart.settings import DEFAULTS, Settings


def learn_product_clusters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the predicted and known demand cluster of each product with history this year."""
    mart = Mart.read(spark, folder, settings, keep=Keep.DAYS)
    return predict_clusters(mart.history, mart.catalog, mart.period)


def learn_weekly_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest a forecast of this year's weeks 41 to 52 against current and prior-year actuals."""
    mart = Mart.read(spark, folder, settings, keep=Keep.DAYS)
    return backtest_forecast(mart.history, mart.period)
