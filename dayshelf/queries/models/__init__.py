"""Forecasts and estimates from the gold tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.models import forecast, stockout_risk, store_profiles, unmet_demand
from dayshelf.queries import open_mart
from dayshelf.storage.scratch import keep_table

DEFAULT_CUTOFF = date(2025, 2, 24)


def forecast_daily_sales(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    cutoff: date = DEFAULT_CUTOFF,
    days: int = 14,
) -> DataFrame:
    """Forecast sales per store and product from ``cutoff`` onwards, alongside actual sales and a naive baseline."""
    return forecast.backtest(
        keep_table(open_mart(spark, data_dir, config).ml_view), cutoff, days
    )


def predict_stockout(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the daily stockout probability from ``cutoff`` onwards, training on the days before it."""
    return stockout_risk.backtest(open_mart(spark, data_dir, config).fact_days, cutoff)


def cluster_store_profiles(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    groups: int = 4,
) -> DataFrame:
    """Cluster the stores of all tenants by their weekday sales distribution."""
    return store_profiles.cluster_stores(
        store_profiles.weekday_shares(open_mart(spark, data_dir, config).ml_view),
        groups,
    )


def estimate_unmet_demand(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate true demand and lost sales for each stockout day, where observed sales are only a lower bound."""
    return unmet_demand.estimate(open_mart(spark, data_dir, config).ml_view)
