"""Entry points that fit and evaluate the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docklake.lake import create_lake
from docklake.models import (
    baseline,
    lost_demand,
    recovery,
    station_types,
    weather_effect,
)
from docklake.models.next_hour import ShortageRisk, StockForecast
from docklake.sources.tables import (
    read_observations,
    read_open_observations,
    read_table,
)


def seasonal_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station's mean stock by hour of day against its later readings."""
    return baseline.backtest(read_observations(spark, data_dir))


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the stock forecast, and apply it to the hours after the training period."""
    model = StockForecast(spark, create_lake(spark).model(StockForecast.name))
    return model.backtest(read_observations(spark, data_dir))


def predict_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the shortage model, and apply it to the hours after the training period."""
    model = ShortageRisk(spark, create_lake(spark).model(ShortageRisk.name))
    return model.backtest(read_observations(spark, data_dir))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by their daily fill profiles while open."""
    return station_types.cluster_profiles(read_open_observations(spark, data_dir))


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-station linear regression of fill level on temperature, rain and wind."""
    return weather_effect.fit_weather_effect(
        read_table(spark, data_dir, "bulk_snapshots")
    )


def estimate_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals and returns that each station lost while it was empty or full."""
    return lost_demand.estimate_lost_demand(read_observations(spark, data_dir))


def shortage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for the duration of nearly empty and nearly full episodes."""
    return recovery.shortage_survival(read_observations(spark, data_dir))
