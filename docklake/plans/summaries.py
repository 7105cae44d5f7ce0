"""Serving tables aggregated from the curated table. Each function writes one and returns the stored result."""

from pyspark.sql import DataFrame

from docklake.analytics.approximate import build_daily_sketches
from docklake.analytics.occupancy import daily_summary
from docklake.analytics.series import build_capacity_history
from docklake.lake import Lake
from docklake.sinks.parquet import overwrite_partitions, replace_table


def store_station_days(lake: Lake, observations: DataFrame) -> DataFrame:
    """Write one row per station and day. Pass complete days: only their partitions are overwritten."""
    return overwrite_partitions(
        daily_summary(observations), lake.serving("station_days"), "obs_date"
    )


def store_day_sketches(lake: Lake, observations: DataFrame) -> DataFrame:
    """Write daily distinct-count sketches. Pass complete days: only their partitions are overwritten."""
    return overwrite_partitions(
        build_daily_sketches(observations), lake.serving("day_sketches"), "date"
    )


def store_capacity_history(lake: Lake, observations: DataFrame) -> DataFrame:
    """Write each station's capacity history. Pass all observations: the whole table is overwritten."""
    return replace_table(
        build_capacity_history(observations), lake.serving("capacity_history")
    )
