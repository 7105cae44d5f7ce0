"""Catalog of named analyses over open-station observations.

Each analysis builds a report from a small pre-aggregated summary. Summaries are shared, so a job running many
analyses scans the curated table once per summary rather than once per analysis. Rankings break ties by station id.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.measures import (
    OBSERVATION_COUNT_THRESHOLD,
    nearly_empty,
    nearly_full,
    percent,
    ratio,
)

PREVIEW_ROWS = 5
TOP_STATIONS_LIMIT = 10
RANKING_LIMIT = 20


def _base_aggregates() -> list[Column]:
    return [
        F.count("*").alias("observations"),
        F.sum("bikes").alias("bikes_sum"),
        F.sum("capacity").alias("capacity_sum"),
    ]


def station_totals(view: DataFrame) -> DataFrame:
    """Aggregate counts, sums and maximums per station."""
    return view.groupBy("station_id").agg(
        *_base_aggregates(),
        F.max("bikes").alias("max_bikes"),
        F.max("capacity").alias("capacity"),
        F.count_if(nearly_empty()).alias("nearly_empty"),
        F.count_if(nearly_full()).alias("nearly_full"),
    )


def instant_totals(view: DataFrame) -> DataFrame:
    """Aggregate counts and sums per observation timestamp."""
    return view.groupBy("ts_utc").agg(*_base_aggregates())


def hourly_totals(view: DataFrame) -> DataFrame:
    """Aggregate counts and sums per hour, so calendar fields can be derived per hour rather than per row."""
    return view.groupBy(utc.floor_to("ts_utc", utc.HOUR).alias("hour_start")).agg(
        *_base_aggregates()
    )


def _reaggregate_totals(totals: DataFrame, *keys: Column) -> DataFrame:
    sum_columns = ("observations", "bikes_sum", "capacity_sum")
    return totals.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_columns))


def _rounded_avg(measure: str) -> Column:
    return F.round(ratio(f"{measure}_sum", "observations"), 2).alias(f"avg_{measure}")


def _occupancy_rate() -> Column:
    return F.round(percent("bikes_sum", "capacity_sum"), 2).alias("occupancy_rate")


def preview(view: DataFrame) -> DataFrame:
    """Return a few arbitrary rows to preview the table."""
    return view.limit(PREVIEW_ROWS)


def count_stations(stations: DataFrame) -> DataFrame:
    """Return the number of stations."""
    return stations.agg(F.count("station_id").alias("nb_stations"))


def top_stations(stations: DataFrame) -> DataFrame:
    """Return the stations with the most records."""
    counts = stations.select("station_id", F.col("observations").alias("nb_records"))
    return counts.orderBy(F.desc("nb_records"), "station_id").limit(TOP_STATIONS_LIMIT)


def available_bikes_by_station(stations: DataFrame) -> DataFrame:
    """Return each station's unrounded average bike count, in descending order."""
    averages = stations.select(
        "station_id", ratio("bikes_sum", "observations").alias("avg_bikes")
    )
    return averages.orderBy(F.desc("avg_bikes"), "station_id")


def most_used_stations(stations: DataFrame) -> DataFrame:
    """Return the stations with the highest average bike count, with their peak count and capacity."""
    averages = stations.select(
        "station_id", _rounded_avg("bikes"), "max_bikes", "capacity"
    )
    return averages.orderBy(F.desc("avg_bikes"), "station_id").limit(RANKING_LIMIT)


def most_empty_stations(stations: DataFrame) -> DataFrame:
    """Return the stations with the lowest average bike count, with their capacity."""
    averages = stations.select("station_id", _rounded_avg("bikes"), "capacity")
    return averages.orderBy("avg_bikes", "station_id").limit(RANKING_LIMIT)


def _rank_by_frequency(stations: DataFrame, count_column: str) -> DataFrame:
    pct_column = f"pct_{count_column}"
    return (
        stations.filter(F.col("observations") > OBSERVATION_COUNT_THRESHOLD)
        .select("station_id", "observations", count_column)
        .withColumn(pct_column, F.round(percent(count_column, "observations"), 2))
        .orderBy(F.desc(pct_column), "station_id")
        .limit(RANKING_LIMIT)
    )


def almost_empty_stations(stations: DataFrame) -> DataFrame:
    """Return the stations that most often have at most one bike."""
    return _rank_by_frequency(stations, "nearly_empty")


def frequently_full_stations(stations: DataFrame) -> DataFrame:
    """Return the stations that are most often within one bike of capacity."""
    return _rank_by_frequency(stations, "nearly_full")


def average_bike(instants: DataFrame) -> DataFrame:
    """Return average bike count and capacity per timestamp. Consumers expect that timestamp in the ``year`` column."""
    month = F.month(utc.date_of("ts_utc")).alias("month")
    averages = instants.select(
        F.col("ts_utc").alias("year"),
        month,
        _rounded_avg("bikes"),
        _rounded_avg("capacity"),
    )
    return averages.orderBy("year")


def _aggregate_monthly(hours: DataFrame, *metrics: Column) -> DataFrame:
    day = utc.date_of("hour_start")
    monthly_totals = _reaggregate_totals(
        hours, F.year(day).alias("year"), F.month(day).alias("month")
    )
    return monthly_totals.select("year", "month", *metrics).orderBy("year", "month")


def monthly_averages(hours: DataFrame) -> DataFrame:
    """Return the network's average bike count and capacity per calendar month."""
    return _aggregate_monthly(hours, _rounded_avg("bikes"), _rounded_avg("capacity"))


def filling(hours: DataFrame) -> DataFrame:
    """Return the network's occupancy rate per calendar month."""
    return _aggregate_monthly(hours, _occupancy_rate())


def daily_usage(hours: DataFrame) -> DataFrame:
    """Return the network's average bike count, average capacity and occupancy rate by hour of day."""
    profile = _reaggregate_totals(hours, utc.hour_of_day("hour_start").alias("hour"))
    return profile.select(
        "hour", _rounded_avg("bikes"), _rounded_avg("capacity"), _occupancy_rate()
    ).orderBy("hour")


@dataclass(frozen=True)
class Analysis:
    """A report and its optional pre-aggregation. Without a summary, the report reads the observations directly."""

    report: Callable[[DataFrame], DataFrame]
    summary: Callable[[DataFrame], DataFrame] | None = None

    def run(self, view: DataFrame) -> DataFrame:
        """Run the analysis on a DataFrame of open-station observations."""
        return self.report(self.summary(view) if self.summary else view)


CATALOG = {
    "preview_open_rows": Analysis(preview),
    "count_stations": Analysis(count_stations, station_totals),
    "top_stations": Analysis(top_stations, station_totals),
    "available_bikes_by_station": Analysis(available_bikes_by_station, station_totals),
    "average_bike": Analysis(average_bike, instant_totals),
    "monthly_averages": Analysis(monthly_averages, hourly_totals),
    "filling": Analysis(filling, hourly_totals),
    "most_used_stations": Analysis(most_used_stations, station_totals),
    "most_empty_stations": Analysis(most_empty_stations, station_totals),
    "almost_empty_stations": Analysis(almost_empty_stations, station_totals),
    "frequently_full_stations": Analysis(frequently_full_stations, station_totals),
    "daily_usage": Analysis(daily_usage, hourly_totals),
}

# Default analyses for the analysis and export jobs.
STANDARD_ANALYSES = (
    "average_bike",
    "filling",
    "most_used_stations",
    "most_empty_stations",
    "almost_empty_stations",
    "frequently_full_stations",
    "daily_usage",
)
