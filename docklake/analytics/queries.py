"""Query entry points that run the reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docklake.analytics import approximate, occupancy, series, weather
from docklake.analytics.catalog import CATALOG
from docklake.lake import create_lake
from docklake.plans import summaries
from docklake.sources.tables import (
    read_observations,
    read_open_observations,
    read_table,
)
from docklake.status import exclude_closed


def preview_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five open-station observations to preview the curated table."""
    return CATALOG["preview_open_rows"].run(read_open_observations(spark, data_dir))


def count_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations observed open at least once."""
    return CATALOG["count_stations"].run(read_open_observations(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the most observations while open."""
    return CATALOG["top_stations"].run(read_open_observations(spark, data_dir))


def available_bikes_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's average bike count while open, in descending order."""
    return CATALOG["available_bikes_by_station"].run(
        read_open_observations(spark, data_dir)
    )


def average_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average bike count and capacity of open stations per observation timestamp."""
    return CATALOG["average_bike"].run(read_open_observations(spark, data_dir))


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average bike count and capacity of open stations per month."""
    return CATALOG["monthly_averages"].run(read_open_observations(spark, data_dir))


def filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly occupancy rate across open stations."""
    return CATALOG["filling"].run(read_open_observations(spark, data_dir))


def most_used_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty stations with the highest average bike count while open."""
    return CATALOG["most_used_stations"].run(read_open_observations(spark, data_dir))


def most_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty stations with the lowest average bike count while open."""
    return CATALOG["most_empty_stations"].run(read_open_observations(spark, data_dir))


def almost_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty stations that are most often nearly empty while open."""
    return CATALOG["almost_empty_stations"].run(read_open_observations(spark, data_dir))


def frequently_full_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty stations that are most often nearly full while open."""
    return CATALOG["frequently_full_stations"].run(
        read_open_observations(spark, data_dir)
    )


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average bike count and occupancy of open stations by hour of day."""
    return CATALOG["daily_usage"].run(read_open_observations(spark, data_dir))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary row per station and day. A rerun overwrites the days it covers."""
    return summaries.store_station_days(
        create_lake(spark), read_observations(spark, data_dir)
    )


def out_of_service_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize docks that are neither occupied nor available, per open station and month."""
    return occupancy.out_of_service_docks(read_open_observations(spark, data_dir))


def occupancy_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics across open stations by day, month, year and overall."""
    return occupancy.calendar_rollup(read_open_observations(spark, data_dir))


def local_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's weekly profile in local time, excluding observations while closed."""
    return occupancy.build_weekly_profile(
        exclude_closed(read_observations(spark, data_dir))
    )


def monthly_shortage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top twenty stations by nearly-empty rate, with their rank in the previous month."""
    return occupancy.monthly_shortage_ranking(read_open_observations(spark, data_dir))


def docked_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's hourly docked bike count and its like-for-like change."""
    return occupancy.docked_fleet(read_observations(spark, data_dir))


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations, docks, and stations seen for the first or last time, per month."""
    return occupancy.network_growth(read_observations(spark, data_dir))


def ebike_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare e-bike and mechanical availability per station and hour of day."""
    return occupancy.ebike_mix(read_observations(spark, data_dir))


def empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station stayed nearly empty or nearly full."""
    return series.find_shortage_episodes(read_observations(spark, data_dir))


def closure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's closure periods, from closing to reopening."""
    return series.find_closure_periods(read_observations(spark, data_dir))


def station_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's capacity history as SCD Type 2 versions with validity periods."""
    return summaries.store_capacity_history(
        create_lake(spark), read_observations(spark, data_dir)
    )


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's time-weighted average bike count and shortage rates."""
    return series.time_weighted_availability(read_observations(spark, data_dir))


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bike arrivals and departures per station and day."""
    return series.compute_turnover(read_observations(spark, data_dir))


def rebalancing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely rebalancing truck visits from sudden changes in bike count."""
    return series.detect_rebalancing_visits(read_observations(spark, data_dir))


def recommend_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each station's start-of-day bike count based on net rider flow."""
    return series.opening_stock(read_observations(spark, data_dir))


def rolling_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its station's rolling averages over the trailing three hours."""
    return series.rolling_occupancy(read_observations(spark, data_dir))


def resample_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a five-minute grid, forward-filling each for less than 30 minutes."""
    return series.resample(read_observations(spark, data_dir))


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their station and hour of day."""
    return series.detect_anomalies(read_observations(spark, data_dir))


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each observation to its station's latest weather within the preceding two hours."""
    snapshots = read_table(spark, data_dir, "bulk_snapshots")
    return weather.attach_weather(read_observations(spark, data_dir), snapshots)


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather values in the external dataset from nearby stations and hours."""
    return weather.fill_weather_gaps(read_table(spark, data_dir, "bulk_snapshots"))


def weather_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare occupancy in wet and dry weather per five-degree temperature bucket."""
    return weather.occupancy_by_weather(read_table(spark, data_dir, "bulk_snapshots"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then estimate distinct stations and readings per period from the sketches alone."""
    sketches = summaries.store_day_sketches(
        create_lake(spark), read_observations(spark, data_dir)
    )
    return approximate.estimate_distinct_counts(sketches)


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's p10, p50 and p90 occupancy while open."""
    return approximate.estimate_occupancy_quantiles(
        read_open_observations(spark, data_dir)
    )


def approx_chatty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for more than 2% of the event topic's messages."""
    return approximate.find_hot_keys(read_table(spark, data_dir, "status_messages"))


def sample_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to fifty observations per station, with sampling weights."""
    return approximate.sample_per_station(read_observations(spark, data_dir))
