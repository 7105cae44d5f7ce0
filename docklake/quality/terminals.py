"""Station terminal health checks: stale updates, reporting gaps and stuck counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.analytics.readings import MAX_GAP_SECONDS, build_station_timeline
from docklake.functions import utc
from docklake.functions.measures import percent
from docklake.operators.frames import union_all
from docklake.operators.median import exact_median
from docklake.session import materialize


def stale_terminals(history: DataFrame, stale_seconds: int = utc.HOUR) -> DataFrame:
    """Summarize each terminal's lag from last update to poll time. Stale terminals repeat old values in history."""
    age = F.col("age")
    ages = history.select(
        "station_id", utc.seconds_between("last_update", "download_date").alias("age")
    ).filter(F.col("station_id").isNotNull() & age.isNotNull())
    counts = ages.groupBy("station_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(age > stale_seconds).alias("stale_rows"),
        F.count_if(age < 0).alias("future_rows"),
        F.max(age).alias("max_age_seconds"),
    )
    return counts.join(exact_median(ages, "station_id", "age"), "station_id").select(
        "station_id",
        "row_count",
        "stale_rows",
        "future_rows",
        F.col("median").alias("median_age_seconds"),
        "max_age_seconds",
    )


def reporting_gaps(
    observations: DataFrame, threshold_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a station's readings within a UTC day.

    History covers individual days, so gaps across midnight are ignored. A qualifying gap cannot fit inside a
    threshold-sized time bucket, so each bucket is pre-aggregated to its first and last timestamp, leaving
    only a few rows per station and day.
    """
    buckets = observations.groupBy(
        "station_id",
        utc.date_of("ts_utc").alias("date"),
        utc.floor_to("ts_utc", threshold_seconds).alias("block"),
    ).agg(F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"))
    day_window = Window.partitionBy("station_id", "date").orderBy("block")
    return (
        buckets.select(
            "station_id",
            F.lag("last_ts").over(day_window).alias("gap_start"),
            F.col("first_ts").alias("gap_end"),
        )
        .withColumn("gap_seconds", utc.seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > threshold_seconds)
    )


def frozen_counters(
    observations: DataFrame, min_seconds: int = 3 * utc.HOUR
) -> DataFrame:
    """Find bike counts that stayed constant for at least ``min_seconds`` at a station neither empty nor full."""
    is_frozen = (
        (utc.seconds_between("started_at", "ended_at") >= min_seconds)
        & (F.col("bikes") > 0)
        & (F.col("bikes") < F.col("capacity"))
    )
    runs = build_station_timeline(observations).runs(
        "bikes", max_gap_seconds=MAX_GAP_SECONDS, lowest=["capacity"], keep=is_frozen
    )
    return runs.rows.select("station_id", "started_at", "ended_at", "bikes", "readings")


def hourly_coverage(
    observations: DataFrame, max_outage_hours: int = 72, retired_after_hours: int = 168
) -> DataFrame:
    """Count non-reporting (``silent``) stations per clock hour. High counts implicate the feed, not the terminals.

    A station is ``expected`` from its first report until ``retired_after_hours`` after its last. Gaps with no
    reports from any station are included as outages if they last at most ``max_outage_hours``. Longer gaps are
    treated as periods without data collection and omitted, like the hours outside the data's time range.
    """
    hour = F.col("hour")
    station_window = Window.partitionBy("station_id")
    hour_window = Window.orderBy("hour")
    reports = observations.select(
        "station_id", utc.epoch_hour("ts_utc").alias("hour")
    ).distinct()
    bounds = reports.withColumns(
        {
            "first": F.min(hour).over(station_window),
            "last": F.max(hour).over(station_window),
        }
    )
    # This aggregation leaves one row per hour, regardless of the number of stations.
    hourly_counts = materialize(
        bounds.groupBy(hour).agg(
            F.count("*").alias("heard"),
            F.count_if(hour == F.col("first")).alias("opened"),
            F.count_if(hour == F.col("last")).alias("ended"),
        )
    )
    gap_hours = F.lead(hour).over(hour_window) - hour - 1
    ranges = hourly_counts.withColumn(
        "until", F.when(gap_hours <= max_outage_hours, hour + gap_hours).otherwise(hour)
    )
    deltas = union_all(
        [
            hourly_counts.select("hour", "heard", F.col("opened").alias("joined")),
            hourly_counts.select(
                (hour + retired_after_hours + 1).alias("hour"),
                (-F.col("ended")).alias("joined"),
            ),
            ranges.select(
                F.explode(F.sequence(hour, "until")).alias("hour"),
                F.lit(0).alias("heard"),
            ),
        ]
    )
    totals = deltas.groupBy(hour).agg(
        F.sum("heard").alias("heard"), F.sum("joined").alias("joined")
    )
    coverage = totals.withColumn("expected", F.sum("joined").over(hour_window)).filter(
        F.col("heard").isNotNull()
    )
    missing_count = F.col("expected") - F.col("heard")
    return coverage.select(
        F.timestamp_seconds(hour * utc.HOUR).alias("hour_start"),
        "expected",
        missing_count.alias("silent"),
        percent(missing_count, "expected").alias("pct_silent"),
    )


def summarize_duplicate_readings(observations: DataFrame) -> DataFrame:
    """Count duplicate timestamps and bike count conflicts per station, and report the largest discrepancy.

    Duplicates bias unweighted averages, and conflicting values require a tie-breaker during deduplication.
    """
    timestamp_stats = observations.groupBy("station_id", "ts_utc").agg(
        F.count("*").alias("copies"),
        (F.max("bikes").cast("bigint") - F.min("bikes")).alias("spread"),
    )
    return timestamp_stats.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
        F.count_if(F.col("spread") > 0).alias("disputed"),
        F.max("spread").alias("max_spread"),
    )
