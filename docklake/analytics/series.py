"""Per-station time-series reports. Duplicate rows do not affect the results."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.analytics.readings import (
    MAX_GAP_SECONDS,
    STOCK_COLUMNS,
    build_station_timeline,
    build_delta_timeline,
    steps,
)
from docklake.functions import utc
from docklake.functions.measures import nearly_empty, nearly_full, percent, ratio
from docklake.operators.lookup import lookup_join
from docklake.operators.tasks import reduce_per_key
from docklake.operators.timeline import Timeline
from docklake.session import materialize
from docklake.status import CLOSED, OPEN


def find_shortage_runs(observations: DataFrame) -> DataFrame:
    """Find runs of consecutive readings in which a station's ``state`` was nearly 'empty' or nearly 'full'."""
    state = F.when(nearly_empty(), "empty").when(nearly_full(), "full")
    timeline = build_station_timeline(observations).with_columns(state=state)
    return timeline.runs(
        "state", max_gap_seconds=MAX_GAP_SECONDS, keep=F.col("state").isNotNull()
    ).rows


def find_shortage_episodes(observations: DataFrame) -> DataFrame:
    """Find the periods in which a station stayed nearly 'empty' or nearly 'full', with their durations."""
    duration = utc.seconds_between("started_at", "ended_at").alias("duration_seconds")
    return find_shortage_runs(observations).select(
        "station_id", "state", "started_at", "ended_at", duration, "readings"
    )


def find_closure_periods(observations: DataFrame) -> DataFrame:
    """Find each station's closure periods, from the first closed reading to the next open one.

    If readings with the same timestamp conflict, the closed status takes precedence.
    """
    statuses = observations.filter(F.col("status").isin(OPEN, CLOSED)).withColumn(
        "closed", F.col("status") == CLOSED
    )
    closures = build_station_timeline(statuses, ["closed"]).runs(
        "closed", keep=F.col("closed")
    )
    return closures.rows.select(
        "station_id",
        F.col("started_at").alias("closed_from"),
        F.col("ended_at").alias("last_closed_at"),
        F.col("followed_at").alias("reopened_at"),
        "readings",
    )


def build_capacity_history(observations: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 capacity history, with numbered versions and contiguous validity periods."""
    runs = build_station_timeline(observations, ["capacity"]).runs("capacity")
    versions = replace(runs, rows=materialize(runs.rows)).with_running(
        F.sum, version_no=F.lit(1)
    )
    return versions.rows.select(
        "station_id",
        "version_no",
        "capacity",
        F.col("started_at").alias("valid_from"),
        F.col("followed_at").alias("valid_to"),
    )


def time_weighted_availability(observations: DataFrame) -> DataFrame:
    """Compute each station's availability, weighted by time so that bursts of readings don't bias it.

    Each reading is weighted by the time until the next one, capped at one hour. The last reading has zero weight.
    """
    timeline = build_station_timeline(observations)
    elapsed_micros = F.coalesce(
        utc.micros_between("previous_ts_utc", "ts_utc"), F.lit(0)
    )
    intervals = timeline.with_previous(*STOCK_COLUMNS).rows.select(
        "station_id",
        F.least(elapsed_micros, F.lit(MAX_GAP_SECONDS * utc.MICROS_PER_SECOND)).alias(
            "micros"
        ),
        F.col("previous_bikes").alias("bikes"),
        F.col("previous_capacity").alias("capacity"),
    )
    micros = F.col("micros")
    covered_micros = F.sum(micros)
    return intervals.groupBy("station_id").agg(
        (covered_micros / utc.MICROS_PER_SECOND).alias("covered_seconds"),
        ratio(F.sum(micros.cast("double") * F.col("bikes")), covered_micros).alias(
            "avg_bikes"
        ),
        percent(F.sum(micros * nearly_empty().cast("int")), covered_micros).alias(
            "pct_nearly_empty"
        ),
        percent(F.sum(micros * nearly_full().cast("int")), covered_micros).alias(
            "pct_nearly_full"
        ),
    )


def compute_turnover(observations: DataFrame) -> DataFrame:
    """Estimate bike arrivals and departures per station and day from the deltas between consecutive readings."""
    change = F.col("change")
    return (
        steps(observations)
        .filter(F.col("seconds") <= MAX_GAP_SECONDS)
        .groupBy("station_id", utc.date_of("ts_utc").alias("obs_date"))
        .agg(
            F.count("*").alias("step_count"),
            F.sum(F.greatest(change, F.lit(0))).alias("arrivals"),
            F.sum(F.greatest(-change, F.lit(0))).alias("departures"),
            F.sum(change).alias("net_change"),
        )
    )


def detect_rebalancing_visits(observations: DataFrame) -> DataFrame:
    """Detect sudden large changes in a station's bike count and label each as a likely 'delivery' or 'pickup'."""
    rebalancing_deltas = steps(observations).filter("by_truck")
    return rebalancing_deltas.select(
        "station_id",
        "ts_utc",
        F.col("previous_ts_utc").alias("previous_ts"),
        F.col("previous_bikes").alias("bikes_before"),
        F.col("bikes").alias("bikes_after"),
        F.when(F.col("change") > 0, "delivery").otherwise("pickup").alias("kind"),
    )


def opening_stock(observations: DataFrame) -> DataFrame:
    """Recommend a start-of-day bike count per station that leaves equal margin against running empty or full.

    Net rider flow is summed cumulatively within each UTC day, excluding rebalancing visits. ``max_drawdown`` is
    the largest drop below the start-of-day level on any day, and ``max_buildup`` is the largest rise above it.
    If their sum exceeds the maximum observed capacity, no single opening stock is sufficient for every day.
    """
    timeline = build_delta_timeline(observations).restarting_daily()
    net_flow = timeline.with_running(
        F.sum, level=F.when(F.col("by_riders"), F.col("change"))
    ).rows.filter("by_riders")
    flow_extremes = net_flow.groupBy("station_id").agg(
        F.max("capacity").alias("capacity"),
        F.greatest(-F.min("level"), F.lit(0)).alias("max_drawdown"),
        F.greatest(F.max("level"), F.lit(0)).alias("max_buildup"),
    )
    spare_docks = F.col("capacity") - F.col("max_drawdown") - F.col("max_buildup")
    target_stock = F.col("max_drawdown") + F.floor(spare_docks / 2)
    return flow_extremes.withColumns(
        {
            "opening_stock": F.greatest(F.least(target_stock, "capacity"), F.lit(0)),
            "needs_truck": spare_docks < 0,
        }
    )


def rolling_occupancy(
    observations: DataFrame, window_seconds: int = 3 * utc.HOUR
) -> DataFrame:
    """Return each reading with its station's average bike count and occupancy over the trailing window.

    Each reading is added to running totals on entering the window and subtracted on leaving it. This takes
    linear time, whereas a sliding window frame would re-sum a busy station's entire window for every row.
    """
    sign = F.col("sign")
    micros = F.unix_micros("ts_utc")
    # Use two sort keys per microsecond so that window exits (even) sort before entries (odd).
    sort_key = F.when(sign > 0, 2 * micros + 1).otherwise(
        2 * (micros + window_seconds * utc.MICROS_PER_SECOND)
    )
    events = observations.select(
        "station_id", "ts_utc", *STOCK_COLUMNS, F.explode(F.lit([1, -1])).alias("sign")
    )
    timeline = Timeline.by_number(
        events.withColumn("turn", sort_key),
        "station_id",
        "turn",
        prefer=STOCK_COLUMNS,
        stretch=2 * utc.DAY * utc.MICROS_PER_SECOND,
    )
    signed_values = {
        f"{name}_sum": sign * F.col(name).cast("bigint") for name in STOCK_COLUMNS
    }
    running_totals = timeline.with_running(F.sum, readings=sign, **signed_values)
    return running_totals.rows.filter(sign > 0).select(
        "station_id",
        "ts_utc",
        "bikes",
        "readings",
        ratio("bikes_sum", "readings").alias("avg_bikes"),
        percent("bikes_sum", "capacity_sum").alias("occupancy_rate"),
    )


def resample(
    observations: DataFrame,
    step_seconds: int = utc.FIVE_MINUTES,
    max_age_seconds: int = 30 * utc.MINUTE,
) -> DataFrame:
    """Resample to a regular grid, forward-filling the latest reading that is less than ``max_age_seconds`` old."""
    latest_readings = (
        observations.groupBy(
            "station_id", utc.ceil_to("ts_utc", step_seconds).alias("first_mark")
        )
        .agg(
            F.max(
                F.struct(F.col("ts_utc").alias("observed_at"), "bikes", "capacity")
            ).alias("latest")
        )
        .select("station_id", "first_mark", "latest.*")
    )
    # Each window partition has at most one reading per grid point, regardless of reporting frequency.
    station_window = Window.partitionBy("station_id").orderBy("first_mark")
    valid_until = F.least(
        F.lead("first_mark").over(station_window),
        utc.plus_seconds("observed_at", max_age_seconds),
    )
    spans = latest_readings.withColumn(
        "marks", F.ceil(utc.seconds_between("first_mark", valid_until) / step_seconds)
    )
    grid_rows = spans.filter(F.col("marks") > 0).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("marks") - 1))
    )
    grid_ts = utc.plus_seconds("first_mark", F.col("step") * step_seconds)
    return grid_rows.select(
        "station_id", grid_ts.alias("grid_ts"), "observed_at", "bikes", "capacity"
    )


def _compute_baseline_stats(df: DataFrame, min_readings: int) -> DataFrame:
    """Return each distinct bike count per station and hour of day, with the group's ``median_bikes`` and ``mad_bikes``.

    Both medians are exact. They use a histogram of bike counts, whose size doesn't grow with the number of readings.
    """
    group_window = Window.partitionBy("station_id", "hour")
    frequency = F.col("count")
    deviation = F.abs(F.col("bikes") - F.col("median_bikes"))
    return (
        df.groupBy("station_id", "hour", "ts_utc")
        .agg(F.max("bikes").alias("bikes"))
        .groupBy("station_id", "hour", "bikes")
        .count()
        .withColumn("readings", F.sum(frequency).over(group_window))
        .withColumn(
            "median_bikes", F.percentile("bikes", 0.5, frequency).over(group_window)
        )
        .filter(F.col("readings") >= min_readings)
        .withColumn(
            "mad_bikes", F.percentile(deviation, 0.5, frequency).over(group_window)
        )
    )


def detect_anomalies(
    observations: DataFrame, min_readings: int = 10, score_threshold: float = 5.0
) -> DataFrame:
    """Find outlier readings, scored in median absolute deviations from the station's median for that hour of day."""
    group_keys = ["station_id", "hour"]
    stat_columns = ["median_bikes", "mad_bikes"]
    score = (F.col("bikes") - F.col("median_bikes")) / F.greatest(
        "mad_bikes", F.lit(1.0)
    )
    is_outlier = F.abs(score) > score_threshold

    def find_outlier_groups(df: DataFrame) -> DataFrame:
        outlier_values = _compute_baseline_stats(df, min_readings).filter(is_outlier)
        return outlier_values.groupBy(*group_keys, *stat_columns).agg(
            F.min("bikes").alias("lowest_unusual")
        )

    def deduplicate_readings(df: DataFrame) -> DataFrame:
        return df.groupBy("station_id", "ts_utc", *stat_columns).agg(
            F.max("bikes").alias("bikes")
        )

    df = observations.select(
        "station_id", "ts_utc", "bikes", utc.hour_of_day("ts_utc").alias("hour")
    )
    outlier_groups = materialize(reduce_per_key(df, group_keys, find_outlier_groups))

    # A row below its group's lowest outlier value can neither be an outlier nor replace one during deduplication.
    candidates = materialize(
        lookup_join(df, outlier_groups, group_keys).filter(
            F.col("bikes") >= F.col("lowest_unusual")
        )
    )
    readings = reduce_per_key(
        candidates, ["station_id", "ts_utc"], deduplicate_readings
    )
    return readings.filter(is_outlier).select(
        "station_id", "ts_utc", "bikes", *stat_columns, score.alias("score")
    )
