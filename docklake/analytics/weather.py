"""Weather enrichment, imputation and occupancy analysis using the external bulk dataset."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.measures import (
    in_service_area,
    is_finite,
    nearly_empty,
    occupancy_rate,
    is_valid_stock,
)
from docklake.operators.frames import union_all
from docklake.operators.lookup import lookup_join
from docklake.operators.timeline import Timeline
from docklake.session import materialize

STATION_TIME_KEYS = ["station_id", "ts_utc"]
WEATHER_COLUMNS = ("temp_c", "precip_mm", "wind_mps")
VALID_TEMPERATURE_RANGE = (-100, 100)
GRID_CELLS_PER_DEGREE = 10


def _all_not_null(columns: Iterable[Column | str]) -> Column:
    return reduce(and_, map(F.isnotnull, columns))


def _build_merged_timeline(df: DataFrame, reports: DataFrame) -> Timeline:
    return Timeline.by_time(union_all([df, reports]), *STATION_TIME_KEYS)


def _with_latest_report(timeline: Timeline) -> DataFrame:
    """Forward-fill the latest report into a ``weather`` column, then drop the report rows."""
    return timeline.with_running(F.max, weather=F.col("report")).rows.filter(
        F.col("report").isNull()
    )


def _with_latest_report_skewed(
    readings: DataFrame, reports: DataFrame, is_skewed_key: Column
) -> DataFrame:
    """Attach the latest report, using a lookup join for skewed keys that have too many rows for one task."""
    deduped_reports = materialize(
        reports.groupBy(STATION_TIME_KEYS).agg(F.max("report").alias("report"))
    )
    skewed = readings.filter(is_skewed_key)
    non_skewed = readings.filter(~is_skewed_key)
    skewed_keys = materialize(skewed.select(STATION_TIME_KEYS).distinct())
    weather_lookup = materialize(
        _with_latest_report(
            _build_merged_timeline(skewed_keys, deduped_reports)
        ).select(*STATION_TIME_KEYS, "weather")
    )
    return union_all(
        [
            lookup_join(skewed, weather_lookup, STATION_TIME_KEYS),
            _with_latest_report(_build_merged_timeline(non_skewed, deduped_reports)),
        ]
    )


def attach_weather(
    observations: DataFrame, snapshots: DataFrame, max_age_seconds: int = 2 * utc.HOUR
) -> DataFrame:
    """As-of join each observation to its station's latest complete weather report within ``max_age_seconds``.

    Reports and observations are merged in time order, so no observation is compared with more than one report.
    Ties between reports with the same timestamp are broken by the largest values.
    """
    readings = observations.select(*STATION_TIME_KEYS, "bikes", "capacity")
    report = F.struct(F.col("ts_utc").alias("weather_ts"), *WEATHER_COLUMNS).alias(
        "report"
    )
    reports = snapshots.dropna(subset=[*STATION_TIME_KEYS, *WEATHER_COLUMNS]).select(
        *STATION_TIME_KEYS, report
    )
    timeline = _build_merged_timeline(readings, reports)
    is_skewed_key = timeline.find_heavy_ties()
    enriched = (
        _with_latest_report(timeline)
        if is_skewed_key is None
        else _with_latest_report_skewed(readings, reports, is_skewed_key)
    )
    recent_weather = F.when(
        utc.seconds_between("weather.weather_ts", "ts_utc") <= max_age_seconds,
        F.col("weather"),
    )
    return enriched.withColumn("weather", recent_weather).select(
        *readings.columns, "weather.*"
    )


def fill_weather_gaps(snapshots: DataFrame, max_offset_hours: int = 2) -> DataFrame:
    """Impute each snapshot's missing weather values from stations in the same 0.1-degree grid cell.

    Uses the cell's mean for that hour, falling back to the mean of its hourly means within ``max_offset_hours``
    on either side. ``weather_source`` is 'measured', 'estimated', or 'incomplete' if a value is still missing.
    """
    has_location_and_time = in_service_area() & F.col("ts_utc").isNotNull()
    cell_keys = {
        f"district_{axis}": F.floor(F.col(axis) * GRID_CELLS_PER_DEGREE)
        for axis in ("lat", "lon")
    }
    join_keys = cell_keys | {"hour": utc.epoch_hour("ts_utc")}
    keyed_snapshots = snapshots.select(
        "station_id",
        "ts_utc",
        *(
            F.when(has_location_and_time, key).alias(name)
            for name, key in join_keys.items()
        ),
        *(F.when(is_finite(name), F.col(name)).alias(name) for name in WEATHER_COLUMNS),
    )

    hourly_means = (
        keyed_snapshots.dropna(subset="hour")
        .groupBy(*join_keys)
        .agg(*(F.avg(name).alias(name) for name in WEATHER_COLUMNS))
    )
    centered_window = (
        Window.partitionBy(*cell_keys)
        .orderBy("hour")
        .rangeBetween(-max_offset_hours, max_offset_hours)
    )
    estimate = F.struct(
        *(
            F.coalesce(name, F.avg(name).over(centered_window)).alias(name)
            for name in WEATHER_COLUMNS
        )
    )
    estimates = materialize(hourly_means.select(*join_keys, estimate.alias("estimate")))

    imputed_columns = [
        F.coalesce(name, f"estimate.{name}").alias(name) for name in WEATHER_COLUMNS
    ]
    weather_source = F.when(_all_not_null(WEATHER_COLUMNS), "measured").when(
        _all_not_null(imputed_columns), "estimated"
    )
    return lookup_join(keyed_snapshots, estimates, list(join_keys), "left").select(
        "station_id",
        "ts_utc",
        *imputed_columns,
        weather_source.otherwise("incomplete").alias("weather_source"),
    )


def occupancy_by_weather(snapshots: DataFrame, band_degrees: int = 5) -> DataFrame:
    """Aggregate occupancy by temperature band and wet or dry weather, excluding invalid snapshots."""
    precipitation = F.col("precip_mm")
    is_valid_weather = (
        F.col("temp_c").between(*VALID_TEMPERATURE_RANGE)
        & (precipitation >= 0)
        & ~F.isnan(precipitation)
    )
    temp_band = F.floor(F.floor("temp_c") / band_degrees) * band_degrees
    return (
        snapshots.filter(is_valid_stock() & is_valid_weather)
        # Cast to double because raw counts can be large enough to overflow an integer sum.
        .withColumns(
            {name: F.col(name).cast("double") for name in ("bikes", "capacity")}
        )
        .groupBy(
            temp_band.cast("int").alias("temp_band"), (precipitation > 0).alias("wet")
        )
        .agg(
            F.count("*").alias("observations"),
            F.count_if(nearly_empty()).alias("nearly_empty"),
            occupancy_rate().alias("occupancy_rate"),
        )
    )
