"""Tests for estimation and imputation reports, using small datasets with known results."""

import pytest
from pyspark.sql import functions as F

from docklake import schemas
from docklake.analytics.series import opening_stock
from docklake.analytics.weather import fill_weather_gaps
from docklake.models.recovery import shortage_survival
from docklake.operators.frames import create_local_frame
from docklake.operators.timeline import BUSY_ROWS_SETTING
from docklake.quality.terminals import hourly_coverage
from docklake.sources.tables import read_table
from tests.builders import timestamp_at, observation, observations, session_settings
from tests.comparison import assert_same_rows


def readings(station_id, bike_counts, interval_minutes):
    return [
        observation(station_id, timestamp_at(minutes=n * interval_minutes), bikes)
        for n, bikes in enumerate(bike_counts)
    ]


def test_survival_curve_right_censors_shortages_with_unobserved_end(spark):
    rows = [
        *readings(1, [0, 5], 5),
        *readings(2, [0, 0, 0], 5),
        *readings(3, [0, 1, 0, 5], 5),
    ]
    rows += [*readings(4, [0] * 5, 5), observation(4, timestamp_at(hours=2), bikes=5)]
    expected_curve = [
        (5, 1, 0, 4, 0.75),
        (10, 0, 1, 3, 0.75),
        (15, 1, 0, 2, 0.375),
        (20, 0, 1, 1, 0.375),
    ]
    assert_same_rows(
        shortage_survival(observations(spark, rows)),
        [("empty", *point) for point in expected_curve],
    )


def test_opening_stock_leaves_equal_margins_and_ignores_rebalancing(spark):
    drained_then_filled = readings(1, [10, 4, 12], 60)
    refilled_by_truck = [
        *readings(2, [15, 0], 60),
        observation(2, timestamp_at(minutes=65), 15),
        observation(2, timestamp_at(hours=2), 5),
    ]
    result_df = opening_stock(
        observations(spark, drained_then_filled + refilled_by_truck)
    )
    assert_same_rows(result_df, [(1, 20, 6, 2, 12, False), (2, 20, 25, 0, 20, True)])


@pytest.mark.parametrize("busy_rows", [2, 1000], ids=["sliced", "whole"])
def test_opening_stock_covers_intra_hour_changes_and_resets_daily(spark, busy_rows):
    intra_hour_rows = readings(1, [18, 13, 8, 3, 0, 5, 10, 15, 18], 5)
    cross_midnight_rows = [
        observation(2, timestamp_at(minutes=10 * n - 15), 15 - 3 * n) for n in range(4)
    ]
    with session_settings(spark, {BUSY_ROWS_SETTING: busy_rows}):
        result_df = opening_stock(
            observations(spark, intra_hour_rows + cross_midnight_rows)
        )
    assert_same_rows(result_df, [(1, 20, 18, 0, 19, False), (2, 20, 6, 0, 13, False)])


def test_hourly_coverage_counts_overnight_outage_and_offline_terminal(spark):
    """Station 2 stops reporting at 19:00, and the whole feed is down from 21:00 to 03:00."""
    rows = [observation(1, timestamp_at(hours=hour)) for hour in (18, 19, 20, 27)] + [
        observation(2, timestamp_at(hours=18))
    ] * 2
    silent_counts = {18: 0, 19: 1, 20: 1, **dict.fromkeys(range(21, 27), 2), 27: 1}
    expected = [
        (timestamp_at(hours=hour), 2, count, 50.0 * count)
        for hour, count in silent_counts.items()
    ]
    assert_same_rows(hourly_coverage(observations(spark, rows)), expected)


def test_hourly_coverage_excludes_retired_stations_and_collection_gaps(spark):
    rows = [observation(1, timestamp_at(hours=hour)) for hour in (0, 3, 7)] + [
        observation(2),
        observation(3, timestamp_at(hours=7)),
    ]
    result_df = hourly_coverage(
        observations(spark, rows), max_outage_hours=2, retired_after_hours=1
    ).drop("pct_silent")
    expected = [(0, 2, 0), (1, 2, 2), (2, 1, 1), (3, 1, 0), (7, 2, 0)]
    assert_same_rows(
        result_df, [(timestamp_at(hours=hour), *counts) for hour, *counts in expected]
    )


def test_missing_weather_is_imputed_from_same_hour_then_nearby_hours(spark):
    temperatures = [
        (0, 10.0),
        (0, 12.0),
        (0, float("nan")),
        (1, None),
        (2, 15.0),
        (9, None),
    ]
    rows = [
        observation(
            station_id,
            timestamp_at(hours=hour),
            temp_c=temp_c,
            precip_mm=0.0,
            wind_mps=1.0,
        )
        for station_id, (hour, temp_c) in enumerate(temperatures)
    ]
    filled_df = fill_weather_gaps(
        create_local_frame(spark, rows, schemas.BULK_SNAPSHOTS)
    )
    gaps_df = filled_df.where("weather_source <> 'measured'").select(
        "station_id", "temp_c", "weather_source"
    )
    assert_same_rows(
        gaps_df,
        [(2, 11.0, "estimated"), (3, 13.0, "estimated"), (5, None, "incomplete")],
    )


def test_imputed_temperatures_are_close_to_holdout_values(spark, data_dir):
    join_keys = ["station_id", "ts_utc"]
    snapshots_df = read_table(spark, data_dir, "bulk_snapshots")
    is_holdout = F.hash(*join_keys) % 5 == 0
    filled_df = fill_weather_gaps(
        snapshots_df.withColumn("temp_c", F.when(~is_holdout, F.col("temp_c")))
    )
    holdout_df = (
        snapshots_df.where(is_holdout)
        .select(*join_keys, F.col("temp_c").alias("truth"))
        .dropna()
    )
    joined_pdf = holdout_df.join(filled_df, join_keys).toPandas()
    assert joined_pdf.temp_c.notna().mean() == pytest.approx(1, abs=0.05)
    assert (
        joined_pdf.temp_c - joined_pdf.truth
    ).abs().mean() < 0.25 * joined_pdf.truth.std()
