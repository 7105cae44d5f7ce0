"""Tests that parallelism scales with input size without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from docklake.analytics.occupancy import daily_summary
from docklake.analytics.readings import steps
from docklake.analytics.series import detect_anomalies
from docklake.operators.tasks import TASK_ROWS_SETTING
from docklake.plans.merge import merge_live, with_merge_actions
from docklake.quality.terminals import frozen_counters
from tests.builders import observations, session_settings, widest_stage
from tests.comparison import assert_same_rows, get_physical_plan

TASKS = 60


@pytest.fixture(scope="module")
def readings(spark):
    """Return 12 days of data for 1,000 stations, plus a hot key with a third of all rows and duplicate timestamps."""
    row_id = F.col("id")
    is_hot_key = F.col("id") >= 12_000
    seconds = F.when(is_hot_key, row_id % 2000 * 60).otherwise(
        F.floor(row_id / 1000) * 86_400
    )
    return spark.range(18_000, numPartitions=4).select(
        F.when(is_hot_key, -1).otherwise(row_id % 1000).alias("station_id"),
        F.timestamp_seconds(seconds).alias("ts_utc"),
        F.when(row_id % 997 == 0, 19).otherwise(5).alias("bikes"),
        F.lit(20).alias("capacity"),
    )


def assert_same_in_small_tasks(report, readings):
    with session_settings(
        readings.sparkSession, {TASK_ROWS_SETTING: readings.count() // TASKS}
    ):
        repartitioned_df = report(readings)
    assert any(
        int(num_partitions) >= TASKS
        for num_partitions in re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(repartitioned_df)
        )
    )
    expected_df = report(readings)
    assert not expected_df.isEmpty()
    assert_same_rows(repartitioned_df, expected_df)


@pytest.mark.parametrize("report", [frozen_counters, steps])
def test_timeline_sort_parallelism_scales_with_row_count(readings, report):
    assert_same_in_small_tasks(report, readings)


def test_anomaly_detection_parallelism_scales_with_row_count(spark, readings):
    with session_settings(
        spark, {TASK_ROWS_SETTING: readings.count() // TASKS}
    ), widest_stage(spark) as get_max_tasks:
        anomalies_df = detect_anomalies(readings)
        assert get_max_tasks() >= TASKS
    assert_same_rows(
        anomalies_df,
        readings.filter("bikes = 19").selectExpr(
            "station_id", "ts_utc", "19", "5d", "0d", "14d"
        ),
    )


def test_daily_summary_parallelism_scales_with_row_count(readings):
    with_null_ids_df = readings.withColumn(
        "station_id", F.nullif("station_id", F.lit(7))
    )
    assert_same_in_small_tasks(daily_summary, with_null_ids_df)


def test_merge_parallelism_scales_with_row_count(spark, lake, readings):
    existing_df = observations(spark, []).unionByName(
        readings, allowMissingColumns=True
    )
    is_corrected = F.col("station_id") >= 500
    lake.curated.overwrite(existing_df)
    with session_settings(spark, {TASK_ROWS_SETTING: 1000}):
        actions_df = merge_live(
            lake.curated, existing_df.filter(is_corrected).withColumn("bikes", F.lit(1))
        )
        merged_df = with_merge_actions(lake.curated.read(), actions_df)
        assert (
            merged_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1000
        )
    expected_columns = {
        "bikes": F.when(is_corrected, 1).otherwise(F.col("bikes")),
        "merge_action": F.when(is_corrected, "replaced").otherwise("kept"),
    }
    assert_same_rows(merged_df, existing_df.withColumns(expected_columns))
