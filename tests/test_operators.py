"""Tests comparing skew-resistant operators with naive reference implementations."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from docklake.operators import lookup, timeline
from docklake.operators.frames import compute_once, create_local_frame
from docklake.operators.median import exact_median
from docklake.operators.timeline import SLICE, Timeline
from tests.builders import timestamp_at, session_settings
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def series():
    """Return sorted (time, value) pairs for a hot key, a single-row key and a key with a multi-day gap."""
    rng = random.Random(5)
    offsets_by_key = {
        1: sorted(rng.sample(range(200_000), 1500)),
        2: [7],
        3: [0, 1, 86_399, 86_400, 900_000],
    }
    return {
        key: [
            (timestamp_at(seconds), rng.choice([1, 1, 1, 1, 2])) for seconds in offsets
        ]
        for key, offsets in offsets_by_key.items()
    }


@pytest.fixture(
    params=[1, 1000, 10_000],
    ids=["sliced finely", "busy key sliced by day", "whole keys"],
)
def busy_rows(spark, request):
    with session_settings(spark, {timeline.BUSY_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(params=[(), ["value"]], ids=["no ties", "copies and lesser rivals"])
def line(spark, series, busy_rows, request):
    rows = [
        {"key": key, "time": ts, "value": value}
        for key in series
        for ts, value in series[key]
    ]
    if request.param:
        rows += rows[::5] + [row | {"value": 0} for row in rows[::7]]
    random.Random(0).shuffle(rows)
    df = create_local_frame(spark, rows, "key int, time timestamp, value int")
    return Timeline.by_time(df, "key", "time", prefer=request.param)


def test_previous_row_is_found_across_slices(line, series):
    expected = [
        (key, *row, *previous)
        for key, rows in series.items()
        for previous, row in zip([(None, None), *rows], rows)
    ]
    assert_same_rows(line.with_previous("value").rows.drop(SLICE), expected)


def test_running_totals_continue_across_slices(line, series):
    expected = [
        (key, *row, total)
        for key, rows in series.items()
        for row, total in zip(rows, accumulate(value for _, value in rows))
    ]
    assert_same_rows(
        line.with_running(F.sum, total=F.col("value")).rows.drop(SLICE), expected
    )


@pytest.mark.parametrize("max_gap", [None, 300])
def test_runs_are_merged_across_slices(line, series, max_gap):
    expected = []
    for key, rows in series.items():
        runs = []
        for ts, value in rows:
            if (
                runs
                and runs[-1][0] == value
                and (ts - runs[-1][1][-1]).total_seconds() <= (max_gap or 1e9)
            ):
                runs[-1][1].append(ts)
            else:
                runs.append((value, [ts]))
        next_starts = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for (value, timestamps), next_start in zip(runs, next_starts):
            expected.append(
                (key, value, timestamps[0], timestamps[-1], next_start, len(timestamps))
            )
    result = line.runs("value", max_gap_seconds=max_gap, keep=F.col("readings") != 2)
    assert_same_rows(result.rows.drop(SLICE), [run for run in expected if run[-1] != 2])


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("key"),
        F.timestamp_millis("id").alias("time"),
    )
    slice_sizes_df = (
        Timeline.by_time(df, "key", "time").rows.groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1000


@pytest.mark.parametrize(
    "short_list", [None, "MAX_LISTED_KEYS", "MAX_LISTED_STRETCHES"]
)
def test_only_hot_keys_are_sliced_unless_list_limit_is_exceeded(
    spark, monkeypatch, short_list
):
    if short_list:
        monkeypatch.setattr(timeline, short_list, 1)
    df = spark.range(5).withColumn("key", F.shiftright("id", 1))
    with session_settings(spark, {timeline.BUSY_ROWS_SETTING: 1}):
        sliced_df = Timeline.by_number(df, "key", "id").rows.dropna(subset=SLICE)
    assert {row.key for row in sliced_df.collect()} == (
        {0, 1, 2} if short_list else {0, 1}
    )


def test_exact_median(spark):
    rng = random.Random(2)
    groups = [
        [5.0],
        [1.0, 2.0],
        [-1e12, 1e12],
        [3.0] * 50 + [4.0] * 50,
        [0.0, -0.5, 0.5, 1e300],
    ]
    groups += [[rng.gauss(60, 0.1) for _ in range(size)] for size in (1000, 1001)]
    rows = (
        {"key": key, "value": value}
        for key, values in enumerate(groups)
        for value in values
    )
    medians_df = exact_median(
        create_local_frame(spark, rows, "key int, value double"), "key", "value"
    )
    assert_same_rows(medians_df, enumerate(map(statistics.median, groups)))


@pytest.fixture
def skewed(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(
        F.nullif(F.col("id") % 900, F.lit(7))
    )
    df = spark.range(30_000).withColumn("key", join_key)
    return df, spark.range(800).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, skewed, how):
    df, lookup_df = skewed
    with session_settings(spark, {lookup.BROADCAST_ROWS_SETTING: 10}):
        assert_same_rows(
            lookup.lookup_join(df, lookup_df, ["key"], how),
            df.join(lookup_df, "key", how),
        )


def test_lookup_join_broadcasts_small_tables_and_salts_otherwise(spark, skewed):
    manual_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(
        spark, manual_join_settings | {lookup.BROADCAST_ROWS_SETTING: 800}
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup.lookup_join(*skewed, ["key"])
        )
    with session_settings(
        spark, manual_join_settings | {lookup.BROADCAST_ROWS_SETTING: 799}
    ):
        joined_df = lookup.lookup_join(*skewed, ["key"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.5 * statistics.mean(partition_sizes)


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        F.lit(0).cast("bigint").alias("key")
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = lookup.salted_join(
            duplicates_df, spark.range(9).toDF("key"), ["key"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 4


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(spark.range(9), costly=F.crc32(F.col("id").cast("string")))
    assert (
        get_physical_plan(df.filter("costly > 5 AND costly % 2 = 0")).count("crc32")
        == 1
    )
