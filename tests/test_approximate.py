"""Tests that approximate and sampling queries stay within their error bounds."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docklake.analytics import approximate, queries
from docklake.sources.tables import read_observations, read_open_observations
from tests.builders import timestamp_at, observation, observations
from tests.comparison import assert_same_rows, collect_rows, run_sql

EXACT_COUNTS_SQL = """
SELECT label, count(*), count(DISTINCT station_id), count(DISTINCT (station_id, ts_utc))
FROM (SELECT *, timezone('UTC', ts_utc) AS time FROM observations),
     unnest([strftime(time, '%Y-%m-%d'), strftime(time, '%Y-%m'), 'all']) AS labels (label)
GROUP BY 1
"""

OCCUPANCY_RATES_SQL = """
SELECT station_id, list(100.0::DOUBLE * bikes / capacity) FROM observations
WHERE status = 'OPEN' AND capacity > 0 GROUP BY 1
"""


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_preview_returns_five_open_rows(spark, folder):
    preview_counts = Counter(
        map(repr, collect_rows(queries.preview_open_rows(spark, folder)))
    )
    assert preview_counts.total() == 5
    assert preview_counts <= Counter(
        map(repr, collect_rows(read_open_observations(spark, folder)))
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = {
        label: counts
        for label, *counts in collect_rows(run_sql(folder, EXACT_COUNTS_SQL))
    }
    estimated = {
        label: counts
        for label, *counts in collect_rows(
            queries.approx_active_stations(spark, folder)
        )
    }
    assert estimated.keys() == exact.keys()
    for label, (row_count, *distinct_counts) in exact.items():
        assert estimated[label][0] == row_count
        assert estimated[label][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    occupancy_rates = dict(collect_rows(run_sql(folder, OCCUPANCY_RATES_SQL)))
    actual = collect_rows(queries.approx_occupancy_quantiles(spark, folder))
    assert {station_id: row_count for station_id, row_count, *_ in actual} == {
        key: len(values) for key, values in occupancy_rates.items()
    }
    for station_id, row_count, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in occupancy_rates[station_id]
            assert (
                sum(rate < estimate for rate in occupancy_rates[station_id])
                <= (quantile + 0.01) * row_count + 1
            )
            assert (
                sum(rate <= estimate for rate in occupancy_rates[station_id])
                >= (quantile - 0.01) * row_count - 1
            )


def test_finds_hot_keys_among_many_rare_keys(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, "hub")
        .when(row_id % 45 == 1, "Hub ")
        .when(row_id % 120 == 2, "lively")
        .when(row_id % 30 != 5, row_id.cast("string"))
    )
    hot_keys_df = approximate.find_hot_keys(
        spark.range(0, 36_000, numPartitions=7).select(key.alias("msg_key"))
    )
    assert_same_rows(hot_keys_df, [("hub", 12_000, 34_800), ("Hub ", 800, 34_800)])


def test_sample_has_up_to_50_rows_per_station_and_weights_sum_to_population_size(
    spark, folder
):
    sample_df = queries.sample_per_station(spark, folder)
    population = collect_rows(
        read_observations(spark, folder).select(sample_df.columns[:-1])
    )
    sampled_rows = collect_rows(sample_df)
    station_counts = Counter(row[0] for row in population)
    assert Counter(row[0] for row in sampled_rows) == {
        key: min(row_count, 50) for key, row_count in station_counts.items()
    }
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(population)
    assert sum(row[-1] for row in sampled_rows) == pytest.approx(len(population))


def test_sample_depends_on_seed_not_row_order(spark):
    rows = [observation(1, timestamp_at(n % 150), n % 7) for n in range(400)]

    def shuffle_and_sample(seed):
        random.shuffle(rows)
        return sorted(
            collect_rows(
                approximate.sample_per_station(observations(spark, rows), seed=seed)
            )
        )

    assert shuffle_and_sample(0) == shuffle_and_sample(0) != shuffle_and_sample(1)


def test_duplicate_rows_are_sampled_without_bias(spark):
    """Each of 200 stations has 300 identical rows in 1000, so a 50-row sample should average 15 (stddev 3.2)."""
    row_index = F.col("id") % 1000
    observations_df = spark.range(200_000).select(
        F.floor(F.col("id") / 1000).alias("station_id"),
        F.timestamp_seconds(F.greatest(row_index, F.lit(299))).alias("ts_utc"),
        (row_index < 300).cast("int").alias("bikes"),
        F.lit(20).alias("capacity"),
        F.lit("OPEN").alias("status"),
    )
    duplicate_counts_df = (
        approximate.sample_per_station(observations_df)
        .groupBy("station_id")
        .agg(F.sum("bikes").alias("copies"))
    )
    mean, stddev = duplicate_counts_df.agg(F.avg("copies"), F.stddev("copies")).first()
    assert mean == pytest.approx(15, abs=0.9) and stddev == pytest.approx(3.16, abs=0.6)
