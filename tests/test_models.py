"""Tests validating fitted models against NumPy, simulated ground truth and holdout data."""

import json
import random
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docklake import schemas
from docklake.models import queries
from docklake.models.lost_demand import estimate_lost_demand
from docklake.models.next_hour import ShortageRisk, StockForecast
from docklake.models.station_types import cluster_profiles
from docklake.models.weather_effect import fit_weather_effect
from docklake.operators.frames import create_local_frame
from docklake.sources.tables import read_observations
from tests.builders import timestamp_at, observation, observations
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql

HOLDOUT_HOURS_SQL = """
WITH hours AS (
    SELECT station_id, date_trunc('hour', timezone('UTC', ts_utc)) AS hour_start,
           avg(bikes) AS bikes, bool_or(bikes <= 1) AS short
    FROM observations GROUP BY 1, 2
)
SELECT now.station_id, now.hour_start, {} FROM hours AS now JOIN hours AS past
    ON past.station_id = now.station_id AND past.hour_start = now.hour_start - INTERVAL 1 HOUR
WHERE now.hour_start >= '2024-03-01'
"""

PROFILES_SQL = """
SELECT station_id, list(fill ORDER BY hour) FROM (
    SELECT station_id, hour(timezone('UTC', ts_utc)) AS hour, sum(bikes) / sum(capacity) AS fill
    FROM observations WHERE status = 'OPEN' GROUP BY 1, 2 HAVING sum(capacity) > 0
) GROUP BY 1 HAVING count(*) = 24 ORDER BY 1
"""

WEATHER_ROWS_SQL = """
SELECT station_id, 100 * bikes / capacity, 1.0::DOUBLE, temp_c, precip_mm, wind_mps FROM bulk_snapshots
WHERE station_id IS NOT NULL AND capacity > 0 AND bikes BETWEEN 0 AND capacity
  AND isfinite(temp_c) AND isfinite(precip_mm) AND isfinite(wind_mps)
"""


def load_quality_metrics(model):
    return json.loads(Path(model.path, "quality.json").read_text())


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positive_count = labels.sum()
    return (
        (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2)
        / positive_count
        / (~labels).sum()
    )


def test_stock_forecast_beats_persistence_baseline_without_leakage(
    spark, lake, data_dir
):
    observations_df = read_observations(spark, data_dir)
    model = StockForecast(spark, lake.model("forecast"))
    result_df = model.backtest(observations_df)
    reference_sql = HOLDOUT_HOURS_SQL.format(
        "past.bikes AS previous_bikes, now.bikes AS actual_bikes"
    )
    assert_matches_sql(result_df.drop("predicted_bikes"), data_dir, reference_sql)

    result_pdf = result_df.toPandas()
    rmse = [
        np.sqrt(np.mean((result_pdf[name] - result_pdf.actual_bikes) ** 2))
        for name in ("predicted_bikes", "previous_bikes")
    ]
    assert rmse[0] < 0.9 * rmse[1] and (result_pdf.predicted_bikes >= 0).all()
    assert list(load_quality_metrics(model).values()) == pytest.approx(rmse)

    noon = datetime(2024, 3, 1, 12, tzinfo=UTC)
    zeroed_from_noon_df = observations_df.withColumn(
        "bikes", F.when(F.col("ts_utc") < noon, F.col("bikes")).otherwise(0)
    )
    backtests = result_df, model.backtest(zeroed_from_noon_df)
    assert_same_rows(
        *(
            df.where(F.col("hour_start") <= noon).drop("actual_bikes")
            for df in backtests
        )
    )


def test_shortage_model_auc_beats_persistence_baseline(spark, lake, data_dir):
    model = ShortageRisk(spark, lake.model("shortage"))
    result_df = model.backtest(read_observations(spark, data_dir))
    reference_sql = HOLDOUT_HOURS_SQL.format(
        "past.short AS was_short, now.short AS is_short"
    )
    assert_matches_sql(result_df.drop("probability"), data_dir, reference_sql)
    result_pdf = result_df.toPandas()
    auc = [
        area_under_roc(result_pdf[name], result_pdf.is_short)
        for name in ("probability", "was_short")
    ]
    assert auc[0] > auc[1] + 0.03 and result_pdf.probability.between(0, 1).all()
    assert list(load_quality_metrics(model).values()) == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize("kind", [StockForecast, ShortageRisk])
@pytest.mark.parametrize("training_hours", [0, 2, 5])
def test_models_handle_empty_or_constant_training_data_and_unseen_stations(
    spark, lake, kind, training_hours
):
    rows = [
        observation(1, timestamp_at(days=-60, hours=hour))
        for hour in range(training_hours)
    ]
    rows += [observation(2, timestamp_at(hours=hour), bikes=0) for hour in range(2)]
    ((*_, prediction),) = (
        kind(spark, lake.model("model")).backtest(observations(spark, rows)).collect()
    )
    assert 0 <= prediction <= 1


def lloyd_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    station_ids, profiles = map(
        np.array, zip(*collect_rows(run_sql(folder, PROFILES_SQL)))
    )
    result_pdf = (
        queries.cluster_station_profiles(spark, folder).orderBy("station_id").toPandas()
    )
    assert list(result_pdf.station_id) == list(station_ids) and list(
        result_pdf.peak_hour
    ) == list(profiles.argmax(axis=1))
    assert list(result_pdf.cluster_no.unique()) == [0, 1, 2, 3]
    centroids = np.array(
        [
            profiles[result_pdf.cluster_no == cluster].mean(axis=0)
            for cluster in result_pdf.cluster_no
        ]
    )
    assert list(result_pdf.distance) == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1)
    )
    assert (result_pdf.distance**2).sum() <= 1.3 * min(
        lloyd_cost(profiles, seed) for seed in range(10)
    )


@pytest.mark.parametrize("levels", [[5, 5], [5, 9, 5, 1], [5] * 60 + [6, 7, 8]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, levels):
    rows = [
        observation(station_id, timestamp_at(hours=hour), bikes)
        for station_id, bikes in enumerate(levels)
        for hour in range(24)
    ]
    distinct_levels = list(dict.fromkeys(levels))
    expected = [
        (station_id, 0, distinct_levels.index(bikes), 0.0)
        for station_id, bikes in enumerate(levels)
    ]
    assert_same_rows(
        cluster_profiles(observations(spark, [*rows, observation(999)])), expected
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_weather_effect_matches_least_squares(spark, request, folder):
    folder = request.getfixturevalue(folder)
    samples = defaultdict(list)
    for station_id, *values in collect_rows(run_sql(folder, WEATHER_ROWS_SQL)):
        samples[station_id].append(values)
    fits = {
        station_id: fit
        for station_id, *fit in collect_rows(queries.weather_regression(spark, folder))
    }
    assert fits.keys() == {
        station_id for station_id, rows in samples.items() if len(rows) >= 30
    }
    for station_id, fit in fits.items():
        matrix = np.array(samples[station_id])
        coefficients, (rss,), *_ = np.linalg.lstsq(matrix[:, 1:], matrix[:, 0])
        assert fit == pytest.approx(
            [len(matrix), *coefficients, 1 - rss / len(matrix) / matrix[:, 0].var()]
        )


def test_weather_effect_handles_degenerate_inputs(spark):
    overrides_by_station = {
        1: lambda n: {"precip_mm": 0.1},
        2: lambda n: {"wind_mps": 0.3 * n - 0.7 * (n % 3)},
        3: lambda n: {"bikes": 7},
    }
    rows = [
        observation(
            station_id,
            bikes=n % 11,
            temp_c=float(n),
            precip_mm=float(n % 3),
            wind_mps=float(n % 7),
        )
        | get_overrides(n)
        for station_id, get_overrides in overrides_by_station.items()
        for n in range(30)
    ]
    fits_df = fit_weather_effect(
        create_local_frame(
            spark, rows + [rows[0] | {"station_id": 4}] * 29, schemas.BULK_SNAPSHOTS
        )
    )
    assert_same_rows(
        fits_df,
        [
            (1, 30, *[None] * 5),
            (2, 30, *[None] * 5),
            (3, 30, 35.0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_lost_demand_is_close_to_simulated_ground_truth(spark):
    """Riders mostly rent bikes in the morning and return them in the evening, subject to stock and capacity."""
    rng = random.Random(11)
    rows, lost_demand, bikes = [], {-1: 0, 1: 0}, 10
    for step in range(60 * 288):
        ts = timestamp_at(300 * step)
        delta = rng.choices(
            [-1, 0, 1], [0.16, 0.82, 0.02] if ts.hour < 12 else [0.02, 0.82, 0.16]
        )[0]
        if 0 <= bikes + delta <= 20:
            bikes += delta
        else:
            lost_demand[delta] += 1
        rows += [
            observation(1, ts, bikes),
            observation(2, ts, 10 + step % 2),
            observation(3, ts, 0),
        ]
    constrained, unconstrained, always_empty = (
        estimate_lost_demand(observations(spark, rows)).orderBy("station_id").collect()
    )
    assert min(lost_demand.values()) > 100
    assert (constrained.lost_rentals, constrained.lost_returns) == pytest.approx(
        (lost_demand[-1], lost_demand[1]), rel=0.2
    )
    assert (unconstrained.lost_rentals, unconstrained.lost_returns) == (0, 0)
    assert (
        always_empty.lost_rentals is None
        and always_empty.empty_hours == pytest.approx(always_empty.observed_hours)
    )
