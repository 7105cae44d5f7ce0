"""Tests for distance joins on spatially skewed data, rebalancing plans and flow inference."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docklake.analytics.readings import get_rider_deltas
from docklake.functions import utc
from docklake.operators import proximity
from docklake.operators.frames import create_local_frame
from docklake.sources.tables import read_observations
from docklake.spatial import queries, rebalancing, sql
from docklake.spatial.areas import infer_flows
from docklake.spatial.rebalancing import DISTRICT_SETTING, rebalancing_plan
from tests.builders import (
    timestamp_at,
    moved,
    observation,
    observations,
    session_settings,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


def haversine_m(a, b):
    if not all(map(math.isfinite, (a["lat"], a["lon"], b["lat"], b["lon"]))):
        return math.inf
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["lat"], b["lat"], b["lon"] - a["lon"])
    )
    half_chord = math.sqrt(
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(half_chord))


@pytest.fixture(scope="module")
def crowd():
    """Return spatially skewed stations: a third co-located, a third in a 40 m square and a third spread out."""
    rng = random.Random(8)
    locations = [moved(310, 20)] * 300
    locations += [moved(rng.uniform(0, 40), rng.uniform(0, 40)) for _ in range(300)]
    locations += [
        moved(rng.uniform(-4000, 4000), rng.uniform(-4000, 4000)) for _ in range(300)
    ]
    rng.shuffle(locations)
    return [
        {"station_id": station_id, **location}
        for station_id, location in enumerate(locations)
    ]


@pytest.fixture(scope="module")
def others_by_distance(crowd):
    return {
        a["station_id"]: sorted(
            (haversine_m(a, b), b["station_id"]) for b in crowd if b is not a
        )
        for a in crowd
    }


@pytest.fixture
def located(spark, crowd):
    return proximity.with_point(
        create_local_frame(spark, crowd, "station_id bigint, lat double, lon double")
    )


def test_nearest_matches_brute_force_on_skewed_data(located, others_by_distance):
    expected = [
        (station_id, rank, neighbour_id, distance)
        for station_id, neighbours in others_by_distance.items()
        for rank, (distance, neighbour_id) in enumerate(neighbours[:3], start=1)
        if distance <= 500
    ]
    nearest_df = proximity.nearest(located, located, 500, count=3)
    assert_same_rows(
        nearest_df.select("station_id", "rank", "other.station_id", "distance_m"),
        expected,
    )


def test_neighbour_counts_avoid_enumerating_pairs_on_skewed_data(
    located, others_by_distance
):
    expected = {
        key: sum(distance <= 300 for distance, _ in neighbours)
        for key, neighbours in others_by_distance.items()
    }
    neighbourhoods = proximity.neighbourhoods(located, 300)
    assert_same_rows(neighbourhoods.counts(), expected.items())
    assert neighbourhoods.reach.count() < sum(expected.values()) / 3


def test_grid_join_returns_each_pair_once_on_skewed_data(located, others_by_distance):
    expected = {
        key: 1 + sum(distance <= 25 for distance, _ in neighbours)
        for key, neighbours in others_by_distance.items()
    }
    pairs_df = proximity.Grid.for_radius(located, 25).pairs(located)
    assert_same_rows(pairs_df.groupBy("station_id").count(), expected.items())


def test_neighbour_correlation_handles_skew_gaps_constants_and_extreme_counts(
    spark, crowd, tmp_path
):
    rng = random.Random(11)
    levels = [[5], [0, 1], range(20), [2**31 - 1, 2**31 - 2], [-(2**31), 2**31 - 1]]
    rows = [
        observation(
            ts_utc=timestamp_at(hours=hour),
            bikes=rng.choice(levels[index] if index < 5 else range(20)),
            **station,
        )
        for index, station in enumerate(
            [station for station in crowd if haversine_m(station, moved(0)) < 400][:150]
        )
        for hour in rng.sample(range(36), 29)
    ]
    folder = write_data_folder(tmp_path, observations=rows)
    assert_matches_sql(
        queries.neighbour_correlation(spark, folder), folder, sql.NEIGHBOUR_CORRELATION
    )


LATEST_STATES_SQL = """
SELECT station_id, bikes, capacity, lat, lon FROM observations WHERE status = 'OPEN' OR status IS NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC, bikes DESC, capacity DESC, lat, lon) = 1
"""


def reference_rebalancing_plan(stations):
    surplus = {
        row["station_id"]: row["bikes"] - row["capacity"] // 2 for row in stations
    }
    donors = [
        row
        for row in stations
        if row["bikes"] > 1 and row["bikes"] >= row["capacity"] - 1
    ]
    receivers = [row for row in stations if row["bikes"] <= 1]
    routes = sorted(
        (haversine_m(a, b), a["station_id"], b["station_id"])
        for a in donors
        for b in receivers
    )
    for distance, donor, receiver in routes:
        if distance <= 2000 and (bikes := min(surplus[donor], -surplus[receiver])) > 0:
            surplus[donor] -= bikes
            surplus[receiver] += bikes
            yield donor, receiver, bikes, distance


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_rebalancing_plan_matches_sequential_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = list(
        reference_rebalancing_plan(run_sql(folder, LATEST_STATES_SQL).to_pylist())
    )
    assert expected
    assert_same_rows(queries.rebalancing_plan(spark, folder), expected)


@pytest.fixture(
    params=[100_000, 0], ids=["district in one task", "district across tasks"]
)
def district_size(spark, request):
    with session_settings(spark, {DISTRICT_SETTING: request.param}):
        yield


def test_rebalancing_plan_on_skewed_data(spark, crowd, district_size):
    rng = random.Random(9)
    rows = [
        observation(
            bikes=rng.choice([0, 1, 9, 20, 21]), capacity=rng.randint(19, 21), **row
        )
        for row in crowd
    ]
    assert_same_rows(
        rebalancing_plan(observations(spark, rows)), reference_rebalancing_plan(rows)
    )


def test_rebalancing_plan_for_colocated_stations(spark, district_size):
    """Cover an isolated group of co-located stations, one with neighbours 10 cm away and one with only donors."""
    rng = random.Random(10)
    locations = [moved(0)] * 40 + [moved(1)] * 20 + [moved(1.1)] * 4
    rng.shuffle(locations)
    rows = [
        observation(n - 9, bikes=rng.choice([0, 1, 19, 20]), **location)
        for n, location in enumerate(locations)
    ]
    rows += [observation(100 + n, bikes=20, **moved(2)) for n in range(6)]
    with session_settings(spark, {proximity.DENSITY_THRESHOLD_SETTING: 3}):
        assert_same_rows(
            rebalancing_plan(observations(spark, rows), radius_m=3),
            reference_rebalancing_plan(rows),
        )


def make_full_and_empty_clusters(cluster_size, spread_m):
    """Build observations for two equal-sized station clusters 100 metres apart, one full and one empty."""
    rng = random.Random(12)
    return [
        observation(
            n,
            bikes=capacity * (n % 2),
            capacity=capacity,
            **moved(100 * (n % 2) + north * spread_m, east * spread_m),
        )
        for n in range(2 * cluster_size)
        for capacity, north, east in [(rng.randint(10, 30), rng.random(), rng.random())]
    ]


@pytest.mark.parametrize("spread_m", [0, 60], ids=["stacks", "dense blocks"])
def test_rebalancing_plan_for_1000_donors_and_1000_receivers(spark, spread_m):
    rows = make_full_and_empty_clusters(1000, spread_m)
    assert_same_rows(
        rebalancing_plan(observations(spark, rows)), reference_rebalancing_plan(rows)
    )


def test_rebalancing_avoids_cross_join_of_large_colocated_clusters(
    spark, monkeypatch, district_size
):
    edge_counts = []
    original = rebalancing.greedy_transfers
    monkeypatch.setattr(
        rebalancing,
        "greedy_transfers",
        lambda edges: edge_counts.append(edges.count()) or original(edges),
    )
    rows = make_full_and_empty_clusters(10_000, 0)
    plan_df = rebalancing_plan(observations(spark, rows))
    assert len(edge_counts) <= 3 and not any(edge_counts)
    station_ids_per_bike = [
        [
            row["station_id"]
            for row in rows[start::2]
            for _ in range(abs(row["bikes"] - row["capacity"] // 2))
        ]
        for start in (1, 0)
    ]
    assert_same_rows(
        plan_df,
        [
            (*route, bikes, 100)
            for route, bikes in Counter(zip(*station_ids_per_bike)).items()
        ],
    )


def test_inferred_flows_recover_simulated_commutes(spark):
    """Infer trips from two origin cells to one destination in each of three towns, using only bike counts."""
    trips = Counter()
    rows = []
    for town, (short_trips, long_trips) in enumerate([(6, 1), (3, 4), (1, 2)]):
        cell_y = 4810 + 20 * town
        for index, (cell_x, delta) in enumerate(
            [(200, short_trips + long_trips), (201, -short_trips), (203, -long_trips)]
        ):
            location = {"lat": (cell_y + 0.5) / 100, "lon": (cell_x + 0.5) / 100}
            rows += [
                observation(
                    10 * town + index,
                    timestamp_at(1200 * n),
                    10 + n * delta,
                    **location,
                )
                for n in (0, 1)
            ]
        trips.update(
            {
                (cell_y, 201, cell_y, 200): short_trips,
                (cell_y, 203, cell_y, 200): long_trips,
            }
        )
    # A truck moves 12 bikes between stations within minutes, which must not count as rider trips.
    rows += [observation(98, timestamp_at(60 * n), 15 - 12 * n) for n in (0, 1)]
    rows += [observation(99, timestamp_at(60 * n), 12 * n) for n in (0, 1)]

    flows_df = infer_flows(observations(spark, rows)).drop(
        "distance_m", "to_area_cells"
    )
    assert_same_rows(
        flows_df,
        [(timestamp_at(), *route, float(bikes)) for route, bikes in trips.items()],
    )


def test_inferred_flows_favour_short_trips_and_stay_within_cell_totals(spark):
    deltas = {200: -6, 201: 6, 203: 4, 204: -6}
    rows = [
        observation(
            cell_x, timestamp_at(1200 * n), 10 + n * delta, lon=(cell_x + 0.5) / 100
        )
        for cell_x, delta in deltas.items()
        for n in (0, 1)
    ]
    flows_df = infer_flows(observations(spark, rows)).filter("to_cell_x is not null")
    bikes = {(row.from_cell_x, row.to_cell_x): row.bikes for row in flows_df.collect()}
    assert bikes[200, 201] > bikes[200, 203] and bikes[204, 203] > bikes[204, 201]
    for cell_x, delta in deltas.items():
        assert (
            sum(flow for route, flow in bikes.items() if cell_x in route)
            <= abs(delta) + 1e-9
        )
    assert flows_df.agg(F.sum("bikes")).first()[0] == pytest.approx(10)


def test_inferred_flows_include_long_trips_in_any_region_and_unmatched_departures(
    spark,
):
    trips = [
        (moved(0), moved(0, -2900)),
        (moved(0), moved(9000)),
        ({"lat": -33.9, "lon": 151.2}, {"lat": -33.93, "lon": 151.2}),
        (moved(0), moved(40_000)),
        ({"lat": math.nan}, moved(0)),
    ]
    rows = [
        observation(
            2 * hour + endpoint,
            timestamp_at(hours=hour, minutes=20 * n),
            10 + n * delta,
            **location,
        )
        for hour, locations in enumerate(trips)
        for endpoint, (location, delta) in enumerate(zip(locations, (-5, 5)))
        for n in (0, 1)
    ]
    flows_df = infer_flows(observations(spark, rows)).select(
        "hour_start", "from_cell_y", "to_cell_y", "bikes"
    )
    expected_routes = [
        (4850, 4850),
        (4850, 4858),
        (-3390, -3393),
        (4850, None),
        (None, None),
    ]
    assert_same_rows(
        flows_df,
        [
            (timestamp_at(hours=hour), *route, 5.0)
            for hour, route in enumerate(expected_routes)
        ],
    )


def test_matched_and_unmatched_flows_sum_to_departures_with_bounded_row_count(
    spark, data_dir
):
    observations_df = read_observations(spark, data_dir)
    flows_by_origin = infer_flows(observations_df).groupBy(
        "hour_start", "from_cell_y", "from_cell_x"
    )
    origin_totals_df = flows_by_origin.agg(
        F.sum("bikes").alias("bikes"), F.count("*").alias("rows")
    )
    departures_by_hour = (
        get_rider_deltas(observations_df)
        .filter("taken > 0")
        .groupBy(utc.floor_to("ts_utc", utc.HOUR))
    )
    assert_same_rows(
        origin_totals_df.groupBy("hour_start").agg(
            F.round(F.sum("bikes"), 4), F.max("rows") < 100
        ),
        departures_by_hour.agg(F.sum("taken").cast("double"), F.lit(True)),
    )


def make_dense_grid(min_cell_y, height, width):
    """Build a one-hour grid where most cells have departures and arrivals, marking central cells as `in_tile`."""
    rng = np.random.default_rng(3)
    y, x = np.divmod(rng.permutation(height * width).astype(np.int32), width)
    departures, arrivals = rng.integers(0, 9, (2, len(y)))
    key_columns = {
        "hour": np.zeros(len(y), np.int64),
        "cell_y": y + min_cell_y,
        "cell_x": x - 10,
    }
    in_tile = (abs(y - height / 2) < height / 4) & (abs(x - width / 2) < width / 4)
    return pa.table(
        key_columns
        | {"departures": departures, "arrivals": arrivals, "in_tile": in_tile}
    )
