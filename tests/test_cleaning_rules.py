"""Boundary-value tests for each cleaning rule, with hand-computed expected results."""

import math

import pytest

from docklake import schemas
from docklake.cleaning.feeds import HISTORY, LIVE, clean_feeds
from docklake.operators.frames import create_local_frame
from tests.builders import (
    LAT,
    LON,
    format_timestamp,
    timestamp_at,
    history_row,
    live_row,
)
from tests.comparison import assert_same_rows

BOUNDARY_POSITIONS = [(48.0, LON), (49.0, LON), (LAT, 1.5), (LAT, 3.0)]
OUT_OF_BOUNDS_POSITIONS = [
    (47.999999, LON),
    (49.000001, LON),
    (LAT, 1.499999),
    (LAT, 3.000001),
    (math.nan, LON),
]
POSITIONS = {
    0: (LAT, LON),
    1: (LAT, LON),
    **dict(enumerate(BOUNDARY_POSITIONS, 10)),
    **dict(enumerate(OUT_OF_BOUNDS_POSITIONS, 20)),
}
STATION_CASES = [
    (1, None),
    (0, "station_id"),
    (None, "station_id"),
    (99, "station_known"),
]
STATION_CASES += [(station_id, None) for station_id in range(10, 14)] + [
    (n, "area") for n in range(20, 25)
]

HISTORY_CASES = [
    *(
        (history_row(station_id=station_id), reason)
        for station_id, reason in STATION_CASES
    ),
    (history_row(last_update=None), "timestamp"),
    (history_row(download_date=None), None),
    (history_row(bike_stands=1, available_bikes=1), None),
    (history_row(bike_stands=0, available_bikes=0), "capacity"),
    (history_row(bike_stands=2**32 + 20), "capacity"),
    (history_row(available_bikes=0), None),
    (history_row(available_bikes=-1), "bikes"),
    (history_row(available_bikes=21), "bikes"),
    (history_row(available_bike_stands=-7), None),
    (history_row(status=" closed "), None),
    (history_row(status="OPERATIVE"), "status"),
    (history_row(status=None), "status"),
]

LIVE_CASES = [
    *(
        (live_row(station_id=str(station_id)), reason)
        for station_id, reason in STATION_CASES
    ),
    (live_row(ts_utc="2024-02-30 00:00:00"), "timestamp"),
    (live_row(capacity=1, bikes=0, mechanical=0, ebike=0), None),
    (live_row(capacity=0, bikes=0, mechanical=0, ebike=0), "capacity"),
    (live_row(bikes=20, mechanical=20, ebike=0), None),
    (live_row(bikes=20, mechanical=0, ebike=20), None),
    (live_row(bikes=21, mechanical=11, ebike=10), "counts"),
    (live_row(bikes=-1), "counts"),
    (live_row(mechanical=-1, ebike=6), "counts"),
    (live_row(mechanical=6, ebike=-1), "counts"),
    (live_row(mechanical=21), "counts"),
    (live_row(ebike=21), "counts"),
    (live_row(bikes=4), "sum"),
    (live_row(bikes=6), "sum"),
    (live_row(tbin_utc=None), None),
    (live_row(tbin_utc=format_timestamp(timestamp_at(-1))), None),
    (live_row(tbin_utc=format_timestamp(timestamp_at(1))), "bin"),
]


@pytest.fixture
def stations(spark):
    rows = [
        {"station_id": station_id, "lat": lat, "lon": lon}
        for station_id, (lat, lon) in POSITIONS.items()
    ]
    return create_local_frame(spark, rows, "station_id bigint, lat double, lon double")


def make_cases_df(spark, cases, schema):
    return create_local_frame(
        spark,
        (row | {"case": case_id} for case_id, (row, _) in enumerate(cases)),
        f"{schema}, case int",
    )


@pytest.mark.parametrize(
    ("cleaner", "schema", "cases"),
    [
        (HISTORY, schemas.RAW_HISTORY, HISTORY_CASES),
        (LIVE, schemas.RAW_LIVE, LIVE_CASES),
    ],
    ids=["history", "live"],
)
def test_keeps_valid_rows_and_rejects_invalid_rows_with_expected_reason(
    spark, stations, cleaner, schema, cases
):
    raw_df = make_cases_df(spark, cases, schema)
    expected_rejects = [
        (case_id, reason) for case_id, (_, reason) in enumerate(cases) if reason
    ]
    assert_same_rows(
        cleaner.rejects(raw_df, stations).select("case", "reason"), expected_rejects
    )
    assert cleaner.clean(raw_df, stations).count() == len(cases) - len(expected_rejects)


def test_normalizes_both_feeds_to_common_schema(spark, stations):
    history_df = create_local_frame(
        spark,
        [history_row(status="open ", last_update=timestamp_at(9))],
        schemas.RAW_HISTORY,
    )
    live_df = create_local_frame(
        spark,
        [live_row(station_id=" 01", ts_utc="2024-04-01T02:01:00+02:00")],
        schemas.RAW_LIVE,
    )
    expected = [
        (1, 20, 5, None, None, 15, LAT, LON, timestamp_at(9), None, "OPEN"),
        (1, 20, 5, 3, 2, 15, LAT, LON, timestamp_at(60), timestamp_at(), None),
    ]
    assert_same_rows(clean_feeds(history_df, live_df, stations), expected)


def test_recovers_rows_rejected_only_for_missing_or_invalid_station(spark, stations):
    rows = [
        live_row(station_id="99"),
        live_row(station_id="99", bikes=4),
        live_row(station_id="20"),
        live_row(bikes=4),
    ]
    rejected_df = LIVE.rejects(
        create_local_frame(spark, rows, schemas.RAW_LIVE), stations
    )
    updated_stations = [
        {"station_id": station_id, "lat": LAT, "lon": LON} for station_id in (1, 20, 99)
    ]
    recovered_df = LIVE.recover(
        rejected_df,
        create_local_frame(
            spark, updated_stations, "station_id bigint, lat double, lon double"
        ),
    )
    assert_same_rows(recovered_df.select("station_id", "bikes"), [(20, 5), (99, 5)])
