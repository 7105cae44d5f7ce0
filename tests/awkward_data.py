"""Small edge-case tables covering ties, extreme values, duplicates, skew and malformed input.

All data is synthetic, including the deliberately corrupted JSON and geometry.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import (
    api_record,
    archive_record,
    format_timestamp,
    timestamp_at,
    event,
    history_row,
    live_row,
    messages,
    moved,
    observation,
    page,
    station,
    wkb_point,
)

NAN, INF = float("nan"), float("inf")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
HUB_STATION_ID = 1

TIMESTAMP_STRINGS = [
    *(
        "2024-04-01T00:00:00",
        "2024-04-01T00:00:00Z",
        "2024-04-01T02:00:00+02:00",
        "2024-03-31T23:30:00-00:30",
    ),
    *(
        "2024-04-01T00:00:00.25Z",
        "\t2024-04-01 00:05:00 ",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
    ),
    *(
        "2024-04-31 00:00:00",
        "2024-04-01 24:00:00",
        "01/04/2024 00:00:00",
        "2024",
        "now",
        "",
        None,
    ),
]
STATION_ID_STRINGS = [
    "2",
    " 2 ",
    "\t2\n",
    "002",
    "+2",
    "-2",
    "0",
    "2.0",
    "2e0",
    "٢",
    "2 bis",
    "9" * 19,
    "9999",
    "",
    None,
]
COUNTS = [0, 1, 20, 21, -1, INT_MAX, INT_MIN, 2**32 + 5, None]
JSON_VALUES = [
    None,
    "7",
    " 07 ",
    "many",
    7.0,
    7.5,
    True,
    [7],
    {"a": 7},
    2**40,
    2**70,
    -1,
]
MALFORMED_JSON = ["beat", '{"a": 1', "{} x", "{}{}", "{'a': 1}", '{"a": "}"']
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"a": 1}]',
    *MALFORMED_JSON,
]


def _make_positions(rng: random.Random) -> dict[int, dict[str, float]]:
    """Generate scattered, densely clustered, co-located and chained positions, plus service area corners."""
    positions = [moved(rng.uniform(0, 1500), rng.uniform(0, 1500)) for _ in range(20)]
    positions += [
        moved(1700 + rng.uniform(0, 30), rng.uniform(0, 30)) for _ in range(12)
    ]
    positions += [moved(2000)] * 8
    positions += [moved(-5000, 290 * i) for i in range(15)]
    positions += [{"lat": 48.0, "lon": 1.5}, {"lat": 49.0, "lon": 3.0}]
    rng.shuffle(positions)
    return dict(enumerate(positions, start=HUB_STATION_ID))


def _make_station_export(positions: dict) -> list[dict]:
    rows = [station(code, **position) for code, position in positions.items()]
    rows += [station(None, stationcode=code) for code in STATION_ID_STRINGS]
    rows += [
        station(3, **positions[3]),
        station(4, lat=NAN),
        station(2**40),
        station(None, stationcode="70", name=None),
    ]
    rows += [
        station(71, lat=NAN),
        station(72, lon=INF),
        station(73, lat=47.999999),
        station(74, lat=2.25, lon=48.5),
    ]
    geometries = [
        None,
        b"",
        wkb_point()[:13],
        wkb_point()[:20],
        wkb_point() + b"more",
        b"\x00" + wkb_point()[1:],
    ]
    return rows + [
        station(80 + n, coordonnees_geo=geometry)
        for n, geometry in enumerate(geometries)
    ]


def _make_station_series(
    rng: random.Random, station_id: int, position: dict, start: datetime, length: int
) -> list[dict]:
    """Generate a station's time series with time gaps and bike count deltas at and just past each threshold."""
    gap_seconds = [
        0,
        0.000001,
        0.5,
        300,
        600,
        600.000001,
        1800,
        1800,
        1800,
        3600,
        3600,
        3600.000001,
        10800,
    ]
    low, high = [(0, 4), (2, 20), (0, 20), (15, 20)][station_id % 4]
    rows = []
    timestamp = start
    bikes = high
    capacity = 20
    status = "OPEN"
    for _ in range(length):
        timestamp += timedelta(
            seconds=rng.choice(
                gap_seconds[:4] if station_id == HUB_STATION_ID else gap_seconds
            )
        )
        bikes = min(
            high, max(low, bikes + rng.choice([0, 0, 0, 0, 1, -1, -2, 7, -7, 8, -8]))
        )
        capacity = rng.choice([capacity] * 20 + [20, 21])
        status = rng.choice([status] * 12 + ["OPEN"] * 10 + ["CLOSED", None])
        row = observation(
            station_id, timestamp, bikes, capacity=capacity, status=status, **position
        )
        row["available_stands"] = rng.choice(
            [capacity - bikes, capacity - bikes - 1, capacity, -1, None]
        )
        if rng.random() < 0.5:
            row["ebike"] = rng.randint(0, bikes)
            row["mechanical"] = bikes - row["ebike"]
            row["tbin_utc"] = timestamp.replace(minute=0, second=0, microsecond=0)
        rows.append(row)
    return rows


def _make_observations(rng: random.Random, positions: dict) -> list[dict]:
    extreme_coords = [
        (NAN, 2.0),
        (48.5, INF),
        (10.0, 179.999),
        (10.0, -179.999),
        (89.9995, 0.0),
        (89.9995, 180.0),
    ]
    positions = positions | {
        90 + n: {"lat": lat, "lon": lon} for n, (lat, lon) in enumerate(extreme_coords)
    }
    # The series span both DST transitions and the end of the models' training period.
    start_times = [
        datetime(2023, 10, 28, 12, tzinfo=UTC),
        datetime(2024, 2, 29, 6, tzinfo=UTC),
        timestamp_at(hours=-30),
    ]
    rows = []
    for station_id, position in positions.items():
        for start in start_times:
            rows += _make_station_series(
                rng,
                station_id,
                position,
                start,
                900 if station_id == HUB_STATION_ID else 55,
            )
    rows += [
        observation(
            HUB_STATION_ID, timestamp_at(), 3, status=None, **positions[HUB_STATION_ID]
        )
    ] * 200
    extremes = [
        (INT_MAX, INT_MAX),
        (INT_MIN, INT_MIN),
        (INT_MAX, INT_MIN),
        (-1, 0),
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    rows += [
        observation(-5, timestamp_at(60 * n), bikes, capacity=capacity)
        for n, (bikes, capacity) in enumerate(extremes)
    ]
    rows += [
        observation(
            2**40, datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC), 0, capacity=0
        )
    ]
    rows += [
        observation(2**40, datetime(1970, 1, 1, tzinfo=UTC), status=status)
        for status in ("open", " OPEN")
    ]
    rng.shuffle(rows)
    return rows


def _make_history_rows(rng: random.Random) -> list[dict]:
    edge_cases = {
        "status": [" open ", "Closed", "OPEN\t", "OPENED", "", None],
        "station_id": [0, -2, 2, 71, 73, 81, 9999, 2**40, None],
        "last_update": [
            None,
            timestamp_at(5),
            timestamp_at(-3600),
            timestamp_at(-3600.001),
            datetime(1970, 1, 1, tzinfo=UTC),
        ],
        "download_date": [None],
        "file_name": [
            *(
                "history.parquet",
                "history_.parquet",
                "historyX1.parquet",
                "History_1.parquet",
            ),
            *(
                "history_2024-09-02.parquet",
                "history_2024-09-03.parquet.tmp",
                "old_history_1.parquet",
            ),
        ],
    } | dict.fromkeys(
        ("bike_stands", "available_bikes", "available_bike_stands"), COUNTS
    )
    rows = [
        history_row(**{name: value})
        for name, values in edge_cases.items()
        for value in values
    ]
    rows += [
        history_row(
            station_id=rng.randint(1, 4),
            last_update=timestamp_at(-rng.expovariate(0.01)),
        )
        for _ in range(500)
    ]
    return rows + rows[:20]


def _make_live_rows() -> list[dict]:
    edge_cases = {
        "ts_utc": TIMESTAMP_STRINGS,
        "tbin_utc": TIMESTAMP_STRINGS,
        "station_id": [*STATION_ID_STRINGS, "71", "74"],
    }
    edge_cases |= dict.fromkeys(("bikes", "capacity", "mechanical", "ebike"), COUNTS)
    edge_cases |= {
        "file_name": ["live_2.parquet.tmp", "live.parquet", "live_a b.parquet"]
    }
    rows = [
        live_row(**{name: value})
        for name, values in edge_cases.items()
        for value in values
    ]
    rows += [
        live_row(ts_utc=text, tbin_utc=None, station_id="3")
        for text in TIMESTAMP_STRINGS
    ]
    return rows + [
        live_row(bikes=INT_MAX, capacity=INT_MAX, mechanical=INT_MAX, ebike=INT_MAX),
        *rows[:5],
    ]


def _make_bulk_snapshots(rng: random.Random) -> list[dict]:
    def make_snapshot(**overrides) -> dict:
        timestamp = timestamp_at(hours=-30, seconds=1800 * rng.randint(0, 70))
        bikes = rng.randint(0, 20)
        weather = {
            "temp_c": rng.randint(-12, 12) / 2,
            "precip_mm": rng.choice([0.0, 0.4]),
            "wind_mps": rng.random(),
        }
        row = observation(
            rng.randint(1, 6),
            timestamp,
            bikes,
            mechanical=bikes,
            ebike=0,
            status="OPERATIVE",
        )
        return row | weather | overrides

    edge_cases = {
        "status": [" operative ", "closed", "OPEN", None],
        "station_id": [None, 0, 71, 9999],
        "ts_utc": [None],
        "tbin_utc": [timestamp_at(days=9), timestamp_at(days=-9)],
        "lat": [None, NAN],
    }
    edge_cases |= dict.fromkeys(
        ("temp_c", "precip_mm", "wind_mps"), [None, NAN, INF, -0.1, -0.0, 100.0, 100.5]
    )
    edge_cases |= dict.fromkeys(("bikes", "capacity"), COUNTS)
    return [make_snapshot() for _ in range(300)] + [
        make_snapshot(**{k: value})
        for k, values in edge_cases.items()
        for value in values
    ]


def _make_archives() -> dict[str, list[dict]]:
    valid_line = json.dumps([archive_record(), archive_record(number=2)])
    edge_case_records = [
        archive_record(**{name: value})
        for name in ("number", "bike_stands")
        for value in JSON_VALUES
    ] + [
        archive_record(download_date=2**62, last_update=-1),
        archive_record(Status="x", status=" open "),
        {},
    ]
    days = [
        [valid_line, valid_line, "", " ", "[]", json.dumps(edge_case_records)],
        [valid_line],
        [valid_line],
        ["", "[]"],
        [],
    ]
    days += [
        [valid_line, invalid_line]
        for invalid_line in (
            valid_line[:-9],
            "<html>",
            "{}",
            "[1]",
            "[{}, null]",
            "[[]]",
            "[] x",
            "null",
        )
    ]
    lines = [
        (date(2024, 9, n), text)
        for n, texts in enumerate([*days, [valid_line]], start=1)
        for text in texts
    ]
    return {
        "archive_days": [
            {"archive_date": date(2024, 9, n + 1), "source_folder": "same"}
            for n in range(len(days))
        ],
        "archive_lines": [
            {
                "line_id": n,
                "archive_date": day,
                "file_name": f"town{n % 2}.gz",
                "line_text": text,
            }
            for n, (day, text) in enumerate(lines)
        ],
    }


def _make_api_pages() -> list[dict]:
    records = [
        api_record(**{name: value})
        for name in ("stationcode", "capacity")
        for value in JSON_VALUES
    ]
    records += [
        api_record(coordonnees_geo=value)
        for value in (None, [], {"lat": 0, "lon": 2}, {"lat": "48.5"})
    ]
    records += [
        api_record(is_renting=value, name=None) for value in ("oui", "NON", None, True)
    ]
    records += [
        {},
        {"stationcode": 2, "capacity": 9},
        None,
        7,
        "{}",
        [api_record()],
        api_record(),
        api_record(),
    ]
    bodies = [
        records,
        [],
        '{"error": "quota"}',
        '{"total_count": "9", "results": {}}',
        '{"total_count": -1}',
    ]
    pages = [
        page(n, body) for n, body in enumerate([*bodies, *NON_OBJECT_PAYLOADS])
    ] + [page(50, records, http_status=500)]
    return [
        row
        | {
            "poll_id": n // 2,
            "page_offset": 100 * (n % 2),
            "polled_at": timestamp_at(299.999999 + 7 * n),
        }
        for n, row in enumerate([*pages, page(51, [api_record()])])
    ]


def _make_status_messages(rng: random.Random, positions: dict) -> list[dict]:
    payloads = []
    for step in range(700):
        station_id = rng.choice([HUB_STATION_ID, HUB_STATION_ID, rng.randint(2, 12)])
        seconds = 60 * (step // 4 - rng.choice([0, 0, 0, 0, 1, 15, 16, 2000]))
        position = rng.choice(
            [
                positions[station_id],
                moved(10),
                {"lat": 49, "lon": 3},
                {"lat": "48.5", "lon": 2.0},
            ]
        )
        name = rng.choice(["Gare é", None, 7])
        payloads.append(
            event(
                station_id,
                seconds,
                rng.choice([0, 1, 2, 2, 3, 20]),
                name=name,
                **position,
            )
        )
    payloads += [
        event(20, n, **{name: v})
        for name in ("bikes", "capacity", "status")
        for n, v in enumerate(JSON_VALUES)
    ]
    payloads += [event(text) for text in STATION_ID_STRINGS] + [
        event(21, ts_utc=text) for text in TIMESTAMP_STRINGS
    ]
    payloads += [
        *NON_OBJECT_PAYLOADS,
        "{}",
        f" {event(22, tbin_utc=format_timestamp(timestamp_at(1)))}\n",
        *payloads[:40],
    ]
    return messages(payloads, first_offset=-5)


def tables() -> dict[str, list[dict]]:
    """Return the rows for every table in a data directory, keyed by table name."""
    rng = random.Random(7)
    positions = _make_positions(rng)
    return _make_archives() | {
        "station_export": _make_station_export(positions),
        "observations": _make_observations(rng, positions),
        "history_rows": _make_history_rows(rng),
        "live_rows": _make_live_rows(),
        "bulk_snapshots": _make_bulk_snapshots(rng),
        "api_pages": _make_api_pages(),
        "status_messages": _make_status_messages(rng, positions),
    }
