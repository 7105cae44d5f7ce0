"""Builders for test rows, tables and files. All stations, names and messages are synthetic."""

import gzip
import json
import math
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from docklake import schemas
from docklake.operators.frames import create_local_frame
from docklake.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 4, 1, tzinfo=UTC)
LAT, LON = 48.5, 2.25
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float = 0, **timedelta_kwargs) -> datetime:
    """Return the timestamp at the given offset from START (2024-04-01 UTC)."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")


def moved(north_m: float, east_m: float = 0) -> dict[str, float]:
    """Return the coordinates at the given offset in metres from the centre of the service area."""
    east_degrees = east_m / METRES_PER_DEGREE / math.cos(math.radians(LAT))
    return {"lat": LAT + north_m / METRES_PER_DEGREE, "lon": LON + east_degrees}


def wkb_point(lat: float = LAT, lon: float = LON) -> bytes:
    return struct.pack("<BIdd", 1, 1, lon, lat)


def station(code, lat: float = LAT, lon: float = LON, **overrides) -> dict:
    row = {
        "stationcode": str(code),
        "name": f"Stop {code}",
        "capacity": 20,
        "coordonnees_geo": wkb_point(lat, lon),
    }
    return row | overrides


def observation(
    station_id: int = 1, ts_utc: datetime = START, bikes: int = 5, **overrides
) -> dict:
    row = {"station_id": station_id, "ts_utc": ts_utc, "bikes": bikes, "capacity": 20}
    return row | {"lat": LAT, "lon": LON, "status": "OPEN"} | overrides


def history_row(**overrides) -> dict:
    row = {
        "status": "OPEN",
        "contract_name": "Town",
        "download_date": START,
        "last_update": START,
    }
    counts = {
        "station_id": 1,
        "bike_stands": 20,
        "available_bike_stands": 15,
        "available_bikes": 5,
    }
    return row | counts | {"file_name": "history_2024-04-01.parquet"} | overrides


def live_row(**overrides) -> dict:
    row = {
        "ts_utc": format_timestamp(START),
        "tbin_utc": format_timestamp(START),
        "station_id": "1",
    }
    return (
        row
        | {
            "bikes": 5,
            "capacity": 20,
            "mechanical": 3,
            "ebike": 2,
            "file_name": "live_1.parquet",
        }
        | overrides
    )


def archive_record(**overrides) -> dict:
    row = {
        "status": "OPEN",
        "contract_name": "Town",
        "download_date": 1725148800,
        "last_update": 1725148790123,
    }
    return (
        row
        | {
            "number": 1,
            "bike_stands": 20,
            "available_bike_stands": 15,
            "available_bikes": 5,
        }
        | overrides
    )


def api_record(**overrides) -> dict:
    row = {
        "stationcode": "1",
        "name": "Stop 1",
        "is_renting": "OUI",
        "coordonnees_geo": {"lat": LAT, "lon": LON},
    }
    return (
        row
        | {"capacity": 20, "numbikesavailable": 5, "mechanical": 3, "ebike": 2}
        | overrides
    )


def page(page_id: int, body: list | str | None, **overrides) -> dict:
    """Build an API page row from a list of records or a raw response body."""
    text = (
        json.dumps({"total_count": len(body), "results": body})
        if isinstance(body, list)
        else body
    )
    row = {
        "page_id": page_id,
        "poll_id": page_id,
        "polled_at": START,
        "page_offset": 0,
        "http_status": 200,
    }
    return row | {"body": text} | overrides


def event(station_id=1, seconds: float = 0, bikes=5, **overrides) -> str:
    fields = {
        "station_id": station_id,
        "ts_utc": format_timestamp(timestamp_at(seconds)),
        "bikes": bikes,
        "capacity": 20,
    }
    return json.dumps(
        fields | {"mechanical": bikes, "ebike": 0, "status": "OPERATIVE"} | overrides
    )


def messages(payloads: Iterable[str | None], first_offset: int = 0) -> list[dict]:
    """Wrap payloads in topic messages with consecutive offsets."""
    return [
        {
            "msg_offset": offset,
            "received_at": timestamp_at(7 * offset),
            "msg_key": "key",
            "msg_value": payload,
        }
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


def observations(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_frame(spark, rows, schemas.CURATED)


def write_parquet(path: Path | str, rows: Iterable[dict], schema: str) -> str:
    """Write rows as a single Parquet file, without Spark."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)
    return str(path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write each source table to the directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_archive(
    archive_dir: Path, *lines: list | str, name: str = "town.jsonl.gz"
) -> str:
    """Write a gzip archive with one record list or raw string per line, and return its directory."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    (archive_dir / name).write_bytes(gzip.compress(text.encode()))
    return str(archive_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def widest_stage(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the maximum task count of any stage run so far within the context."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_max_task_count() -> int:
        stages = (
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        )
        return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_max_task_count
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
