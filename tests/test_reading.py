"""Tests for reading tables from files and directories, including column pruning and predicate pushdown."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docklake import schemas
from docklake.analytics.catalog import CATALOG, STANDARD_ANALYSES
from docklake.cleaning.queries import clean_history
from docklake.session import configure
from docklake.sources.external import read_external
from docklake.sources.tables import read_open_observations, read_table, table_path
from docklake.streaming.queries import stream_dedup_events
from tests.builders import (
    timestamp_at,
    event,
    history_row,
    messages,
    session_settings,
    write_parquet,
)
from tests.comparison import assert_same_rows, get_physical_plan


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", STANDARD_ANALYSES)
def test_analysis_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, data_dir, name
):
    plan = get_physical_plan(CATALOG[name].run(read_open_observations(spark, data_dir)))
    (columns,) = scanned_columns(plan)
    assert len(columns - {"status"}) <= 3
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert (
        "EqualTo(status,OPEN)" in before_first_shuffle
        and "functions=[partial_" in before_first_shuffle
    )


def test_cleaning_shuffles_stations_but_not_feed(spark, data_dir):
    plan = get_physical_plan(clean_history(spark, data_dir))
    feed_plan, stations_plan = plan.split("BroadcastExchange")
    assert "Exchange" not in feed_plan and "Exchange" in stations_plan
    assert "GreaterThan(station_id,0)" in feed_plan


def test_reads_directory_of_part_files_in_any_order(spark, tmp_path):
    table_dir = table_path(str(tmp_path), "status_messages")
    write_parquet(
        f"{table_dir}/a.parquet",
        messages([event(1, bikes=9), event(2)], first_offset=5),
        schemas.MESSAGES,
    )
    write_parquet(
        f"{table_dir}/b.parquet", messages([event(1, bikes=3)]), schemas.MESSAGES
    )
    assert read_table(spark, str(tmp_path), "status_messages").count() == 3
    assert_same_rows(
        stream_dedup_events(spark, str(tmp_path)).select("station_id", "bikes"),
        [(1, 3), (2, 5)],
    )


def test_only_requested_raw_files_are_opened(lake):
    for name in (
        "history_1.parquet",
        "history_2.parquet/part-0.parquet",
        "history_3.parquet/part-0.parquet",
    ):
        path = write_parquet(
            f"{lake.history.folder}/{name}", [history_row()], schemas.RAW_HISTORY
        )
    # Corrupt the last file so that the read fails if it is opened.
    Path(path).write_text("not Parquet")
    requested_files = ["history_1.parquet", "history_2.parquet"]
    assert (
        sorted(
            row.file_name for row in lake.history.read(only=requested_files).collect()
        )
        == requested_files
    )


def test_read_external_keeps_extra_columns_and_handles_nanosecond_timestamps(
    spark, tmp_path
):
    nanos = int(timestamp_at().timestamp()) * 10**9 + 123_456_789
    pq.write_table(
        pa.table({"time": pa.array([nanos], pa.timestamp("ns", "UTC")), "extra": [7]}),
        tmp_path / "file",
    )
    assert_same_rows(
        read_external(spark, str(tmp_path / "file"), ["time"]),
        [(timestamp_at(0.123456), 7)],
    )


def test_configure_preserves_existing_session_tuning(spark):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        assert configure(spark).conf.get("spark.sql.files.openCostInBytes") == "1m"
