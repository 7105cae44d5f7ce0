"""Tests for exactly-once processing of raw live files across landing, compaction, retention, rebuilds and appends."""

import shutil
from pathlib import Path

import pytest

from docklake import schemas
from docklake.lake import Lake
from docklake.plans.compaction import ROW_BYTES, compact_live, expire_live_files
from docklake.plans.curation import append_live_files, build_curated
from docklake.sinks import compact
from docklake.sinks.curated import CuratedTable
from docklake.sinks.ledger import FileLedger
from docklake.sinks.parquet import replace_table, write_once
from docklake.sources import raw
from docklake.storage import Storage
from tests.builders import (
    format_timestamp,
    timestamp_at,
    history_row,
    live_row,
    write_parquet,
)
from tests.comparison import assert_same_rows
from tests.faults import crashing


def land(lake, file_id, hours=0):
    """Write a raw live file with two identical rows whose capacity encodes the file ID."""
    row = live_row(
        capacity=20 + file_id, ts_utc=format_timestamp(timestamp_at(hours=hours))
    )
    write_parquet(
        f"{lake.live.folder}/live_{file_id}.parquet", [row, row], schemas.RAW_LIVE
    )


def assert_rows_from_files(df, file_ids):
    assert sorted(row.capacity - 20 for row in df.collect()) == sorted([*file_ids] * 2)


def test_compaction_respects_target_file_size_and_keeps_existing_files(lake):
    for file_id in range(12):
        rows = [
            live_row(ts_utc=format_timestamp(timestamp_at(100 * file_id + n)))
            for n in range(100)
        ] + [live_row(ts_utc="n/a")]
        write_parquet(
            f"{lake.live.folder}/live_{file_id}.parquet", rows, schemas.RAW_LIVE
        )
    expected = lake.live.read().toArrow()
    assert compact_live(lake, file_bytes=303 * ROW_BYTES) == 1212
    assert_same_rows(lake.live.read_compacted(), expected)
    initial_files = set(lake.compact_live.read().inputFiles())
    assert sum("event_date=2024-04-01" in file for file in initial_files) == 4

    land(lake, 12)
    assert [compact_live(lake), compact_live(lake)] == [2, 0]
    assert len(initial_files ^ set(lake.compact_live.read().inputFiles())) == 1


def test_retired_files_can_be_deleted_between_runs(spark, lake, stations, tmp_path):
    for file_id, hours in [(1, 1), (2, 2), (3, 3)]:
        land(lake, file_id, hours)
    assert_same_rows(
        expire_live_files(lake, cutoff=timestamp_at(hours=2)),
        [(f"{lake.live.folder}/live_1.parquet",)],
    )
    pruned_lake = Lake(
        spark,
        shutil.copytree(
            lake.root, f"{tmp_path}/later", ignore=lambda *_: ["live_1.parquet"]
        ),
    )
    land(pruned_lake, 4, hours=1)
    with crashing(FileLedger, "record"):
        expire_live_files(pruned_lake, cutoff=timestamp_at(hours=3))
    assert_rows_from_files(pruned_lake.live.read(), [1, 2, 3, 4])
    assert expire_live_files(pruned_lake, cutoff=timestamp_at(hours=3)).count() == 2
    assert_rows_from_files(pruned_lake.live.read_uncompacted(), [3])
    build_curated(pruned_lake, stations)
    assert_rows_from_files(pruned_lake.curated.read(), [1, 2, 3, 4])


def test_file_is_not_retired_if_compaction_loses_rows(lake, monkeypatch):
    land(lake, 1)
    monkeypatch.setattr(
        compact, "replace_table", lambda df, *args: replace_table(df.limit(1), *args)
    )
    with pytest.raises(RuntimeError, match="live_1.parquet"):
        compact_live(lake)
    assert lake.live.retired_paths().isEmpty()
    assert_rows_from_files(lake.live.read(), [1])


def test_rebuilds_appends_and_compaction_can_be_interleaved(
    lake, stations, monkeypatch
):
    monkeypatch.setattr(raw, "MAX_NAMES_IN_FILTER", 1)
    write_parquet(
        f"{lake.history.folder}/history_1.parquet",
        [history_row()] * 2,
        schemas.RAW_HISTORY,
    )
    land(lake, 1)
    assert append_live_files(lake, stations) == {"live_1.parquet"}
    land(lake, 2)
    build_curated(lake, stations)
    rebuilt_files = set(lake.curated.read().inputFiles())
    assert append_live_files(lake, stations) == set()
    land(lake, 3)
    compact_live(lake)
    land(lake, 4)
    assert append_live_files(lake, stations) == {"live_3.parquet", "live_4.parquet"}
    assert_rows_from_files(lake.curated.read(), range(5))
    assert rebuilt_files < set(lake.curated.read().inputFiles())


@pytest.mark.parametrize(
    "step",
    [
        (FileLedger, "record"),
        (CuratedTable, "append"),
        (Storage, "move", 1),
        (Storage, "move", 3),
    ],
)
def test_interrupted_append_resumes_after_new_files_arrive(lake, stations, step):
    land(lake, 1)
    with crashing(*step):
        append_live_files(lake, stations)
    land(lake, 2)
    append_live_files(lake, stations)
    assert_rows_from_files(lake.curated.read(), [1, 2])


def test_interrupted_rebuild_blocks_reads_and_appends(lake, stations):
    land(lake, 1)
    with crashing(FileLedger, "record"):
        build_curated(lake, stations)
    for operation in (lake.curated.read, lambda: append_live_files(lake, stations)):
        with pytest.raises(RuntimeError, match="hasn't finished"):
            operation()
    build_curated(lake, stations)
    assert_rows_from_files(lake.curated.read(), [1])


def test_append_can_deduplicate_arbitrarily_late_rows(lake, stations):
    for file_id, hours in [(1, 0), (2, 5000), (3, 0), (4, 1)]:
        land(lake, file_id, hours)
        if file_id % 2 == 0:
            append_live_files(lake, stations, drop_repeats=True)
    assert_same_rows(lake.curated.read().select("capacity"), [(21,), (22,), (24,)])


def test_batch_write_is_atomic_with_constant_storage_calls(spark, lake, monkeypatch):
    def make_batch(row_count):
        return spark.range(0, row_count, numPartitions=2).selectExpr("id as bikes")

    with crashing(Storage, "_remove"):
        write_once(make_batch(7), f"{lake.live.folder}/live_2.parquet")
    assert any(Path(lake.live.folder).rglob("part-*")) and lake.live.read().isEmpty()

    calls, original_open = [], Storage._open
    with monkeypatch.context() as patch:
        patch.setattr(
            Storage,
            "_open",
            lambda storage, path: calls.append(path) or original_open(storage, path),
        )
        for row_count in (2, 80):
            write_once(
                make_batch(row_count),
                f"{lake.live.folder}/live_{row_count}.parquet",
                max_rows_per_file=2,
            )
    assert len(calls) <= 8 and lake.live.read().count() == 82
