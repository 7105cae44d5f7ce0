"""Idempotency and crash recovery tests for merges, monthly totals and the station directory."""

import pytest

from docklake import schemas
from docklake.operators.frames import create_local_frame
from docklake.plans.directory import StationDirectory
from docklake.plans.merge import merge_live, date_pruning_filter
from docklake.plans.totals import MonthlyTotals
from docklake.sinks.keyed import KeyedTable
from docklake.storage import Storage
from tests.builders import (
    LAT,
    LON,
    timestamp_at,
    event,
    history_row,
    messages,
    observation,
    observations,
    write_parquet,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.faults import crashing

EXPECTED_MERGED_ROWS = [
    (1, 5, "OPEN"),
    (1, 9, None),
    (2, 5, None),
    (3, 5, None),
    (4, 1, None),
]


@pytest.fixture
def curated(spark, lake):
    rows = [
        observation(1),
        observation(1, status=None),
        observation(1, status=None),
        observation(2, status=None),
    ]
    lake.curated.overwrite(observations(spark, rows).coalesce(1))
    lake.curated.append(observations(spark, [observation(3, status=None)]), "untouched")
    return lake.curated


@pytest.fixture
def corrections(spark):
    return observations(
        spark,
        [
            observation(key, bikes=bikes, status=None)
            for key, bikes in [(1, 8), (1, 9), (4, 1)]
        ],
    )


def content(table):
    return table.read().select("station_id", "bikes", "status")


def test_merge_rewrites_only_files_with_outdated_rows(curated, corrections):
    files_before = set(curated.read().inputFiles())
    assert_same_rows(
        merge_live(curated, corrections),
        [(1, timestamp_at(), "replaced"), (4, timestamp_at(), "inserted")],
    )
    (removed_file,) = files_before - set(curated.read().inputFiles())
    assert "status=OPEN" not in removed_file and "untouched" not in removed_file
    assert_same_rows(content(curated), EXPECTED_MERGED_ROWS)
    merge_live(curated, corrections)
    assert_same_rows(content(curated), EXPECTED_MERGED_ROWS)


def test_merge_preserves_rows_with_empty_or_special_status_values(
    spark, lake, corrections
):
    statuses = ["", "_", "__HIVE_DEFAULT_PARTITION__"]
    lake.curated.overwrite(
        observations(spark, [observation(1, status=status) for status in statuses])
    )
    merge_live(lake.curated, corrections)
    assert_same_rows(
        content(lake.curated),
        [(1, 9, None), (4, 1, None), *((1, 5, status) for status in statuses)],
    )
    assert lake.curated.read_partition("").count() == 1


def test_late_row_adds_only_its_own_date_to_pruning_filter(spark):
    def make_daily_df(days):
        return observations(
            spark,
            [
                observation(day, timestamp_at(days=day, seconds=86_399.5))
                for day in days
            ],
        )

    assert_same_rows(
        make_daily_df(range(-400, 9)).filter(
            date_pruning_filter(make_daily_df([-300, 1, 2]))
        ),
        make_daily_df([-300, 1, 2]),
    )
    sparse_dates_df = make_daily_df(range(0, 1000, 3))
    assert_same_rows(
        sparse_dates_df.filter(date_pruning_filter(sparse_dates_df)), sparse_dates_df
    )


@pytest.mark.parametrize("failing_move", [1, 3, 4])
def test_interrupted_merge_can_be_retried_without_data_loss(
    curated, corrections, failing_move
):
    with crashing(Storage, "move", failing_move):
        merge_live(curated, corrections)
    assert {row[0] for row in collect_rows(content(curated))} >= {1, 2, 3}
    merge_live(curated, corrections)
    assert_same_rows(content(curated), EXPECTED_MERGED_ROWS)


def test_monthly_totals_count_each_file_exactly_once_after_crash(spark, lake, stations):
    def write_history_file(name, **overrides):
        write_parquet(
            f"{lake.history.folder}/{name}",
            [history_row(**overrides)],
            schemas.RAW_HISTORY,
        )

    totals = MonthlyTotals(lake)
    write_history_file("history_0.parquet")
    totals.initialize(
        observations(spark, [observation()]), included_files=["history_0.parquet"]
    )
    write_history_file("history_1.parquet", available_bikes=15)
    with crashing(KeyedTable, "upsert"):
        totals.add_new_files(lake.history, stations)
    assert totals.add_new_files(lake.history, stations) == {"history_1.parquet"}
    write_history_file("history_2.parquet", last_update=timestamp_at(-1))
    totals.initialize(observations(spark, []))
    assert totals.add_new_files(lake.history, stations) == {"history_2.parquet"}
    assert totals.add_new_files(lake.history, stations) == set()
    march = timestamp_at(-1).date().replace(day=1)
    april = timestamp_at().date()
    assert_same_rows(
        totals.read(), [(1, march, 1, 5, 20, 25.0), (1, april, 2, 20, 40, 50.0)]
    )


def test_replayed_messages_do_not_overwrite_newer_directory_entries(
    spark, lake, stations
):
    directory = StationDirectory(lake)
    directory.initialize(stations)
    old, new = messages(
        [
            event(1, 0, lat=LAT, lon=LON, name="Old"),
            event(1, 60, lat=48.6, lon=LON, name="New"),
        ]
    )
    for batch in ([old], [new], [old], [old, new]):
        directory.update(create_local_frame(spark, batch, schemas.MESSAGES))
    directory.initialize(stations)
    assert_same_rows(
        directory.read(),
        [
            (1, 48.6, LON, "New", timestamp_at(60), "moved"),
            (2, LAT, LON, None, None, "unseen"),
        ],
    )
