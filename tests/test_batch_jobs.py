"""Integration tests for ingestion, cleaning, analysis and export, using files on disk."""

import gzip
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from docklake import schemas
from docklake.analytics.catalog import CATALOG, STANDARD_ANALYSES
from docklake.operators.frames import create_local_frame
from docklake.plans import batch, ingestion, reporting
from docklake.plans.curation import build_curated
from docklake.plans.ingestion import LandingResult
from docklake.plans.verification import verify_days
from docklake.status import filter_by_status
from docklake.storage import Storage
from tests.builders import (
    archive_record,
    history_row,
    live_row,
    observation,
    observations,
    station,
    write_archive,
    write_parquet,
)
from tests.comparison import assert_same_rows
from tests.faults import crashing


def day(day_of_month):
    return date(2024, 9, day_of_month)


def read_files_recursively(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture
def sources(spark, tmp_path):
    return ingestion.Sources(
        stations=create_local_frame(
            spark, [station(1), station(2), station("bad")], schemas.STATION_EXPORT
        ),
        bulk=create_local_frame(spark, [observation(bikes=20)], schemas.BULK_SNAPSHOTS),
        archives={
            day(1): write_archive(
                tmp_path / "one",
                [archive_record(), archive_record(number=2, available_bikes=0)],
            ),
            day(2): write_archive(
                tmp_path / "two", [archive_record(available_bikes=10)]
            ),
            # Simulate an HTML error page returned instead of JSON.
            day(3): write_archive(tmp_path / "three", [archive_record()], "<html>"),
        },
    )


def test_backfill_reports_every_day_and_lands_only_intact_archives(lake, tmp_path):
    poll = [
        archive_record(),
        archive_record(number="x", status=None, extra={"number": 5}),
    ]
    archives = {
        day(1): write_archive(tmp_path / "good [1]", poll, "", [], poll),
        day(2): write_archive(tmp_path / "landed", poll),
        day(3): str(tmp_path / "nowhere"),
        day(4): write_archive(tmp_path / "no lines"),
        day(5): write_archive(tmp_path / "no records", "", []),
        # Simulate two kinds of corruption: a truncated line and a truncated gzip stream.
        day(6): write_archive(tmp_path / "cut line", poll, '[{"number": 1}'),
        day(7): write_archive(tmp_path / "cut file", poll),
    }
    Path(archives[day(7)], "other.gz").write_bytes(gzip.compress(b"[]\n" * 9000)[:40])
    write_parquet(
        f"{lake.history.folder}/history_2024-09-02.parquet",
        [history_row()],
        schemas.RAW_HISTORY,
    )

    report = ingestion.backfill(lake, archives)

    outcomes = [
        ("landed", 4),
        ("skipped",),
        ("missing",),
        ("missing",),
        ("landed", 0),
        ("failed",),
        ("failed",),
    ]
    assert report == [
        LandingResult(str(day(day_of_month)), *outcome)
        for day_of_month, outcome in enumerate(outcomes, start=1)
    ]
    raw_files = {path.name for path in Path(lake.history.folder).iterdir()}
    assert raw_files == {f"history_{day(n)}.parquet" for n in (1, 2, 5)}
    polled_at = datetime(2024, 9, 1, tzinfo=UTC)
    updated_at = datetime(2024, 8, 31, 23, 59, 50, 123000, tzinfo=UTC)
    expected_rows = [
        (day(1), "OPEN", "Town", polled_at, 20, 1, updated_at, 15, 5),
        (day(1), None, "Town", polled_at, 20, None, updated_at, 15, 5),
    ]
    assert_same_rows(ingestion.read_landed_rows(lake, report), expected_rows * 2)


def test_ingestion_is_idempotent(lake, sources):
    first_report = ingestion.ingest(lake, sources)
    assert [(entry.target, entry.row_count) for entry in first_report[:3]] == [
        ("stations", 3),
        ("bulk", 1),
        ("2024-09-01", 2),
    ]
    files_before = read_files_recursively(lake.root)
    assert [entry.outcome for entry in ingestion.ingest(lake, sources)] == [
        "skipped"
    ] * 4 + ["failed"]
    assert read_files_recursively(lake.root) == files_before


def test_ingestion_after_crash_lands_only_missing_targets(lake, sources):
    with crashing(Storage, "move", on_call=4):
        ingestion.ingest(lake, sources)
    assert [entry.outcome for entry in ingestion.ingest(lake, sources)] == [
        "skipped"
    ] * 3 + ["landed", "failed"]
    assert lake.history.read().count() == 3


@pytest.mark.parametrize("target", ["stations", "history_2024-09-01.parquet"])
def test_partially_moved_directory_is_not_treated_as_landed(
    lake, sources, monkeypatch, target
):
    """Directory renames are not atomic on object stores, which move one file at a time."""
    original_move = Storage.move

    def crash_during_move(storage, source, destination):
        if destination.endswith(target):
            write_parquet(
                f"{destination}/part-0.parquet", [history_row()], schemas.RAW_HISTORY
            )
            raise OSError("simulated crash")
        original_move(storage, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Storage, "move", crash_during_move)
        ingestion.ingest(lake, sources)
    assert lake.history.read().isEmpty()
    ingestion.ingest(lake, sources)
    assert (lake.read_stations().count(), lake.history.read().count()) == (3, 3)


def test_verification_reconciles_rows_and_is_read_only(lake, tmp_path):
    archives = {
        day(n): write_archive(tmp_path / str(n), [archive_record(status=None)] * 2)
        for n in (1, 2, 3, 4)
    }
    ingestion.backfill(lake, archives)
    # Simulate archives being modified or corrupted after ingestion.
    write_archive(
        tmp_path / "2",
        [archive_record(status=None), archive_record(), archive_record()],
    )
    write_archive(tmp_path / "3", "<html>")
    Path(archives[day(4)], "other.gz").write_bytes(gzip.compress(b"[]\n" * 9000)[:40])
    archives |= {
        day(5): write_archive(tmp_path / "5", [archive_record()]),
        day(6): str(tmp_path / "nowhere"),
    }
    files_before = read_files_recursively(lake.root)
    expected = [
        (day(1), "complete", 2, 2, 0, 0),
        (day(2), "differs", 3, 2, 2, 1),
        (day(3), "bad_archive", None, 2, None, None),
        (day(4), "bad_archive", None, 2, None, None),
        (day(5), "differs", 1, 0, 1, 0),
        (day(6), "no_archive", None, 0, None, None),
    ]
    assert_same_rows(verify_days(lake, archives), expected)
    assert read_files_recursively(lake.root) == files_before


def test_cleaning_reads_only_matching_file_names_and_overwrites_table(lake, stations):
    for name in ("history_a +%20b.parquet", "history.parquet", "History_1.parquet"):
        write_parquet(
            f"{lake.history.folder}/{name}", [history_row()] * 2, schemas.RAW_HISTORY
        )
    write_parquet(
        f"{lake.live.folder}/live_1.parquet",
        [live_row(station_id="2")],
        schemas.RAW_LIVE,
    )
    # Simulate a partially written file.
    Path(lake.live.folder, "live_2.parquet.tmp").write_text("PAR1")
    assert {row.file_name for row in lake.history.read().collect()} == {
        "history_a +%20b.parquet"
    }

    profiles = build_curated(lake, stations)
    stage_counts = [(row.stage, row.row_count, row.stations) for row in profiles]
    assert stage_counts == [("history", 2, 1), ("live", 1, 1), ("all", 3, 2)]
    build_curated(lake, stations, drop_repeats=True)
    assert_same_rows(
        lake.curated.read().select("station_id", "status"), [(1, "OPEN"), (2, None)]
    )


def test_batch_pipeline_can_be_rerun_after_stage_failure(lake, sources):
    with crashing(batch, "run_analyses"):
        batch.run_batch(lake, sources, lake.exports)
    assert not Path(lake.exports).exists()
    batch.run_batch(lake, sources, lake.exports)
    assert {path.name for path in Path(lake.exports).iterdir()} == {
        f"{name}.csv" for name in STANDARD_ANALYSES
    }
    assert (
        Path(lake.exports, "filling.csv").read_text()
        == "year,month,occupancy_rate\n2024,8,25.0\n"
    )


def test_rerun_overwrites_results_and_export_skips_missing_results(spark, lake, caplog):
    names = ["top_stations", "almost_empty_stations"]
    for station_id in (1, 2):
        reporting.run_analyses(
            filter_by_status(observations(spark, [observation(station_id)])),
            lake.results,
            names,
        )
        exports = reporting.export_results(
            spark, lake.results, lake.exports, ["filling", *names]
        )
    assert [export.exported for export in exports] == [False, True, True]
    assert "no result for filling" in caplog.text
    assert (
        Path(lake.exports, "top_stations.csv").read_text()
        == "station_id,nb_records\n2,1\n"
    )
    assert (
        Path(lake.exports, "almost_empty_stations.csv").read_text()
        == f"{exports[2].header}\n"
    )


def test_supports_custom_sql_analyses(spark, lake, tmp_path):
    (tmp_path / "peak.sql").write_text(
        "SELECT max(bikes) AS peak FROM open_observations;"
    )
    open_observations = filter_by_status(
        observations(
            spark, [observation(bikes=4), observation(bikes=9, status="CLOSED")]
        )
    )
    with pytest.raises(ValueError, match="peak"):
        reporting.run_analyses(open_observations, lake.results, ["peak"])
    reporting.run_analyses(
        open_observations,
        lake.results,
        ["peak"],
        CATALOG | reporting.load_sql_analyses(spark, str(tmp_path)),
    )
    reporting.export_results(spark, lake.results, lake.exports, ["peak"])
    assert Path(lake.exports, "peak.csv").read_text() == "peak\n4\n"
