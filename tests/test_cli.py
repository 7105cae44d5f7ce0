"""End-to-end CLI tests, from initial ingestion through to the live tables."""

import json
from datetime import date
from pathlib import Path

import pytest

from docklake import schemas
from docklake.cli import main
from docklake.plans.totals import MonthlyTotals
from docklake.registry import named_queries
from docklake.streaming.monitors import LatestState
from tests.builders import (
    api_record,
    archive_record,
    timestamp_at,
    observation,
    observations,
    page,
    station,
    write_archive,
    write_parquet,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.slow


@pytest.fixture
def run(lake):
    return lambda *args: main([*map(str, args), "--lake", lake.root])


@pytest.fixture
def archives(tmp_path):
    write_archive(
        tmp_path / "archives" / "09" / "01",
        [archive_record(), archive_record(status="closed")],
    )
    days = [{"archive_date": date(2024, 9, 1), "source_folder": "09/01"}]
    days_path = write_parquet(tmp_path / "days.parquet", days, schemas.ARCHIVE_DAYS)
    return ["--days", days_path, "--archives", tmp_path / "archives"]


@pytest.fixture
def sources(tmp_path, archives):
    snapshot = observation(mechanical=5, ebike=0, status="OPERATIVE")
    stations_path = write_parquet(
        tmp_path / "stations.parquet", [station(1)], schemas.STATION_EXPORT
    )
    bulk_path = write_parquet(
        tmp_path / "bulk.parquet", [snapshot], schemas.BULK_SNAPSHOTS
    )
    return ["--stations", stations_path, "--bulk", bulk_path, *archives]


@pytest.fixture
def pages(tmp_path):
    """Write one API poll with a duplicated known station and an unknown station, and return its CLI arguments."""
    records = [api_record(), api_record(), api_record(stationcode="2")]
    write_parquet(
        tmp_path / "pages" / "1.parquet", [page(1, records)], schemas.API_PAGES
    )
    return ["--pages", tmp_path / "pages", "--once"]


def test_batch_stages_run_individually(run, lake, sources, archives, tmp_path):
    run("backfill", *archives)
    run("ingest", *sources)
    run("clean")
    run("analyse", "--names", "count_stations", "--status", "CLOSED")
    run("export", "--names", "count_stations", "--to", tmp_path / "out")
    assert (tmp_path / "out" / "count_stations.csv").read_text() == "nb_stations\n1\n"

    run("verify", *archives, "--output", tmp_path / "verified")
    assert lake.spark.read.parquet(f"{tmp_path}/verified").first().verdict == "complete"
    for _ in range(2):
        run("documents")
    (line,) = (
        line
        for part in Path(lake.documents).glob("*.json")
        for line in part.read_text().splitlines()
    )
    assert json.loads(line)["hours"] == [
        {"hour": 23, "observations": 1, "occupancy_rate": 25.0}
    ]

    run("curate-bulk")
    assert lake.curated_bulk.read_partition().count() == 1
    run("totals")
    assert MonthlyTotals(lake).read().first().occupancy_rate == 25.0
    run("batch", *sources)
    assert len(list(Path(lake.exports).glob("*.csv"))) == 7


def test_live_stages_run_individually(run, lake, sources, pages):
    run("ingest", *sources)
    run("publish", *pages)
    run("consume", "--once")
    run("clean")
    run("live", *pages)
    run("monitor", "latest_state", "--once")
    assert LatestState(lake).read().first().available_stands == 15
    assert lake.curated.read().count() == 4

    run("merge")
    assert_same_rows(
        lake.curated.read().select("status"), [("OPEN",), ("CLOSED",), (None,)]
    )
    run("expire", "--cutoff", "2024-04-01")
    assert lake.compact_live.read().isEmpty()
    run("compact")
    assert lake.compact_live.read().count() == 3


def test_merge_with_directory_recovers_unknown_station_rows(
    spark, run, lake, sources, pages
):
    run("ingest", *sources)
    run("live", *pages, "--drop-repeats")
    assert_same_rows(lake.curated.read().select("station_id"), [(1,)])
    run("quarantine")
    quarantined_df = spark.read.parquet(lake.quarantine("live_rows"))
    assert_same_rows(
        quarantined_df.select("station_id", "reason"), [("2", "station_known")]
    )

    run("directory", "--once")
    run("merge", "--use-directory")
    assert_same_rows(lake.curated.read().select("station_id"), [(1,), (2,)])


def test_summaries_refresh_incrementally_from_since_date(spark, run, lake):
    for bikes, since_args in [(5, []), (9, ["--since", "2024-04-02"])]:
        lake.curated.overwrite(
            observations(
                spark, [observation(1, timestamp_at(days=day), bikes) for day in (0, 1)]
            )
        )
        run("summarise", *since_args)
    daily_df = spark.read.parquet(lake.serving("station_days")).select(
        "obs_date", "max_bikes"
    )
    assert_same_rows(daily_df, [(date(2024, 4, 1), 5), (date(2024, 4, 2), 9)])
    assert spark.read.parquet(lake.serving("capacity_history")).count() == 1


def test_trained_model_forecasts_next_hour(spark, run, lake, tmp_path):
    """The station gains a bike every hour and is emptied at noon and midnight."""
    lake.curated.overwrite(
        observations(
            spark,
            [
                observation(1, timestamp_at(hours=n), bikes=n % 12)
                for n in range(24 * 30)
            ],
        )
    )
    run("train", "stock_forecast", "--test-from", "2024-04-25")
    run(
        "forecast",
        "stock_forecast",
        "--since",
        "2024-04-30",
        "--output",
        tmp_path / "next",
    )
    forecast_df = spark.read.parquet(str(tmp_path / "next"))
    assert_same_rows(
        forecast_df.drop("predicted_bikes"), [(1, timestamp_at(days=30), 11.0, None)]
    )
    assert forecast_df.first().predicted_bikes < 1


def test_query_command_prints_or_writes_result(spark, data_dir, tmp_path, capsys):
    main(["query", "top_stations", "--data", data_dir])
    assert "nb_records" in capsys.readouterr().out
    main(
        ["query", "top_stations", "--data", data_dir, "--output", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", data_dir])


def test_curated_zone_can_be_used_as_data_dir(spark, lake):
    lake.curated.overwrite(
        observations(spark, [observation(1), observation(2, status="CLOSED")])
    )
    assert_same_rows(
        named_queries()["top_stations"](spark, f"{lake.root}/curated"), [(1, 1)]
    )


def test_queries_command_lists_each_query_with_one_line_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_docs_list_each_query_with_its_docstring():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert not [
        name
        for name, query in named_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in docs
    ]
