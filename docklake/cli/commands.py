"""CLI subcommands. Each command's docstring is used as its help text."""

import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from docklake import schemas
from docklake.analytics.catalog import CATALOG, STANDARD_ANALYSES
from docklake.cleaning.feeds import HISTORY, LIVE
from docklake.cli.options import LIVE_TABLES, Invocation
from docklake.models.next_hour import next_hour_examples
from docklake.operators.frames import create_local_frame
from docklake.plans import compaction, curation, ingestion, reporting, summaries
from docklake.plans.batch import run_batch
from docklake.plans.directory import StationDirectory
from docklake.plans.documents import export_documents, build_station_documents
from docklake.plans.merge import merge_live
from docklake.plans.totals import MonthlyTotals
from docklake.plans.verification import verify_days
from docklake.registry import named_queries
from docklake.sinks.parquet import create_table
from docklake.streaming import consumer, producer
from docklake.streaming.job import Job, running

Action = Callable[[Invocation], None]

COMMANDS: dict[Action, Sequence[str]] = {}

_SOURCE_OPTIONS = ("--stations", "--bulk", "--days", "--archives")


def command(*options: str) -> Callable[[Action], Action]:
    """Register the decorated function as a subcommand with the given options."""

    def register(action: Action) -> Action:
        COMMANDS[action] = options
        return action

    return register


@command("--lake", *_SOURCE_OPTIONS)
def ingest(run: Invocation) -> None:
    """Ingest the station list, external bulk dataset and archive days missing from the lake."""
    ingestion.ingest(run.lake, run.sources())


@command("--lake", "--days", "--archives")
def backfill(run: Invocation) -> None:
    """Backfill only the listed archive days that are missing from the lake."""
    ingestion.backfill(run.lake, run.archives())


@command("--lake", "--curated", "--use-directory", "--drop-repeats")
def clean(run: Invocation) -> None:
    """Rebuild the curated table from the raw zone and report its integrity profiles."""
    curation.build_curated(
        run.lake, run.stations(), drop_repeats=run.options.drop_repeats
    )


@command("--lake", "--curated", "--results", "--status", "--names", "--sql")
def analyse(run: Invocation) -> None:
    """Write one CSV result per analysis of the curated table."""
    custom_analyses = (
        reporting.load_sql_analyses(run.spark, run.options.sql)
        if run.options.sql
        else {}
    )
    observations = run.lake.curated.read_partition(run.options.status)
    analysis_names = run.options.names or [*STANDARD_ANALYSES, *custom_analyses]
    reporting.run_analyses(
        observations,
        run.options.results or run.lake.results,
        analysis_names,
        CATALOG | custom_analyses,
    )


@command("--lake", "--results", "--to", "--names")
def export(run: Invocation) -> None:
    """Export each result as a single <name>.csv file."""
    results_dir = run.options.results or run.lake.results
    export_dir = run.options.to or run.lake.exports
    reporting.export_results(
        run.spark, results_dir, export_dir, run.options.names or STANDARD_ANALYSES
    )


@command("--lake", "--curated", *_SOURCE_OPTIONS, "--to")
def batch(run: Invocation) -> None:
    """Ingest, clean, analyse and export in one run."""
    run_batch(run.lake, run.sources(), run.options.to or run.lake.exports)


@command("--lake", "--use-directory")
def quarantine(run: Invocation) -> None:
    """Quarantine raw rows that fail validation, with their rejection reason."""
    lake, stations = run.lake, run.stations()
    curation.quarantine(lake, HISTORY, lake.history.read(), stations)
    curation.quarantine(lake, LIVE, lake.live.read(), stations)


@command("--lake", "--use-directory")
def curate_bulk(run: Invocation) -> None:
    """Clean the external bulk dataset into a separate curated table."""
    curation.curate_bulk(run.lake, run.lake.read_bulk(), run.stations())


@command("--lake", "--curated", "--use-directory", "--files")
def merge(run: Invocation) -> None:
    """Upsert raw live files into the curated table without rebuilding it."""
    raw_live = run.lake.live.read(run.options.files)
    stations = run.stations()
    # Record new files in the table's ledger first so a later live run does not append them again.
    curation.append_live_files(run.lake, stations, only=run.options.files)
    merge_live(run.lake.curated, LIVE.clean(raw_live, stations))


@command("--lake", "--file-bytes")
def compact(run: Invocation) -> None:
    """Compact raw live files added since the last run into a few files per event date."""
    compaction.compact_live(run.lake, run.options.file_bytes)


@command("--lake", "--cutoff", "--file-bytes", "--output")
def expire(run: Invocation) -> None:
    """Compact old raw live files and list the paths that are safe to delete."""
    _write_or_show(
        compaction.expire_live_files(
            run.lake, run.options.cutoff, run.options.file_bytes
        ),
        run.options.output,
    )


@command("--lake", "--days", "--archives", "--output")
def verify(run: Invocation) -> None:
    """Reconcile each listed day in the lake against its source archive, row by row."""
    _write_or_show(verify_days(run.lake, run.archives()), run.options.output)


@command("--lake", "--curated", "--documents")
def documents(run: Invocation) -> None:
    """Export one JSON document per station for a document store."""
    station_documents = build_station_documents(
        run.lake.curated.read_partition(), run.lake.read_stations()
    )
    export_documents(station_documents, run.options.documents or run.lake.documents)


@command("--lake", "--use-directory")
def totals(run: Invocation) -> None:
    """Incrementally update the monthly totals per station from unprocessed history files."""
    monthly_totals = MonthlyTotals(run.lake)
    monthly_totals.initialize(create_local_frame(run.spark, [], schemas.CURATED))
    monthly_totals.add_new_files(run.lake.history, run.stations())


@command("--lake", "--curated", "--since")
def summarise(run: Invocation) -> None:
    """Refresh the daily summaries and sketches, plus the capacity history unless --since is set."""
    observations = run.recent_observations()
    summaries.store_station_days(run.lake, observations)
    summaries.store_day_sketches(run.lake, observations)
    if not run.options.since:
        summaries.store_capacity_history(run.lake, observations)


@command("model", "--lake", "--curated", "--test-from")
def train(run: Invocation) -> None:
    """Train and save a next-hour forecast model, and report its metrics on the holdout period."""
    run.model.backtest(run.lake.curated.read(), run.options.test_from)


@command("model", "--lake", "--curated", "--since", "--output")
def forecast(run: Invocation) -> None:
    """Forecast the hour after each station's latest readings using a saved model."""
    _write_or_show(
        run.model.predict(next_hour_examples(run.recent_observations())),
        run.options.output,
    )


@command("--lake", "--pages", "--topic", "--poll-seconds", "--once")
def publish(run: Invocation) -> None:
    """Publish station events from ingested API pages to the topic."""
    _run_streaming_jobs(
        [
            producer.publish_job(
                run.pages(), run.topic, run.lake, run.options.poll_seconds
            )
        ],
        run.options.once,
    )


@command("--lake", "--topic", "--flush-rows", "--flush-seconds", "--once")
def consume(run: Invocation) -> None:
    """Consume messages from the topic and write them as raw live files."""
    messages = run.topic.read(in_order=False)
    job = consumer.landing_job(
        messages, run.lake, run.options.flush_rows, run.options.flush_seconds
    )
    _run_streaming_jobs([job], run.options.once)


@command(
    "--lake",
    "--curated",
    "--pages",
    "--topic",
    "--poll-seconds",
    "--drop-repeats",
    "--once",
)
def live(run: Invocation) -> None:
    """Run the live pipeline (publish, consume, clean) from API pages to the curated table."""
    stages = consumer.build_live_pipeline(
        run.pages(),
        run.stations(),
        run.topic,
        run.lake,
        run.options.poll_seconds,
        run.options.drop_repeats,
    )
    _run_streaming_jobs(stages, run.options.once)


@command("tables", "--lake", "--curated", "--topic", "--once")
def monitor(run: Invocation) -> None:
    """Keep serving tables up to date from the topic."""
    tables = [LIVE_TABLES[name](run.lake) for name in run.options.tables]
    _run_streaming_jobs(
        [table.job(run.topic.read(in_order=table.in_order)) for table in tables],
        run.options.once,
    )


@command("--lake", "--topic", "--once")
def directory(run: Invocation) -> None:
    """Keep the station directory up to date with positions and names from the topic."""
    station_directory = StationDirectory(run.lake)
    station_directory.initialize(run.stations())
    _run_streaming_jobs(
        [station_directory.job(run.topic.read(in_order=False))], run.options.once
    )


@command()
def queries(run: Invocation) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name:28}{query_fn.__doc__}")


@command("name", "--data", "--output")
def query(run: Invocation) -> None:
    """Run a named query on a data directory and show or write the result."""
    _write_or_show(
        named_queries()[run.options.name](run.spark, run.options.data),
        run.options.output,
    )


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        create_table(result, output_path)
    else:
        result.show(truncate=False)


def _run_streaming_jobs(jobs: Sequence[Job], once: bool) -> None:
    """Process available data if ``once`` is set; otherwise run until a job fails or SIGINT/SIGTERM is received."""
    if once:
        for job in jobs:
            job.catch_up()
        return
    shutdown_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_event.set())
    with running(jobs) as streams:
        while not shutdown_event.wait(1):
            for stream in streams:
                if error := stream.exception():
                    raise error
