"""Consumer jobs that land the event topic in the raw zone and clean events as they arrive."""

from functools import partial

from pyspark.sql import DataFrame

from docklake import schemas
from docklake.cleaning.feeds import LIVE
from docklake.lake import Lake
from docklake.plans.curation import append_live_files
from docklake.sinks.parquet import append_once, write_once
from docklake.sources.messages import dead_letters, live_rows, decode_payload
from docklake.sources.raw import LIVE_PATTERN
from docklake.storage import Storage
from docklake.streaming.job import (
    DEFAULT_INTERVAL_SECONDS,
    Batch,
    Job,
    PeriodicJob,
    StreamJob,
    cached,
)
from docklake.streaming.producer import POLL_INTERVAL_SECONDS, publish_job
from docklake.streaming.topics import Topic

DEFAULT_FLUSH_ROWS = 1000
DEAD_LETTER_TABLE = "messages"
DEAD_LETTER_SCHEMA = f"{schemas.MESSAGES}, reason string"


def landing_job(
    messages: DataFrame,
    lake: Lake,
    flush_rows: int = DEFAULT_FLUSH_ROWS,
    flush_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamJob:
    """Build a job that lands JSON object messages as raw live rows and quarantines the rest.

    Every ``flush_seconds``, all pending messages are written as one raw file: a folder of part files with at most
    ``flush_rows`` rows each. The limit applies per part file, not per batch, so it doesn't restrict throughput.
    """

    def write_batch(batch: Batch) -> None:
        with cached(decode_payload(batch.rows)) as decoded:
            write_once(
                live_rows(decoded),
                f"{lake.live.folder}/{LIVE_PATTERN.replace('*', batch.token)}",
                flush_rows,
            )
            append_once(
                dead_letters(decoded), lake.quarantine(DEAD_LETTER_TABLE), batch.token
            )

    return StreamJob(messages, write_batch, lake.checkpoint("land"), flush_seconds)


def dead_letter_job(messages: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that only quarantines malformed messages, for a lake that cleans the topic directly."""

    def write_batch(batch: Batch) -> None:
        append_once(batch.rows, lake.quarantine(DEAD_LETTER_TABLE), batch.token)

    return StreamJob(
        dead_letters(decode_payload(messages)),
        write_batch,
        lake.checkpoint("dead_letters"),
    )


def cleaning_job(
    raw: DataFrame,
    stations: DataFrame,
    lake: Lake,
    drop_repeats_within: str | None = None,
) -> StreamJob:
    """Build a job that cleans a stream of raw live rows with the batch rules and appends them to the curated table.

    Use this for a lake without a raw live feed; otherwise use ``build_live_pipeline``, whose rows survive a rebuild.
    Duplicate and late rows are kept by default. Setting ``drop_repeats_within``, e.g. to "2 hours", deduplicates
    by station and timestamp, and drops rows that arrive behind that watermark to keep the state small.
    """
    Storage(lake.spark).make_folder(lake.curated.path)
    cleaned = LIVE.clean(raw, stations)
    if drop_repeats_within:
        watermarked = cleaned.withWatermark("ts_utc", drop_repeats_within)
        cleaned = watermarked.dropDuplicatesWithinWatermark(["station_id", "ts_utc"])
    return StreamJob(
        cleaned,
        lambda batch: lake.curated.append(batch.rows, batch.token),
        lake.checkpoint("clean"),
    )


def build_live_pipeline(
    pages: DataFrame,
    stations: DataFrame,
    topic: Topic,
    lake: Lake,
    poll_seconds: float = POLL_INTERVAL_SECONDS,
    drop_repeats: bool = False,
) -> list[Job]:
    """Build the jobs from API pages to curated rows, in order. Each has its own checkpoint and can run independently.

    The last job shares its processed-file log with the batch clean job, so neither reprocesses a cleaned raw file.
    """
    clean_files = partial(append_live_files, lake, stations, drop_repeats=drop_repeats)
    return [
        publish_job(pages, topic, lake, poll_seconds),
        landing_job(topic.read(in_order=False), lake),
        PeriodicJob(lake.spark, clean_files, lake.checkpoint("clean_files")),
    ]
