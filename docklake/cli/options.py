"""Shared CLI option definitions and helpers that resolve them to a lake, topic and sources."""

import argparse
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from docklake import schemas
from docklake.cleaning.stations import prepare_stations
from docklake.lake import Lake
from docklake.models.next_hour import NextHourModel, ShortageRisk, StockForecast
from docklake.plans import compaction, ingestion, reporting
from docklake.plans.directory import StationDirectory
from docklake.registry import named_queries
from docklake.session import get_session, materialize
from docklake.sources.external import read_external
from docklake.sources.tables import stream_files
from docklake.status import OPEN
from docklake.streaming import consumer, monitors, producer
from docklake.streaming.alerts import ShortageAlerts
from docklake.streaming.job import DEFAULT_INTERVAL_SECONDS
from docklake.streaming.sessions import ReportingSessions
from docklake.streaming.topics import Topic, open_topic

MODELS = {model.name: model for model in (StockForecast, ShortageRisk)}

LIVE_TABLES = {
    table.name: table
    for table in (
        monitors.LatestState,
        monitors.FeedHealth,
        monitors.DeduplicatedEvents,
        monitors.BinOccupancy,
        monitors.OccupancyAnomalies,
        ShortageAlerts,
        ReportingSessions,
    )
}


def utc_midnight(day: str) -> datetime:
    """Parse a yyyy-MM-dd date as midnight UTC."""
    return datetime.combine(date.fromisoformat(day), time(), UTC)


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--curated": {"help": "the curated table, if it isn't the lake's own"},
    "--use-directory": {
        "action": "store_true",
        "help": "place stations by the directory, not the landed list",
    },
    "--stations": {"required": True, "help": "the operator's station list, in Parquet"},
    "--bulk": {"required": True, "help": "the outside data set, in Parquet"},
    "--days": {
        "required": True,
        "help": "Parquet list of archive_date and source_folder to backfill",
    },
    "--archives": {
        "required": True,
        "help": "the folder that each source_folder is relative to",
    },
    "--drop-repeats": {
        "action": "store_true",
        "help": "keep one row per station and time",
    },
    "--cutoff": {
        "type": utc_time,
        "required": True,
        "help": "files that end before this ISO time are old",
    },
    "--status": {
        "default": OPEN,
        "help": "the partition to analyse (default: %(default)s)",
    },
    "--names": {
        "nargs": "+",
        "help": "the analyses (default: the seven standard ones)",
    },
    "--sql": {
        "help": f"a folder of further analyses, as <name>.sql on the view {reporting.VIEW_NAME}"
    },
    "--results": {"help": "the folder of CSV results (default: in the lake)"},
    "--to": {"help": "the export folder (default: in the lake)"},
    "--documents": {
        "help": "the folder of JSON documents, which is replaced (default: in the lake)"
    },
    "--files": {"nargs": "+", "help": "names of raw live files (default: all)"},
    "--file-bytes": {
        "type": int,
        "default": compaction.DEFAULT_FILE_BYTES,
        "help": "target size of a file",
    },
    "--since": {
        "type": utc_midnight,
        "help": "the first day to read, as yyyy-MM-dd (default: all days)",
    },
    "--test-from": {
        "type": utc_midnight,
        "required": True,
        "help": "the first day held out, as yyyy-MM-dd",
    },
    "--pages": {
        "required": True,
        "help": "the folder in which API pages are landed, in Parquet",
    },
    "--topic": {"help": "kafka://<servers>/<name> or a folder (default: in the lake)"},
    "--poll-seconds": {
        "type": float,
        "default": producer.POLL_INTERVAL_SECONDS,
        "help": "time between polls",
    },
    "--flush-rows": {
        "type": int,
        "default": consumer.DEFAULT_FLUSH_ROWS,
        "help": "most rows in a raw file",
    },
    "--flush-seconds": {
        "type": float,
        "default": DEFAULT_INTERVAL_SECONDS,
        "help": "time between writes",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then end"},
    "--data": {
        "required": True,
        "help": "the data folder, with one <table>.parquet per input",
    },
    "--output": {
        "help": "a new Parquet table for the result (default: show its first rows)"
    },
    "tables": {
        "nargs": "+",
        "choices": list(LIVE_TABLES),
        "help": "the serving tables",
    },
    "model": {"choices": list(MODELS), "help": "the model"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "a query that 'docklake queries' lists",
    },
}


@dataclass(frozen=True)
class Invocation:
    """Context for a subcommand run: its parsed options and the resources they resolve to."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The lazily initialized Spark session."""
        return get_session(f"docklake-{self.options.command}")

    @property
    def lake(self) -> Lake:
        """The data lake rooted at ``--lake``."""
        return Lake(
            self.spark,
            self.options.lake.rstrip("/"),
            curated_path=vars(self.options).get("curated"),
        )

    @property
    def topic(self) -> Topic:
        """The event topic."""
        return open_topic(self.spark, self.options.topic or self.lake.topic)

    @property
    def model(self) -> NextHourModel:
        """The selected model, configured with its storage path in the lake."""
        return MODELS[self.options.model](
            self.spark, self.lake.model(self.options.model)
        )

    def stations(self) -> DataFrame:
        """Materialize a snapshot of the current station dimension."""
        if vars(self.options).get("use_directory"):
            return materialize(StationDirectory(self.lake).positions())
        return materialize(prepare_stations(self.lake.read_stations()))

    def recent_observations(self) -> DataFrame:
        """Read curated observations, starting from ``--since`` (inclusive) if set."""
        df = self.lake.curated.read()
        return (
            df.filter(df["ts_utc"] >= self.options.since) if self.options.since else df
        )

    def pages(self) -> DataFrame:
        """Read the landed API pages as a stream."""
        return stream_files(self.spark, self.options.pages, schemas.API_PAGES)

    def archives(self) -> dict[date, str]:
        """Map each backfill date to its archive directory."""
        days_df = self.spark.read.schema(schemas.ARCHIVE_DAYS).parquet(
            self.options.days
        )
        return ingestion.archive_folders(days_df, self.options.archives)

    def sources(self) -> ingestion.Sources:
        """Return the station, bulk and archive sources to ingest."""
        return ingestion.Sources(
            stations=read_external(self.spark, self.options.stations),
            bulk=read_external(
                self.spark, self.options.bulk, time_columns=("ts_utc", "tbin_utc")
            ),
            archives=self.archives(),
        )
