"""Directory layout of the data lake."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake import schemas
from docklake.session import configure, new_scratch_path
from docklake.sinks.compact import CompactTable
from docklake.sinks.curated import CuratedTable
from docklake.sources.raw import HISTORY_PATTERN, LIVE_PATTERN, RawFeed
from docklake.sources.tables import table_path


def history_file_name(day: date) -> str:
    """Return the raw file name for an archive date."""
    return HISTORY_PATTERN.replace("*", day.isoformat())


@dataclass(frozen=True)
class Lake:
    """Paths and tables that jobs read and write. ``root`` is any path that Spark can write to.

    ``packed_history`` and ``packed_live`` point to raw tables from a previous lake, which are treated
    as ingested without being copied. ``curated_path`` overrides the location of the curated table.
    """

    spark: SparkSession
    root: str
    packed_history: str | None = None
    packed_live: str | None = None
    curated_path: str | None = None

    @property
    def raw_stations(self) -> str:
        """The path to the operator's raw station list."""
        return f"{self.root}/raw/stations"

    @property
    def raw_bulk(self) -> str:
        """The path to the external dataset with weather data, stored outside both feeds so cleaning skips it."""
        return f"{self.root}/raw/bulk"

    @property
    def history(self) -> RawFeed:
        """The raw feed of ingested daily archives."""
        path = f"{self.root}/raw/history"
        return RawFeed(
            self.spark, path, schemas.RAW_HISTORY, HISTORY_PATTERN, self.packed_history
        )

    @property
    def topic(self) -> str:
        """The directory of the file-based event topic, used in place of a broker."""
        return f"{self.root}/topic"

    @property
    def live(self) -> RawFeed:
        """The raw feed of micro-batches ingested from the event topic."""
        path = f"{self.root}/raw/live"
        return RawFeed(
            self.spark,
            path,
            schemas.RAW_LIVE,
            LIVE_PATTERN,
            self.packed_live,
            self.compact_live,
        )

    @property
    def compact_live(self) -> CompactTable:
        """Older micro-batches, compacted into large files by event date. Included in ``live``."""
        return CompactTable(
            self.spark, f"{self.root}/raw/live_compact", schemas.RAW_LIVE
        )

    @property
    def curated(self) -> CuratedTable:
        """Cleaned observations from both feeds. The table name lets named queries use its parent as a data directory."""
        return CuratedTable(
            self.spark,
            self.curated_path or table_path(f"{self.root}/curated", "observations"),
        )

    @property
    def curated_bulk(self) -> CuratedTable:
        """The external dataset, conformed to the curated schema."""
        return CuratedTable(
            self.spark, table_path(f"{self.root}/curated/bulk", "observations")
        )

    @property
    def results(self) -> str:
        """The results directory, with one CSV subdirectory per analysis."""
        return f"{self.root}/curated/analysis"

    @property
    def exports(self) -> str:
        """The default output directory for single-file CSV exports."""
        return f"{self.root}/exports"

    @property
    def documents(self) -> str:
        """The default output directory for station documents."""
        return f"{self.root}/documents"

    def serving(self, name: str) -> str:
        """Return the path to a derived table in the serving layer."""
        return f"{self.root}/serving/{name}"

    def model(self, name: str) -> str:
        """Return the path to a saved model."""
        return f"{self.root}/models/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path to a quarantine table, which retains rejected records for repair."""
        return f"{self.root}/quarantine/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{name}"

    def read_stations(self) -> DataFrame:
        """Read the raw station list."""
        return self.spark.read.schema(schemas.STATION_EXPORT).parquet(self.raw_stations)

    def read_history_days(self, days: Iterable[date]) -> DataFrame:
        """Read raw history for the given dates and add an ``archive_date`` column."""
        archive_date = F.regexp_substr("file_name", F.lit(r"\d{4}-\d\d-\d\d")).try_cast(
            "date"
        )
        history_df = self.history.read(only=set(map(history_file_name, days)))
        return history_df.select(archive_date.alias("archive_date"), "*").drop(
            "file_name"
        )

    def read_bulk(self) -> DataFrame:
        """Read the raw external dataset."""
        return self.spark.read.schema(schemas.BULK_SNAPSHOTS).parquet(self.raw_bulk)


def create_lake(spark: SparkSession, raw_rows_from: str | None = None) -> Lake:
    """Create a lake in the session's shared scratch directory, optionally backed by a data directory's raw tables."""
    root = new_scratch_path(configure(spark), "lake")
    if raw_rows_from is None:
        return Lake(spark, root)
    return Lake(
        spark,
        root,
        table_path(raw_rows_from, "history_rows"),
        table_path(raw_rows_from, "live_rows"),
    )
