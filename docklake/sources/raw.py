"""Reader for raw zone feeds: Parquet files selected by a file name pattern."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.operators.frames import create_local_frame, union_all
from docklake.operators.lookup import lookup_join
from docklake.sinks.compact import CompactTable
from docklake.sinks.ledger import create_file_names_df
from docklake.storage import Storage, escape_glob

# Patterns for the raw files that jobs read. They exclude temporary files and accidental copies.
HISTORY_PATTERN = "history_*.parquet"
LIVE_PATTERN = "live_*.parquet"

PART_PATTERN = "part-*"
# A short IN list lets Parquet skip row groups. Longer lists use a join to keep the query plan small.
MAX_NAMES_IN_FILTER = 1000


def file_name_matches(pattern: str) -> Column:
    """Return a predicate matching the full ``file_name`` against a pattern whose only wildcard is ``*``."""
    return F.col("file_name").like(
        re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%")
    )


def _path_segment(from_end: int) -> Column:
    """Extract a segment of the row's source file path: 1 is the file name, 2 is its parent folder."""
    # The path is URL-encoded, except that plus signs are literal.
    encoded = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -from_end), "/", 1
    )
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True)
class RawFeed:
    """The raw files of one feed. Each is a single Parquet file or a Spark-written folder of part files.

    ``packed`` optionally points to a table migrated from a legacy lake, containing the rows of additional raw
    files with their ``file_name``. It is read in place and never modified. Files already compacted are
    read from ``compact``, whether or not the originals still exist.

    Each instance caches its view of storage, so results stay consistent while new files arrive.
    """

    spark: SparkSession
    folder: str
    schema: str
    pattern: str
    packed: str | None = None
    compact: CompactTable | None = None

    @cached_property
    def _compact_runs(self) -> int:
        return self.compact.ledger.next_version() if self.compact else 0

    @cached_property
    def _listing(self) -> list[str]:
        return Storage(self.spark).find_complete(self.folder, self.pattern)

    def files(self) -> DataFrame:
        """Return the ``file_name`` of every complete matching raw file, including compacted and packed files."""
        name_dfs = [
            create_file_names_df(self.spark, self._listing),
            self._compacted_files(),
        ]
        return union_all(
            [*name_dfs, self._read_packed().select("file_name")]
        ).distinct()

    def retired_paths(self) -> DataFrame:
        """Return the ``path`` of each file in the folder that has been compacted and is no longer read."""
        retired_df = create_file_names_df(self.spark, self._listing).join(
            self._compacted_files(), "file_name", "semi"
        )
        return retired_df.select(
            F.concat(F.lit(f"{self.folder}/"), "file_name").alias("path")
        )

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read all ``files``, or those named in ``only``, with each row's source ``file_name``.

        Other files are never opened, so a partially written file can't fail the read.
        """
        return self.read_uncompacted(only).unionByName(self.read_compacted(only))

    def read_compacted(self, only: Collection[str] | None = None) -> DataFrame:
        """Return the subset of ``read`` stored in the compact table."""
        if not self._compact_runs:
            return self._no_rows()
        return self._of_files(
            self.compact.read(self._compact_runs).drop("event_date"), only
        )

    def read_uncompacted(self, only: Collection[str] | None = None) -> DataFrame:
        """Return the subset of ``read`` that hasn't been compacted yet."""
        names = (
            set(self._listing)
            if only is None
            else set(self._listing).intersection(only)
        )
        packed_df = self._of_files(self._read_packed(), only)
        if self._compact_runs:
            names = self.compact.ledger.unseen(
                create_file_names_df(self.spark, names), before=self._compact_runs
            )
            packed_df = (
                lookup_join(packed_df, self._compacted_files(), ["file_name"], "anti")
                if self.packed
                else packed_df
            )
        return self._read_entries(names).unionByName(packed_df)

    def _compacted_files(self) -> DataFrame:
        return (
            self.compact.ledger.read(self._compact_runs)
            if self.compact
            else create_file_names_df(self.spark, [])
        )

    def _of_files(self, rows: DataFrame, names: Collection[str] | None) -> DataFrame:
        if names is None:
            return rows
        if len(names) <= MAX_NAMES_IN_FILTER:
            return rows.filter(F.col("file_name").isin(list(names)))
        return lookup_join(
            rows, create_file_names_df(self.spark, names), ["file_name"], "semi"
        )

    def _no_rows(self) -> DataFrame:
        return create_local_frame(self.spark, [], f"{self.schema}, file_name string")

    def _read_entries(self, names: Collection[str]) -> DataFrame:
        if not names:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option(
            "pathGlobFilter", f"{{{self.pattern},{PART_PATTERN}}}"
        )
        df = reader.parquet(
            *(escape_glob(f"{self.folder}/{name}") for name in sorted(names))
        )
        raw_file = F.when(
            file_name_matches(PART_PATTERN), _path_segment(from_end=2)
        ).otherwise(F.col("file_name"))
        return df.withColumn("file_name", _path_segment(from_end=1)).withColumn(
            "file_name", raw_file
        )

    def _read_packed(self) -> DataFrame:
        if not self.packed:
            return self._no_rows()
        reader = self.spark.read.schema(f"{self.schema}, file_name string")
        return reader.parquet(self.packed).filter(file_name_matches(self.pattern))
