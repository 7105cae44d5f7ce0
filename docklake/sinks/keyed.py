"""Keyed upserts on plain Parquet, with a cost proportional to the change set rather than the table size."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.operators.frames import create_local_frame
from docklake.schemas import column_names
from docklake.sinks.parquet import replace_table
from docklake.storage import Storage

COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each upsert writes its changes to a separate folder named after its 0-based version. Every
    ``snapshot_every`` versions a full snapshot is written instead, and readers merge only the subsequent
    changes into that snapshot. Rewriting a version overwrites it, so retries are idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 20

    def next_version(self) -> int:
        """Return the version after the last committed one, or 0 if the table doesn't exist."""
        storage = Storage(self.spark)

        def is_missing(version: int) -> bool:
            return not storage.exists(f"{self._folder(version)}/{COMMIT_MARKER}")

        # Versions are contiguous, so an exponential search finds the latest without a directory listing.
        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``."""
        latest = (self.next_version() if before is None else before) - 1
        if latest < 0:
            return create_local_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, _removed boolean, _version bigint"
        )
        snapshot_path, *change_paths = map(
            self._folder, range(latest - latest % self.snapshot_every, latest + 1)
        )
        df = reader.parquet(snapshot_path)
        if change_paths:
            df = self._apply(self._latest_per_key(reader.parquet(*change_paths)), to=df)
        return df.filter(~F.col("_removed")).select(column_names(self.schema))

    def upsert(
        self, df: DataFrame, version: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``remove``. Keys must be non-null and unique across both."""
        latest = self.next_version() - 1
        if version not in (latest, latest + 1):
            raise ValueError(
                f"{self.path} is at version {latest}; it can't take version {version}."
            )
        changes = df.select(column_names(self.schema)).withColumn(
            "_removed", F.lit(False)
        )
        if remove is not None:
            tombstones = remove.select(*self.keys).withColumn("_removed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if version > 0 and version % self.snapshot_every == 0:
            previous_df = self.read(before=version).withColumn("_removed", F.lit(False))
            changes = self._apply(changes, to=previous_df).filter(~F.col("_removed"))
        replace_table(
            changes.withColumn("_version", F.lit(version).cast("bigint")),
            self._folder(version),
        )
        Storage(self.spark).write_text(f"{self._folder(version)}/{COMMIT_MARKER}")

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:012d}-{'changes' if version % self.snapshot_every else 'snapshot'}"

    def _apply(self, changes: DataFrame, to: DataFrame) -> DataFrame:
        return to.join(changes, list(self.keys), "anti").unionByName(changes)

    def _latest_per_key(self, changes: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*changes.columns), "_version")
        return (
            changes.groupBy(*self.keys)
            .agg(latest_record.alias("latest"))
            .select("latest.*")
        )
