"""The station directory: the station dimension, kept up to date from live events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.lake import Lake
from docklake.sinks.keyed import KeyedTable
from docklake.sources.messages import extract_station_reports
from docklake.streaming.job import StreamJob

NAME = "station_directory"
SCHEMA = (
    "station_id bigint, lat double, lon double, name string, "
    "updated_at timestamp, msg_offset bigint, outcome string"
)


@dataclass(frozen=True)
class StationDirectory:
    """Each station's position and name, and the ``outcome`` of its latest update.

    The outcome is 'unseen' before the first update, then 'new', 'confirmed' or 'moved'.
    """

    lake: Lake

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.lake.spark, self.lake.serving(NAME), SCHEMA, ["station_id"]
        )

    def read(self) -> DataFrame:
        """Return the current directory."""
        return self._table.read().drop("msg_offset")

    def positions(self) -> DataFrame:
        """Return the directory as a station dimension for cleaning."""
        return self._table.read().select("station_id", "lat", "lon")

    def initialize(self, stations: DataFrame) -> None:
        """Seed the directory from the prepared station dimension, unless it already exists."""
        if self._table.next_version() == 0:
            seed_rows = stations.withColumn("outcome", F.lit("unseen"))
            self._table.upsert(
                self._table.read().unionByName(seed_rows, allowMissingColumns=True),
                version=0,
            )

    def update(self, messages: DataFrame) -> None:
        """Upsert each station's latest report if it is newer than the stored row, so replays are idempotent."""
        latest_report = F.max(F.struct("ts_utc", "msg_offset", "lat", "lon", "name"))
        latest_by_station = (
            extract_station_reports(messages)
            .groupBy("station_id")
            .agg(latest_report.alias("report"))
        )
        report = F.col("report")
        is_newer = (
            F.col("updated_at").isNull()
            | (report["ts_utc"] > F.col("updated_at"))
            | (
                (report["ts_utc"] == F.col("updated_at"))
                & (report["msg_offset"] > F.col("msg_offset"))
            )
        )
        same_position = (report["lat"] == F.col("lat")) & (
            report["lon"] == F.col("lon")
        )
        outcome = (
            F.when(F.col("outcome").isNull(), "new")
            .when(same_position, "confirmed")
            .otherwise("moved")
        )
        changes = (
            latest_by_station.join(self._table.read(), "station_id", "left")
            .filter(is_newer)
            .select("station_id", "report.*", outcome.alias("outcome"))
            .withColumnRenamed("ts_utc", "updated_at")
        )
        self._table.upsert(changes, self._table.next_version())

    def job(self, messages: DataFrame) -> StreamJob:
        """Return the streaming job that updates the directory from ``messages``."""
        return StreamJob(
            messages, lambda batch: self.update(batch.rows), self.lake.checkpoint(NAME)
        )
