"""Live monitoring tables: latest station state, per-bin totals, feed health and occupancy anomalies.

Late events are never dropped, so no watermarks are used. State that grows only with the number of stations
or time windows lives in Spark's state store. State that grows with event volume is stored in tables
partitioned by hour, so each batch reads only the affected partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.measures import nearly_empty, occupancy_rate, percent
from docklake.operators.lookup import lookup_join
from docklake.operators.ranges import covering_filter
from docklake.schemas import column_names
from docklake.session import materialize
from docklake.sinks.parquet import append_once, read_append_table
from docklake.sources.messages import classify_messages, events
from docklake.streaming.job import Batch, cached
from docklake.streaming.live_table import AppendOnlyTable, UpsertTable

LATE_SECONDS = 600
BASELINE_MIN_ROWS = 10
ANOMALY_THRESHOLD_POINTS = 25

HOUR_COLUMN = "epoch_hour"


def _latest_event(*columns: str) -> Column:
    """Return an aggregate that selects the latest event by event time, breaking ties by highest offset."""
    return F.max(F.struct("ts_utc", "msg_offset", *columns)).alias("latest")


def _append_by_hour(df: DataFrame, path: str, batch: Batch) -> None:
    rebalanced_df = df.withColumn(HOUR_COLUMN, utc.epoch_hour("ts_utc")).hint(
        "rebalance", HOUR_COLUMN
    )
    append_once(rebalanced_df, path, batch.token, partition_by=[HOUR_COLUMN])


def _read_hour_partitions(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Read the hourly partitions that cover ``df``. The result may occasionally include other hours."""
    partition_filter = covering_filter(
        df, utc.epoch_hour("ts_utc"), F.col(HOUR_COLUMN).between
    )
    table_df = read_append_table(
        df.sparkSession, path, f"{schema}, {HOUR_COLUMN} bigint"
    )
    return table_df.filter(partition_filter).drop(HOUR_COLUMN)


class LatestState(UpsertTable):
    """The latest state of each station. Out-of-order events never overwrite newer state."""

    name = "latest_state"
    keys = ("station_id",)
    schema = (
        "station_id bigint, ts_utc timestamp, msg_offset bigint, "
        "bikes bigint, capacity bigint, available_stands bigint, status string"
    )
    output_mode = "update"

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Return the latest event for each station."""
        latest_df = (
            events(messages)
            .groupBy("station_id")
            .agg(_latest_event("bikes", "capacity", "status"))
        )
        available_stands = F.col("latest.capacity") - F.col("latest.bikes")
        return latest_df.select(
            "station_id", "latest.*", available_stands.alias("available_stands")
        )


class FeedHealth(UpsertTable):
    """Message volume, invalid message count and delivery delay per five-minute arrival window."""

    name = "feed_health"
    keys = ("window_start",)
    schema = (
        "window_start timestamp, messages bigint, unusable bigint, late_events bigint, "
        "avg_delay_seconds double, max_delay_seconds double"
    )
    output_mode = "update"

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Aggregate the health metrics for each window."""
        delay = F.when(F.col("is_event"), utc.seconds_between("ts_utc", "received_at"))
        return (
            classify_messages(messages)
            .groupBy(
                utc.floor_to("received_at", utc.FIVE_MINUTES).alias("window_start")
            )
            .agg(
                F.count("*").alias("messages"),
                F.count_if(~F.col("is_event")).alias("unusable"),
                F.count_if(delay > LATE_SECONDS).alias("late_events"),
                F.avg(delay).alias("avg_delay_seconds"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )


class DeduplicatedEvents(AppendOnlyTable):
    """Events deduplicated by station and event time, keeping the first to arrive."""

    name = "first_events"
    in_order = True
    schema = "station_id bigint, ts_utc timestamp, msg_offset bigint, bikes bigint, capacity bigint"

    def write(self, batch: Batch) -> None:
        """Deduplicate the batch and append the events that are not already in the table."""
        with cached(_deduplicate_events(batch.rows)) as deduped_df:
            existing_df = _read_hour_partitions(deduped_df, self.path, self.schema)
            _append_by_hour(
                deduped_df.join(existing_df, ["station_id", "ts_utc"], "anti"),
                self.path,
                batch,
            )

    def read(self) -> DataFrame:
        """Return all deduplicated events written so far."""
        return super().read().drop(HOUR_COLUMN)


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Keep the event with the lowest offset for each station and event time."""
    return events_df.groupBy("station_id", "ts_utc").agg(
        F.min("msg_offset").alias("msg_offset"),
        *(F.min_by(name, "msg_offset").alias(name) for name in ("bikes", "capacity")),
    )


class BinOccupancy(UpsertTable):
    """Network totals per five-minute bin, from each station's latest event in the bin. Late events update them."""

    name = "bin_occupancy"
    keys = ("bin_start",)
    schema = (
        "bin_start timestamp, event_count bigint, stations bigint, bikes bigint, capacity bigint, "
        "nearly_empty bigint, occupancy_rate double"
    )

    _STATION_BINS = (
        "bin_start timestamp, station_id bigint, event_count bigint, "
        "ts_utc timestamp, msg_offset bigint, bikes bigint, capacity bigint"
    )

    def write(self, batch: Batch) -> None:
        """Append the batch's partial aggregates per station and bin, then recompute the affected bins."""
        path = self.lake.serving(f"{self.name}_stations")
        binned_df = batch.rows.withColumns(
            {
                "bin_start": utc.floor_to("ts_utc", utc.FIVE_MINUTES),
                "event_count": F.lit(1),
            }
        )
        with cached(self._per_station(binned_df)) as batch_agg_df:
            _append_by_hour(batch_agg_df, path, batch)
            affected_bins_df = batch_agg_df.select("bin_start").distinct()
            stored_agg_df = lookup_join(
                _read_hour_partitions(batch_agg_df, path, self._STATION_BINS),
                affected_bins_df,
                ["bin_start"],
                "semi",
            )
            # try_sum returns null on 64-bit overflow, so one extreme value can't permanently block the stream.
            totals_df = (
                self._per_station(stored_agg_df)
                .groupBy("bin_start")
                .agg(
                    F.sum("event_count").alias("event_count"),
                    F.count("*").alias("stations"),
                    F.try_sum("bikes").alias("bikes"),
                    F.try_sum("capacity").alias("capacity"),
                    F.count_if(nearly_empty()).alias("nearly_empty"),
                )
            )
            self.table.upsert(
                totals_df.withColumn("occupancy_rate", percent("bikes", "capacity")),
                batch.number,
            )

    @staticmethod
    def _per_station(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("bin_start", "station_id")
            .agg(
                F.sum("event_count").alias("event_count"),
                _latest_event("bikes", "capacity"),
            )
            .select("bin_start", "station_id", "event_count", "latest.*")
        )


def compute_occupancy_baselines(history_df: DataFrame) -> DataFrame:
    """Compute ``usual_rate`` as an integer percentage for each station and hour of day with enough history."""
    return (
        history_df.groupBy("station_id", utc.hour_of_day("ts_utc").alias("hour"))
        .agg(
            F.round(occupancy_rate()).try_cast("bigint").alias("usual_rate"),
            ((F.count("*") >= BASELINE_MIN_ROWS) & (F.sum("capacity") > 0)).alias(
                "is_known"
            ),
        )
        .filter("is_known")
        .drop("is_known")
    )


@dataclass(frozen=True)
class OccupancyAnomalies(AppendOnlyTable):
    """Events whose occupancy deviates from their station's hourly baseline by more than the threshold.

    Baselines are computed at job startup from the open observations in ``history``, falling back to
    those in the lake's curated table.
    """

    history: DataFrame | None = None

    name = "unusual_levels"
    schema = "msg_offset bigint, station_id bigint, ts_utc timestamp, occupancy_rate bigint, usual_rate bigint"

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Return the anomalous events."""
        history_df = (
            self.lake.curated.read_partition() if self.history is None else self.history
        )
        baselines_df = materialize(compute_occupancy_baselines(history_df))
        rate = F.round(percent("bikes", "capacity")).try_cast("bigint")
        occupancy_df = events(messages).withColumns(
            {"hour": utc.hour_of_day("ts_utc"), "occupancy_rate": rate}
        )
        return (
            lookup_join(occupancy_df, baselines_df, ["station_id", "hour"])
            .filter(
                F.abs(F.col("occupancy_rate") - F.col("usual_rate"))
                > ANOMALY_THRESHOLD_POINTS
            )
            .select(column_names(self.schema))
        )
