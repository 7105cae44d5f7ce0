"""Sessionize station events into periods of continuous reporting. Gaps mean the terminal was offline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.operators.lookup import lookup_join
from docklake.streaming.job import Batch, cached
from docklake.streaming.live_table import UpsertTable

SESSION_GAP_SECONDS = 900


def _session_aggregates(
    start_col: str, end_col: str, event_count: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("started_at"),
        F.max(end_col).alias("last_seen_at"),
        event_count.alias("event_count"),
    ]


class ReportingSessions(UpsertTable):
    """One row per station and session, including open sessions.

    Arbitrarily late events are counted and may merge two sessions. Spark's built-in session windows
    don't support this because they emit a session only after the watermark has closed it.
    """

    name = "reporting_sessions"
    keys = ("station_id", "started_at")
    schema = "station_id bigint, started_at timestamp, last_seen_at timestamp, event_count bigint"

    def write(self, batch: Batch) -> None:
        """Upsert the sessions that received new events and delete those merged into another session."""
        # Events in the same gap-sized time bucket share a session, so pre-aggregate to reduce rows for hot keys.
        buckets = batch.rows.groupBy(
            "station_id", utc.floor_to("ts_utc", SESSION_GAP_SECONDS).alias("block")
        )
        with cached(
            buckets.agg(*_session_aggregates("ts_utc", "ts_utc", F.count("*")))
        ) as incoming_df:
            existing_df = _find_mergeable_sessions(
                self.table.read(before=batch.number), incoming_df
            )
            with cached(
                _with_session_start(
                    incoming_df.unionByName(existing_df, allowMissingColumns=True)
                )
            ) as intervals_df:
                sessions_df = intervals_df.groupBy("station_id", "session_start").agg(
                    *_session_aggregates(
                        "started_at", "last_seen_at", F.sum("event_count")
                    ),
                    F.count("block").alias("new_blocks")
                )
                superseded_df = intervals_df.filter(
                    F.col("block").isNull()
                    & (F.col("started_at") > F.col("session_start"))
                )
                self.table.upsert(
                    sessions_df.filter("new_blocks > 0"),
                    batch.number,
                    remove=superseded_df,
                )


def _find_mergeable_sessions(
    sessions_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the sessions within one session gap of the time range of their station's incoming events."""
    bounds_df = incoming_df.groupBy("station_id").agg(
        utc.plus_seconds(F.min("started_at"), -SESSION_GAP_SECONDS).alias("earliest"),
        utc.plus_seconds(F.max("last_seen_at"), SESSION_GAP_SECONDS).alias("latest"),
    )
    overlaps_bounds = (F.col("last_seen_at") >= F.col("earliest")) & (
        F.col("started_at") <= F.col("latest")
    )
    return (
        lookup_join(sessions_df, bounds_df, ["station_id"])
        .filter(overlaps_bounds)
        .select(sessions_df.columns)
    )


def _with_session_start(intervals_df: DataFrame) -> DataFrame:
    """Assign each event interval to a session by adding ``session_start``. Intervals may overlap."""
    station_window = Window.partitionBy("station_id").orderBy("started_at")
    prev_max_end = F.max("last_seen_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        utc.seconds_between(prev_max_end, "started_at") > SESSION_GAP_SECONDS,
        F.lit(True),
    )
    boundaries_df = intervals_df.withColumn(
        "session_start", F.when(is_new_session, F.col("started_at"))
    )
    return boundaries_df.withColumn(
        "session_start", F.max("session_start").over(station_window)
    )
