"""Shortage alerts, raised when a station is nearly empty and cleared when it reaches the recovery threshold."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions.measures import nearly_empty
from docklake.operators.frames import union_all
from docklake.operators.timeline import Timeline
from docklake.sinks.keyed import KeyedTable
from docklake.streaming.job import Batch, cached
from docklake.streaming.live_table import UpsertTable

# Hysteresis: the recovery threshold is above the alert threshold, so alerts don't flap for a station near the limit.
RECOVERED_BIKES = 3

_MIN_OFFSET = -(2**63)
_ALERT_PERIOD_SCHEMA = "station_id bigint, alerting boolean, since timestamp, latest_ts timestamp, event_count bigint"


class ShortageAlerts(UpsertTable):
    """Live table with one row per alert, inserted when it is raised and updated until it is cleared.

    Events are processed in offset order, skipping any whose timestamp isn't later than all previous ones. The
    per-station state machine is implemented with running maxima on a timeline, because a per-key stateful
    function would send all of a hot key's events through a single task.
    """

    name = "shortage_alerts"
    in_order = True
    keys = ("station_id", "raised_at")
    schema = "station_id bigint, raised_at timestamp, cleared_at timestamp, event_count bigint"

    def write(self, batch: Batch) -> None:
        """Update each station's alert state from the batch and upsert the affected alerts."""
        state_table = KeyedTable(
            self.lake.spark,
            self.lake.serving(f"{self.name}_state"),
            _ALERT_PERIOD_SCHEMA,
            ["station_id"],
        )
        with ExitStack() as stack:
            events = stack.enter_context(
                cached(batch.rows.select("station_id", "msg_offset", "ts_utc", "bikes"))
            )
            prior_state = state_table.read(before=batch.number).join(
                events.select("station_id").distinct(), "station_id"
            )
            in_order_events = stack.enter_context(
                cached(_filter_in_order_events(events, prior_state))
            )
            periods = stack.enter_context(cached(_build_alert_periods(in_order_events)))
            alerts = periods.withColumnsRenamed(
                {"since": "raised_at", "followed_at": "cleared_at"}
            )
            self.table.upsert(alerts.filter("alerting"), batch.number)
            state_table.upsert(
                periods.filter(F.col("followed_at").isNull()), batch.number
            )


def _filter_in_order_events(events: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Keep events with a later timestamp than all earlier arrivals for the station, retaining their timeline slices."""
    # Restore the prior state as a synthetic event that precedes the new ones and whose bike count reproduces it.
    seed_events = prior_state.select(
        "station_id",
        "since",
        F.lit(_MIN_OFFSET).alias("msg_offset"),
        F.col("latest_ts").alias("ts_utc"),
        F.when(F.col("alerting"), 0).otherwise(RECOVERED_BIKES).alias("bikes"),
        (F.col("event_count") - 1).alias("earlier_events"),
    )
    # Keep an event if it has the latest timestamp so far; the inverted offset breaks ties by earliest arrival.
    sort_key = F.struct("ts_utc", F.bitwise_not("msg_offset").alias("inverted_offset"))
    by_offset = Timeline.by_number(
        union_all([events, seed_events]), "station_id", "msg_offset"
    )
    return (
        by_offset.with_running(F.max, record=sort_key)
        .rows.filter(sort_key == F.col("record"))
        .drop("record")
    )


def _build_alert_periods(in_order_events: DataFrame) -> DataFrame:
    """Group each station's events into consecutive alerting and non-alerting periods."""
    ts = F.col("ts_utc")
    # In-order events increase in both timestamp and offset, so the offset slices can be reused for time ordering.
    signals = Timeline(in_order_events, "station_id", "ts_utc").with_running(
        F.max,
        ran_low=F.when(nearly_empty(), ts),
        recovered=F.when(F.col("bikes") >= RECOVERED_BIKES, ts),
    )
    is_alerting = F.coalesce(
        F.col("ran_low") > F.col("recovered"), F.col("ran_low").isNotNull()
    )
    periods = signals.with_columns(alerting=is_alerting).runs(
        "alerting", lowest=["since", "earlier_events"]
    )
    return periods.rows.select(
        "station_id",
        "alerting",
        F.coalesce("since", "started_at").alias("since"),
        F.col("ended_at").alias("latest_ts"),
        "followed_at",
        (F.col("readings") + F.coalesce("earlier_events", F.lit(0))).alias(
            "event_count"
        ),
    )
