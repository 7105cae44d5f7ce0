"""Per-station timelines of readings, used as input to the time-series reports and sensor checks."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.operators.timeline import Timeline

STOCK_COLUMNS = ("bikes", "capacity")

# A reading is considered stale after this many seconds.
MAX_GAP_SECONDS = 3600

# A change of at least this many bikes within this interval is more likely truck rebalancing than rider activity.
REBALANCING_MIN_BIKES = 8
REBALANCING_MAX_SECONDS = 600


def build_station_timeline(
    observations: DataFrame, columns: Sequence[str] = STOCK_COLUMNS
) -> Timeline:
    """Build a per-station timeline of ``columns``, deduplicating timestamps to the row with the largest values."""
    return Timeline.by_time(
        observations.select("station_id", "ts_utc", *columns),
        "station_id",
        "ts_utc",
        columns,
    )


def build_delta_timeline(observations: DataFrame) -> Timeline:
    """Pair each station's consecutive readings, with the elapsed ``seconds`` and the ``change`` in bike count.

    Each delta is flagged ``by_truck``, ``by_riders``, or neither if the gap is too long to attribute it.
    """
    seconds = utc.seconds_between("previous_ts_utc", "ts_utc")
    change = F.col("bikes").cast("bigint") - F.col("previous_bikes")
    is_rebalancing = (seconds <= REBALANCING_MAX_SECONDS) & (
        F.abs(change) >= REBALANCING_MIN_BIKES
    )
    is_rider_activity = (seconds <= MAX_GAP_SECONDS) & ~is_rebalancing
    timeline = build_station_timeline(observations).with_previous(*STOCK_COLUMNS)
    timeline = replace(
        timeline, rows=timeline.rows.filter(F.col("previous_ts_utc").isNotNull())
    )
    return timeline.with_columns(
        seconds=seconds,
        change=change,
        by_truck=is_rebalancing,
        by_riders=is_rider_activity,
    )


def steps(observations: DataFrame) -> DataFrame:
    """Return the deltas from ``build_delta_timeline`` as a DataFrame."""
    return build_delta_timeline(observations).rows


def get_rider_deltas(observations: DataFrame) -> DataFrame:
    """Return the deltas attributed to riders, with the number of bikes ``taken`` and ``returned`` in each."""
    taken = F.greatest(-F.col("change"), F.lit(0))
    returned = F.greatest("change", F.lit(0))
    return (
        steps(observations)
        .filter("by_riders")
        .withColumns({"taken": taken, "returned": returned})
    )
