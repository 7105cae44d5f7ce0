"""Per-feed validation rules and conversions to the curated schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions.measures import in_service_area
from docklake.functions.text import parse_integer, parse_time
from docklake.operators.frames import compute_once
from docklake.operators.lookup import lookup_join
from docklake.operators.rules import Rules, count_failures, first_failure, passes_all
from docklake.schemas import CURATED_COLUMNS
from docklake.status import CLOSED, OPEN, OPERATIVE


@dataclass(frozen=True)
class FeedCleaner:
    """Converts and validates one feed. ``stations`` must have one ``lat`` and ``lon`` per ``station_id``."""

    name: str
    convert: Callable[[DataFrame], DataFrame]
    rules: Callable[[], Rules]

    def clean(self, raw: DataFrame, stations: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, in the curated schema. Duplicates are preserved."""
        return (
            self._candidates(raw, stations)
            .filter(passes_all(self.rules()))
            .select(CURATED_COLUMNS)
        )

    def rejects(self, raw: DataFrame, stations: DataFrame) -> DataFrame:
        """Return invalid rows in their raw form, with the first failed rule as ``reason``."""
        candidates = self._candidates(
            raw.withColumn("raw", F.struct(*raw.columns)), stations
        )
        with_reason = candidates.select(
            "raw.*", first_failure(self.rules()).alias("reason")
        )
        return with_reason.filter(F.col("reason").isNotNull())

    def recover(self, rejects: DataFrame, stations: DataFrame) -> DataFrame:
        """Revalidate unknown-station and out-of-area rejects against ``stations`` and return those that now pass."""
        return self.clean(
            rejects.filter(F.col("reason").isin("station_known", "area")), stations
        )

    def failure_counts(self, raw: DataFrame, stations: DataFrame) -> DataFrame:
        """Count the rows that fail each validation rule."""
        return count_failures(self._candidates(raw, stations), self.rules())

    def _candidates(self, raw: DataFrame, stations: DataFrame) -> DataFrame:
        return lookup_join(self.convert(raw), stations, ["station_id"], "left")


def _try_cast_count(column_name: str) -> Column:
    """Cast a raw 64-bit count to int. Overflow yields null instead of wrapping to a plausible value."""
    return F.col(column_name).try_cast("int")


def _normalize_status() -> Column:
    return F.upper(F.trim("status"))


def _is_within_capacity(column_name: str) -> Column:
    return F.col(column_name).between(0, F.col("capacity"))


def _convert_history(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "capacity": _try_cast_count("bike_stands"),
            "bikes": _try_cast_count("available_bikes"),
            "available_stands": _try_cast_count("available_bike_stands"),
            "ts_utc": F.col("last_update"),
            "status": _normalize_status(),
            "mechanical": F.lit(None).cast("int"),
            "ebike": F.lit(None).cast("int"),
            "tbin_utc": F.lit(None).cast("timestamp"),
        }
    )


def _with_snapshot_counts(df: DataFrame) -> DataFrame:
    with_int_counts = df.withColumns(
        {
            name: _try_cast_count(name)
            for name in ("capacity", "bikes", "mechanical", "ebike")
        }
    )
    return with_int_counts.withColumn(
        "available_stands", F.try_subtract("capacity", "bikes")
    )


def _convert_live(raw: DataFrame) -> DataFrame:
    parsed = compute_once(
        raw,
        station_id=parse_integer(F.col("station_id")),
        ts_utc=parse_time(F.col("ts_utc")),
        tbin_utc=parse_time(F.col("tbin_utc")),
    )
    return _with_snapshot_counts(parsed).withColumn(
        "status", F.lit(None).cast("string")
    )


def _convert_bulk(raw: DataFrame) -> DataFrame:
    status = F.when(_normalize_status() == OPERATIVE, OPEN).when(
        _normalize_status() == CLOSED, CLOSED
    )
    return _with_snapshot_counts(raw.drop("lat", "lon")).withColumn("status", status)


def _common_rules() -> dict[str, Column]:
    return {
        "station_id": F.col("station_id") > 0,
        "timestamp": F.col("ts_utc").isNotNull(),
        "station_known": F.col("lat").isNotNull(),
        "area": in_service_area(),
        "capacity": F.col("capacity") > 0,
    }


def _history_rules() -> Rules:
    return _common_rules() | {
        "bikes": _is_within_capacity("bikes"),
        "status": F.col("status").isin(OPEN, CLOSED),
    }


def _snapshot_rules() -> Rules:
    return _common_rules() | {
        "counts": _is_within_capacity("bikes")
        & _is_within_capacity("mechanical")
        & _is_within_capacity("ebike"),
        "sum": F.col("mechanical").cast("bigint") + F.col("ebike") == F.col("bikes"),
        "bin": F.col("tbin_utc").isNull() | (F.col("tbin_utc") <= F.col("ts_utc")),
    }


# Archive rows have a status but no breakdown into mechanical and electric bikes.
HISTORY = FeedCleaner("history_rows", _convert_history, _history_rules)

# Live events have string IDs and timestamps, counts by bike type, and no status.
LIVE = FeedCleaner("live_rows", _convert_live, _snapshot_rules)

# The external bulk dataset resembles live rows, but is typed and has an optional status mapped to OPEN or CLOSED.
BULK = FeedCleaner("bulk_snapshots", _convert_bulk, _snapshot_rules)


def clean_feeds(history: DataFrame, live: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean and union the history and live feeds to produce the rows of the curated table."""
    return HISTORY.clean(history, stations).unionByName(LIVE.clean(live, stations))


def deduplicate(observations: DataFrame) -> DataFrame:
    """Keep one input row per station and timestamp, with the original row count in ``copies``.

    Selects the row with the most bikes, breaking ties on the remaining columns, so the result is deterministic.
    """
    tiebreak_columns = [
        name
        for name in CURATED_COLUMNS
        if name not in ("station_id", "ts_utc", "bikes")
    ]
    return (
        observations.groupBy("station_id", "ts_utc")
        .agg(
            F.max(F.struct("bikes", *tiebreak_columns)).alias("kept"),
            F.count("*").alias("copies"),
        )
        .select("station_id", "ts_utc", "kept.*", "copies")
        .select(*CURATED_COLUMNS, "copies")
    )
