"""Decoders for event topic messages, supporting both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake import schemas
from docklake.functions import variant
from docklake.functions.measures import in_service_area, is_valid_stock
from docklake.functions.text import is_blank, parse_integer, parse_time
from docklake.operators.frames import compute_once
from docklake.operators.strict_json import is_json, with_json_object


def decode_payload(messages: DataFrame) -> DataFrame:
    """Parse each JSON object value into a ``payload`` struct of the seven raw live fields.

    ``msg_value`` is set to null for parsed messages to keep the result small enough to cache.
    """
    decoded_df = with_json_object(messages, "msg_value", schemas.RAW_LIVE, "payload")
    return decoded_df.withColumn(
        "msg_value", F.when(F.col("payload").isNull(), F.col("msg_value"))
    )


def live_rows(decoded_df: DataFrame) -> DataFrame:
    """Extract unvalidated raw live rows from ``decode_payload`` output. IDs and timestamps remain strings."""
    fields = [f"payload.{name}" for name in schemas.column_names(schemas.RAW_LIVE)]
    return decoded_df.filter(F.col("payload").isNotNull()).select(fields)


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return undecodable messages unchanged, with a ``reason``: 'null_value', 'blank', 'not_object' or 'malformed'."""
    value = F.col("msg_value")
    reason = (
        F.when(value.isNull(), "null_value")
        .when(is_blank(value), "blank")
        .when(is_json("msg_value"), "not_object")
        .otherwise("malformed")
    )
    rejected_df = decoded_df.filter(F.col("payload").isNull())
    return rejected_df.select(
        *schemas.column_names(schemas.MESSAGES), reason.alias("reason")
    )


def _with_station_and_time(messages: DataFrame, fields: str) -> DataFrame:
    """Decode ``fields`` into ``payload``, parse ``station_id`` and ``ts_utc``, and flag whether both are valid."""
    decoded_df = with_json_object(
        messages, "msg_value", f"station_id string, ts_utc string, {fields}", "payload"
    )
    parsed_df = compute_once(
        decoded_df,
        station_id=parse_integer(F.col("payload.station_id")),
        ts_utc=parse_time(F.col("payload.ts_utc")),
    )
    return parsed_df.withColumn(
        "identified", (F.col("station_id") > 0) & F.col("ts_utc").isNotNull()
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's reading and set ``is_event`` if its station ID, timestamp and stock are valid."""
    return (
        _with_station_and_time(
            messages, "bikes bigint, capacity bigint, status variant"
        )
        .select("*", "payload.bikes", "payload.capacity")
        .select(
            "msg_offset",
            "received_at",
            "station_id",
            "ts_utc",
            "bikes",
            "capacity",
            variant.as_string(F.col("payload.status")).alias("status"),
            (F.col("identified") & is_valid_stock()).eqNullSafe(True).alias("is_event"),
        )
    )


def events(messages: DataFrame) -> DataFrame:
    """Return the valid readings parsed from ``messages``."""
    return classify_messages(messages).filter("is_event").drop("is_event")


def extract_station_reports(messages: DataFrame) -> DataFrame:
    """Extract the reported name and coordinates from messages for stations within the service area."""
    return (
        _with_station_and_time(messages, "lat double, lon double, name variant")
        .filter("identified")
        .select(
            "station_id",
            "ts_utc",
            "msg_offset",
            "payload.lat",
            "payload.lon",
            variant.as_string(F.col("payload.name")).alias("name"),
        )
        .filter(in_service_area())
    )
