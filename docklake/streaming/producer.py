"""Producer that converts polled API pages into one JSON event per station record, keyed by station."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import utc, variant
from docklake.lake import Lake
from docklake.operators.frames import compute_once
from docklake.operators.rules import first_failure
from docklake.sinks.parquet import append_once
from docklake.sources.pages import decode_pages
from docklake.status import CLOSED, OPERATIVE
from docklake.streaming.job import Batch, StreamJob, cached
from docklake.streaming.topics import Topic

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = utc.FIVE_MINUTES
EVENT_SCHEMA = (
    "ts_utc string, tbin_utc string, station_id bigint, bikes bigint, capacity bigint, mechanical bigint, "
    "ebike bigint, status string, lat double, lon double, name string, "
    "temp_C double, precip_mm double, wind_mps double"
)
REJECTS_TABLE = "api_records"
REJECTS_SCHEMA = "page_id bigint, record_no int, reason string, content string"

# Maps each integer event field to its source field in the API record.
INTEGER_FIELDS = {
    "station_id": "stationcode",
    "bikes": "numbikesavailable",
    "capacity": "capacity",
    "mechanical": "mechanical",
    "ebike": "ebike",
}
# A variant field is SQL null only when missing, which distinguishes a missing field from a JSON null.
RECORD_TYPE = (
    "struct<stationcode variant, numbikesavailable variant, capacity variant, mechanical variant, ebike variant, "
    "is_renting string, name string, coordonnees_geo struct<lat variant, lon variant>>"
)
# The API's is_renting value for a station in service.
RENTING = "OUI"
# The API provides no weather data, but topic consumers expect these fields.
WEATHER_FIELDS = ("temp_C", "precip_mm", "wind_mps")


def _build_event_struct(fields: Column) -> Column:
    def parse_integer(name: str) -> Column:
        return F.when(fields[name].isNull(), 0).otherwise(
            variant.as_integer(fields[name])
        )

    def parse_coordinate(name: str) -> Column:
        return F.nullif(variant.as_number(fields["coordonnees_geo"][name]), F.lit(0.0))

    return F.struct(
        "ts_utc",
        "tbin_utc",
        *(parse_integer(source).alias(name) for name, source in INTEGER_FIELDS.items()),
        F.when(fields["is_renting"] == RENTING, OPERATIVE)
        .otherwise(CLOSED)
        .alias("status"),
        parse_coordinate("lat").alias("lat"),
        parse_coordinate("lon").alias("lon"),
        fields["name"].alias("name"),
        *(F.lit(None).cast("double").alias(name) for name in WEATHER_FIELDS),
    )


def to_messages(pages: DataFrame) -> DataFrame:
    """Return one row per record or invalid page, with ``msg_key`` and ``msg_value`` or a rejection ``reason``.

    Missing counts default to 0. A null or unparseable count rejects only the record that contains it.
    """
    page_error = F.coalesce(
        "page_fault", F.when(F.col("results").isNull(), "no_results")
    )
    parsed_pages_df = decode_pages(pages).select(
        "page_id",
        "results",
        page_error.alias("page_fault"),
        F.when(page_error.isNotNull(), F.col("body")).alias("body"),
        utc.format_seconds("polled_at").alias("ts_utc"),
        utc.format_seconds(utc.floor_to("polled_at", utc.FIVE_MINUTES)).alias(
            "tbin_utc"
        ),
    )
    records_df = (
        parsed_pages_df.select(
            "*", F.posexplode_outer("results").alias("record_no", "record")
        )
        .drop("results")
        .filter(F.col("record_no").isNotNull() | F.col("page_fault").isNotNull())
    )

    record = F.col("record")
    fields = F.col("fields")
    event = F.col("event")
    decoded_df = compute_once(
        compute_once(records_df, fields=record.try_cast(RECORD_TYPE)),
        event=_build_event_struct(fields),
    )
    rules = {"not_object": fields.isNotNull()}
    rules |= {
        source: event[name].isNotNull() for name, source in INTEGER_FIELDS.items()
    }
    validated_df = decoded_df.withColumn(
        "reason", F.coalesce("page_fault", first_failure(rules))
    )
    is_valid = F.col("reason").isNull()
    return validated_df.select(
        "page_id",
        "record_no",
        "reason",
        F.when(~is_valid, F.coalesce("body", F.to_json(record))).alias("content"),
        F.when(is_valid, event["station_id"].cast("string")).alias("msg_key"),
        F.when(is_valid, F.to_json(event, {"ignoreNullFields": "false"})).alias(
            "msg_value"
        ),
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records and pages from the output of ``to_messages``."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("msg_key", "msg_value")


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse published messages into the message key and one lowercase-named column per event field."""
    events_df = messages.withColumn(
        "event", F.from_json("msg_value", EVENT_SCHEMA)
    ).select("msg_key", "event.*")
    return events_df.toDF(*(name.lower() for name in events_df.columns))


def publish_job(
    pages: DataFrame,
    topic: Topic,
    lake: Lake,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamJob:
    """Build a job that publishes events from a page stream and quarantines rejected records and pages."""

    def write_batch(batch: Batch) -> None:
        # A backlog spans several polls. Sorting publishes them in order and balances decoding across tasks.
        with cached(
            to_messages(batch.rows.orderBy("polled_at", "page_id"))
        ) as validated_df:
            accepted_df = validated_df.filter(F.col("reason").isNull())
            topic.publish(accepted_df, batch)
            total_count, rejected_count = validated_df.agg(
                F.count("*"), F.count("reason")
            ).first()
            if rejected_count:
                append_once(
                    rejected(validated_df), lake.quarantine(REJECTS_TABLE), batch.token
                )
        log.info(
            "Batch %d: published %d events, rejected %d",
            batch.number,
            total_count - rejected_count,
            rejected_count,
        )

    return StreamJob(pages, write_batch, lake.checkpoint("publish"), interval_seconds)
