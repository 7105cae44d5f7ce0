"""Queries that run the streaming jobs over all available input in a data directory.

Each job runs in a new lake, and the query returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from docklake import schemas
from docklake.cleaning.queries import prepare_stations
from docklake.lake import create_lake
from docklake.sinks.parquet import read_append_table
from docklake.sources.messages import live_rows, decode_payload
from docklake.sources.tables import read_open_observations, read_table, stream_table
from docklake.streaming import consumer, monitors, producer
from docklake.streaming.alerts import ShortageAlerts
from docklake.streaming.live_table import LiveTable
from docklake.streaming.sessions import ReportingSessions
from docklake.streaming.topics import FolderTopic


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "status_messages")


def _catch_up_and_read(table: LiveTable, data_dir: str) -> DataFrame:
    table.job(
        stream_table(
            table.lake.spark, data_dir, "status_messages", in_order=table.in_order
        )
    ).catch_up()
    return table.read()


def publish_station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the API pages and decode the published events."""
    lake = create_lake(spark)
    producer.publish_job(
        stream_table(spark, data_dir, "api_pages"), FolderTopic(spark, lake.topic), lake
    ).catch_up()
    return producer.decode_events(
        read_append_table(spark, lake.topic, schemas.MESSAGES)
    )


def rejected_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and records the producer would reject, with reasons, without publishing anything."""
    return producer.rejected(
        producer.to_messages(read_table(spark, data_dir, "api_pages"))
    )


def land_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer on the topic's messages and return the raw live rows."""
    lake = create_lake(spark)
    consumer.landing_job(_stream_messages(spark, data_dir), lake).catch_up()
    return lake.live.read().drop("file_name")


def live_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline from API pages through the topic and raw zone to the curated table."""
    lake = create_lake(spark)
    pages = stream_table(spark, data_dir, "api_pages")
    stations = prepare_stations(spark, data_dir)
    for stage in consumer.build_live_pipeline(
        pages, stations, FolderTopic(spark, lake.topic), lake
    ):
        stage.catch_up()
    return lake.curated.read()


def stream_clean_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the topic's messages and write them directly to the curated table."""
    lake = create_lake(spark)
    raw_df = live_rows(decode_payload(_stream_messages(spark, data_dir)))
    consumer.cleaning_job(raw_df, prepare_stations(spark, data_dir), lake).catch_up()
    return lake.curated.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages that aren't JSON objects to the dead-letter table, with a rejection reason."""
    lake = create_lake(spark)
    consumer.dead_letter_job(_stream_messages(spark, data_dir), lake).catch_up()
    return read_append_table(
        spark, lake.quarantine(consumer.DEAD_LETTER_TABLE), consumer.DEAD_LETTER_SCHEMA
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by station and event time, keeping the first to arrive."""
    return _catch_up_and_read(monitors.DeduplicatedEvents(create_lake(spark)), data_dir)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest state of each station."""
    return _catch_up_and_read(monitors.LatestState(create_lake(spark)), data_dir)


def stream_bin_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network totals for each five-minute bin."""
    return _catch_up_and_read(monitors.BinOccupancy(create_lake(spark)), data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume, invalid message count and delivery delay per five-minute arrival window."""
    return _catch_up_and_read(monitors.FeedHealth(create_lake(spark)), data_dir)


def stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear alerts for nearly empty stations."""
    return _catch_up_and_read(ShortageAlerts(create_lake(spark)), data_dir)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's events into periods of continuous reporting."""
    return _catch_up_and_read(ReportingSessions(create_lake(spark)), data_dir)


def stream_unusual_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag occupancy anomalies against station baselines computed from the open observations."""
    history_df = read_open_observations(spark, data_dir)
    return _catch_up_and_read(
        monitors.OccupancyAnomalies(create_lake(spark), history_df), data_dir
    )
