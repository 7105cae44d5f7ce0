"""Tests that streaming results are independent of micro-batch boundaries, restarts and retries."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docklake import schemas
from docklake.cleaning.queries import prepare_stations
from docklake.operators.frames import create_local_frame
from docklake.sinks.parquet import read_append_table
from docklake.sources.messages import live_rows, decode_payload
from docklake.sources.sql import PAGES
from docklake.sources.tables import (
    BATCH_BYTES_SETTING,
    read_open_observations,
    table_path,
)
from docklake.streaming import consumer, monitors, producer, queries, sql, topics
from docklake.streaming.alerts import ShortageAlerts
from docklake.streaming.job import StreamJob, running
from docklake.streaming.sessions import ReportingSessions
from tests.builders import (
    api_record,
    format_timestamp,
    timestamp_at,
    event,
    messages,
    page,
    session_settings,
    write_parquet,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture
def topic(spark, lake):
    return topics.FolderTopic(spark, lake.topic)


def write_to_topic(topic, rows):
    write_parquet(
        f"{topic.path}/from{rows[0]['msg_offset']}.parquet", rows, schemas.MESSAGES
    )


def crash_before_checkpoint(job):
    """Fail a job between the batch write and the checkpoint commit, so the next run replays the batch."""

    def write_then_crash(batch):
        job.write(batch)
        raise OSError("simulated crash")

    with pytest.raises(Exception, match="simulated crash"):
        StreamJob(
            job.stream, write_then_crash, job.checkpoint, output_mode=job.output_mode
        ).catch_up()


@pytest.fixture
def replay(topic, awkward_dir):
    """Feed the edge-case messages to a job in three chunks, with a restart after each and a crash in the second."""
    message_rows = pq.read_table(table_path(awkward_dir, "status_messages")).to_pylist()

    def run(job):
        for index, chunk in enumerate(
            [message_rows[:200], message_rows[200:450], message_rows[450:]]
        ):
            write_to_topic(topic, chunk)
            if index == 1:
                crash_before_checkpoint(job)
            job.catch_up()

    return run


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (monitors.LatestState, sql.STREAM_LATEST_STATE),
        (monitors.FeedHealth, sql.STREAM_FEED_HEALTH),
        (monitors.DeduplicatedEvents, sql.STREAM_DEDUP_EVENTS),
        (monitors.BinOccupancy, sql.STREAM_BIN_OCCUPANCY),
        (ShortageAlerts, sql.STREAM_SHORTAGE_ALERTS),
        (ReportingSessions, sql.STREAM_REPORTING_SESSIONS),
    ],
    ids=lambda value: getattr(value, "name", "sql"),
)
def test_live_table_survives_restarts_and_retries(
    spark, lake, topic, replay, awkward_dir, kind, expected
):
    table = kind(lake)
    with session_settings(spark, {"spark.docklake.timeline.busyRows": 5}):
        replay(table.job(topic.read()))
    assert_matches_sql(table.read(), awkward_dir, expected)


def test_occupancy_anomalies_survive_restarts_and_retries(
    spark, lake, topic, replay, awkward_dir
):
    table = monitors.OccupancyAnomalies(
        lake, read_open_observations(spark, awkward_dir)
    )
    replay(table.job(topic.read()))
    assert_matches_sql(table.read(), awkward_dir, sql.STREAM_UNUSUAL_LEVELS)


def test_consumer_lands_or_quarantines_each_message_exactly_once(
    spark, lake, topic, replay, awkward_dir
):
    replay(consumer.landing_job(topic.read(), lake, flush_rows=100))
    assert_matches_sql(
        lake.live.read().drop("file_name"), awkward_dir, sql.LAND_EVENT_STREAM
    )
    dead_letters_df = read_append_table(
        spark, lake.quarantine(consumer.DEAD_LETTER_TABLE), consumer.DEAD_LETTER_SCHEMA
    )
    assert_matches_sql(dead_letters_df, awkward_dir, sql.STREAM_DEAD_LETTERS)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(lake.live.folder).glob("live_*/part-*")
        )
        == 100
    )


def test_stream_cleaning_matches_batch_cleaning(
    spark, lake, topic, replay, awkward_dir
):
    replay(
        consumer.cleaning_job(
            live_rows(decode_payload(topic.read())),
            prepare_stations(spark, awkward_dir),
            lake,
        )
    )
    assert_matches_sql(lake.curated.read(), awkward_dir, sql.STREAM_CLEAN_LIVE)


def test_cleaning_can_deduplicate_within_watermark(lake, topic, stations):
    job = consumer.cleaning_job(
        live_rows(decode_payload(topic.read())),
        stations,
        lake,
        drop_repeats_within="1 hour",
    )
    for offset, events in [
        (0, [event(1), event(1), event(2)]),
        (10, [event(1), event(1, 60)]),
    ]:
        write_to_topic(topic, messages(events, offset))
        job.catch_up()
    assert_same_rows(
        lake.curated.read().select("station_id", "ts_utc"),
        [(1, timestamp_at()), (1, timestamp_at(60)), (2, timestamp_at())],
    )


def test_alert_is_inserted_when_raised_and_updated_when_cleared(lake, topic):
    alerts = ShortageAlerts(lake)
    write_to_topic(
        topic,
        messages([event(1, 0, bikes=2), event(1, 60, bikes=1), event(1, 120, bikes=2)]),
    )
    alerts.job(topic.read()).catch_up()
    assert_same_rows(alerts.read(), [(1, timestamp_at(60), None, 2)])
    late_events = [event(1, 90, bikes=9), event(1, 120, bikes=9)]
    write_to_topic(
        topic,
        messages([*late_events, event(1, 180, bikes=2), event(1, 240, bikes=3)], 10),
    )
    alerts.job(topic.read()).catch_up()
    assert_same_rows(alerts.read(), [(1, timestamp_at(60), timestamp_at(240), 3)])


def test_late_event_merges_two_sessions(lake, topic):
    sessions = ReportingSessions(lake)
    write_to_topic(topic, messages([event(1, 0), event(1, 1800)]))
    sessions.job(topic.read()).catch_up()
    assert sessions.read().count() == 2
    write_to_topic(topic, messages([event(1, 900), event(1, -10)], 10))
    sessions.job(topic.read()).catch_up()
    assert_same_rows(sessions.read(), [(1, timestamp_at(-10), timestamp_at(1800), 4)])


def test_new_event_writes_only_affected_session(spark, lake, topic):
    sessions = ReportingSessions(lake)
    for offset, event_times in [(0, range(0, 500_000, 1000)), (1000, [499_900])]:
        write_to_topic(
            topic, messages((event(1, seconds) for seconds in event_times), offset)
        )
        sessions.job(topic.read()).catch_up()
    assert sessions.read().count() == 500
    assert spark.read.parquet(f"{sessions.path}/*1-changes").count() == 1


def test_backlog_is_processed_in_bounded_batches_with_same_result(
    spark, lake, topic, awkward_dir
):
    message_rows = pq.read_table(table_path(awkward_dir, "status_messages")).to_pylist()
    for chunk in (message_rows[400:], message_rows[:200], message_rows[200:400]):
        write_to_topic(topic, chunk)
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        consumer.landing_job(topic.read(in_order=False), lake).catch_up()
        for table in (
            sessions := ReportingSessions(lake),
            deduplicated_events := monitors.DeduplicatedEvents(lake),
        ):
            table.job(topic.read(in_order=table.in_order)).catch_up()
    assert lake.live.files().count() == 3
    assert_matches_sql(
        lake.live.read().drop("file_name"), awkward_dir, sql.LAND_EVENT_STREAM
    )
    assert_matches_sql(sessions.read(), awkward_dir, sql.STREAM_REPORTING_SESSIONS)
    assert_matches_sql(deduplicated_events.read(), awkward_dir, sql.STREAM_DEDUP_EVENTS)


@pytest.fixture
def pages(spark, tmp_path):
    """Return a streaming DataFrame of API pages and a function that writes pages to its source folder."""
    folder = tmp_path / "pages"
    folder.mkdir()

    def write_pages(*rows):
        write_parquet(folder / f"{rows[0]['page_id']}.parquet", rows, schemas.API_PAGES)

    return spark.readStream.schema(schemas.API_PAGES).parquet(str(folder)), write_pages


def test_producer_publishes_valid_events_once_and_quarantines_invalid_input(
    spark, lake, topic, pages, caplog
):
    stream, write_pages = pages
    # The malformed records and pages are synthetic test data.
    write_pages(
        page(
            1,
            [
                api_record(stationcode=" 007", is_renting="NON"),
                api_record(ebike=None),
                5,
            ],
            polled_at=timestamp_at(599.9),
        ),
        page(
            2,
            '{"results": [{"stationcode": 2, "extra": 1, "extra": 2}]}',
            polled_at=timestamp_at(0),
        ),
        page(3, [api_record()], http_status=503),
        page(4, "<html>"),
        page(5, "{}"),
        page(6, []),
    )
    job = producer.publish_job(stream, topic, lake)
    crash_before_checkpoint(job)
    with caplog.at_level(logging.INFO, "docklake"):
        job.catch_up()

    first, second = (
        read_append_table(spark, topic.path, schemas.MESSAGES)
        .orderBy("msg_offset")
        .collect()
    )
    assert (first.msg_key, second.msg_key) == ("2", "7")
    assert json.loads(second.msg_value) == {
        **{
            "ts_utc": format_timestamp(timestamp_at(599)),
            "tbin_utc": format_timestamp(timestamp_at(300)),
            "station_id": 7,
            "status": "CLOSED",
        },
        **{
            "bikes": 5,
            "capacity": 20,
            "mechanical": 3,
            "ebike": 2,
            "lat": 48.5,
            "lon": 2.25,
            "name": "Stop 1",
        },
        **dict.fromkeys(("temp_C", "precip_mm", "wind_mps")),
    }
    rejects_df = read_append_table(
        spark, lake.quarantine(producer.REJECTS_TABLE), producer.REJECTS_SCHEMA
    )
    bad_records = [(1, 1, "ebike"), (1, 2, "not_object")]
    bad_pages = [
        (3, None, "http_error"),
        (4, None, "bad_body"),
        (5, None, "no_results"),
    ]
    assert_same_rows(rejects_df.drop("content"), bad_records + bad_pages)
    assert "published 2 events, rejected 5" in caplog.text


def test_each_record_in_valid_page_is_published_or_rejected(spark, awkward_dir):
    rejects = queries.rejected_api_records(spark, awkward_dir).collect()
    records_by_page = dict(
        collect_rows(run_sql(awkward_dir, f"SELECT page_id, results FROM {PAGES}"))
    )
    published_count = run_sql(awkward_dir, sql.PUBLISH_STATION_EVENTS).num_rows

    bad_pages = {row.page_id for row in rejects if row.record_no is None}
    assert bad_pages == {
        page_id for page_id, results in records_by_page.items() if results is None
    }
    bad_records = [row for row in rejects if row.record_no is not None]
    assert (
        len(bad_records)
        == sum(len(results or ()) for results in records_by_page.values())
        - published_count
    )
    assert all(
        json.loads(row.content)
        == json.loads(records_by_page[row.page_id][row.record_no])
        for row in bad_records
    )


def test_live_pipeline_flushes_pending_data_on_shutdown(lake, topic, pages, stations):
    stream, write_pages = pages
    write_pages(page(1, [api_record()]))
    with running(
        consumer.build_live_pipeline(stream, stations, topic, lake, poll_seconds=3600)
    ) as streaming_queries:
        assert not streaming_queries[0].awaitTermination(2)
        write_pages(page(2, [api_record(stationcode="2"), api_record(stationcode="3")]))
    assert not any(query.isActive for query in streaming_queries)
    assert_same_rows(
        lake.curated.read().select("station_id", "status"), [(1, None), (2, None)]
    )


def test_messages_convert_to_and_from_kafka_records(spark):
    assert topics.open_topic(spark, "kafka://a:1,b:1/events") == topics.KafkaTopic(
        spark, "a:1,b:1", "events"
    )
    record = {
        "key": b"7",
        "value": "é".encode(),
        "partition": 1,
        "offset": 3,
        "timestamp": timestamp_at(),
    }
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = topics.from_kafka_records(
        create_local_frame(spark, [record], kafka_schema)
    )
    assert messages_df.columns == schemas.column_names(schemas.MESSAGES)
    assert_same_rows(messages_df, [(2**47 + 3, timestamp_at(), "7", "é")])
    assert topics.to_kafka_records(messages_df).first().asDict() == {
        "key": "7",
        "value": "é",
    }
