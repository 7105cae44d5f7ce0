"""Kafka and file-based implementations of the event topic. Both expose the same message schema."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake import schemas
from docklake.sinks.parquet import append_once
from docklake.sources.tables import stream_files
from docklake.storage import Storage
from docklake.streaming.job import Batch

KAFKA_SCHEME = "kafka://"
# Larger backlogs are split into multiple batches to limit reprocessing after a restart.
KAFKA_BATCH_MESSAGES = 100_000_000
KAFKA_OFFSET_BITS = 47


class Topic(Protocol):
    """A log of keyed messages whose offsets increase in arrival order for each key."""

    def read(self, *, in_order: bool = True) -> DataFrame:
        """Stream all messages. With ``in_order``, per-key offset order is preserved across batches."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish the ``msg_key`` and ``msg_value`` rows derived from a batch."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, packing partition and offset into a unique ``msg_offset``."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), KAFKA_OFFSET_BITS)
            + F.col("offset")
        ).alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector. Retried batches are republished."""

    spark: SparkSession
    servers: str
    name: str

    def read(self, *, in_order: bool = True) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": KAFKA_BATCH_MESSAGES,
            # Split a hot key's Kafka partition across multiple tasks to reduce skew.
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish messages with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports only a single producer."""

    spark: SparkSession
    path: str

    # Offset layout: batch number in the high bits, then Spark's row ID (10 task bits and 33 row bits).
    _TASK_BITS = 10
    _ROW_BITS = 33

    def read(self, *, in_order: bool = True) -> DataFrame:
        """Stream all messages from the beginning of the topic."""
        Storage(self.spark).make_folder(self.path)
        return stream_files(self.spark, self.path, schemas.MESSAGES, in_order=in_order)

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Append messages exactly once, preserving their order."""
        base_offset = batch.number << (self._TASK_BITS + self._ROW_BITS)
        records_df = messages.coalesce(1 << self._TASK_BITS).select(
            (F.monotonically_increasing_id() + base_offset).alias("msg_offset"),
            F.current_timestamp().alias("received_at"),
            "msg_key",
            "msg_value",
        )
        append_once(records_df, self.path, batch.token)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://<servers>/<name>``, or a ``FolderTopic`` for any other URI or path."""
    if uri.startswith(KAFKA_SCHEME):
        servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, uri)
