"""Streaming job runners, with continuous and catch-up (``availableNow``) execution."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its rows, ``number`` and ``token`` are stable across retries.

    Batch numbers start at 0 for each checkpoint. Tokens are also unique across checkpoints, so multiple
    jobs can append to the same table.
    """

    rows: DataFrame
    number: int
    token: str


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` writer.

    Spark commits a batch to the checkpoint only after ``write`` returns, and replays it if the query stops
    before the commit. Every writer used here is idempotent (it skips or overwrites a replayed batch),
    which gives exactly-once semantics.
    """

    stream: DataFrame
    write: Callable[[Batch], None]
    checkpoint: str
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    output_mode: str = "append"

    def start(self) -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per interval."""
        interval = f"{round(self.interval_seconds * 1000)} milliseconds"
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then return."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        def write_batch(rows: DataFrame, batch_id: int) -> None:
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.write(Batch(rows, batch_id, f"{batch_id:010d}_{query_id}"))

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )
        return writer.option("checkpointLocation", self.checkpoint)


@dataclass(frozen=True)
class PeriodicJob:
    """A recurring action that tracks its own progress and runs through the same interface as ``StreamJob``."""

    spark: SparkSession
    action: Callable[[], object]
    checkpoint: str
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS

    def start(self) -> StreamingQuery:
        """Run the action in the background, once per interval."""
        rate_stream = self.spark.readStream.format("rate").load()
        return StreamJob(
            rate_stream, lambda _: self.action(), self.checkpoint, self.interval_seconds
        ).start()

    def catch_up(self) -> None:
        """Run the action once."""
        self.action()


Job = StreamJob | PeriodicJob


@contextmanager
def running(jobs: Sequence[Job]) -> Iterator[list[StreamingQuery]]:
    """Run jobs in the background for the duration of a ``with`` block.

    On a clean exit, each job drains its backlog in order, so downstream stages also process the data
    flushed by upstream stages.
    """
    queries = []
    try:
        for job in jobs:
            queries.append(job.start())
        yield queries
    finally:
        for query in queries:
            query.stop()
    for job in jobs:
        job.catch_up()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse within a ``with`` block, and unpersist it on exit."""
    try:
        # Materialize up front, or branches of the same plan race to fill the cache and each compute the rows.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
