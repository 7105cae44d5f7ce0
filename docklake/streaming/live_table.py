"""Base classes for the append-only and upsert tables that streaming jobs maintain in the serving zone."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from docklake.lake import Lake
from docklake.sinks.keyed import KeyedTable
from docklake.sinks.parquet import append_once, read_append_table
from docklake.sources.messages import events
from docklake.streaming.job import DEFAULT_INTERVAL_SECONDS, Batch, StreamJob


@dataclass(frozen=True)
class LiveTable(ABC):
    """A table maintained from the event topic. Its contents are independent of batch boundaries and restarts."""

    lake: Lake

    name: ClassVar[str]
    schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    # Whether the result depends on arrival order, in which case the topic must be read in order.
    in_order: ClassVar[bool] = False

    @property
    def path(self) -> str:
        """The table's path in the serving zone."""
        return self.lake.serving(self.name)

    def job(
        self, messages: DataFrame, interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    ) -> StreamJob:
        """Build the job that updates the table from a message stream."""
        checkpoint = self.lake.checkpoint(self.name)
        return StreamJob(
            self.prepare(messages),
            self.write,
            checkpoint,
            interval_seconds,
            self.output_mode,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Return the stream whose batches are passed to ``write``. Defaults to the valid events."""
        return events(messages)

    @abstractmethod
    def write(self, batch: Batch) -> None:
        """Write a batch to the table. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current contents."""


class AppendOnlyTable(LiveTable):
    """A live table whose rows are immutable once written."""

    def write(self, batch: Batch) -> None:
        """Append the batch's rows."""
        append_once(batch.rows, self.path, batch.token)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return read_append_table(self.lake.spark, self.path, self.schema)


class UpsertTable(LiveTable):
    """A live table with one current row per key, versioned by batch number."""

    keys: ClassVar[tuple[str, ...]]

    @property
    def table(self) -> KeyedTable:
        """The underlying keyed table."""
        return KeyedTable(self.lake.spark, self.path, self.schema, self.keys)

    def write(self, batch: Batch) -> None:
        """Upsert the batch's rows."""
        self.table.upsert(batch.rows, batch.number)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read()
