"""A ledger of the raw files ingested into a table, used to prevent duplicate ingestion."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docklake.operators.frames import create_local_frame
from docklake.sinks.keyed import KeyedTable

FILE_NAME_SCHEMA = "file_name string"


def create_file_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_name`` column from the given names."""
    return create_local_frame(
        spark, ({"file_name": name} for name in names), FILE_NAME_SCHEMA
    )


@dataclass(frozen=True)
class FileLedger:
    """A versioned log of ingested file names. Versions start at 0, and only the latest can be rewritten."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, FILE_NAME_SCHEMA, ["file_name"])

    def next_version(self) -> int:
        """Return the next version, which equals the number of committed versions."""
        return self._table.next_version()

    def read(self, before: int) -> DataFrame:
        """Read every ``file_name`` recorded prior to version ``before``."""
        return self._table.read(before)

    def unseen(self, files: DataFrame, before: int) -> set[str]:
        """Return the names in ``files`` not recorded prior to version ``before``. Only these reach the driver."""
        return {
            row.file_name
            for row in files.join(self.read(before), "file_name", "anti").collect()
        }

    def record(self, files: DataFrame, version: int) -> None:
        """Record the names in ``files``, which must be distinct, under ``version``."""
        self._table.upsert(files.hint("rebalance"), version)
