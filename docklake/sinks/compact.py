"""Small-file compaction for a raw feed: rows are rewritten unchanged into a few large files per event date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.sinks.ledger import FileLedger
from docklake.sinks.parquet import read_append_table, replace_table


@dataclass(frozen=True)
class CompactTable:
    """Compacted raw rows with their source ``file_name`` and ``event_date``.

    Each run writes a new partition and leaves earlier ones unchanged. A run commits when the ledger records its
    raw files, which is also when readers start skipping those files, so a failure cannot lose or duplicate rows.
    """

    spark: SparkSession
    path: str
    raw_schema: str

    @property
    def ledger(self) -> FileLedger:
        """The ledger of compacted raw files, versioned by run number."""
        return FileLedger(self.spark, f"{self.path}/_files")

    def read(self, num_runs: int | None = None) -> DataFrame:
        """Read the rows of all committed runs, or of the first ``num_runs`` runs."""
        num_runs = self.ledger.next_version() if num_runs is None else num_runs
        df = read_append_table(
            self.spark,
            self.path,
            f"{self.raw_schema}, file_name string, run int, event_date date",
        )
        return df.filter(F.col("run") < num_runs).drop("run")

    def add(self, rows: DataFrame, files: DataFrame) -> None:
        """Write ``rows``, verify each file's expected row ``count``, then commit ``files`` to the ledger."""
        run_id = self.ledger.next_version()
        written_counts = (
            replace_table(rows, f"{self.path}/run={run_id}", ["event_date"])
            .groupBy("file_name")
            .count()
        )
        if mismatch := files.join(
            written_counts, ["file_name", "count"], "anti"
        ).first():
            raise RuntimeError(
                f"{self.path} didn't receive exactly the rows of {mismatch.file_name}."
            )
        self.ledger.record(files, run_id)
