"""The curated observations table, partitioned by status."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake import schemas
from docklake.sinks import parquet
from docklake.sinks.ledger import FileLedger, create_file_names_df
from docklake.status import OPEN
from docklake.storage import Storage, escape_glob

LIVE_PARTITION = "status=__HIVE_DEFAULT_PARTITION__"
FILES_TOKEN_PREFIX = "files_"
ESCAPE_MARKER = "_"


def _escape_partition_value(status: Column) -> Column:
    """Escape empty statuses, which Spark writes to the null partition, and any that start with the escape marker."""
    return F.when(
        (status == "") | status.startswith(ESCAPE_MARKER),
        F.concat(F.lit(ESCAPE_MARKER), status),
    ).otherwise(status)


def _to_storage_format(df: DataFrame) -> DataFrame:
    return df.select(schemas.CURATED_COLUMNS).withColumn(
        "status", _escape_partition_value(F.col("status"))
    )


@dataclass(frozen=True)
class CuratedTable:
    """Cleaned observations. History rows are OPEN or CLOSED; live rows are stored in the null partition.

    A ledger tracks the ingested raw live files. Rebuilds and appends both maintain it, so they can be
    interleaved in any order. An interrupted rebuild blocks reads and appends.
    """

    spark: SparkSession
    path: str

    @property
    def _ledger(self) -> FileLedger:
        return FileLedger(self.spark, f"{self.path}/_live_files")

    def _require_finished(self) -> None:
        if Storage(self.spark).is_unfinished(self.path):
            raise RuntimeError(
                f"The last rebuild of {self.path} hasn't finished. If it was stopped, run it again."
            )

    def _stored(self) -> DataFrame:
        self._require_finished()
        return self.spark.read.schema(schemas.CURATED).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows, unescaping the status values."""
        status = F.col("status")
        unescaped_status = F.when(
            status.startswith(ESCAPE_MARKER), F.substr(status, F.lit(2))
        ).otherwise(status)
        return self._stored().withColumn("status", unescaped_status)

    def read_partition(self, status: str = OPEN) -> DataFrame:
        """Read one status partition, dropping the ``status`` column."""
        return (
            self._stored()
            .filter(F.col("status") == _escape_partition_value(F.lit(status)))
            .drop("status")
        )

    def read_live(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the null-status partition, optionally limited to ``files``, adding each row's source ``file`` name."""
        if files is None:
            df = self._stored().filter(F.col("status").isNull())
        else:
            paths = (
                escape_glob(f"{self.path}/{LIVE_PARTITION}/{name}") for name in files
            )
            df = self.spark.read.schema(schemas.CURATED).parquet(*paths)
        return df.withColumn(
            "file",
            F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))),
        )

    def overwrite(self, df: DataFrame, live_files: DataFrame | None = None) -> None:
        """Overwrite the table with ``df`` and record the raw ``live_files`` it includes in the ledger.

        The data is not repartitioned: shuffling on three status values would limit the write to three tasks.
        """
        storage = Storage(self.spark)
        with storage.writing(self.path):
            parquet.replace_table(_to_storage_format(df), self.path, ["status"])
            if live_files is not None:
                self._ledger.record(live_files, version=0)
                parquet.write_commit_marker(
                    storage, self.path, f"{FILES_TOKEN_PREFIX}0"
                )

    def append(
        self, df: DataFrame, token: str, replacing_live_files: Sequence[str] = ()
    ) -> None:
        """Append rows exactly once per token, optionally replacing files in the live partition."""
        self._require_finished()
        replaced_paths = [f"{LIVE_PARTITION}/{name}" for name in replacing_live_files]
        parquet.append_once(
            _to_storage_format(df),
            self.path,
            token,
            partition_by=["status"],
            supersedes=replaced_paths,
        )

    def append_files(
        self, live_files: DataFrame, read_files: Callable[[set[str]], DataFrame]
    ) -> set[str]:
        """Append the raw ``live_files`` not yet ingested, loading them with ``read_files``, and return their names."""
        self._require_finished()
        storage = Storage(self.spark)
        storage.make_folder(self.path)
        parquet.recover_pending_appends(self.spark, self.path, FILES_TOKEN_PREFIX)
        version = self._ledger.next_version()
        if version and not parquet.has_commit_marker(
            storage, self.path, f"{FILES_TOKEN_PREFIX}{version - 1}"
        ):
            # The previous run updated the ledger but never committed its rows, so discard that version.
            version -= 1
        if new_files := self._ledger.unseen(live_files, before=version):
            self._ledger.record(create_file_names_df(self.spark, new_files), version)
            self.append(read_files(new_files), f"{FILES_TOKEN_PREFIX}{version}")
        return new_files
