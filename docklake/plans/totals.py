"""Monthly totals per station, updated incrementally from new history files without scanning the curated table."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.cleaning.feeds import HISTORY
from docklake.functions import utc
from docklake.functions.measures import percent
from docklake.lake import Lake
from docklake.operators.lookup import lookup_join
from docklake.session import materialize
from docklake.sinks.keyed import KeyedTable
from docklake.sinks.ledger import FileLedger, create_file_names_df
from docklake.sources.raw import RawFeed
from docklake.status import OPEN, filter_by_status

KEY = ["station_id", "month_start"]
SUMS = ["observations", "bikes_sum", "capacity_sum"]
SCHEMA = "station_id bigint, month_start date, observations bigint, bikes_sum bigint, capacity_sum bigint"


def _aggregate_monthly(observations: DataFrame) -> DataFrame:
    return (
        filter_by_status(observations, OPEN)
        .groupBy("station_id", utc.month_start("ts_utc"))
        .agg(F.count("*"), F.sum("bikes"), F.sum("capacity"))
        .toDF(*KEY, *SUMS)
    )


@dataclass(frozen=True)
class MonthlyTotals:
    """Monthly totals of OPEN observations, with a ledger of processed history files.

    Each ledger entry records the table version that adds its file, and takes effect only once that version
    is committed. A failure between the two writes therefore neither skips nor double-counts a file.
    """

    lake: Lake

    @property
    def _ledger(self) -> FileLedger:
        return FileLedger(self.lake.spark, self.lake.serving("monthly_totals_files"))

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.lake.spark, self.lake.serving("monthly_totals"), SCHEMA, KEY
        )

    def read(self) -> DataFrame:
        """Return the current totals with their occupancy rate."""
        return self._table.read().withColumn(
            "occupancy_rate", percent("bikes_sum", "capacity_sum")
        )

    def initialize(
        self, observations: DataFrame, included_files: Collection[str] = ()
    ) -> None:
        """Bootstrap from curated rows unless totals exist. ``included_files`` are the files those rows cover."""
        if self._table.next_version() == 0:
            self._commit(_aggregate_monthly(observations), included_files, version=0)

    def add_new_files(self, history: RawFeed, stations: DataFrame) -> set[str]:
        """Merge cleaned rows from unprocessed files into the totals, and return the names of those files.

        Rows are aggregated by event time, so late-arriving rows update earlier months.
        """
        version = self._table.next_version()
        if version == 0:
            raise RuntimeError(
                f"The totals in {self._table.path} must be initialized first."
            )
        if new_files := self._ledger.unseen(history.files(), before=version):
            increments = materialize(
                _aggregate_monthly(
                    HISTORY.clean(history.read(only=new_files), stations)
                )
            )
            existing = lookup_join(
                self._table.read(), increments.select(KEY), KEY, "semi"
            )
            updated = (
                increments.unionByName(existing)
                .groupBy(KEY)
                .agg(*(F.sum(name).alias(name) for name in SUMS))
            )
            self._commit(updated, new_files, version)
        return new_files

    def _commit(self, totals: DataFrame, files: Collection[str], version: int) -> None:
        self._ledger.record(create_file_names_df(self.lake.spark, set(files)), version)
        self._table.upsert(totals, version)
