"""Run the batch jobs on the tables in a data folder. Each writes to a new lake and reads its output back."""

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.analytics.catalog import STANDARD_ANALYSES
from docklake.cleaning import queries as cleaning
from docklake.cleaning.feeds import LIVE
from docklake.lake import create_lake
from docklake.operators.frames import create_local_frame
from docklake.plans import documents, ingestion, reporting
from docklake.plans.compaction import compact_live, expire_live_files
from docklake.plans.curation import build_curated
from docklake.plans.directory import StationDirectory
from docklake.plans.merge import merge_live, with_merge_actions
from docklake.plans.totals import MonthlyTotals
from docklake.sources.tables import (
    read_observations,
    read_open_observations,
    read_table,
)
from docklake.status import CLOSED

RETENTION_CUTOFFS = (
    datetime(2024, 4, 7, 2, tzinfo=UTC),
    datetime(2024, 4, 7, 6, tzinfo=UTC),
)


def land_station_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the station list unchanged."""
    lake = create_lake(spark)
    ingestion.land_stations(lake, read_table(spark, data_dir, "station_export"))
    return lake.read_stations()


def land_bulk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the external bulk dataset unchanged, outside the cleaning job's input paths."""
    lake = create_lake(spark)
    ingestion.land_bulk(lake, read_table(spark, data_dir, "bulk_snapshots"))
    return lake.read_bulk()


def build_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw files that match the naming convention."""
    lake = create_lake(spark, raw_rows_from=data_dir)
    build_curated(lake, cleaning.prepare_stations(spark, data_dir))
    return lake.curated.read()


def read_closed_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations partitioned by status and read the closed partition, which analyses exclude."""
    curated = create_lake(spark).curated
    curated.overwrite(read_observations(spark, data_dir))
    return curated.read_partition(CLOSED)


def run_analysis_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard analyses as CSV, and return every written row with its row number within its result."""
    results_folder = create_lake(spark).results
    schemas = reporting.run_analyses(
        read_open_observations(spark, data_dir), results_folder
    )
    return reporting.with_row_numbers(
        reporting.read_results(spark, results_folder, schemas)
    )


def export_analysis_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard analyses, request exports for them and one that wasn't run, and return the export report."""
    lake = create_lake(spark)
    schemas = reporting.run_analyses(
        read_open_observations(spark, data_dir), lake.results
    )
    exports = reporting.export_results(
        spark, lake.results, lake.exports, [*STANDARD_ANALYSES, "top_stations"]
    )
    row_counts = (
        reporting.read_results(spark, lake.exports, schemas, ".csv")
        .groupBy("analysis")
        .count()
    )
    report = create_local_frame(
        spark, map(asdict, exports), reporting.EXPORT_SCHEMA
    ).join(row_counts, "analysis", "left")
    return report.withColumn(
        "data_rows", F.when(F.col("exported"), F.coalesce("count", F.lit(0)))
    ).drop("count")


def merge_live_into_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations, upsert the cleaned live rows, and return each row with its merge action."""
    curated = create_lake(spark).curated
    curated.overwrite(read_observations(spark, data_dir))
    actions = merge_live(curated, cleaning.clean_live(spark, data_dir))
    return with_merge_actions(curated.read(), actions)


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize monthly totals from the observations, then add the raw history files."""
    lake = create_lake(spark, raw_rows_from=data_dir)
    totals = MonthlyTotals(lake)
    totals.initialize(read_observations(spark, data_dir))
    totals.add_new_files(lake.history, cleaning.prepare_stations(spark, data_dir))
    return totals.read()


def compact_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw live files into one table partitioned by event date."""
    lake = create_lake(spark, raw_rows_from=data_dir)
    compact_live(lake)
    return lake.compact_live.read().drop("file_name")


def expire_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire the old raw live files in two runs, and label each row with where the cleaning job reads it from."""
    lake = create_lake(spark, raw_rows_from=data_dir)
    for cutoff in RETENTION_CUTOFFS:
        expire_live_files(lake, cutoff)
    live = lake.live
    raw = live.read_uncompacted().withColumn("held_in", F.lit("raw"))
    return raw.unionByName(
        live.read_compacted().withColumn("held_in", F.lit("compact"))
    ).drop("file_name")


def export_station_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per open station, with its occupancy by month and by hour."""
    observations = read_open_observations(spark, data_dir)
    station_export = read_table(spark, data_dir, "station_export")
    return documents.export_documents(
        documents.build_station_documents(observations, station_export),
        create_lake(spark).documents,
    )


def _refreshed_directory(spark: SparkSession, data_dir: str) -> StationDirectory:
    directory = StationDirectory(create_lake(spark))
    directory.initialize(cleaning.prepare_stations(spark, data_dir))
    directory.update(read_table(spark, data_dir, "status_messages"))
    return directory


def upsert_station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a station directory from the station list, then upsert positions and names from the status messages."""
    return _refreshed_directory(spark, data_dir).read()


def recover_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live rows that failed the station lookup but match a station in the refreshed directory."""
    rejects = cleaning.quarantine_live_rows(spark, data_dir)
    return LIVE.recover(rejects, _refreshed_directory(spark, data_dir).positions())
