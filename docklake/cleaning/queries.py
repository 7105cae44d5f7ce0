"""Cleaning queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docklake.cleaning import feeds, stations
from docklake.lake import create_lake
from docklake.plans import curation
from docklake.sources.tables import read_table


def prepare_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension with one decoded position per numeric station ID."""
    return stations.prepare_stations(read_table(spark, data_dir, "station_export"))


def _read_with_stations(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, table), prepare_stations(spark, data_dir)


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows that pass validation, in the curated schema."""
    return feeds.HISTORY.clean(*_read_with_stations(spark, data_dir, "history_rows"))


def clean_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live events that pass validation, in the curated schema."""
    return feeds.LIVE.clean(*_read_with_stations(spark, data_dir, "live_rows"))


def clean_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of cleaned history and live rows without writing a table."""
    history = read_table(spark, data_dir, "history_rows")
    return feeds.clean_feeds(
        history, *_read_with_stations(spark, data_dir, "live_rows")
    )


def curate_bulk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the external bulk dataset to a separate curated table for analysis."""
    return curation.curate_bulk(
        create_lake(spark), *_read_with_stations(spark, data_dir, "bulk_snapshots")
    )


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by station and timestamp, including the original row count per key."""
    return feeds.deduplicate(read_table(spark, data_dir, "observations"))


def history_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that fail each validation rule, to show why rows are dropped."""
    return feeds.HISTORY.failure_counts(
        *_read_with_stations(spark, data_dir, "history_rows")
    )


def live_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live events that fail each validation rule, to show why rows are dropped."""
    return feeds.LIVE.failure_counts(*_read_with_stations(spark, data_dir, "live_rows"))


def quarantine_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archive rows with their rejection reason, for repair and replay."""
    return curation.quarantine(
        create_lake(spark),
        feeds.HISTORY,
        *_read_with_stations(spark, data_dir, "history_rows")
    )


def quarantine_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid live events with their rejection reason, for repair and replay."""
    return curation.quarantine(
        create_lake(spark),
        feeds.LIVE,
        *_read_with_stations(spark, data_dir, "live_rows")
    )
