"""Named queries that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docklake.cleaning import queries as cleaning
from docklake.quality import inputs, profiles, terminals
from docklake.sources.tables import read_observations, read_table


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "history_rows"), read_table(
        spark, data_dir, "live_rows"
    )


def integrity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the external bulk dataset before any cleaning."""
    return profiles.integrity_profile(read_table(spark, data_dir, "bulk_snapshots"))


def clean_stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned history and live feeds, separately and combined."""
    return profiles.stage_profiles(cleaning.clean_both_feeds(spark, data_dir))


def station_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each row of the station export."""
    return inputs.audit_station_export(read_table(spark, data_dir, "station_export"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station as unknown or as present in both feeds, one feed or neither."""
    return inputs.station_coverage(
        cleaning.prepare_stations(spark, data_dir), *_read_raw_feeds(spark, data_dir)
    )


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file's total and distinct row counts, time range, and whether cleaning selects it."""
    return inputs.raw_file_inventory(*_read_raw_feeds(spark, data_dir))


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archive file ahead of a backfill."""
    lines = read_table(spark, data_dir, "archive_lines")
    days = read_table(spark, data_dir, "archive_days")
    return inputs.audit_archives(lines, days)


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final status and missing record count of each API poll."""
    return inputs.poll_completeness(read_table(spark, data_dir, "api_pages"))


def stale_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between each terminal's last update and the poll time."""
    return terminals.stale_terminals(read_table(spark, data_dir, "history_rows"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour between a station's readings within a UTC day."""
    return terminals.reporting_gaps(read_observations(spark, data_dir))


def frozen_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially stuck sensors whose bike count was constant for three hours or more."""
    return terminals.frozen_counters(read_observations(spark, data_dir))


def hourly_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly percentage of non-reporting stations to detect feed outages."""
    return terminals.hourly_coverage(read_observations(spark, data_dir))


def rival_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate timestamps and conflicting bike counts per station."""
    return terminals.summarize_duplicate_readings(read_observations(spark, data_dir))
