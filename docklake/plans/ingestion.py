"""Idempotent ingestion of the station list, the external bulk dataset and the daily archives into the raw zone."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.lake import Lake, history_file_name
from docklake.sinks.parquet import create_table, publish_folder, zstd_writer
from docklake.sources.archives import (
    find_days_with_archives,
    history_rows,
    read_archive_lines,
    process_days_in_batches,
)
from docklake.storage import Storage

log = logging.getLogger(__name__)

LANDED = "landed"
SKIPPED = "skipped"
MISSING = "missing"
FAILED = "failed"
REPORT_SCHEMA = "target string, outcome string, row_count bigint"


@dataclass(frozen=True)
class LandingResult:
    """The ingestion outcome for one target. ``row_count`` is the number of rows read back, if newly landed."""

    target: str
    outcome: str
    row_count: int | None = None


@dataclass(frozen=True)
class Sources:
    """The ingestion inputs. ``archives`` maps each requested day to the folder of its gzip files."""

    stations: DataFrame
    bulk: DataFrame
    archives: Mapping[date, str]


def archive_folders(days: DataFrame, root: str) -> dict[date, str]:
    """Map each day in a backfill list, which has one row per day, to its folder under ``root``."""
    return {day.archive_date: f"{root}/{day.source_folder}" for day in days.collect()}


def ingest(lake: Lake, sources: Sources) -> list[LandingResult]:
    """Land the sources that are not yet in the lake, and return a result for every target."""
    return [
        land_stations(lake, sources.stations),
        land_bulk(lake, sources.bulk),
        *backfill(lake, sources.archives),
    ]


def land_stations(lake: Lake, station_export: DataFrame) -> LandingResult:
    """Copy the station list to the raw zone unchanged, unless it is already landed."""
    return _land_if_absent("stations", station_export, lake.raw_stations)


def land_bulk(lake: Lake, snapshots: DataFrame) -> LandingResult:
    """Copy the external bulk dataset to the raw zone unchanged, unless it is already landed."""
    return _land_if_absent("bulk", snapshots, lake.raw_bulk)


def _land_if_absent(target: str, df: DataFrame, path: str) -> LandingResult:
    spark = df.sparkSession
    if Storage(spark).is_complete(path):
        return _log_landing(LandingResult(target, SKIPPED), path)
    create_table(df, path)
    return _log_landing(
        LandingResult(
            target, LANDED, spark.read.schema(df.schema).parquet(path).count()
        ),
        path,
    )


def _log_landing(result: LandingResult, path: str) -> LandingResult:
    level = logging.WARNING if result.outcome in (MISSING, FAILED) else logging.INFO
    count_suffix = "" if result.row_count is None else f", {result.row_count} rows"
    log.log(level, "%s: %s%s (%s)", result.target, result.outcome, count_suffix, path)
    return result


def backfill(lake: Lake, archives: Mapping[date, str]) -> list[LandingResult]:
    """Land each archive day as one raw history file, and return the results in date order.

    A day is 'skipped' if already landed and 'missing' if it has no lines. It is 'failed' if a file can't be
    read or a line isn't a JSON array of objects. A failed day lands no data and doesn't affect the other days.
    """
    file_names = {day: history_file_name(day) for day in sorted(archives)}
    existing = {
        name
        for (name,) in lake.history.files()
        .filter(F.col("file_name").isin([*file_names.values()]))
        .collect()
    }
    outcomes = {
        day: SKIPPED if name in existing else MISSING
        for day, name in file_names.items()
    }
    pending = find_days_with_archives(
        lake.spark, {day: archives[day] for day in outcomes if outcomes[day] == MISSING}
    )
    outcomes |= process_days_in_batches(
        pending, lambda days: _land_days(lake, days), if_unreadable=FAILED
    )

    row_counts = {
        history_file_name(day): 0 for day in outcomes if outcomes[day] == LANDED
    }
    if row_counts:
        row_counts.update(
            lake.history.read(only=row_counts).groupBy("file_name").count().collect()
        )
    return [
        _log_landing(
            LandingResult(day.isoformat(), outcomes[day], row_counts.get(name)),
            f"{lake.history.folder}/{name}",
        )
        for day, name in file_names.items()
    ]


def _land_days(lake: Lake, archives: Mapping[date, str]) -> dict[date, str]:
    """Parse each line once into a staging folder, and publish the days whose partitions show no malformed lines."""
    storage = Storage(lake.spark)
    rows = history_rows(read_archive_lines(lake.spark, archives))
    outcomes = {}
    with storage.staging_folder(lake.history.folder) as staging:
        zstd_writer(rows).partitionBy("archive_date", "content").parquet(staging)
        for day in archives:
            day_path = f"{staging}/archive_date={day}"
            partitions = storage.find(day_path, "content=*")
            outcomes[day] = (
                FAILED
                if "content=bad" in partitions
                else LANDED if partitions else MISSING
            )
            if outcomes[day] == LANDED:
                storage.make_folder(f"{day_path}/content=records")
                publish_folder(
                    storage,
                    f"{day_path}/content=records",
                    f"{lake.history.folder}/{history_file_name(day)}",
                )
    return outcomes


def read_landed_rows(lake: Lake, results: list[LandingResult]) -> DataFrame:
    """Read the rows of the days that a backfill reported as landed, each with its ``archive_date``."""
    return lake.read_history_days(
        date.fromisoformat(result.target)
        for result in results
        if result.outcome == LANDED
    )
