"""The analysis job, which writes one CSV result per analysis, and the export job, which merges each into one file."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklake.analytics.catalog import CATALOG, STANDARD_ANALYSES, Analysis
from docklake.operators.frames import union_all
from docklake.session import run_concurrently
from docklake.sinks.csv import (
    list_csv_parts,
    concat_csv_parts,
    add_row_numbers,
    read_csv,
    write_csv,
)
from docklake.storage import Storage

log = logging.getLogger(__name__)

VIEW_NAME = "open_observations"
EXPORT_SCHEMA = "analysis string, exported boolean, file_name string, header string"

# The union of the columns of all standard analyses.
STANDARD_COLUMNS = (
    "ts_utc year month hour station_id avg_bikes avg_capacity occupancy_rate max_bikes capacity "
    "observations nearly_empty pct_nearly_empty nearly_full pct_nearly_full"
).split()


@dataclass(frozen=True)
class ExportResult:
    """The export outcome for one analysis. ``file_name`` and ``header`` are None if its result was missing."""

    analysis: str
    exported: bool
    file_name: str | None = None
    header: str | None = None


def load_sql_analyses(spark: SparkSession, folder: str) -> dict[str, Analysis]:
    """Load custom analyses: each ``<name>.sql`` in ``folder`` is one query on the view ``open_observations``."""

    def run_sql_file(path: str, observations: DataFrame) -> DataFrame:
        return observations.sparkSession.sql(storage.read_text(path))

    storage = Storage(spark)
    files = storage.find(folder, "*.sql")
    return {
        name.removesuffix(".sql"): Analysis(partial(run_sql_file, f"{folder}/{name}"))
        for name in files
    }


def run_analyses(
    observations: DataFrame,
    results_folder: str,
    names: Sequence[str] = STANDARD_ANALYSES,
    catalog: Mapping[str, Analysis] = CATALOG,
) -> dict[str, StructType]:
    """Overwrite ``<results_folder>/<name>`` with each named analysis of ``observations``, and return their schemas.

    The input stays registered as the temp view ``open_observations``. A summary shared by several analyses
    is cached, so it is computed only once.
    """
    if unknown := sorted(set(names) - set(catalog)):
        raise ValueError(f"Unknown analyses {unknown}; choose from {sorted(catalog)}.")
    observations.createOrReplaceTempView(VIEW_NAME)
    usage_counts = Counter(catalog[name].summary for name in names)
    cached = {
        summary: summary(observations).persist()
        for summary, count in usage_counts.items()
        if summary and count > 1
    }

    def write_result(name: str) -> tuple[str, StructType]:
        analysis = catalog[name]
        result = (
            analysis.report(cached[analysis.summary])
            if analysis.summary in cached
            else analysis.run(observations)
        )
        write_csv(result, f"{results_folder}/{name}")
        log.info("Wrote %s/%s", results_folder, name)
        return name, result.schema

    try:
        return dict(
            run_concurrently(
                observations.sparkSession, write_result, dict.fromkeys(names)
            )
        )
    finally:
        for summary in cached.values():
            summary.unpersist()


def export_results(
    spark: SparkSession,
    results_folder: str,
    export_folder: str,
    names: Sequence[str] = STANDARD_ANALYSES,
) -> list[ExportResult]:
    """Export each result as ``<export_folder>/<name>.csv``. Missing results are skipped with a warning."""
    storage = Storage(spark)
    storage.make_folder(export_folder)

    def export_result(name: str) -> ExportResult:
        parts = list_csv_parts(storage, f"{results_folder}/{name}")
        if not parts:
            log.warning("There is no result for %s in %s.", name, results_folder)
            return ExportResult(name, exported=False)
        header = concat_csv_parts(storage, parts, f"{export_folder}/{name}.csv")
        log.info("Exported %s/%s.csv", export_folder, name)
        return ExportResult(name, exported=True, file_name=f"{name}.csv", header=header)

    return [export_result(name) for name in names]


def read_results(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, StructType],
    suffix: str = "",
) -> DataFrame:
    """Read the CSV results ``<folder>/<name><suffix>`` into one DataFrame, with the name in ``analysis``.

    Columns missing from a result are null. A ``year`` column of type timestamp is renamed to ``ts_utc``.
    """

    def read_result(name: str) -> DataFrame:
        df = read_csv(spark, f"{folder}/{name}{suffix}", schemas[name]).withColumn(
            "analysis", F.lit(name)
        )
        return (
            df.withColumnRenamed("year", "ts_utc")
            if ("year", "timestamp") in df.dtypes
            else df
        )

    return union_all(map(read_result, schemas))


def with_row_numbers(results: DataFrame) -> DataFrame:
    """Add ``row_no`` to the standard results from ``read_results``, numbering each analysis in write order."""
    return add_row_numbers(results, "analysis").select(
        "analysis", "row_no", *STANDARD_COLUMNS
    )
