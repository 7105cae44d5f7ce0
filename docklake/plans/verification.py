"""Reconcile landed history days with their source archives. Backfills skip existing days without validating them."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake import schemas
from docklake.lake import Lake
from docklake.operators.frames import create_local_frame, union_all
from docklake.sources.archives import (
    find_days_with_archives,
    history_rows,
    read_archive_lines,
    process_days_in_batches,
)

COMPLETE = "complete"
DIFFERS = "differs"
NO_ARCHIVE = "no_archive"
BAD_ARCHIVE = "bad_archive"
REPORT_SCHEMA = "archive_date date, verdict string, source_rows bigint, stored_rows bigint, missing_rows bigint, extra_rows bigint"


@dataclass(frozen=True)
class _Comparison:
    verdict: str
    source_rows: int | None = None
    missing_rows: int | None = None
    extra_rows: int | None = None


def _compare(lake: Lake, archives: Mapping[date, str]) -> dict[date, _Comparison]:
    """Count missing and extra rows per day by subtracting each distinct row's lake count from its archive count."""
    source = history_rows(read_archive_lines(lake.spark, archives))
    content = F.col("content")
    count_diff = F.col("surplus")
    grouped_rows = union_all([source, lake.read_history_days(archives)]).groupBy(
        "archive_date", *schemas.column_names(schemas.RAW_HISTORY)
    )
    row_counts = grouped_rows.agg(
        F.count_if(content == "bad").alias("bad_lines"),
        F.count_if(content == "records").alias("in_source"),
        (F.count_if(content == "records") - F.count_if(content.isNull())).alias(
            "surplus"
        ),
        F.count(content).alias("read"),
    )
    daily_counts = row_counts.groupBy("archive_date").agg(
        F.sum("read"),
        F.sum("bad_lines"),
        F.sum("in_source"),
        F.sum(F.greatest(count_diff, F.lit(0))),
        F.sum(F.greatest(-count_diff, F.lit(0))),
    )
    comparisons = {}
    for (
        day,
        rows_read,
        bad_lines,
        source_rows,
        missing,
        extra,
    ) in daily_counts.collect():
        if bad_lines:
            comparisons[day] = _Comparison(BAD_ARCHIVE)
        elif rows_read:
            comparisons[day] = _Comparison(
                DIFFERS if missing or extra else COMPLETE, source_rows, missing, extra
            )
    return comparisons


def verify_days(lake: Lake, archives: Mapping[date, str]) -> DataFrame:
    """Report the lake's missing and extra row counts for each listed day, relative to its archive.

    Rows are matched one to one using null-safe equality on all columns. The ``verdict`` is 'complete' or
    'differs', or else 'no_archive' or 'bad_archive' if the archive is missing or unreadable. Nothing is written.
    """
    comparisons = process_days_in_batches(
        find_days_with_archives(lake.spark, archives),
        lambda batch: _compare(lake, batch),
        if_unreadable=_Comparison(BAD_ARCHIVE),
    )
    stored = dict(
        lake.read_history_days(archives).groupBy("archive_date").count().collect()
    )
    report = (
        asdict(comparisons.get(day, _Comparison(NO_ARCHIVE)))
        | {"archive_date": day, "stored_rows": stored.get(day, 0)}
        for day in sorted(archives)
    )
    return create_local_frame(lake.spark, report, REPORT_SCHEMA)
