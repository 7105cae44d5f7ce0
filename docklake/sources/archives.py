"""Daily archives: gzip text files in which each line is one poll, a JSON array of station records."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.text import is_blank
from docklake.operators.frames import union_all
from docklake.operators.strict_json import with_json_records
from docklake.storage import Storage, escape_glob

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")

ARCHIVE_PATTERN = "*.gz"
# Cap the days per Spark job to limit the work lost to an interruption or a corrupt file.
DAYS_PER_JOB = 32

RECORD_FIELDS = (
    "status string, contract_name string, download_date bigint, bike_stands bigint, "
    "number bigint, last_update bigint, available_bike_stands bigint, available_bikes bigint"
)


def find_days_with_archives(
    spark: SparkSession, folders: Mapping[date, str]
) -> dict[date, str]:
    """Filter ``folders`` to the days that have at least one archive."""
    storage = Storage(spark)
    return {
        day: folder
        for day, folder in sorted(folders.items())
        if storage.find(folder, ARCHIVE_PATTERN)
    }


def process_days_in_batches(
    folders: Mapping[date, str],
    job: Callable[[Mapping[date, str]], dict[date, Outcome]],
    if_unreadable: Outcome,
) -> dict[date, Outcome]:
    """Run a job on batches of days. A corrupt file fails its whole batch, which is then bisected and retried."""
    days, outcomes = list(folders), {}
    pending_batches = [
        days[start : start + DAYS_PER_JOB]
        for start in range(0, len(days), DAYS_PER_JOB)
    ]
    while pending_batches:
        batch = pending_batches.pop(0)
        try:
            outcomes |= job({day: folders[day] for day in batch})
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            if len(batch) > 1:
                pending_batches[:0] = batch[: len(batch) // 2], batch[len(batch) // 2 :]
            else:
                log.warning("An archive in %s can't be read.", folders[batch[0]])
                outcomes[batch[0]] = if_unreadable
    return outcomes


def read_archive_lines(spark: SparkSession, folders: Mapping[date, str]) -> DataFrame:
    """Read each day's archives as ``line_text`` rows tagged with their ``archive_date``.

    Gzip isn't splittable, so a single task decompresses each file. The lines are then rebalanced so that
    the much slower JSON parsing of a large town's file runs across the whole cluster.
    """
    reader = spark.read.schema("line_text string").option(
        "pathGlobFilter", ARCHIVE_PATTERN
    )
    lines = union_all(
        reader.text(escape_glob(folder)).withColumn("archive_date", F.lit(day))
        for day, folder in folders.items()
    )
    return lines.hint("rebalance")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``records`` and classify its ``line_kind`` as 'good', 'blank' or 'bad'."""
    decoded_df = with_json_records(lines, "line_text", RECORD_FIELDS, "records")
    line_kind = F.when(F.col("records").isNotNull(), "good").when(
        is_blank(F.col("line_text")), "blank"
    )
    return decoded_df.withColumn("line_kind", line_kind.otherwise("bad"))


def history_columns(record: Column) -> list[Column]:
    """Map an archive record to the raw history columns, only renaming fields and converting epoch timestamps."""
    return [
        record["status"].alias("status"),
        record["contract_name"].alias("contract_name"),
        utc.from_epoch(record["download_date"], units_per_second=1).alias(
            "download_date"
        ),
        record["bike_stands"].alias("bike_stands"),
        record["number"].alias("station_id"),
        utc.from_epoch(record["last_update"], units_per_second=1000).alias(
            "last_update"
        ),
        record["available_bike_stands"].alias("available_bike_stands"),
        record["available_bikes"].alias("available_bikes"),
    ]


def history_rows(lines: DataFrame) -> DataFrame:
    """Explode lines into raw history rows, with their ``archive_date`` and ``content`` set to 'records'.

    A line without records yields one row of null history columns, with ``content`` set to its ``line_kind``.
    """
    content = F.when(F.col("record").isNotNull(), "records").otherwise(
        F.col("line_kind")
    )
    records = decode_lines(lines).withColumn("record", F.explode_outer("records"))
    return records.select(
        "archive_date", content.alias("content"), *history_columns(F.col("record"))
    )
