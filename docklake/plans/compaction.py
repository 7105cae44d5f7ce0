"""Compaction and retention: merge the consumer's small files into a few per event day, then expire the originals."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.text import parse_time
from docklake.lake import Lake
from docklake.operators.lookup import lookup_join
from docklake.session import materialize

log = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 << 20
# Approximate size of a live row in a sorted ZSTD file.
ROW_BYTES = 5
# A file of the default size holds tens of millions of rows. Smaller inputs still get a few tasks for parallelism.
FEW_TASKS = 8
ROWS_WORTH_A_TASK = 50_000


def compact_live(
    lake: Lake, file_bytes: int = DEFAULT_FILE_BYTES, before: datetime | None = None
) -> int:
    """Append the uncompacted raw live files to the compact table, and return the number of rows added.

    With ``before``, only files whose latest valid timestamp is earlier are compacted. From then on every job
    reads their rows from the compact table, in files of up to about ``file_bytes``. Rows without a valid
    timestamp have a null ``event_date``. Compaction is incremental, and an interrupted run is safe to retry.
    """
    raw = lake.live.read_uncompacted()
    event_time = parse_time(F.col("ts_utc"))
    files = raw.groupBy("file_name").agg(
        F.count("*").alias("count"), F.max(event_time).alias("latest")
    )
    files = materialize(
        (files.filter(F.col("latest") < before) if before else files).drop("latest")
    )
    if not (row_count := files.agg(F.sum("count")).first()[0]):
        return 0
    new_rows = lookup_join(raw, files, ["file_name"], "semi").withColumn(
        "event_date", utc.date_of(event_time)
    )
    num_tasks = max(
        math.ceil(row_count * ROW_BYTES / file_bytes),
        min(FEW_TASKS, 1 + row_count // ROWS_WORTH_A_TASK),
    )
    # Range partitioning splits large days and groups small ones. The source partition ID spreads exact duplicates.
    range_columns = ("event_date", "ts_utc", "station_id", "origin")
    partitioned = new_rows.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(num_tasks, *range_columns)
    lake.compact_live.add(partitioned.drop("origin"), files)
    log.info("Compacted %d rows into %s", row_count, lake.compact_live.path)
    return row_count


def expire_live_files(
    lake: Lake, cutoff: datetime, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Retire the raw live files that end before ``cutoff``, and return the ``path`` of each undeleted retired file.

    A file is retired only after all its rows are verified in the compact table, and no job reads it again.
    Deleting the returned paths is left to external storage tools, and is safe at any time.
    """
    compact_live(lake, file_bytes, before=cutoff)
    return lake.live.retired_paths()
