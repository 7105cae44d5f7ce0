"""Upsert cleaned live rows into the curated table, so that corrections don't need a rebuild."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.operators.frames import union_all
from docklake.operators.lookup import salted_join
from docklake.operators.ranges import covering_filter
from docklake.operators.tasks import reduce_per_key
from docklake.schemas import CURATED_COLUMNS
from docklake.session import materialize
from docklake.sinks.curated import CuratedTable
from docklake.sinks.parquet import recover_pending_appends

MERGE_KEY = ["station_id", "ts_utc"]
TOKEN_PREFIX = "merge_"


def _deduplicate_live(live: DataFrame) -> DataFrame:
    tiebreakers = ["bikes", "capacity", "ebike", "tbin_utc"]
    other_columns = [
        name for name in CURATED_COLUMNS if name not in MERGE_KEY + tiebreakers
    ]
    return (
        live.groupBy(MERGE_KEY)
        .agg(F.max(F.struct(*tiebreakers, *other_columns)).alias("best"))
        .select(*MERGE_KEY, "best.*")
    )


def _action_per_key(sightings: DataFrame) -> DataFrame:
    action = F.when(F.count("file") > 0, "replaced").otherwise("inserted")
    return sightings.groupBy(MERGE_KEY).agg(action.alias("merge_action"))


def date_pruning_filter(df: DataFrame) -> Column:
    """Return a predicate covering the UTC days in ``df``, so Parquet statistics can prune most of a large table."""

    def in_day_range(first_day: int, last_day: int) -> Column:
        start, end = (
            F.timestamp_seconds(F.lit(day * utc.DAY))
            for day in (first_day, last_day + 1)
        )
        return (F.col("ts_utc") >= start) & (F.col("ts_utc") < end)

    return covering_filter(df, F.unix_date(utc.date_of("ts_utc")), in_day_range)


def merge_live(table: CuratedTable, live: DataFrame) -> DataFrame:
    """Upsert cleaned live readings, replacing all stored live rows with the same station and timestamp.

    Among duplicate source rows, the one with the most bikes is kept. Only live files with an outdated row are
    rewritten; history is never read. An interrupted merge loses no data, and the next merge completes it.

    Returns the merged keys, each with its ``merge_action``: 'replaced' or 'inserted'.
    """
    recover_pending_appends(table.spark, table.path, TOKEN_PREFIX)
    source = materialize(
        reduce_per_key(materialize(live), MERGE_KEY, _deduplicate_live)
    )
    source_keys = source.select(MERGE_KEY)

    date_filter = date_pruning_filter(source)
    target_keys = table.read_live().filter(date_filter).select(*MERGE_KEY, "file")
    matched_keys = materialize(salted_join(target_keys, source_keys, MERGE_KEY, "semi"))
    parts = [source]
    if files := [row.file for row in matched_keys.select("file").distinct().collect()]:
        file_rows = table.read_live(files).select(CURATED_COLUMNS)
        parts += file_rows.filter(~date_filter), salted_join(
            file_rows.filter(date_filter), source_keys, MERGE_KEY, "anti"
        )
    table.append(
        union_all(parts),
        f"{TOKEN_PREFIX}{uuid.uuid4().hex}",
        replacing_live_files=files,
    )

    return materialize(
        reduce_per_key(
            union_all([source_keys, matched_keys]), MERGE_KEY, _action_per_key
        )
    )


def with_merge_actions(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``merge_action`` to the rows of a merged table, using 'kept' for rows the merge didn't change."""
    is_live = F.col("status").isNull()
    combined = union_all(
        [
            salted_join(df.filter(is_live), actions, MERGE_KEY, "left"),
            df.filter(~is_live),
        ]
    )
    return combined.select(
        *CURATED_COLUMNS,
        F.coalesce("merge_action", F.lit("kept")).alias("merge_action"),
    )
