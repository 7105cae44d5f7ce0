"""Audits of the lake's inputs: the station export, raw files, archives and API polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.cleaning.stations import decode_export
from docklake.functions import wkb
from docklake.functions.measures import in_service_area
from docklake.functions.text import parse_integer, parse_time
from docklake.operators.frames import compute_once, union_all
from docklake.operators.lookup import lookup_join
from docklake.operators.rules import first_failure
from docklake.sources.archives import decode_lines
from docklake.sources.pages import decode_pages
from docklake.sources.raw import HISTORY_PATTERN, LIVE_PATTERN, file_name_matches


def audit_station_export(export: DataFrame) -> DataFrame:
    """Validate each row of the station export, since dropping a station silently drops its readings too.

    Valid rows that share an id are marked 'conflict' if their coordinates differ and 'repeated' if they match.
    """
    point = F.col("coordonnees_geo")
    rules = {
        "bad_code": F.col("station_id") > 0,
        "no_geometry": point.isNotNull(),
        "short_geometry": F.length(point) >= wkb.POINT_BYTES,
        "outside_area": in_service_area(),
    }
    checked = compute_once(decode_export(export), fault=first_failure(rules))
    has_conflict = (F.min("lat") < F.max("lat")) | (F.min("lon") < F.max("lon"))
    duplicate_type = F.when(has_conflict, "conflict").when(F.count("*") > 1, "repeated")
    duplicates = (
        checked.filter(F.col("fault").isNull())
        .groupBy("station_id")
        .agg(duplicate_type.alias("comparison"))
        .filter(F.col("comparison").isNotNull())
    )
    verdict = F.coalesce("fault", "comparison", F.lit("ok")).alias("verdict")
    return lookup_join(checked, duplicates, ["station_id"], "left").select(
        "stationcode", "name", "station_id", verdict
    )


def station_coverage(
    stations: DataFrame, history: DataFrame, live: DataFrame
) -> DataFrame:
    """Report which sources contain each station id: the station dimension, raw history and the raw live feed."""
    # Pre-aggregate by raw id so that each distinct string is parsed once, not once per row.
    live_counts = live.groupBy("station_id").agg(F.count("*").alias("live_count"))
    occurrences = union_all(
        [
            stations.select("station_id", F.lit(True).alias("listed")),
            history.select("station_id", F.lit(1).alias("history_count")),
            live_counts.withColumn("station_id", parse_integer(F.col("station_id"))),
        ]
    )
    counts = occurrences.groupBy("station_id").agg(
        (F.count("listed") > 0).alias("in_reference"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("history_count", "live_count")
        ),
        F.count("station_id").alias("identified"),
    )
    in_history = F.col("history_count") > 0
    in_live = F.col("live_count") > 0
    coverage = (
        F.when(~F.col("in_reference"), "unknown")
        .when(in_history & in_live, "both")
        .when(in_history, "history_only")
        .when(in_live, "live_only")
        .otherwise("silent")
    )
    return (
        counts.filter(F.col("identified") > 0)
        .drop("identified")
        .withColumn("coverage", coverage)
    )


def _summarize_files(
    df: DataFrame, source: str, pattern: str, event_time: Column
) -> DataFrame:
    distinct_rows = compute_once(
        df.groupBy(df.columns).agg(F.count("*").alias("copies")), time=event_time
    )
    file_stats = distinct_rows.groupBy("file_name").agg(
        file_name_matches(pattern).alias("selected"),
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.col("time").isNull(), F.col("copies")).otherwise(0)).alias(
            "untimed"
        ),
        F.min("time").alias("min_ts"),
        F.max("time").alias("max_ts"),
    )
    return file_stats.select(F.lit(source).alias("source"), "*")


def raw_file_inventory(history: DataFrame, live: DataFrame) -> DataFrame:
    """List each raw file's total and distinct row counts, time range, and whether cleaning would select it."""
    return _summarize_files(
        history, "history", HISTORY_PATTERN, F.col("last_update")
    ).unionByName(
        _summarize_files(live, "live", LIVE_PATTERN, parse_time(F.col("ts_utc")))
    )


def audit_archives(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Report line and record counts per archive file, and the first bad line that would fail its day's backfill."""
    line_kind = F.col("line_kind")
    record_count = F.array_size("records")
    file_stats = (
        decode_lines(lines)
        .groupBy("archive_date", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(line_kind == "blank").alias("blank_lines"),
            F.count_if(line_kind == "bad").alias("bad_lines"),
            F.count_if(record_count == 0).alias("empty_arrays"),
            F.coalesce(F.sum(record_count), F.lit(0)).alias("records"),
            F.min(F.when(line_kind == "bad", F.col("line_id"))).alias("first_bad_line"),
        )
    )
    joined = file_stats.join(
        days.select("archive_date", F.lit(True).alias("listed")), "archive_date", "left"
    )
    return joined.select(
        *file_stats.columns[:2],
        F.col("listed").isNotNull().alias("listed"),
        *file_stats.columns[2:],
    )


def poll_completeness(pages: DataFrame) -> DataFrame:
    """Report each API poll's last page status and how many records are missing relative to ``total_count``."""
    page_size = F.array_size("results")
    page_status = F.coalesce(
        "page_fault", F.when(page_size > 0, "unfinished"), F.lit("empty_page")
    )
    received_count = F.coalesce(F.sum(page_size), F.lit(0))
    expected_count = F.max("total_count")
    return (
        decode_pages(pages)
        .groupBy("poll_id")
        .agg(
            F.min("polled_at").alias("polled_at"),
            F.count("*").alias("pages"),
            received_count.alias("records"),
            expected_count.alias("announced"),
            (expected_count - F.least(expected_count, received_count)).alias("missing"),
            F.max_by(page_status, "page_offset").alias("ending"),
        )
    )
