"""Integrity profiles of observations: row count, distinct stations, null counts and time range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.operators.frames import create_local_frame

PROFILED_COLUMNS = ("bikes", "capacity", "lat", "lon")
STAGES = ("history", "live", "all")

_NULL_COUNTS = [f"null_{name}" for name in PROFILED_COLUMNS]


def _per_station(df: DataFrame, *extra_keys: Column) -> DataFrame:
    return df.groupBy("station_id", *extra_keys).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in PROFILED_COLUMNS
        ),
        F.min("ts_utc").alias("min_ts"),
        F.max("ts_utc").alias("max_ts"),
    )


def _profile_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.count_distinct("station_id").alias("stations"),
        *(F.sum(name).alias(name) for name in _NULL_COUNTS),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    ]


def integrity_profile(df: DataFrame) -> DataFrame:
    """Return a single-row profile. For empty input, the row and station counts are 0 and other metrics are null."""
    return _per_station(df).agg(*_profile_aggregates())


def stage_profiles(cleaned: DataFrame) -> DataFrame:
    """Profile the cleaned rows for the 'history', 'live' and 'all' stages in a single scan.

    Live rows are those with a null status. A stage is reported even when it has no rows.
    """
    history, live, combined = STAGES
    station_stats = _per_station(cleaned, F.col("status").isNull().alias("is_live"))
    source_stage = F.when(F.col("is_live"), live).otherwise(history)
    all_stages = create_local_frame(
        cleaned.sparkSession, [{"stage": stage} for stage in STAGES], "stage string"
    )
    return (
        station_stats.withColumn(
            "stage", F.explode(F.array(source_stage, F.lit(combined)))
        )
        .unionByName(all_stages, allowMissingColumns=True)
        .groupBy("stage")
        .agg(*_profile_aggregates())
    )
