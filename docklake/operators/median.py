"""Compute an exact median per key without shuffling all of a key's values to one partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.operators.lookup import lookup_join
from docklake.operators.timeline import SLICE, Timeline
from docklake.session import materialize

BUCKETS_PER_DOUBLING = 64
SLICES_PER_BUCKET = 4096

_MIDDLE_RANKS = ("lower_rank", "upper_rank")


def _contains_rank(rank_col: str) -> Column:
    """Check whether the rank falls in a histogram entry of ``count`` values preceded by ``below`` values."""
    return F.col(rank_col).between(F.col("below") + 1, F.col("below") + F.col("count"))


def _middle_buckets(bucketed: DataFrame, key_col: str) -> DataFrame:
    """Return each key's one or two median buckets, its middle ranks, and the count of values ``below`` the buckets."""
    key_window = Window.partitionBy(key_col)
    total = F.sum("count").over(key_window)
    histogram = bucketed.groupBy(key_col, "bucket").count()
    histogram = histogram.withColumns(
        {
            "below": F.sum("count").over(key_window.orderBy("bucket")) - F.col("count"),
            "lower_rank": F.shiftright(total + 1, 1),
            "upper_rank": F.shiftright(total, 1) + 1,
        }
    )
    median_buckets = histogram.filter(
        _contains_rank("lower_rank") | _contains_rank("upper_rank")
    )
    return median_buckets.select(
        key_col,
        "bucket",
        *_MIDDLE_RANKS,
        F.min("below").over(key_window).alias("below")
    )


def exact_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the ``median`` of a non-null numeric column per key, averaging the middle two values for even counts.

    A log-scale histogram, which is bounded in size per key and robust to outliers, locates the median buckets.
    Only the distinct values in those buckets are sorted, and that sort is further partitioned into slices.
    """
    value = F.col(value_col).cast("double")
    log_scaled = F.signum(value) * F.log2(F.abs(value) + 1) * BUCKETS_PER_DOUBLING
    bucketed = df.select(key_col, value_col, F.floor(log_scaled).alias("bucket"))
    median_buckets = materialize(_middle_buckets(bucketed, key_col))

    candidates = (
        lookup_join(bucketed, median_buckets, [key_col, "bucket"])
        .groupBy(*median_buckets.columns, value_col)
        .count()
    )
    timeline = Timeline(
        candidates.withColumn(SLICE, F.floor(log_scaled * SLICES_PER_BUCKET)),
        key_col,
        value_col,
    )
    ranked = timeline.with_running(F.sum, through=F.col("count")).rows
    ranked = ranked.withColumn(
        "below", F.col("below") + F.col("through") - F.col("count")
    )
    lower, upper = (
        F.max(F.when(_contains_rank(rank_col), value)) for rank_col in _MIDDLE_RANKS
    )
    return ranked.groupBy(key_col).agg(((lower + upper) / 2).alias("median"))
