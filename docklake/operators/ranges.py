"""Build a compact range predicate covering a column's values, for data skipping when scanning another table."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_RANGES = 32


def covering_filter(
    rows: DataFrame, period: Column, within: Callable[[int, int], Column]
) -> Column:
    """Return the OR of ``within(first, last)`` over a few ranges that cover every ``period`` in ``rows``.

    A period is a coarse-grained index, such as a day or hour number. Ranges are split at the largest gaps, so an
    outlier adds a short range instead of widening another. There are at most ``MAX_RANGES``, even for dirty data.
    """
    period_window = Window.orderBy("period")
    periods = rows.select(period.alias("period")).dropna().distinct()
    gaps = periods.withColumn(
        "gap", F.col("period") - F.lag("period").over(period_window)
    )
    is_boundary = (F.col("gap") > 1) & (
        F.row_number().over(Window.orderBy(F.desc("gap"), "period")) < MAX_RANGES
    )
    with_range_ids = gaps.withColumn("is_cut", is_boundary).withColumn(
        "range", F.count_if("is_cut").over(period_window)
    )
    ranges = (
        with_range_ids.groupBy("range").agg(F.min("period"), F.max("period")).collect()
    )
    return reduce(or_, (within(first, last) for _, first, last in ranges), F.lit(False))
