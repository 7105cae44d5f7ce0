"""Helpers for sizing tasks by row count.

Spark sizes tasks by compressed bytes. A reading compresses to a few bytes but takes a hundred or more in a sort or
hash table, so a task sized that way can need gigabytes of memory.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.session import get_threshold

TASK_ROWS_SETTING = "spark.docklake.task.rows"
DEFAULT_TASK_ROWS = 1_000_000
HOT_KEY_SHARE = 0.002


def required_task_count(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return math.ceil(
        row_count / get_threshold(df, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, targeting at most ``spark.docklake.task.rows`` per partition.

    The limit only holds on average, so the input should have no hot keys. Windows, aggregations and joins on these
    keys need no further shuffle.
    """
    if (num_tasks := required_task_count(df, row_count)) <= 1:
        return df
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate for keys with over ``HOT_KEY_SHARE`` of the rows. False positives are possible."""
    key_hash = F.xxhash64(*keys)
    # freqItems returns at most 1 / HOT_KEY_SHARE keys, regardless of the input.
    return key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )


def reduce_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the per-key aggregation ``agg_fn`` over high-cardinality keys. ``df`` is read several times.

    Hot keys are aggregated map-side to avoid overloading a task. The other keys gain little from partial
    aggregation, so they are first repartitioned into partitions of bounded size.
    """
    row_count = df.count()
    if required_task_count(df, row_count) <= 1:
        return agg_fn(df)
    is_hot = has_hot_key(df, keys)
    return agg_fn(repartition_by_size(df.filter(~is_hot), keys, row_count)).unionByName(
        agg_fn(df.filter(is_hot))
    )
