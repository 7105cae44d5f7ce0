"""Skew-resistant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.operators.tasks import has_hot_key, repartition_by_size
from docklake.session import get_threshold

BROADCAST_ROWS_SETTING = "spark.docklake.lookup.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT = 64 << 20
SALTS = 256
STREAM_SALTS = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a narrow lookup table using an inner, left, semi or anti join.

    ``lookup_df`` is scanned first to measure its size, so it should be cheap to read twice. It is broadcast if
    its row count is within ``spark.docklake.lookup.broadcastRows`` and its string and binary data is within
    64 MB. Otherwise, this falls back to ``salted_join``.
    """
    byte_lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    )
    row_count, text_bytes = lookup_df.agg(
        F.count("*"), F.zeroifnull(F.sum(sum(byte_lengths, F.lit(0))))
    ).collect()[0]
    if (
        row_count <= get_threshold(df, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS)
        and text_bytes <= MAX_BROADCAST_TEXT
    ):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``df`` and replicates their lookup rows for each salt.

    The salt is a hash of the row and its input partition ID, so it is deterministic across task retries.
    Including the partition ID spreads out exact duplicates. Adaptive query execution would miss that skew
    because it measures bytes, and duplicates compress to almost nothing. For the same reason, both sides are
    counted and partitions are sized by row count.
    """
    num_salts = _salts_per_key(df, keys)
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    join_keys = [*keys, "_salt"]
    row_count = 0 if df.isStreaming else df.count() + lookup_df.count()
    return (
        repartition_by_size(salted, join_keys, row_count)
        .join(repartition_by_size(replicated, join_keys, row_count), join_keys, how)
        .drop("_salt")
    )


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    if df.isStreaming:
        # A stream's hot keys aren't known in advance, so use a small number of salts for every key.
        return F.lit(STREAM_SALTS)
    return F.when(has_hot_key(df, keys), SALTS).otherwise(1)
