"""Materialize, shard and sample DataFrames with bounded resource usage regardless of data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.llm.batches import ROW_OVERHEAD_BYTES, sanitize_text
from docklake.operators.lookup import lookup_join
from docklake.session import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_LABELS = 1000


def materialize_and_clean_shuffles(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame in the shared directory and delete its shuffle files to free disk space."""
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING) == "true":
        return materialize(df, write_options)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, write_options)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def with_shard(
    df: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    weight: Column,
    target_weight: int,
) -> DataFrame:
    """Add a ``shard`` salt column that splits each ``keys`` group into shards of about ``target_weight``.

    Shards are assigned by hashing ``hash_col``, so task retries are deterministic. ``df`` is scanned multiple times.
    """
    shard_counts_df = (
        df.groupBy(*keys)
        .agg(F.ceil(F.sum(weight) / target_weight).alias("shards"))
        .filter("shards > 1")
    )
    shard = F.coalesce(F.pmod(F.xxhash64(hash_col, *keys), F.col("shards")), F.lit(0))
    return (
        lookup_join(df, shard_counts_df, keys, "left")
        .withColumn("shard", shard)
        .drop("shards")
    )


def uniform_hash(column: Column | str) -> Column:
    """Hash each value to a deterministic, uniformly distributed number between 0 and 1."""
    return F.xxhash64(column) / 2.0**64 + 0.5


def sample_training_data(
    df: DataFrame, text: Column | str, label: Column | str, max_bytes: int
) -> DataFrame:
    """Return a deduplicated, stratified sample of ``text`` and ``label`` of at most ``max_bytes``.

    Each label gets an equal byte budget, and texts are never truncated. Rows with a null label are dropped.
    The sample and its order are deterministic and depend only on the texts.
    """
    df = (
        df.select(sanitize_text(text), label)
        .toDF("text", "label")
        .filter(F.col("label").isNotNull())
    )
    row_bytes = F.octet_length("text") + ROW_OVERHEAD_BYTES
    text_hash = uniform_hash("text")
    label_totals = (
        df.groupBy("label").agg(F.sum(row_bytes)).limit(MAX_LABELS + 1).collect()
    )
    if len(label_totals) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not label_totals:
        return df
    budget = max_bytes / len(label_totals)
    # Oversample to twice the per-label budget so that enough rows remain after deduplication.
    fractions = F.create_map(
        *(
            F.lit(item)
            for name, total in label_totals
            for item in (name, 2 * budget / total)
        )
    )
    sampled_df = df.filter(
        (text_hash <= fractions[F.col("label")]) & (row_bytes <= budget)
    ).distinct()
    cumulative_df = sampled_df.withColumn(
        "filled", F.sum(row_bytes).over(Window.partitionBy("label").orderBy(text_hash))
    )
    return (
        cumulative_df.filter(F.col("filled") <= budget)
        .drop("filled")
        .repartition(1)
        .sortWithinPartitions(text_hash, "label")
    )
