"""Approximate analytics using sketches and sampling, with known error bounds and fixed memory usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.analytics.occupancy import calendar_labels
from docklake.functions import utc
from docklake.functions.measures import percent

# 2^15 registers use 32 kB and give distinct counts a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15
# The rank error is at most 1 / QUANTILE_ACCURACY of a station's row count.
QUANTILE_ACCURACY = 1000


def build_daily_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct stations and readings per UTC day."""
    return observations.groupBy(utc.date_of("ts_utc").alias("date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("station_id", HLL_LG_CONFIG_K).alias("stations"),
        F.hll_sketch_agg(F.xxhash64("station_id", "ts_utc"), HLL_LG_CONFIG_K).alias(
            "readings"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct counts from daily sketches, without scanning the source rows."""
    labels = calendar_labels("date")
    periods = sketches.withColumn(
        "period_label", F.explode(F.array(labels["day"], labels["month"], F.lit("all")))
    )
    return periods.groupBy("period_label").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("approx_readings"),
    )


def estimate_occupancy_quantiles(view: DataFrame) -> DataFrame:
    """Estimate each station's p10, p50 and p90 occupancy percentage using mergeable sketches."""
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        percent("bikes", "capacity"), list(probs.values()), QUANTILE_ACCURACY
    )
    return (
        view.filter(F.col("capacity") > 0)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[i].alias(name) for i, name in enumerate(probs))
        )
    )


def find_hot_keys(messages: DataFrame, support: float = 0.02) -> DataFrame:
    """Find keys whose share of the topic's messages exceeds ``support``, without counting every key.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan then
    counts only those candidates to remove false positives.
    """
    keys = messages.select("msg_key").filter(F.col("msg_key").isNotNull())
    candidates = keys.freqItems(["msg_key"], support / 2).first()[0]
    counts = keys.groupBy(
        F.when(F.col("msg_key").isin(candidates), F.col("msg_key")).alias("msg_key")
    ).count()
    # The collected list is bounded: at most 2 / support candidates, plus one row for all other keys.
    summary = counts.agg(
        F.collect_list(
            F.struct("msg_key", F.col("count").alias("approx_messages"))
        ).alias("counts"),
        F.sum("count").alias("total_messages"),
    )
    is_hot_key = F.col("msg_key").isNotNull() & (
        F.col("approx_messages") > support * F.col("total_messages")
    )
    return summary.select(F.inline("counts"), "total_messages").filter(is_hot_key)


def sample_per_station(
    observations: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per station, each with an inverse-probability ``weight``.

    Each row gets a pseudorandom sort key from a hash of its content, so the sample is independent of row order.
    Rows with the smallest keys are selected. Duplicate rows are grouped, and their smallest keys are generated
    in ascending order as cumulative sums of exponential spacings, so even a billion duplicates need at most
    ``sample_size`` draws.
    """
    columns = ["station_id", "ts_utc", "bikes", "capacity", "status"]

    def draw_spacing(draw_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns, draw_index), 12)
            + 0.5
        ) / 2**52
        return -F.log(uniform) / (F.col("count") - draw_index + 1)

    draw_indices = F.sequence(F.lit(1), F.least("count", F.lit(sample_size)))
    previous_spacing_sum = F.aggregate(
        F.sequence(F.lit(1), F.col("draw") - 1),
        F.lit(0.0),
        lambda acc, draw_index: acc + draw_spacing(draw_index),
    )
    sort_key = draw_spacing(F.col("draw")) + F.when(
        F.col("draw") > 1, previous_spacing_sum
    ).otherwise(0.0)
    # Spark also applies the rank limit within each task before the shuffle.
    rank_window = Window.partitionBy("station_id").orderBy("ticket")
    sampled = (
        observations.groupBy(columns)
        .count()
        .withColumn("draw", F.explode(draw_indices))
        .select(*columns, sort_key.alias("ticket"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= sample_size)
    )
    weights = observations.groupBy("station_id").agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "station_id").select(*columns, "weight")
