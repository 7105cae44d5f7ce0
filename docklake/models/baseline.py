"""A seasonal baseline for evaluating forecasts: each station's mean stock by hour of day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.measures import ratio
from docklake.models.next_hour import DEFAULT_CUTOFF


def backtest(observations: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return per-station error metrics for rows at or after ``cutoff``, predicted from the means of earlier rows.

    An hour without training rows falls back to the station mean, then to the network mean. The computation
    runs on a histogram of stock levels, which doesn't grow with the number of readings.
    """
    is_test = F.col("ts_utc") >= cutoff
    histogram = observations.groupBy(
        "station_id",
        utc.hour_of_day("ts_utc").alias("hour"),
        is_test.alias("is_test"),
        "bikes",
    ).count()
    row_count = F.col("count")

    def training_mean(*keys: str) -> Column:
        training_count = F.when(~F.col("is_test"), row_count)
        window = Window.partitionBy(*keys)
        return ratio(
            F.sum(training_count * F.col("bikes")).over(window),
            F.sum(training_count).over(window),
        )

    means = histogram.withColumns(
        {
            "hour_mean": training_mean("station_id", "hour"),
            "station_mean": training_mean("station_id"),
        }
    )
    network_mean = observations.filter(~is_test).agg(F.avg("bikes")).scalar()
    errors = means.filter("is_test").withColumn(
        "error", F.coalesce("hour_mean", "station_mean", network_mean) - F.col("bikes")
    )
    return errors.groupBy("station_id").agg(
        F.sum(row_count).alias("test_rows"),
        F.sum(F.when(F.col("hour_mean").isNull(), row_count).otherwise(0)).alias(
            "fallback_rows"
        ),
        (F.sum(row_count * F.abs("error")) / F.sum(row_count)).alias("mae"),
        F.sqrt(
            F.sum(row_count * F.col("error") * F.col("error")) / F.sum(row_count)
        ).alias("rmse"),
    )
