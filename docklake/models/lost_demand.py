"""Estimates of the rentals and returns lost because stations were empty or full."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.analytics.readings import get_rider_deltas
from docklake.functions import utc
from docklake.functions.measures import ratio


def estimate_lost_demand(
    observations: DataFrame, prior_hours: float = 1.0
) -> DataFrame:
    """Return each station's observed, empty and full hours, and its observed and lost rentals and returns.

    Demand is assumed to continue while a station is unavailable, at the rate observed for the same hour of day
    while it was available. That rate is smoothed with ``prior_hours`` at the station's all-day rate, which
    dominates for hours with almost no availability. A station that was never available has no estimate.

    Deltas between readings hide trips that cancel out, so the results are lower bounds. Rebalancing by truck
    doesn't count as demand.
    """
    hours = F.col("seconds") / utc.HOUR

    def sum_unavailable_hours(at_start: Column, at_end: Column) -> Column:
        """Sum the unavailable hours, counting half of an interval that is unavailable at only one end."""
        return F.sum(hours * (at_start.cast("int") + at_end.cast("int")) / 2)

    prev_bikes = F.col("previous_bikes")
    bikes = F.col("bikes")
    hourly_totals = (
        get_rider_deltas(observations)
        .groupBy("station_id", utc.hour_of_day("previous_ts_utc").alias("hour"))
        .agg(
            F.sum(hours).alias("observed_hours"),
            sum_unavailable_hours(prev_bikes <= 0, bikes <= 0).alias("empty_hours"),
            sum_unavailable_hours(
                prev_bikes >= F.col("previous_capacity"), bikes >= F.col("capacity")
            ).alias("full_hours"),
            F.sum("taken").alias("rentals"),
            F.sum("returned").alias("returns"),
        )
    )
    station_window = Window.partitionBy("station_id")

    def lost_trips(trips_col: str, unavailable_col: str) -> Column:
        available_hours = F.col("observed_hours") - F.col(unavailable_col)
        prior_rate = ratio(
            F.sum(trips_col).over(station_window),
            F.sum(available_hours).over(station_window),
        )
        return F.col(unavailable_col) * ratio(
            F.col(trips_col) + prior_hours * prior_rate, available_hours + prior_hours
        )

    estimates = hourly_totals.withColumns(
        {
            "lost_rentals": lost_trips("rentals", "empty_hours"),
            "lost_returns": lost_trips("returns", "full_hours"),
        }
    )
    metric_cols = [
        name for name in estimates.columns if name not in ("station_id", "hour")
    ]
    return estimates.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
