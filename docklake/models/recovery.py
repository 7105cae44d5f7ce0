"""Survival analysis of shortage durations, including right-censored episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.analytics.readings import MAX_GAP_SECONDS
from docklake.analytics.series import find_shortage_runs
from docklake.functions import utc


def shortage_survival(observations: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Return the per-state Kaplan-Meier estimate of the probability that an episode lasts longer than ``minutes``.

    An episode has ``recovered`` at the next reading in another state. If the readings stop or have a gap first, it is
    ``censored``: it stays at risk for as long as it was observed. Dropping censored episodes, or treating them
    as recovered, would underestimate shortage durations. Durations are rounded up to multiples of ``step_minutes``.
    """
    recovered = (
        utc.seconds_between("ended_at", "followed_at") <= MAX_GAP_SECONDS
    ).eqNullSafe(True)
    observed_until = F.when(recovered, F.col("followed_at")).otherwise(
        F.col("ended_at")
    )
    minutes = (
        F.ceil(
            utc.seconds_between("started_at", observed_until)
            / (step_minutes * utc.MINUTE)
        )
        * step_minutes
    )
    duration_counts = (
        find_shortage_runs(observations)
        .groupBy("state", minutes.alias("minutes"))
        .agg(
            F.count_if(recovered).alias("recovered"),
            F.count_if(~recovered).alias("censored"),
        )
    )
    # Each window partition has one row per duration, regardless of the number of episodes.
    state_window = Window.partitionBy("state")
    at_risk = F.sum(F.col("recovered") + F.col("censored")).over(
        state_window.orderBy(F.desc("minutes"))
    )
    survival = F.product(1 - F.col("recovered") / F.col("at_risk")).over(
        state_window.orderBy("minutes")
    )
    return duration_counts.withColumn("at_risk", at_risk).withColumn(
        "survival", survival
    )
