"""Cluster stations by daily fill profile, such as residential, workplace or chronically empty."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.measures import ratio
from docklake.operators.frames import create_local_frame
from docklake.session import materialize, run_concurrently

HOURS = range(24)


def daily_profiles(df: DataFrame) -> DataFrame:
    """Return each station's fill ratio by hour of day as ``profile``, excluding stations with a missing hour."""
    fill = F.when(F.sum("capacity") > 0, ratio(F.sum("bikes"), F.sum("capacity")))
    hourly_fill = df.groupBy("station_id", utc.hour_of_day("ts_utc").alias("hour")).agg(
        fill.alias("fill")
    )
    sorted_by_hour = F.sort_array(F.collect_list(F.struct("hour", "fill")))
    profiles = (
        hourly_fill.dropna(subset="fill")
        .groupBy("station_id")
        .agg(sorted_by_hour["fill"].alias("profile"))
    )
    return profiles.filter(F.size("profile") == len(HOURS))


def cluster_profiles(
    df: DataFrame, num_clusters: int = 4, num_runs: int = 6
) -> DataFrame:
    """Return each station's cluster, its ``distance`` from the centroid, and its peak fill hour.

    K-means can converge to a local optimum, so the lowest-cost model of ``num_runs`` is used. The result has
    fewer than ``num_clusters`` clusters only if there are fewer distinct profiles. Clusters are numbered in
    order of their minimum station ID.
    """
    profiles = materialize(daily_profiles(df))
    assignments = profiles.withColumn("group", F.lit(0))
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters > 1:
        vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
        # Scale initSteps with k so that rare profiles are sampled; too few initial centroids cause an error.
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=num_clusters + 1,
                maxIter=50,
                tol=1e-3,
                predictionCol="group",
            )
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            df.sparkSession, lambda estimator: estimator.fit(vectors), estimators
        )
        assignments = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(vectors)
            .drop("features")
        )

    # K-means may leave a cluster empty. Start a new one from the profile farthest from its centroid,
    # considering only clusters with more than one distinct profile.
    scored, num_found = _evaluate_clusters(assignments)
    while num_found < num_clusters:
        outlier = (
            scored.filter("is_mixed").orderBy(F.desc("distance"), "station_id").first()
        )
        is_outlier = F.col("profile") == F.lit(outlier.profile)
        assignments = assignments.withColumn(
            "group",
            F.when(is_outlier, num_clusters + num_found).otherwise(F.col("group")),
        )
        scored, num_found = _evaluate_clusters(assignments)

    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    return scored.select(
        "station_id", peak_hour.cast("int").alias("peak_hour"), "cluster_no", "distance"
    )


def _evaluate_clusters(assignments: DataFrame) -> tuple[DataFrame, int]:
    """Return the assignments with ``cluster_no``, ``distance`` and ``is_mixed`` added, and the cluster count."""
    cluster_stats = assignments.groupBy("group").agg(
        F.min("station_id").alias("first_id"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias("centre"),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
    )
    sorted_clusters = sorted(
        cluster_stats.collect(), key=lambda cluster: cluster.first_id
    )
    centroids = create_local_frame(
        assignments.sparkSession,
        (
            {**cluster.asDict(), "cluster_no": cluster_no}
            for cluster_no, cluster in enumerate(sorted_clusters)
        ),
        "group int, cluster_no int, centre array<double>, is_mixed boolean",
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "group").withColumn(
        "distance", distance
    ), len(sorted_clusters)
