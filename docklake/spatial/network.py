"""Graph analysis of the station network, with edges between stations within walking distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions.measures import OBSERVATION_COUNT_THRESHOLD
from docklake.operators.graph import connected_components, shortest_paths
from docklake.operators.lookup import lookup_join
from docklake.operators.proximity import (
    Neighbourhoods,
    with_point,
    nearest,
    neighbourhoods,
)
from docklake.session import materialize
from docklake.spatial.positions import summarize_observed_stations, region

# Percentage of nearly empty observations: the minimum for a shortage station and the maximum for a reliable one.
SHORTAGE_PERCENT = 10
RELIABLE_PERCENT = 2
# A shortage station is a hotspot core if at least this many of its neighbours are also shortage stations.
CORE_NEIGHBOURS = 2


def _assign_cluster_ids(adjacency: Neighbourhoods) -> DataFrame:
    """Assign each station a ``cluster_id``. An edge to one station in a patch represents edges to all its members."""
    edges = adjacency.reach.select(
        F.col("station_id").alias("source"), F.col("first_id").alias("target"), region()
    )
    return connected_components(edges).toDF("station_id", "cluster_id")


def _with_group_size(members: DataFrame, group_col: str, size_col: str) -> DataFrame:
    return lookup_join(
        members,
        members.groupBy(group_col).agg(F.count("*").alias(size_col)),
        [group_col],
    )


def walkable_clusters(stations: DataFrame, radius_m: int = 300) -> DataFrame:
    """Find the connected components of the walking graph, each identified by its smallest station id."""
    adjacency = neighbourhoods(materialize(with_point(stations)), radius_m)
    clusters = _with_group_size(
        _assign_cluster_ids(adjacency), "cluster_id", "cluster_size"
    )
    return clusters.join(adjacency.counts(), "station_id").select(
        "station_id", "cluster_id", "cluster_size", F.col("neighbours").alias("links")
    )


def shortage_hotspots(observations: DataFrame, radius_m: int = 500) -> DataFrame:
    """Cluster stations that are often nearly empty into hotspots using DBSCAN.

    Connected 'core' stations form a hotspot, and each 'border' station is assigned to the hotspot of its
    nearest core. The remaining shortage stations are labelled 'isolated'.
    """
    row_count = F.col("observations")
    shortage_stations = summarize_observed_stations(observations).filter(
        (row_count > OBSERVATION_COUNT_THRESHOLD)
        & (F.col("nearly_empty") * 100 >= row_count * SHORTAGE_PERCENT)
    )
    station_points = with_point(shortage_stations.select("station_id", "lat", "lon"))
    with_counts = materialize(
        station_points.join(
            neighbourhoods(station_points, radius_m).counts(), "station_id"
        )
    )
    is_core = F.col("neighbours") >= CORE_NEIGHBOURS
    cores = with_counts.filter(is_core)

    core_assignments = nearest(with_counts.filter(~is_core), cores, radius_m).select(
        "station_id",
        F.lit("border").alias("kind"),
        F.col("other.station_id").alias("core_id"),
    )
    core_assignments = core_assignments.union(
        cores.select("station_id", F.lit("core"), "station_id")
    )
    hotspots = _assign_cluster_ids(neighbourhoods(cores, radius_m)).toDF(
        "core_id", "hotspot_id"
    )
    members = _with_group_size(
        materialize(core_assignments.join(hotspots, "core_id")),
        "hotspot_id",
        "hotspot_size",
    )
    return shortage_stations.join(members, "station_id", "left").select(
        "station_id",
        F.coalesce("kind", F.lit("isolated")).alias("kind"),
        "hotspot_id",
        "hotspot_size",
    )


def hops_to_reliable_station(observations: DataFrame, radius_m: int = 500) -> DataFrame:
    """For each station, return the minimum hop count to a station that nearly always has bikes, and that station's id."""
    stations = summarize_observed_stations(observations)
    row_count = F.col("observations")
    reliable = stations.filter(
        (row_count > OBSERVATION_COUNT_THRESHOLD)
        & (F.col("nearly_empty") * 100 <= row_count * RELIABLE_PERCENT)
    )
    # Each hop is two edges: from a station to a patch containing it, then to a station in range of that patch.
    adjacency = neighbourhoods(
        with_point(stations.select("station_id", "lat", "lon")), radius_m
    )
    edges = (
        adjacency.members.select("station_id", "patch", region())
        .union(adjacency.reach.select("patch", "station_id", region()))
        .toDF("source", "target", "region")
    )
    paths = shortest_paths(
        edges, reliable.select(F.col("station_id").alias("node"))
    ).select(
        F.col("node").alias("station_id"),
        (F.col("steps") / 2).cast("int").alias("hops"),
        F.col("start").alias("reliable_id"),
    )
    return stations.select("station_id").join(paths, "station_id", "left")
