"""Station positions and their map cell and region keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import sphere
from docklake.functions.measures import nearly_empty
from docklake.operators.timeline import Timeline
from docklake.session import materialize

CELLS_PER_DEGREE = 100


def summarize_observed_stations(observations: DataFrame) -> DataFrame:
    """Materialize one row per station with its position and its ``observations`` and ``nearly_empty`` counts.

    If a station has multiple positions, use the smallest, ordered by latitude then longitude with NaN last.
    """
    # Pre-aggregate by position so the scan can use a hash aggregation; taking the minimum of a struct needs a sort.
    positions = observations.groupBy("station_id", "lat", "lon").agg(
        F.count("*").alias("observations"),
        F.count_if(nearly_empty()).alias("nearly_empty"),
    )
    stations = positions.groupBy("station_id").agg(
        F.min(F.struct("lat", "lon")).alias("position"),
        *(F.sum(name).alias(name) for name in ("observations", "nearly_empty")),
    )
    return materialize(
        stations.select("station_id", "position.*", "observations", "nearly_empty")
    )


def station_changes(reports: DataFrame) -> DataFrame:
    """Detect changes to each station's name or position, with the distance moved in ``moved_m``.

    Reports are deduplicated by station and timestamp, keeping the highest offset.
    """
    tracked_cols = ("name", "lat", "lon")
    timeline = Timeline.by_time(
        materialize(reports), "station_id", "ts_utc", prefer=["msg_offset"]
    )
    lagged = timeline.with_previous(*tracked_cols).rows
    renamed = ~F.col("name").eqNullSafe(F.col("previous_name"))
    moved = (F.col("lat") != F.col("previous_lat")) | (
        F.col("lon") != F.col("previous_lon")
    )
    distance = sphere.distance_m(
        sphere.to_cartesian("previous_lat", "previous_lon"),
        sphere.to_cartesian("lat", "lon"),
    )
    return lagged.filter(
        F.col("previous_ts_utc").isNotNull() & (renamed | moved)
    ).select(
        "station_id",
        F.col("ts_utc").alias("changed_at"),
        "previous_name",
        *tracked_cols,
        distance.alias("moved_m"),
    )


def map_cell() -> list[Column]:
    """Return the 0.01-degree grid cell as ``cell_y`` and ``cell_x``. Assumes valid coordinates."""
    axes = {"cell_y": "lat", "cell_x": "lon"}
    return [
        F.floor(F.col(axis) * CELLS_PER_DEGREE).cast("int").alias(name)
        for name, axis in axes.items()
    ]


def region() -> Column:
    """Return the Z-order index of ``point``, which graph algorithms use to colocate nearby edges."""
    return sphere.z_order_index(F.col("point")).alias("region")
