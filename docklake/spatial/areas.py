"""Occupancy and estimated bike flows on a grid of 0.01-degree cells."""

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.analytics.readings import get_rider_deltas
from docklake.functions import sphere, utc
from docklake.functions.measures import in_service_area, nearly_empty, occupancy_rate
from docklake.operators.frames import union_all
from docklake.operators.lookup import lookup_join
from docklake.operators.tasks import repartition_by_size
from docklake.session import materialize
from docklake.spatial import gravity
from docklake.spatial.positions import (
    CELLS_PER_DEGREE,
    map_cell,
    summarize_observed_stations,
)

cloudpickle.register_pickle_by_value(gravity)

TILE_CELLS = 32
# Width-to-height ratio of a cell half a degree from a pole.
NARROWEST_CELL = 0.01
# Approximate outgoing flows per cell in a dense grid. Fitting cost scales with flow count, not the small input size.
FLOWS_PER_CELL = 70


def occupancy_grid(observations: DataFrame) -> DataFrame:
    """Aggregate occupancy by grid cell and hour of day."""
    return (
        observations.filter(in_service_area())
        .groupBy(*map_cell(), utc.hour_of_day("ts_utc").alias("hour"))
        .agg(
            F.count_distinct("station_id").alias("stations"),
            F.count("*").alias("observations"),
            F.count_if(nearly_empty()).alias("nearly_empty"),
            occupancy_rate().alias("occupancy_rate"),
        )
    )


def _tiles_in_range(radius_cells: float) -> dict[str, Column]:
    """Return the tile indices in range of a row's cell. The x range grows towards the poles as cells narrow."""
    max_lat_rad = F.radians((F.abs("cell_y") + radius_cells + 1) / CELLS_PER_DEGREE)
    radii = {
        "y": F.lit(radius_cells),
        "x": radius_cells / F.greatest(F.cos(max_lat_rad), F.lit(NARROWEST_CELL)),
    }
    return {
        f"tile_{axis}": F.sequence(
            *(
                F.floor((F.col(f"cell_{axis}") + sign * radius) / TILE_CELLS)
                for sign in (-1, 1)
            )
        )
        for axis, radius in radii.items()
    }


def infer_flows(
    observations: DataFrame, typical_trip_m: float = 1500.0, tolerance: float = 0.001
) -> DataFrame:
    """Estimate the hourly flow of ``bikes`` from each grid cell to each destination area with a gravity model.

    Stock decreases count as departures and increases as arrivals, excluding truck visits. Nearby destinations are
    single cells. Distant ones are aligned squares ``to_area_cells`` wide, identified by the cell receiving the most
    bikes, which keeps the row count per origin low at any trip length. ``distance_m`` is the mean trip length.

    A cell's flows sum to its departures. Departures with no matching arrival get a null destination, and
    those from stations without valid coordinates also get a null origin.

    Each tile is fitted independently, together with the cells in range of it. Work per task is therefore bounded
    by the tile size and typical trip length, regardless of the number of stations and readings.
    """
    stations = summarize_observed_stations(observations).filter(
        (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    )
    deltas = get_rider_deltas(observations).filter(F.col("change") != 0)
    activity = materialize(
        lookup_join(
            deltas, stations.select("station_id", *map_cell()), ["station_id"], "left"
        )
        .groupBy(utc.epoch_hour("ts_utc").alias("hour"), "cell_y", "cell_x")
        .agg(F.sum("taken").alias("departures"), F.sum("returned").alias("arrivals"))
    )
    cell_m = math.radians(1 / CELLS_PER_DEGREE) * sphere.EARTH_RADIUS_M
    model = gravity.GravityModel(
        1 / CELLS_PER_DEGREE, cell_m, typical_trip_m, tolerance
    )

    tiled_df = activity
    for name, tiles in _tiles_in_range(model.reach_m / cell_m).items():
        tiled_df = tiled_df.withColumn(name, F.explode(tiles))
    tile_keys = ["hour", "tile_y", "tile_x"]
    cell_tile = [F.floor(F.col(f"cell_{axis}") / TILE_CELLS) for axis in "yx"]
    origin_tiles = (
        activity.filter("departures > 0")
        .select("hour", *cell_tile)
        .toDF(*tile_keys)
        .distinct()
    )
    in_tile = (F.col("tile_y") == cell_tile[0]) & (F.col("tile_x") == cell_tile[1])
    tiled_df = tiled_df.join(origin_tiles, tile_keys, "semi").withColumn(
        "in_tile", in_tile
    )
    groups = repartition_by_size(
        tiled_df, tile_keys, activity.count() * FLOWS_PER_CELL
    ).groupBy(tile_keys)
    flows = groups.applyInArrow(lambda cells: model.fit(cells), gravity.FLOW_SCHEMA)

    unlocated_df = activity.filter("cell_y is null and departures > 0").selectExpr(
        "hour", "double(departures) as bikes"
    )
    hour_start = F.timestamp_seconds(F.col("hour") * utc.HOUR).alias("hour_start")
    return union_all([flows, unlocated_df]).select(hour_start, "*").drop("hour")
