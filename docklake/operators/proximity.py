"""Distance joins between stations that avoid a cross join.

Input DataFrames need a ``station_id`` and the ``point`` column added by ``with_point``. Stations are joined on
a grid of cubic cells twice as wide as the search radius. When a cell is dense, each operation uses finer grids,
so its cost scales with the output size rather than quadratically with the number of stations in the cell.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import sphere
from docklake.functions.measures import is_finite
from docklake.operators.frames import compute_once, union_all
from docklake.operators.lookup import lookup_join
from docklake.session import materialize, get_threshold

DENSITY_THRESHOLD_SETTING = "spark.docklake.proximity.crowdSize"
DEFAULT_DENSITY_THRESHOLD = 128
# Each refinement divides the cell side by this factor. A power of two makes the cells nest exactly.
REFINEMENT = 4
# Distances are rounded, so searches must extend this far beyond the radius.
TOLERANCE_M = 0.6


def get_density_threshold(places: DataFrame) -> int:
    """Return the number of places above which a cell or a single point is considered dense."""
    return get_threshold(places, DENSITY_THRESHOLD_SETTING, DEFAULT_DENSITY_THRESHOLD)


def with_point(stations: DataFrame) -> DataFrame:
    """Replace ``lat`` and ``lon`` with a Cartesian ``point``, dropping rows without finite coordinates."""
    valid_stations = stations.filter(is_finite("lat") & is_finite("lon"))
    return compute_once(valid_stations, point=sphere.to_cartesian("lat", "lon")).drop(
        "lat", "lon"
    )


@dataclass(frozen=True)
class Grid:
    """A spatial grid index for fixed-radius searches. Only rows with equal ``by`` columns are matched."""

    places: DataFrame
    side_m: float
    by: Sequence[str] = ()

    @classmethod
    def for_radius(
        cls, places: DataFrame, radius_m: int, by: Sequence[str] = ()
    ) -> Self:
        """Create a grid sized for ``radius_m``. The grid reads ``places`` more than once."""
        return cls(places, 2.0 * (radius_m + 1), by)

    @property
    def radius_m(self) -> int:
        """The search radius in metres."""
        return math.floor(self.side_m / 2 - TOLERANCE_M)

    @cached_property
    def _crowded_cubes(self) -> DataFrame | None:
        """The key (``cube``) and place count (``size``) of each dense cell, or None if there are none."""
        cell_counts = self.places.groupBy(self._cube.alias("cube"), *self.by).count()
        dense_cells = cell_counts.filter(
            F.col("count") > get_density_threshold(self.places)
        )
        return (
            None
            if dense_cells.isEmpty()
            else materialize(
                dense_cells.groupBy("cube").agg(F.max("count").alias("size"))
            )
        )

    @property
    def is_crowded(self) -> bool:
        """Whether any cell exceeds the density threshold."""
        return self._crowded_cubes is not None

    @property
    def _cube(self) -> Column:
        return sphere.grid_cell_key(F.col("point"), self.side_m)

    def finer_grids(self) -> list[Self]:
        """Return successively finer grids until one has no dense cells or a radius of 0 metres. Usually empty."""
        finer_grid = replace(self, side_m=self.side_m / REFINEMENT)
        return (
            [finer_grid, *finer_grid.finer_grids()]
            if finer_grid.radius_m >= 0 and self.is_crowded
            else []
        )

    def probes(self, queries: DataFrame) -> DataFrame:
        """Explode each query point into one row per cell (``cube``) to search."""
        return queries.withColumn(
            "cube", F.explode(sphere.neighbor_cell_keys(F.col("point"), self.side_m))
        )

    def pairs(self, queries: DataFrame) -> DataFrame:
        """Join each query point to every place within the radius, adding the ``other`` struct and ``distance_m``."""
        join_keys = ["cube", *self.by]
        probes = self.probes(queries)
        places = self.places.select(
            self._cube.alias("cube"),
            *self.by,
            F.struct(*self.places.columns).alias("other")
        )
        if self.is_crowded:
            # Salt dense cells into blocks to spread them across tasks, and replicate probes to every block.
            join_keys.append("block")
            num_blocks = F.ceil(
                F.coalesce("size", F.lit(1)) / get_density_threshold(self.places)
            )
            places = self._with_block(
                places, F.pmod(F.xxhash64("other.station_id"), num_blocks)
            )
            probes = self._with_block(
                probes, F.explode(F.sequence(F.lit(0), num_blocks - 1))
            )
            probes = probes.repartition(
                queries.sparkSession.sparkContext.defaultParallelism, *join_keys
            )
        distance = sphere.distance_m(F.col("point"), F.col("other.point")).alias(
            "distance_m"
        )
        candidates = probes.join(places, join_keys).select(
            *queries.columns, "other", distance
        )
        return candidates.filter(F.col("distance_m") <= self.radius_m)

    def _with_block(self, df: DataFrame, block: Column) -> DataFrame:
        return (
            lookup_join(df, self._crowded_cubes, ["cube"], "left")
            .withColumn("block", block)
            .drop("size")
        )


def nearest(
    queries: DataFrame,
    places: DataFrame,
    radius_m: int,
    count: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each query point's ``count`` nearest neighbours within a radius, as ``pairs`` with a 1-based ``rank``.

    Self-matches are excluded and ties are broken by lowest station ID. If the grid has dense cells, smaller radii
    are searched first, and query points with enough matches are excluded from the wider searches.
    """
    query_keys = ["station_id", *by]
    grid = Grid.for_radius(places, radius_m, by)
    if grid.is_crowded:
        # Among co-located places, only the lowest IDs can be selected. Keep one extra to allow for a self-match.
        rank_at_point = F.row_number().over(
            Window.partitionBy("point", *by).orderBy("station_id")
        )
        pruned = (
            places.withColumn("rank", rank_at_point)
            .filter(F.col("rank") <= count + 1)
            .drop("rank")
        )
        grid = replace(grid, places=materialize(pruned))

    def select_nearest(pairs: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*query_keys).orderBy("distance_m", "other.station_id")
        )
        candidates = pairs.filter(F.col("station_id") != F.col("other.station_id"))
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= count)

    results = []
    for finer_grid in reversed(grid.finer_grids()):
        matches = materialize(select_nearest(finer_grid.pairs(queries)))
        resolved_queries = matches.filter(F.col("rank") == count).select(query_keys)
        results.append(matches.join(resolved_queries, query_keys, "semi"))
        queries = queries.join(resolved_queries, query_keys, "anti")
    return union_all([select_nearest(grid.pairs(queries)), *results])


@dataclass(frozen=True)
class Neighbourhoods:
    """Fixed-radius neighbours, represented as groups of stations (patches) rather than individual pairs.

    ``reach`` has one row per ``station_id`` and ``patch`` entirely within its radius, with the patch's
    ``size`` and minimum station ID (``first_id``). A station's patches contain the station itself and each
    of its neighbours exactly once. ``members`` maps each ``station_id`` to every ``patch`` containing it.
    All stations in a patch are within the radius of each other. Both DataFrames include the station's ``point``.
    """

    reach: DataFrame
    members: DataFrame

    def counts(self) -> DataFrame:
        """Count the other stations within the radius of each station, as ``neighbours``."""
        return self.reach.groupBy("station_id").agg(
            (F.sum("size") - 1).alias("neighbours")
        )


def neighbourhoods(stations: DataFrame, radius_m: int) -> Neighbourhoods:
    """Find every station's neighbours within a radius.

    A patch is usually a set of co-located stations. If the grid has dense cells, patches start as the cells of a
    finer grid. Those entirely inside or outside the radius are resolved immediately, and only those that cross
    the boundary are subdivided.
    """
    point = F.col("point")
    sites = stations.groupBy("point").agg(
        F.count("*").alias("size"), F.min("station_id").alias("first_id")
    )
    grid = Grid.for_radius(sites, radius_m)
    cell_keys = [
        F.xxhash64(
            F.lit(finer_grid.side_m), sphere.grid_cell_key(point, finer_grid.side_m)
        )
        for finer_grid in grid.finer_grids()
    ]
    patch_keys = [*cell_keys, F.xxhash64(point)]
    bbox_min, bbox_max = (
        F.struct(*(agg_fn(point[axis]).alias(axis) for axis in sphere.AXES))
        for agg_fn in (F.min, F.max)
    )
    point_and_bbox = (point, F.col("low"), F.col("high"))

    reach = []
    unresolved = grid.probes(stations)
    for parent_key, patch_key in zip(
        [sphere.grid_cell_key(point, grid.side_m), *cell_keys], patch_keys
    ):
        patches = sites.groupBy(parent_key.alias("cube"), patch_key.alias("patch")).agg(
            F.sum("size").alias("size"),
            F.min("first_id").alias("first_id"),
            bbox_min.alias("low"),
            bbox_max.alias("high"),
        )
        is_inside = sphere.max_distance_to_box_m(*point_and_bbox) <= radius_m
        intersecting = materialize(
            lookup_join(unresolved, patches, ["cube"])
            .filter(sphere.min_distance_to_box_m(*point_and_bbox) <= radius_m)
            .select(
                "station_id",
                "point",
                "patch",
                "size",
                "first_id",
                is_inside.alias("inside"),
            )
        )
        reach.append(intersecting.filter("inside").drop("inside"))
        unresolved = intersecting.filter(~F.col("inside")).select(
            "station_id", "point", F.col("patch").alias("cube")
        )
    members = stations.select(
        "station_id", "point", F.explode(F.array(*patch_keys)).alias("patch")
    )
    return Neighbourhoods(union_all(reach), members)
