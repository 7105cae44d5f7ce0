"""Great-circle geometry using 3D Cartesian coordinates.

Chord length increases monotonically with great-circle distance, and a 3D grid
needs no special cases at the poles or the antimeridian.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
# The Z-order curve uses 16-metre cells; 2^20 cells per axis cover the Earth's diameter.
Z_ORDER_CELL_SIZE_M = 16
Z_ORDER_BITS = 20


def to_cartesian(lat: Column | str, lon: Column | str) -> Column:
    """Convert coordinates in degrees to an Earth-centred struct of ``x``, ``y`` and ``z`` in metres."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(F.radians(lon))).alias("x"),
        (xy_radius * F.sin(F.radians(lon))).alias("y"),
        (F.sin(F.radians(lat)) * EARTH_RADIUS_M).alias("z"),
    )


def _arc_metres(dx: Column, dy: Column, dz: Column) -> Column:
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    return (F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_M) + 0.5).cast(
        "int"
    )


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    return _arc_metres(*(a[axis] - b[axis] for axis in AXES))


def min_distance_to_box_m(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return a lower bound on ``distance_m`` from ``point`` to any point in a bounding box."""
    return _arc_metres(
        *(
            F.greatest(
                box_min[axis] - point[axis], point[axis] - box_max[axis], F.lit(0.0)
            )
            for axis in AXES
        )
    )


def max_distance_to_box_m(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return an upper bound on ``distance_m`` from ``point`` to any point in a bounding box."""
    return _arc_metres(
        *(
            F.greatest(point[axis] - box_min[axis], box_max[axis] - point[axis])
            for axis in AXES
        )
    )


def grid_cell_key(point: Column, cell_size_m: float) -> Column:
    """Return the hash key of the grid cell containing a point."""
    return F.xxhash64(*(F.floor(point[axis] / cell_size_m) for axis in AXES))


def neighbor_cell_keys(point: Column, cell_size_m: float) -> Column:
    """Return the keys of the eight grid cells that cover a radius of half a cell around a point."""
    min_indices = [F.floor(point[axis] / cell_size_m - 0.5) for axis in AXES]
    return F.array(
        *(
            F.xxhash64(*cell)
            for cell in product(*((index, index + 1) for index in min_indices))
        )
    )


def z_order_index(point: Column) -> Column:
    """Return a point's Z-order index (Morton code). A contiguous index range covers a few compact boxes."""
    # Parsing binary digits as octal puts two zero bits between them, leaving room to interleave the other axes.
    indices = (
        F.floor(point[axis] / Z_ORDER_CELL_SIZE_M) + (1 << Z_ORDER_BITS - 1)
        for axis in AXES
    )
    x, y, z = (F.conv(F.bin(index), 8, 10).cast("bigint") for index in indices)
    return 4 * x + 2 * y + z
