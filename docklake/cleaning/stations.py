"""Build the station dimension, which maps station IDs to coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import wkb
from docklake.functions.text import parse_integer
from docklake.operators.frames import compute_once


def decode_export(station_export: DataFrame) -> DataFrame:
    """Add ``station_id``, ``lat`` and ``lon`` to the operator's station export. Unparseable values become null."""
    wkb_point = F.col("coordonnees_geo")
    with_coordinate_bits = compute_once(
        station_export,
        station_id=parse_integer(F.col("stationcode")),
        lat=wkb.little_endian_bits(wkb_point, wkb.LAT_FIRST_BYTE),
        lon=wkb.little_endian_bits(wkb_point, wkb.LON_FIRST_BYTE),
    )
    return with_coordinate_bits.withColumns(
        {axis: wkb.double_from_bits(F.col(axis)) for axis in ("lat", "lon")}
    )


def prepare_stations(station_export: DataFrame) -> DataFrame:
    """Return one position for each station with a parseable code and a complete WKB point.

    Duplicates resolve to the minimum ``(lat, lon)``, so the result doesn't depend on row order.
    Coordinate validation is left to the cleaning rules so they can report why a reading was rejected.
    """
    complete_points = station_export.filter(
        F.length("coordonnees_geo") >= wkb.POINT_BYTES
    )
    return (
        decode_export(complete_points)
        .filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.min(F.struct("lat", "lon")).alias("position"))
        .select("station_id", "position.*")
    )
