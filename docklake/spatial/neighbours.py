"""Nearest-neighbour searches and bike availability correlation between nearby stations."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import sphere, utc
from docklake.functions.measures import ratio
from docklake.operators.lookup import lookup_join
from docklake.operators.proximity import Grid, with_point, nearest
from docklake.session import materialize
from docklake.spatial import comoments
from docklake.spatial.positions import summarize_observed_stations

cloudpickle.register_pickle_by_value(comoments)

TILE_STATIONS = 64
# District width in search radii, chosen so that most neighbours fall in the same district.
TILE_RADII = 8


def nearest_stations(
    stations: DataFrame, count: int = 3, radius_m: int = 1000
) -> DataFrame:
    """Return each station's nearest neighbours within ``radius_m``, ranked by distance and then by id."""
    station_points = materialize(with_point(stations))
    return nearest(station_points, station_points, radius_m, count).select(
        "station_id",
        F.col("rank").alias("neighbour_rank"),
        F.col("other.station_id").alias("neighbour_id"),
        "distance_m",
    )


def nearest_bike_when_empty(
    observations: DataFrame, radius_m: int = 500, min_bikes: int = 2
) -> DataFrame:
    """Find the nearest station with bikes, if any, for each station that is empty at the end of a five-minute bin."""
    key_cols = ["station_id", "tbin_utc"]
    # Bitwise NOT reverses the sort order, so the latest timestamp and highest bike count come first.
    sort_key = F.struct(
        F.bitwise_not(F.unix_micros("ts_utc")),
        F.bitwise_not("bikes").alias("inverted"),
        "lat",
        "lon",
    )
    states = materialize(
        observations.filter(F.col("tbin_utc").isNotNull())
        .groupBy(key_cols)
        .agg(F.min(sort_key).alias("last"))
        .select(
            *key_cols,
            F.bitwise_not("last.inverted").alias("bikes"),
            "last.lat",
            "last.lon",
        )
    )
    empty = states.filter(F.col("bikes") == 0)
    stocked = states.filter(F.col("bikes") >= min_bikes)
    alternatives = nearest(
        with_point(empty), with_point(stocked), radius_m, by=["tbin_utc"]
    ).select(
        *key_cols,
        F.col("other.station_id").alias("alternative_id"),
        F.col("other.bikes").alias("alternative_bikes"),
        "distance_m",
    )
    return empty.select(key_cols).join(alternatives, key_cols, "left")


def _assign_tiles(stations: DataFrame, side_m: float) -> DataFrame:
    """Add a ``tile`` key that hashes each district into buckets of up to roughly ``TILE_STATIONS`` stations."""
    with_district = stations.withColumn(
        "district", sphere.grid_cell_key(F.col("point"), side_m)
    )
    with_counts = lookup_join(
        with_district, with_district.groupBy("district").count(), ["district"]
    )
    bucket = F.pmod(F.xxhash64("station_id"), F.ceil(F.col("count") / TILE_STATIONS))
    return with_counts.select(
        *stations.columns, F.xxhash64("district", bucket).alias("tile")
    )


def neighbour_correlation(
    df: DataFrame, radius_m: int = 300, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of nearby stations' hourly peak bike counts; null if either is constant.

    A station's hourly series is replicated once per tile containing its neighbours, not once per neighbour.
    Each task then computes all pairs between two tiles with a few matrix multiplications.
    """
    eligible = summarize_observed_stations(df).filter(
        F.col("observations") >= min_hours
    )
    tiled = _assign_tiles(
        with_point(eligible.select("station_id", "lat", "lon")),
        TILE_RADII * (radius_m + 1),
    )
    nearby = (
        Grid.for_radius(tiled, radius_m)
        .pairs(tiled)
        .filter(F.col("station_id") < F.col("other.station_id"))
    )
    tile_pair_key = F.xxhash64(
        F.least("tile", "other.tile"), F.greatest("tile", "other.tile")
    )
    pairs = materialize(
        nearby.select(
            "station_id", "other.station_id", "distance_m", tile_pair_key
        ).toDF(*comoments.PAIR_COLUMNS, "tiles")
    )

    tile_members = pairs.select(
        "tiles", F.explode(F.array("station_a", "station_b"))
    ).toDF("for_tiles", "station_id")
    hourly_peaks = df.groupBy("station_id", utc.epoch_hour("ts_utc").alias("hour")).agg(
        F.max("bikes").alias("bikes")
    )
    series = hourly_peaks.join(tile_members.distinct(), "station_id")
    cogrouped = pairs.groupBy("tiles").cogroup(series.groupBy("for_tiles"))
    moments = cogrouped.applyInArrow(comoments.pair_moments, comoments.SCHEMA)

    # The first rounding removes floating-point noise, which would otherwise decide how exact ties round.
    correlation = F.round(F.round(ratio("covariance", F.sqrt("variances")), 12), 4)
    eligible_pairs = moments.filter(F.col("shared_hours") >= min_hours)
    return eligible_pairs.select(
        *comoments.PAIR_COLUMNS, "shared_hours", correlation.alias("correlation")
    )
