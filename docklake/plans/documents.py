"""One nested JSON document per station, for loading into a document store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.cleaning.stations import prepare_stations
from docklake.functions import utc
from docklake.functions.measures import is_finite, occupancy_rate
from docklake.functions.text import parse_integer
from docklake.session import materialize


def _occupancy_profile(totals: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Build a sorted array per station of the observation count and occupancy rate for each value of ``keys``."""
    metrics = totals.groupBy("station_id", *keys).agg(
        F.sum("observations").alias("observations"),
        occupancy_rate().alias("occupancy_rate"),
    )
    entries = F.sort_array(
        F.collect_list(F.struct(*keys, "observations", "occupancy_rate"))
    )
    return metrics.groupBy("station_id").agg(
        F.sum("observations").alias("observations"), entries.alias(output_col)
    )


def build_station_documents(
    observations: DataFrame, station_export: DataFrame
) -> DataFrame:
    """Build one document per station from open observations, with occupancy by UTC month and UTC hour of day.

    The name and position come from the station list. If a station has several names, the minimum is used.
    A missing or non-finite position is null.
    """
    day = utc.date_of("ts_utc")
    time_columns = [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        utc.hour_of_day("ts_utc").alias("hour"),
    ]
    totals = materialize(
        observations.groupBy("station_id", *time_columns).agg(
            F.count("*").alias("observations"),
            F.sum("bikes").alias("bikes"),
            F.sum("capacity").alias("capacity"),
        )
    )
    names = station_export.groupBy(
        parse_integer(F.col("stationcode")).alias("station_id")
    ).agg(F.min("name").alias("name"))
    positions = prepare_stations(station_export).filter(
        is_finite("lat") & is_finite("lon")
    )
    return (
        _occupancy_profile(totals, "months", "year", "month")
        .join(
            _occupancy_profile(totals, "hours", "hour").drop("observations"),
            "station_id",
        )
        .join(names, "station_id", "left")
        .join(positions, "station_id", "left")
        .select("station_id", "name", "lat", "lon", "observations", "months", "hours")
    )


def export_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the documents as UTF-8 JSON Lines files, and read them back."""
    documents.write.mode("overwrite").json(folder, ignoreNullFields=False)
    return documents.sparkSession.read.json(folder, documents.schema, mode="FAILFAST")
