"""Spatial report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docklake.cleaning.queries import prepare_stations
from docklake.functions.measures import in_service_area
from docklake.sources.messages import extract_station_reports
from docklake.sources.tables import (
    read_observations,
    read_open_observations,
    read_table,
)
from docklake.spatial import areas, neighbours, network, positions, rebalancing
from docklake.status import exclude_closed


def _load_service_area_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_stations(spark, data_dir).filter(in_service_area())


def occupancy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy of open stations by map cell and hour of day."""
    return areas.occupancy_grid(read_open_observations(spark, data_dir))


def infer_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly bike flows between map cells."""
    return areas.infer_flows(read_observations(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station's three nearest neighbours within one kilometre."""
    return neighbours.nearest_stations(_load_service_area_stations(spark, data_dir))


def nearest_bike_when_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with bikes within 500 metres whenever a station was empty."""
    return neighbours.nearest_bike_when_empty(read_observations(spark, data_dir))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate bike availability between open stations within 300 metres of each other."""
    return neighbours.neighbour_correlation(read_open_observations(spark, data_dir))


def walkable_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listed stations connected by walks of up to 300 metres."""
    return network.walkable_clusters(_load_service_area_stations(spark, data_dir))


def shortage_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of open stations that are often nearly empty."""
    return network.shortage_hotspots(read_open_observations(spark, data_dir))


def hops_to_reliable_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops of up to 500 metres from each open station to a reliably stocked one."""
    return network.hops_to_reliable_station(read_open_observations(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of up to two kilometres from nearly full to nearly empty stations, using their latest state."""
    return rebalancing.rebalancing_plan(
        exclude_closed(read_observations(spark, data_dir))
    )


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station position and name changes in the topic's events."""
    return positions.station_changes(
        extract_station_reports(read_table(spark, data_dir, "status_messages"))
    )
