"""Plan bike transfers from nearly full stations to nearly empty ones nearby."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import sphere
from docklake.functions.measures import nearly_empty, nearly_full
from docklake.operators.frames import union_all
from docklake.operators.graph import (
    connected_components,
    deduct_transfers,
    greedy_transfers,
)
from docklake.operators.lookup import lookup_join
from docklake.operators.proximity import (
    Grid,
    get_density_threshold,
    with_point,
    nearest,
)
from docklake.operators.timeline import Timeline
from docklake.session import materialize, get_threshold
from docklake.spatial import closest_first

cloudpickle.register_pickle_by_value(closest_first)

DISTRICT_SETTING = "spark.docklake.rebalancing.districtStations"
DEFAULT_DISTRICT_STATIONS = 50_000


def _find_imbalanced_stations(observations: DataFrame) -> DataFrame:
    """Return stations whose latest row is nearly full or nearly empty, with their ``surplus`` over half capacity."""
    # Bitwise NOT reverses the sort order, so the latest timestamp, most bikes and largest capacity come first.
    inverted_cols = {name: F.bitwise_not(name) for name in ("bikes", "capacity")}
    sort_key = F.struct(
        F.bitwise_not(F.unix_micros("ts_utc")).alias("time"),
        "bikes",
        "capacity",
        "lat",
        "lon",
    )
    latest = (
        observations.withColumns(inverted_cols)
        .groupBy("station_id")
        .agg(F.min(sort_key).alias("latest"))
        .select("station_id", "latest.*")
        .withColumns(inverted_cols)
    )
    surplus = F.col("bikes") - F.floor(F.col("capacity") / 2)
    is_imbalanced = F.when(nearly_empty(), surplus < 0).otherwise(
        nearly_full() & (surplus > 0)
    )
    return with_point(
        latest.filter(is_imbalanced).select(
            "station_id", "lat", "lon", surplus.alias("surplus")
        )
    )


def _split_sources_and_targets(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    return stations.filter(F.col("surplus") > 0), stations.filter(F.col("surplus") < 0)


def _assign_districts(stations: DataFrame, radius_m: int) -> DataFrame:
    """Add a ``district`` key that no transfer crosses, and its station ``count``. Isolated stations are dropped.

    Districts are connected components of grid cells, so a dense cell costs no more than a single station.
    """
    sources, targets = _split_sources_and_targets(stations)
    grid = Grid.for_radius(targets, radius_m)
    cell_key = sphere.grid_cell_key(F.col("point"), grid.side_m)
    candidate_edges = (
        grid.probes(sources)
        .select(cell_key, "cube")
        .toDF("source", "target")
        .distinct()
    )
    edges = candidate_edges.join(
        targets.select(cell_key.alias("target")).distinct(), "target"
    )
    districts = connected_components(edges.withColumn("region", F.col("source"))).toDF(
        "cube", "district"
    )
    with_district = lookup_join(
        stations.withColumn("cube", cell_key), districts, ["cube"]
    ).drop("cube")
    return lookup_join(
        with_district, with_district.groupBy("district").count(), ["district"]
    )


def _plan_district_transfers(stations: DataFrame, radius_m: int) -> DataFrame:
    solver = closest_first.settle_district
    sphere_radius_m = sphere.EARTH_RADIUS_M

    def solve_district(district: pa.Table) -> pa.Table:
        return solver(district, radius_m, sphere_radius_m)

    districts = stations.select("district", "station_id", "surplus", "point.*").groupBy(
        "district"
    )
    return districts.applyInArrow(
        solve_district,
        ", ".join(f"{name} bigint" for name in closest_first.TRANSFER_COLUMNS),
    )


def _group_by_site(stations: DataFrame) -> DataFrame:
    """Group sources and targets separately by point, keyed by smallest id. ``is_stack`` flags dense groups."""
    grouped = stations.groupBy("point", F.signum("surplus").alias("surplus"))
    is_dense = F.count("*") > get_density_threshold(stations)
    return materialize(
        grouped.agg(F.min("station_id").alias("station_id"), is_dense.alias("is_stack"))
    )


def _min_colocated_group_distance(stations: DataFrame, radius_m: int) -> int | None:
    """Return the minimum distance between dense source and target groups, or None if no pair is in range."""
    closest = nearest(
        *_split_sources_and_targets(_group_by_site(stations).filter("is_stack")),
        radius_m,
    )
    return closest.agg(F.min("distance_m")).first()[0]


def _find_isolated_group_pairs(stations: DataFrame, radius_m: int) -> DataFrame:
    """Return stations in pairs of dense groups that have only each other in range, with ``stack`` as the pair id."""
    sources, targets = _split_sources_and_targets(_group_by_site(stations))
    candidates = union_all(
        Grid.for_radius(right, radius_m).pairs(left.filter("is_stack"))
        for left, right in ((sources, targets), (targets, sources))
    )
    match_stats = candidates.groupBy("point", "surplus", "station_id").agg(
        F.count("*").alias("in_reach"),
        F.min("other.station_id").alias("choice"),
        F.min("distance_m").alias("cost"),
    )
    unique = materialize(match_stats.filter("in_reach = 1"))
    mutual = unique.join(
        unique.select("choice", "station_id").toDF("station_id", "choice"),
        ["station_id", "choice"],
    )
    pairs = mutual.selectExpr(
        "point", "surplus as side", "least(station_id, choice) as stack", "cost"
    )
    with_side = stations.withColumn("side", F.signum("surplus"))
    return lookup_join(with_side, pairs, ["point", "side"]).select(
        "stack", "cost", "station_id", "surplus"
    )


def _plan_colocated_group_transfers(colocated_stations: DataFrame) -> DataFrame:
    """Plan transfers between equidistant sources and targets without a cross join.

    With equal distances, stations are matched in id order. Running totals give each source a supply interval
    and each target a demand interval, and every overlap between the two is a transfer.
    """
    surplus = F.col("surplus")
    is_source, is_target = surplus > 0, surplus < 0
    by_id = Timeline.by_number(colocated_stations, "stack", "station_id")
    totals = by_id.with_running(
        F.sum, offered=F.when(is_source, surplus), needed=F.when(is_target, -surplus)
    ).rows
    end = F.when(is_source, F.col("offered")).otherwise(F.col("needed"))
    intervals = materialize(
        totals.withColumns({"start": end - F.abs(surplus), "end": end})
    )

    interval = F.struct("end", "station_id")
    by_start = Timeline.by_number(intervals, "stack", "start")
    matched = by_start.with_running(
        F.max, giver=F.when(is_source, interval), receiver=F.when(is_target, interval)
    ).rows
    overlaps = matched.select(
        F.col("giver.station_id").alias("source"),
        F.col("receiver.station_id").alias("target"),
        "cost",
        (F.least("giver.end", "receiver.end") - F.col("start")).alias("amount"),
    )
    return materialize(overlaps.dropna().filter(F.col("amount") > 0).distinct())


def _plan_transfers_within_radius(stations: DataFrame, radius_m: int) -> DataFrame:
    sources, targets = _split_sources_and_targets(stations)
    routes = Grid.for_radius(targets, radius_m).pairs(sources)
    return greedy_transfers(
        routes.select(
            F.col("station_id").alias("source"),
            F.col("other.station_id").alias("target"),
            F.col("distance_m").alias("cost"),
            F.col("surplus").alias("offer"),
            (-F.col("other.surplus")).alias("need"),
            F.col("district").alias("region"),
        )
    )


def _apply_transfers(stations: DataFrame, transfers: DataFrame) -> DataFrame:
    """Apply the transfers and return the stations that still have a surplus or deficit."""
    remaining = deduct_transfers(
        stations.withColumn("open", F.abs("surplus")), "station_id", "open", transfers
    )
    surplus = F.when(F.col("surplus") > 0, F.col("open")).otherwise(-F.col("open"))
    return materialize(
        remaining.select("station_id", "point", "district", surplus.alias("surplus"))
    )


def _plan_distributed_transfers(stations: DataFrame, radius_m: int) -> list[DataFrame]:
    """Plan transfers for districts too large for a single task, using an increasing search radius.

    This preserves closest-first order and balances most stations in dense areas before a wide search pairs them all.
    Dense colocated groups are matched after all closer pairs, but before any search would cross join their stations.
    """
    transfers = []

    def record_and_apply(new_transfers: DataFrame) -> DataFrame:
        transfers.append(new_transfers)
        return _apply_transfers(stations, new_transfers)

    target_points = _split_sources_and_targets(stations)[1].select("point").distinct()
    grid = Grid.for_radius(target_points, radius_m)
    for search_radius_m in [
        *(finer_grid.radius_m for finer_grid in reversed(grid.finer_grids())),
        radius_m,
    ]:
        while (
            distance_m := _min_colocated_group_distance(stations, search_radius_m)
        ) is not None:
            if distance_m > 0:
                stations = record_and_apply(
                    _plan_transfers_within_radius(stations, distance_m - 1)
                )
            stations = record_and_apply(
                _plan_colocated_group_transfers(
                    _find_isolated_group_pairs(stations, distance_m)
                )
            )
            stations = record_and_apply(
                _plan_transfers_within_radius(stations, distance_m)
            )
        stations = record_and_apply(
            _plan_transfers_within_radius(stations, search_radius_m)
        )
    return transfers


def rebalancing_plan(observations: DataFrame, radius_m: int = 2000) -> DataFrame:
    """Plan transfers that bring stations towards half capacity, greedily matching the closest pair first.

    A district of up to ``spark.docklake.rebalancing.districtStations`` stations is solved in a single task without
    enumerating its pairs. Larger districts are distributed across the cluster, with the same result.
    """
    stations = materialize(
        _assign_districts(
            materialize(_find_imbalanced_stations(observations)), radius_m
        )
    )
    fits_single_task = F.col("count") <= get_threshold(
        stations, DISTRICT_SETTING, DEFAULT_DISTRICT_STATIONS
    )
    transfers = [_plan_district_transfers(stations.filter(fits_single_task), radius_m)]
    if not (
        large_district_stations := stations.filter(~fits_single_task).drop("count")
    ).isEmpty():
        transfers += _plan_distributed_transfers(large_district_stations, radius_m)
    return union_all(transfers).select(
        F.col("source").alias("from_station"),
        F.col("target").alias("to_station"),
        F.col("amount").cast("int").alias("bikes_moved"),
        F.col("cost").cast("int").alias("distance_m"),
    )
