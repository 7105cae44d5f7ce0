"""Occupancy aggregations by station, calendar period and hour. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.measures import (
    nearly_empty,
    nearly_full,
    occupancy_rate,
    percent,
    ratio,
)
from docklake.operators.lookup import lookup_join
from docklake.operators.tasks import reduce_per_key
from docklake.session import materialize

LOCAL_TIMEZONE = "Europe/Berlin"


def _observation_count() -> Column:
    return F.count("*").alias("observations")


def daily_summary(observations: DataFrame) -> DataFrame:
    """Compute first, last, min, max and average bike counts and shortage counts per station and UTC day.

    Ties on the day's first or last timestamp are broken by the highest bike count.
    """
    rows = observations.select(
        "station_id",
        "ts_utc",
        "bikes",
        "capacity",
        utc.date_of("ts_utc").alias("obs_date"),
    )
    return reduce_per_key(rows, ["station_id", "obs_date"], _aggregate_daily)


def _aggregate_daily(rows: DataFrame) -> DataFrame:
    # Bitwise NOT reverses integer ordering without the overflow risk of negation.
    first_reading = F.min(F.struct("ts_utc", F.bitwise_not("bikes").alias("inverted")))
    return rows.groupBy("station_id", "obs_date").agg(
        _observation_count(),
        F.bitwise_not(first_reading["inverted"]).alias("first_bikes"),
        F.max(F.struct("ts_utc", "bikes"))["bikes"].alias("last_bikes"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.avg("bikes").alias("avg_bikes"),
        occupancy_rate().alias("occupancy_rate"),
        F.count_if(nearly_empty()).alias("nearly_empty"),
        F.count_if(nearly_full()).alias("nearly_full"),
    )


def out_of_service_docks(view: DataFrame) -> DataFrame:
    """Summarize docks that are neither occupied nor available, per station and month.

    Rows where ``available_stands`` is null, negative or above the remaining capacity are counted as unusable.
    """
    unaccounted_docks = (
        F.col("capacity").cast("bigint") - F.col("bikes") - F.col("available_stands")
    )
    out_of_service = F.when(
        (F.col("available_stands") >= 0) & (unaccounted_docks >= 0), unaccounted_docks
    )
    return view.groupBy(
        "station_id", utc.month_start("ts_utc").alias("month_start")
    ).agg(
        F.count(out_of_service).alias("usable_rows"),
        F.count_if(out_of_service.isNull()).alias("unusable_rows"),
        F.count_if(out_of_service > 0).alias("rows_with_loss"),
        F.avg(out_of_service).alias("avg_lost"),
        F.max(out_of_service).alias("max_lost"),
    )


def calendar_labels(day: Column | str) -> dict[str, Column]:
    """Return a date's ``year``, ``month`` and ``day`` labels, formatted as yyyy, yyyy-MM and yyyy-MM-dd."""
    iso_date = (F.col(day) if isinstance(day, str) else day).cast("string")
    return {
        "year": F.substring_index(iso_date, "-", 1),
        "month": F.substring_index(iso_date, "-", 2),
        "day": iso_date,
    }


def calendar_rollup(view: DataFrame) -> DataFrame:
    """Roll up network metrics by day, month, year and overall.

    Rows are pre-aggregated per station and day, so only those totals are expanded to the four grains.
    """
    station_days = view.groupBy("station_id", utc.date_of("ts_utc").alias("date")).agg(
        _observation_count(),
        F.sum("bikes").alias("bikes"),
        F.sum("capacity").alias("capacity"),
    )
    periods = (
        station_days.withColumns(calendar_labels("date"))
        .rollup("year", "month", "day")
        .agg(
            F.sum("observations").alias("observations"),
            F.count_distinct("station_id").alias("stations"),
            ratio(F.sum("bikes"), F.sum("observations")).alias("avg_bikes"),
            ratio(F.sum("capacity"), F.sum("observations")).alias("avg_capacity"),
            occupancy_rate().alias("occupancy_rate"),
        )
    )
    grains = ("day", "month", "year")
    grain = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in grains), F.lit("all")
    )
    label = F.coalesce(*grains, F.lit("all"))
    return periods.select(grain.alias("grain"), label.alias("period_label"), "*").drop(
        *grains
    )


def build_weekly_profile(
    observations: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Aggregate station occupancy by local weekday (1 is Monday) and hour, accounting for daylight saving time."""
    local_ts = F.from_utc_timestamp("ts_utc", timezone)
    weekday = F.weekday(utc.date_of(local_ts)) + 1
    return observations.groupBy(
        "station_id",
        weekday.alias("weekday"),
        utc.hour_of_day(local_ts).alias("local_hour"),
    ).agg(
        _observation_count(),
        F.count_if(nearly_empty()).alias("nearly_empty"),
        F.avg("bikes").alias("avg_bikes"),
        occupancy_rate().alias("occupancy_rate"),
    )


def monthly_shortage_ranking(
    view: DataFrame, top_n: int = 20, observation_threshold: int = 20
) -> DataFrame:
    """Return each month's ``top_n`` stations by nearly-empty rate, with their overall rank in the previous month.

    Avoids a full sort of each month: every task emits only its local top N, and the previous rank is
    computed by counting the stations that ranked ahead.
    """
    shortage_rates = materialize(
        view.groupBy(utc.month_start("ts_utc").alias("month_start"), "station_id")
        .agg(
            _observation_count(),
            F.round(percent(F.count_if(nearly_empty()), F.count("*")), 2).alias(
                "pct_nearly_empty"
            ),
        )
        .filter(F.col("observations") > observation_threshold)
    )
    previous_month = F.add_months("month_start", -1)
    station_window = Window.partitionBy("station_id").orderBy("month_start")
    was_ranked = F.lag("month_start").over(station_window) == previous_month
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("pct_nearly_empty"), "station_id"
    )
    top_stations = materialize(
        shortage_rates.withColumn(
            "previous_pct",
            F.when(was_ranked, F.lag("pct_nearly_empty").over(station_window)),
        )
        .withColumn("month_rank", F.row_number().over(rank_window))
        .filter(F.col("month_rank") <= top_n)
    )

    previous_rates = top_stations.dropna(subset="previous_pct").select(
        previous_month.alias("month_start"),
        F.col("station_id").alias("leader"),
        "previous_pct",
    )
    rate = F.col("pct_nearly_empty")
    leader_rate = F.col("previous_pct")
    ranks_at_or_above = (rate > leader_rate) | (
        (rate == leader_rate) & (F.col("station_id") <= F.col("leader"))
    )
    previous_ranks = (
        lookup_join(shortage_rates, previous_rates, ["month_start"])
        .groupBy(
            F.add_months("month_start", 1).alias("month_start"),
            F.col("leader").alias("station_id"),
        )
        .agg(F.count_if(ranks_at_or_above).alias("previous_rank"))
    )
    return top_stations.join(
        previous_ranks, ["month_start", "station_id"], "left"
    ).select(
        *shortage_rates.columns, F.col("month_rank").cast("bigint"), "previous_rank"
    )


def docked_fleet(observations: DataFrame) -> DataFrame:
    """Sum docked bikes across the network per hour, using each station's latest reading in that hour.

    The hour-over-hour change includes only stations present in both hours, so missing data doesn't appear as a drop.
    """
    station_hours = (
        observations.groupBy(
            "station_id", utc.floor_to("ts_utc", utc.HOUR).alias("hour_start")
        )
        .agg(F.max(F.struct("ts_utc", "bikes", "capacity")).alias("latest"))
        .select(
            "station_id",
            "hour_start",
            F.col("latest.bikes").cast("bigint").alias("bikes"),
            "latest.capacity",
        )
    )
    # Each window partition has at most one row per hour, regardless of reporting frequency.
    station_window = Window.partitionBy("station_id").orderBy("hour_start")
    is_consecutive = (
        utc.seconds_between(F.lag("hour_start").over(station_window), "hour_start")
        == utc.HOUR
    )
    return (
        station_hours.withColumn(
            "change",
            F.when(
                is_consecutive, F.col("bikes") - F.lag("bikes").over(station_window)
            ),
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("stations"),
            F.sum("bikes").alias("docked_bikes"),
            F.sum("capacity").alias("docks"),
            F.sum("change").alias("bikes_change"),
        )
    )


def network_growth(observations: DataFrame) -> DataFrame:
    """Count reporting stations, their docks, and stations seen for the first or last time, per month."""
    station_months = observations.groupBy(
        "station_id", utc.month_start("ts_utc").alias("month_start")
    ).agg(F.max("capacity").alias("capacity"))
    month = F.col("month_start")
    window = Window.partitionBy("station_id")
    boundary_flags = {
        "is_first": month == F.min(month).over(window),
        "is_last": month == F.max(month).over(window),
    }
    return (
        station_months.withColumns(boundary_flags)
        .groupBy(month)
        .agg(
            F.count("*").alias("stations"),
            F.sum("capacity").alias("docks"),
            F.count_if("is_first").alias("first_seen"),
            F.count_if("is_last").alias("last_seen"),
        )
    )


def ebike_mix(observations: DataFrame) -> DataFrame:
    """Compare e-bike and mechanical availability per station and hour of day, skipping rows missing either count."""
    electric = F.col("ebike")
    mechanical = F.col("mechanical")
    return (
        observations.filter(electric.isNotNull() & mechanical.isNotNull())
        .groupBy("station_id", utc.hour_of_day("ts_utc").alias("hour"))
        .agg(
            _observation_count(),
            F.avg(mechanical).alias("avg_mechanical"),
            F.avg(electric).alias("avg_ebike"),
            percent(F.sum(electric), F.sum(electric) + F.sum(mechanical)).alias(
                "pct_ebike"
            ),
            F.count_if((electric == 0) & (mechanical > 0)).alias("only_mechanical"),
        )
    )
