"""DuckDB SQL equivalents of the analytics queries."""

from docklake.functions.sql import (
    BULK_SNAPSHOTS,
    IN_SERVICE_AREA,
    NEARLY_FULL,
    OBSERVATIONS,
    OCCUPANCY_RATE,
    OPEN_OBSERVATIONS,
    divide_half_up,
)

_AVG_BIKES = f"{divide_half_up('sum(bikes)', 'count(*)')} AS avg_bikes"
_AVG_CAPACITY = f"{divide_half_up('sum(capacity)', 'count(*)')} AS avg_capacity"
_ROUNDED_RATE = (
    f"{divide_half_up('100 * sum(bikes)', 'sum(capacity)')} AS occupancy_rate"
)


def _frequency_ranking_sql(metric_name: str, condition: str) -> str:
    return f"""
        SELECT station_id, count(*) AS observations, count(*) FILTER ({condition}) AS {metric_name},
               {divide_half_up(f"100 * {metric_name}", "count(*)")} AS pct_{metric_name}
        FROM open_rows GROUP BY 1 HAVING count(*) > 100 ORDER BY pct_{metric_name} DESC, station_id LIMIT 20
    """


# The standard analyses. Each expects an input relation named open_rows.
STANDARD_ANALYSES = {
    "average_bike": f"""
        SELECT ts_utc AS year, month(ts_utc)::INT AS month, {_AVG_BIKES}, {_AVG_CAPACITY}
        FROM open_rows GROUP BY ts_utc ORDER BY 1
    """,
    "filling": f"""
        SELECT year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, {_ROUNDED_RATE}
        FROM open_rows GROUP BY 1, 2 ORDER BY 1, 2
    """,
    "most_used_stations": f"""
        SELECT station_id, {_AVG_BIKES}, max(bikes) AS max_bikes, max(capacity) AS capacity
        FROM open_rows GROUP BY 1 ORDER BY avg_bikes DESC, station_id LIMIT 20
    """,
    "most_empty_stations": f"""
        SELECT station_id, {_AVG_BIKES}, max(capacity) AS capacity
        FROM open_rows GROUP BY 1 ORDER BY avg_bikes, station_id LIMIT 20
    """,
    "almost_empty_stations": _frequency_ranking_sql("nearly_empty", "bikes <= 1"),
    "frequently_full_stations": _frequency_ranking_sql("nearly_full", NEARLY_FULL),
    "daily_usage": f"""
        SELECT hour(ts_utc)::INT AS hour, {_AVG_BIKES}, {_AVG_CAPACITY}, {_ROUNDED_RATE}
        FROM open_rows GROUP BY 1 ORDER BY 1
    """,
}

_WITH_OPEN_ROWS = f"WITH open_rows AS {OPEN_OBSERVATIONS}"

AVERAGE_BIKE = _WITH_OPEN_ROWS + STANDARD_ANALYSES["average_bike"]
FILLING = _WITH_OPEN_ROWS + STANDARD_ANALYSES["filling"]
MOST_USED_STATIONS = _WITH_OPEN_ROWS + STANDARD_ANALYSES["most_used_stations"]
MOST_EMPTY_STATIONS = _WITH_OPEN_ROWS + STANDARD_ANALYSES["most_empty_stations"]
ALMOST_EMPTY_STATIONS = _WITH_OPEN_ROWS + STANDARD_ANALYSES["almost_empty_stations"]
FREQUENTLY_FULL_STATIONS = (
    _WITH_OPEN_ROWS + STANDARD_ANALYSES["frequently_full_stations"]
)
DAILY_USAGE = _WITH_OPEN_ROWS + STANDARD_ANALYSES["daily_usage"]

COUNT_STATIONS = (
    f"SELECT count(DISTINCT station_id) AS nb_stations FROM {OPEN_OBSERVATIONS}"
)

TOP_STATIONS = f"""
SELECT station_id, count(*) AS nb_records FROM {OPEN_OBSERVATIONS} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

AVAILABLE_BIKES_BY_STATION = f"""
SELECT station_id, sum(bikes) / count(*) AS avg_bikes FROM {OPEN_OBSERVATIONS} GROUP BY 1 ORDER BY 2 DESC, 1
"""

MONTHLY_AVERAGES = f"""
SELECT year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, {_AVG_BIKES}, {_AVG_CAPACITY}
FROM {OPEN_OBSERVATIONS} GROUP BY 1, 2 ORDER BY 1, 2
"""

STATION_DAILY_SUMMARY = f"""
SELECT station_id, ts_utc::DATE AS obs_date, count(*) AS observations,
       first(bikes ORDER BY ts_utc, bikes DESC) AS first_bikes,
       first(bikes ORDER BY ts_utc DESC, bikes DESC) AS last_bikes,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes, avg(bikes) AS avg_bikes,
       {OCCUPANCY_RATE} AS occupancy_rate,
       count(*) FILTER (bikes <= 1) AS nearly_empty, count(*) FILTER ({NEARLY_FULL}) AS nearly_full
FROM {OBSERVATIONS} GROUP BY 1, 2
"""

OUT_OF_SERVICE_DOCKS = f"""
WITH docks AS (
    SELECT *, capacity::BIGINT - bikes - available_stands AS lost,
           (available_stands >= 0 AND lost >= 0) IS TRUE AS usable
    FROM {OPEN_OBSERVATIONS}
)
SELECT station_id, date_trunc('month', ts_utc)::DATE AS month_start,
       count(*) FILTER (usable) AS usable_rows, count(*) FILTER (NOT usable) AS unusable_rows,
       count(*) FILTER (usable AND lost > 0) AS rows_with_loss,
       avg(lost) FILTER (usable) AS avg_lost, max(lost) FILTER (usable) AS max_lost
FROM docks GROUP BY 1, 2
"""

OCCUPANCY_CALENDAR_ROLLUP = f"""
WITH labelled AS (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([strftime(ts_utc, '%Y-%m-%d'), strftime(ts_utc, '%Y-%m'), strftime(ts_utc, '%Y'), 'all'])
               AS period_label
    FROM {OPEN_OBSERVATIONS}
)
SELECT grain, period_label, count(*) AS observations, count(DISTINCT station_id) AS stations,
       avg(bikes) AS avg_bikes, avg(capacity) AS avg_capacity, {OCCUPANCY_RATE} AS occupancy_rate
FROM labelled GROUP BY 1, 2
"""

LOCAL_WEEK_PROFILE = f"""
SELECT station_id, isodow(timezone('Europe/Berlin', ts_utc))::INT AS weekday,
       hour(timezone('Europe/Berlin', ts_utc))::INT AS local_hour,
       count(*) AS observations, count(*) FILTER (bikes <= 1) AS nearly_empty,
       avg(bikes) AS avg_bikes, {OCCUPANCY_RATE} AS occupancy_rate
FROM observations WHERE status = 'OPEN' OR status IS NULL GROUP BY 1, 2, 3
"""

MONTHLY_SHORTAGE_RANKING = f"""
WITH shares AS (
    SELECT date_trunc('month', ts_utc)::DATE AS month_start, station_id, count(*) AS observations,
           {divide_half_up("100 * count(*) FILTER (bikes <= 1)", "count(*)")} AS pct_nearly_empty
    FROM {OPEN_OBSERVATIONS} GROUP BY 1, 2 HAVING count(*) > 20
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY pct_nearly_empty DESC, station_id)
                  AS month_rank
    FROM shares
)
SELECT ranked.*, earlier.month_rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.station_id = ranked.station_id AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
WHERE ranked.month_rank <= 20
"""

DOCKED_FLEET = f"""
WITH latest AS (
    SELECT station_id, date_trunc('hour', ts_utc) AS hour_start, bikes::BIGINT AS bikes, capacity
    FROM {OBSERVATIONS}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_start ORDER BY ts_utc DESC, bikes DESC, capacity DESC
    ) = 1
)
SELECT latest.hour_start, count(*) AS stations, sum(latest.bikes)::BIGINT AS docked_bikes,
       sum(latest.capacity)::BIGINT AS docks, sum(latest.bikes - earlier.bikes)::BIGINT AS bikes_change
FROM latest LEFT JOIN latest AS earlier
    ON earlier.station_id = latest.station_id AND earlier.hour_start = latest.hour_start - INTERVAL 1 HOUR
GROUP BY 1
"""

NETWORK_GROWTH = f"""
WITH months AS (
    SELECT station_id, date_trunc('month', ts_utc)::DATE AS month_start, max(capacity) AS capacity
    FROM {OBSERVATIONS} GROUP BY 1, 2
), lives AS (
    SELECT station_id, min(month_start) AS first_month, max(month_start) AS last_month FROM months GROUP BY 1
)
SELECT month_start, count(*) AS stations, sum(capacity)::BIGINT AS docks,
       count(*) FILTER (month_start = first_month) AS first_seen,
       count(*) FILTER (month_start = last_month) AS last_seen
FROM months JOIN lives USING (station_id) GROUP BY 1
"""

EBIKE_MIX = f"""
SELECT station_id, hour(ts_utc)::INT AS hour, count(*) AS observations,
       avg(mechanical) AS avg_mechanical, avg(ebike) AS avg_ebike,
       100 * sum(ebike) / nullif(sum(mechanical::BIGINT + ebike), 0) AS pct_ebike,
       count(*) FILTER (ebike = 0 AND mechanical > 0) AS only_mechanical
FROM {OBSERVATIONS} WHERE mechanical IS NOT NULL AND ebike IS NOT NULL GROUP BY 1, 2
"""

READINGS = f"""(
    SELECT station_id, ts_utc, bikes, capacity FROM {OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc ORDER BY bikes DESC, capacity DESC) = 1
)"""

STATION_TIME_WINDOW = "(PARTITION BY station_id ORDER BY ts_utc)"


def assign_run_ids(
    relation: str, state_column: str, max_gap_seconds: str = "'infinity'::DOUBLE"
) -> str:
    """Build a subquery adding a per-station ``run`` ID that increments on a state change or an excessive time gap."""
    return f"""(
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER {STATION_TIME_WINDOW} AS run FROM (
            SELECT *, lead(ts_utc) OVER {STATION_TIME_WINDOW} AS next_ts,
                   {state_column} = lag({state_column}) OVER {STATION_TIME_WINDOW}
                   AND epoch_us(ts_utc - lag(ts_utc) OVER {STATION_TIME_WINDOW}) / 1e6 <= {max_gap_seconds} AS continues
            FROM {relation}
        )
    )"""


EMPTY_FULL_EPISODES = f"""
WITH states AS (
    SELECT *, CASE WHEN bikes <= 1 THEN 'empty' WHEN {NEARLY_FULL} THEN 'full' ELSE 'normal' END AS state
    FROM {READINGS}
)
SELECT station_id, state, min(ts_utc) AS started_at, max(ts_utc) AS ended_at,
       epoch_us(ended_at - started_at) / 1e6 AS duration_seconds, count(*) AS readings
FROM {assign_run_ids("states", "state", "3600")} WHERE state <> 'normal' GROUP BY station_id, state, run
"""

CLOSURE_PERIODS = f"""
WITH times AS (
    SELECT station_id, ts_utc, bool_or(status = 'CLOSED') AS closed
    FROM {OBSERVATIONS} WHERE status IN ('OPEN', 'CLOSED') GROUP BY 1, 2
)
SELECT station_id, min(ts_utc) AS closed_from, max(ts_utc) AS last_closed_at,
       last(next_ts ORDER BY ts_utc) AS reopened_at, count(*) AS readings
FROM {assign_run_ids("times", "closed")} WHERE closed GROUP BY station_id, run
"""

STATION_CAPACITY_HISTORY = f"""
WITH times AS (SELECT station_id, ts_utc, max(capacity) AS capacity FROM {OBSERVATIONS} GROUP BY 1, 2),
changes AS (SELECT * FROM times QUALIFY capacity IS DISTINCT FROM lag(capacity) OVER {STATION_TIME_WINDOW})
SELECT station_id, row_number() OVER {STATION_TIME_WINDOW} AS version_no, capacity,
       ts_utc AS valid_from, lead(ts_utc) OVER {STATION_TIME_WINDOW} AS valid_to
FROM changes
"""

TIME_WEIGHTED_AVAILABILITY = f"""
WITH held AS (
    SELECT *, least(coalesce(epoch_us(lead(ts_utc) OVER {STATION_TIME_WINDOW} - ts_utc), 0), 3600000000) AS micros
    FROM {READINGS}
)
SELECT station_id, sum(micros) / 1e6 AS covered_seconds,
       sum(micros::HUGEINT * bikes) / nullif(sum(micros), 0) AS avg_bikes,
       100 * sum(if(bikes <= 1, micros, 0)) / nullif(sum(micros), 0) AS pct_nearly_empty,
       100 * sum(if({NEARLY_FULL}, micros, 0)) / nullif(sum(micros), 0) AS pct_nearly_full
FROM held GROUP BY 1
"""

_READING_DELTAS = f"""(
    SELECT *, lag(ts_utc) OVER {STATION_TIME_WINDOW} AS previous_ts, lag(bikes) OVER {STATION_TIME_WINDOW} AS bikes_before,
           bikes::BIGINT - bikes_before AS change, epoch_us(ts_utc - previous_ts) / 1e6 AS seconds
    FROM {READINGS}
)"""

STATION_TURNOVER = f"""
SELECT station_id, ts_utc::DATE AS obs_date, count(*) AS step_count,
       sum(greatest(change, 0))::BIGINT AS arrivals, sum(greatest(-change, 0))::BIGINT AS departures,
       arrivals - departures AS net_change
FROM {_READING_DELTAS} WHERE ts_utc <= previous_ts + INTERVAL 3600 SECONDS GROUP BY 1, 2
"""

REBALANCING_VISITS = f"""
SELECT station_id, ts_utc, previous_ts, bikes_before, bikes AS bikes_after,
       if(change > 0, 'delivery', 'pickup') AS kind
FROM {_READING_DELTAS} WHERE ts_utc <= previous_ts + INTERVAL 600 SECONDS AND abs(change) >= 8
"""

RECOMMEND_OPENING_STOCK = f"""
WITH levels AS (
    SELECT *, sum(change) OVER (PARTITION BY station_id, ts_utc::DATE ORDER BY ts_utc) AS level
    FROM {_READING_DELTAS} WHERE seconds <= 3600 AND NOT (seconds <= 600 AND abs(change) >= 8)
), swings AS (
    SELECT station_id, max(capacity) AS capacity, greatest(0, -min(level))::BIGINT AS max_drawdown,
           greatest(0, max(level))::BIGINT AS max_buildup
    FROM levels GROUP BY 1
)
SELECT *, greatest(0, least(capacity, floor((capacity + max_drawdown - max_buildup) / 2)))::BIGINT AS opening_stock,
       max_drawdown + max_buildup > capacity AS needs_truck
FROM swings
"""

ROLLING_OCCUPANCY = f"""
SELECT station_id, ts_utc, bikes, count(*) OVER recent AS readings, avg(bikes) OVER recent AS avg_bikes,
       100 * sum(bikes) OVER recent / nullif(sum(capacity) OVER recent, 0) AS occupancy_rate
FROM {READINGS}
WINDOW recent AS (PARTITION BY station_id ORDER BY epoch_us(ts_utc) RANGE 10799999999 PRECEDING)
"""

RESAMPLE_FIVE_MINUTES = f"""
WITH marks AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts_utc) + to_minutes(5 * unnest(range(7))) AS grid_ts
    FROM {READINGS}
)
SELECT station_id, grid_ts, ts_utc AS observed_at, bikes, capacity
FROM marks WHERE ts_utc <= grid_ts AND grid_ts < ts_utc + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY station_id, grid_ts ORDER BY ts_utc DESC) = 1
"""

OCCUPANCY_ANOMALIES = f"""
WITH centred AS (
    SELECT *, median(bikes::DOUBLE) OVER same_hour AS median_bikes FROM {READINGS}
    WINDOW same_hour AS (PARTITION BY station_id, hour(ts_utc)) QUALIFY count(*) OVER same_hour >= 10
)
SELECT station_id, ts_utc, bikes, median_bikes,
       median(abs(bikes - median_bikes)) OVER (PARTITION BY station_id, hour(ts_utc)) AS mad_bikes,
       (bikes - median_bikes) / greatest(mad_bikes, 1) AS score
FROM centred QUALIFY abs(score) > 5
"""

ATTACH_WEATHER = f"""
WITH weather AS (
    SELECT station_id, ts_utc AS weather_ts, temp_c, precip_mm, wind_mps FROM {BULK_SNAPSHOTS}
    WHERE ts_utc IS NOT NULL AND NOT (isnan(temp_c) OR isnan(precip_mm) OR isnan(wind_mps))
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ts_utc ORDER BY temp_c DESC, precip_mm DESC, wind_mps DESC
    ) = 1
)
SELECT seen.station_id, ts_utc, bikes, capacity,
       if(ts_utc <= weather_ts + INTERVAL 2 HOURS, COLUMNS('^(weather_ts|temp_c|precip_mm|wind_mps)$'), NULL)
FROM {OBSERVATIONS} AS seen ASOF LEFT JOIN weather
    ON seen.station_id = weather.station_id AND ts_utc >= weather_ts
"""

FILL_WEATHER_GAPS = f"""
WITH snapshots AS (
    SELECT station_id, ts_utc, date_trunc('hour', ts_utc) AS hour,
           if({IN_SERVICE_AREA}, [floor(lat * 10), floor(lon * 10)], NULL) AS district,
           if(isfinite(temp_c), temp_c, NULL) AS t, if(isfinite(precip_mm), precip_mm, NULL) AS p,
           if(isfinite(wind_mps), wind_mps, NULL) AS w
    FROM {BULK_SNAPSHOTS}
), means AS (
    SELECT district, hour, avg(t) AS t, avg(p) AS p, avg(w) AS w FROM snapshots GROUP BY 1, 2
), estimates AS (
    SELECT own.district, own.hour, coalesce(own.t, avg(near.t)) AS likely_t,
           coalesce(own.p, avg(near.p)) AS likely_p, coalesce(own.w, avg(near.w)) AS likely_w
    FROM means AS own JOIN means AS near ON own.district = near.district AND abs(epoch(own.hour - near.hour)) <= 7200
    GROUP BY own.district, own.hour, own.t, own.p, own.w
)
SELECT station_id, ts_utc, coalesce(t, likely_t) AS temp_c, coalesce(p, likely_p) AS precip_mm,
       coalesce(w, likely_w) AS wind_mps,
       CASE WHEN t + p + w IS NOT NULL THEN 'measured'
            WHEN temp_c + precip_mm + wind_mps IS NOT NULL THEN 'estimated' ELSE 'incomplete' END AS weather_source
FROM snapshots LEFT JOIN estimates USING (district, hour)
"""

WEATHER_OCCUPANCY = f"""
SELECT (floor(floor(temp_c) / 5) * 5)::INT AS temp_band, precip_mm > 0 AS wet, count(*) AS observations,
       count(*) FILTER (bikes <= 1) AS nearly_empty, {OCCUPANCY_RATE} AS occupancy_rate
FROM bulk_snapshots
WHERE capacity > 0 AND bikes BETWEEN 0 AND capacity
  AND temp_c BETWEEN -100 AND 100 AND precip_mm >= 0 AND NOT isnan(temp_c) AND NOT isnan(precip_mm)
GROUP BY 1, 2
"""
