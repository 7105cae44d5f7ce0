"""DuckDB reference queries for the output of each streaming job after all input is processed."""

from docklake.cleaning.sql import clean_live_sql
from docklake.functions.sql import (
    IN_SERVICE_AREA,
    OPEN_OBSERVATIONS,
    divide_half_up,
    is_blank,
    json_field,
    json_integer,
    json_number,
    parse_integer,
    parse_time,
)
from docklake.sources.sql import MESSAGES, PAGES


def _integer_or_zero(field: str) -> str:
    value = parse_integer(json_field("record", field, "BIGINT", "UBIGINT", "VARCHAR"))
    return f"if(json_exists(record, '$.{field}'), {value}, 0)"


PUBLISH_STATION_EVENTS = f"""
WITH records AS (SELECT polled_at, unnest(results) AS record FROM {PAGES}),
events AS (
    SELECT strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS ts_utc,
           strftime(time_bucket(INTERVAL 5 MINUTES, polled_at), '%Y-%m-%d %H:%M:%S') AS tbin_utc,
           {_integer_or_zero("stationcode")} AS station_id, {_integer_or_zero("numbikesavailable")} AS bikes,
           {_integer_or_zero("capacity")} AS capacity, {_integer_or_zero("mechanical")} AS mechanical,
           {_integer_or_zero("ebike")} AS ebike,
           if({json_field("record", "is_renting")} = 'OUI', 'OPERATIVE', 'CLOSED') AS status,
           nullif({json_number("record", "coordonnees_geo.lat")}, 0) AS lat,
           nullif({json_number("record", "coordonnees_geo.lon")}, 0) AS lon,
           {json_field("record", "name")} AS name,
           NULL::DOUBLE AS temp_c, NULL::DOUBLE AS precip_mm, NULL::DOUBLE AS wind_mps
    FROM records WHERE json_type(record) = 'OBJECT'
)
SELECT station_id::VARCHAR AS msg_key, * FROM events
WHERE COLUMNS(['station_id', 'bikes', 'capacity', 'mechanical', 'ebike']) IS NOT NULL
"""

LAND_EVENT_STREAM = f"""
SELECT {json_field("document", "ts_utc")} AS ts_utc, {json_field("document", "tbin_utc")} AS tbin_utc,
       {json_field("document", "station_id")} AS station_id,
       {json_integer("document", "bikes")} AS bikes, {json_integer("document", "capacity")} AS capacity,
       {json_integer("document", "mechanical")} AS mechanical, {json_integer("document", "ebike")} AS ebike
FROM {MESSAGES} WHERE is_object
"""

LIVE_END_TO_END = clean_live_sql(
    f"(SELECT * REPLACE (msg_key AS station_id) FROM ({PUBLISH_STATION_EVENTS}))"
)

STREAM_CLEAN_LIVE = clean_live_sql(f"({LAND_EVENT_STREAM})")

STREAM_DEAD_LETTERS = f"""
SELECT msg_offset, received_at, msg_key, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN {is_blank("msg_value")} THEN 'blank'
            WHEN json_valid(msg_value) THEN 'not_object' ELSE 'malformed' END AS reason
FROM {MESSAGES} WHERE NOT is_object
"""

_IDENTIFIED_MESSAGES = f"""(
    SELECT *, {parse_integer(json_field("document", "station_id"))} AS station_id,
           {parse_time(json_field("document", "ts_utc"))} AS ts_utc
    FROM {MESSAGES} WHERE station_id > 0 AND ts_utc IS NOT NULL
)"""

STATION_REPORTS = f"""(
    SELECT station_id, ts_utc, msg_offset, {json_field("document", "name", "VARCHAR")} AS name,
           {json_number("document", "lat")} AS lat, {json_number("document", "lon")} AS lon
    FROM {_IDENTIFIED_MESSAGES} WHERE {IN_SERVICE_AREA}
)"""

_EVENTS = f"""(
    SELECT *, {json_integer("document", "bikes")} AS bikes, {json_integer("document", "capacity")} AS capacity
    FROM {_IDENTIFIED_MESSAGES} WHERE capacity > 0 AND bikes BETWEEN 0 AND capacity
)"""

STREAM_DEDUP_EVENTS = f"""
SELECT station_id, ts_utc, msg_offset, bikes, capacity FROM {_EVENTS}
QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc ORDER BY msg_offset) = 1
"""

STREAM_LATEST_STATE = f"""
SELECT station_id, ts_utc, msg_offset, bikes, capacity, capacity - bikes AS available_stands,
       {json_field("document", "status", "VARCHAR")} AS status
FROM {_EVENTS} QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC, msg_offset DESC) = 1
"""

STREAM_BIN_OCCUPANCY = f"""
WITH latest AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, ts_utc) AS bin_start, bikes, capacity,
           count(*) OVER (PARTITION BY bin_start, station_id) AS events
    FROM {_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY bin_start, station_id ORDER BY ts_utc DESC, msg_offset DESC) = 1
)
SELECT *, 100 * bikes::DOUBLE / capacity AS occupancy_rate FROM (
    SELECT bin_start, sum(events)::BIGINT AS event_count, count(*) AS stations,
           try_cast(sum(bikes) AS BIGINT) AS bikes, try_cast(sum(capacity) AS BIGINT) AS capacity,
           count(*) FILTER (bikes <= 1) AS nearly_empty
    FROM latest GROUP BY 1
)
"""

STREAM_FEED_HEALTH = f"""
WITH delays AS (SELECT msg_offset, (epoch_us(received_at) - epoch_us(ts_utc)) / 1e6 AS delay FROM {_EVENTS})
SELECT time_bucket(INTERVAL 5 MINUTES, received_at) AS window_start, count(*) AS messages,
       count(*) - count(delay) AS unusable, count(*) FILTER (delay > 600) AS late_events,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM {MESSAGES} LEFT JOIN delays USING (msg_offset) GROUP BY 1
"""

STREAM_SHORTAGE_ALERTS = f"""
WITH counted AS (
    SELECT station_id, ts_utc, bikes FROM {_EVENTS}
    QUALIFY (ts_utc <= max(ts_utc) OVER (
        PARTITION BY station_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
), until_recovery AS (
    SELECT *, min(ts_utc) FILTER (bikes >= 3) OVER (PARTITION BY station_id ORDER BY ts_utc DESC) AS cleared_at
    FROM counted
), raised AS (
    SELECT *, min(ts_utc) FILTER (bikes <= 1) OVER (PARTITION BY station_id, cleared_at) AS raised_at
    FROM until_recovery
)
SELECT station_id, raised_at, cleared_at, count(*) AS event_count
FROM raised WHERE ts_utc >= raised_at AND bikes < 3 GROUP BY 1, 2, 3
"""

STREAM_REPORTING_SESSIONS = f"""
WITH pauses AS (
    SELECT station_id, ts_utc, ts_utc - lag(ts_utc) OVER (PARTITION BY station_id ORDER BY ts_utc) AS pause
    FROM {_EVENTS}
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 900 SECONDS) OVER (PARTITION BY station_id ORDER BY ts_utc)
                  AS session_no
    FROM pauses
)
SELECT station_id, min(ts_utc) AS started_at, max(ts_utc) AS last_seen_at, count(*) AS event_count
FROM numbered GROUP BY station_id, session_no
"""

STREAM_UNUSUAL_LEVELS = f"""
WITH usual AS (
    SELECT station_id, hour(ts_utc) AS hour,
           ({divide_half_up("100 * sum(bikes)", "sum(capacity)", decimals=0)})::BIGINT AS usual_rate
    FROM {OPEN_OBSERVATIONS} GROUP BY 1, 2 HAVING count(*) >= 10 AND sum(capacity) > 0
), rated AS (
    SELECT *, hour(ts_utc) AS hour,
           ({divide_half_up("100 * bikes::HUGEINT", "capacity", decimals=0)})::BIGINT AS occupancy_rate
    FROM {_EVENTS}
)
SELECT msg_offset, station_id, ts_utc, occupancy_rate, usual_rate
FROM rated JOIN usual USING (station_id, hour) WHERE abs(occupancy_rate - usual_rate) > 25
"""
