"""Expected results of the data quality checks, in DuckDB SQL."""

from docklake.analytics.sql import STATION_TIME_WINDOW, READINGS, assign_run_ids
from docklake.cleaning.sql import (
    CLEAN_BOTH_FEEDS,
    CLEAN_HISTORY,
    CLEAN_LIVE,
    DECODED_EXPORT,
    PREPARE_STATIONS,
)
from docklake.functions.sql import (
    BULK_SNAPSHOTS,
    HISTORY_ROWS,
    IN_SERVICE_AREA,
    OBSERVATIONS,
    json_integer,
    parse_integer,
    parse_time,
)
from docklake.sources.sql import ARCHIVE_LINES, PAGES

_PROFILE = """
count(*) AS row_count, count(DISTINCT station_id) AS stations,
sum((bikes IS NULL)::INT)::BIGINT AS null_bikes, sum((capacity IS NULL)::INT)::BIGINT AS null_capacity,
sum((lat IS NULL)::INT)::BIGINT AS null_lat, sum((lon IS NULL)::INT)::BIGINT AS null_lon,
min(ts_utc) AS min_ts, max(ts_utc) AS max_ts
"""

INTEGRITY_PROFILE = f"SELECT {_PROFILE} FROM {BULK_SNAPSHOTS}"

CLEAN_STAGE_PROFILES = f"""
SELECT 'history' AS stage, {_PROFILE} FROM ({CLEAN_HISTORY})
UNION ALL SELECT 'live', {_PROFILE} FROM ({CLEAN_LIVE})
UNION ALL SELECT 'all', {_PROFILE} FROM ({CLEAN_BOTH_FEEDS})
"""

STATION_EXPORT_AUDIT = f"""
WITH judged AS (
    SELECT *, CASE WHEN (station_id > 0) IS NOT TRUE THEN 'bad_code'
                   WHEN coordonnees_geo IS NULL THEN 'no_geometry'
                   WHEN octet_length(coordonnees_geo) < 21 THEN 'short_geometry'
                   WHEN NOT {IN_SERVICE_AREA} THEN 'outside_area' END AS fault
    FROM ({DECODED_EXPORT})
)
SELECT stationcode, name, station_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT (lat, lon)) OVER peers > 1 THEN 'conflict'
            WHEN count(*) OVER peers > 1 THEN 'repeated' ELSE 'ok' END AS verdict
FROM judged WINDOW peers AS (PARTITION BY station_id, fault)
"""

STATION_COVERAGE = f"""
WITH sightings AS (
    SELECT station_id, 'list' AS origin FROM ({PREPARE_STATIONS})
    UNION ALL SELECT station_id, 'history' FROM history_rows
    UNION ALL SELECT {parse_integer("station_id")}, 'live' FROM live_rows
)
SELECT station_id, bool_or(origin = 'list') AS in_reference,
       count(*) FILTER (origin = 'history') AS history_count, count(*) FILTER (origin = 'live') AS live_count,
       CASE WHEN NOT in_reference THEN 'unknown' WHEN history_count + live_count = 0 THEN 'silent'
            WHEN live_count = 0 THEN 'history_only' WHEN history_count = 0 THEN 'live_only'
            ELSE 'both' END AS coverage
FROM sightings WHERE station_id IS NOT NULL GROUP BY 1
"""

RAW_FILE_INVENTORY = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_name, file_name GLOB '{source}_*.parquet' AS selected,
           count(*) AS row_count, count(DISTINCT raw) AS distinct_rows,
           count(*) - count({event_time}) AS untimed, min({event_time}) AS min_ts, max({event_time}) AS max_ts
    FROM {relation} AS raw GROUP BY file_name
    """
    for source, relation, event_time in [
        ("history", HISTORY_ROWS, "last_update"),
        ("live", "live_rows", parse_time("ts_utc")),
    ]
)

ARCHIVE_FILE_AUDIT = f"""
SELECT archive_date, file_name, archive_date IN (SELECT archive_date FROM archive_days) AS listed,
       count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines, count(*) FILTER (is_bad) AS bad_lines,
       count(*) FILTER (len(records) = 0) AS empty_arrays, coalesce(sum(len(records)), 0)::BIGINT AS records,
       min(line_id) FILTER (is_bad) AS first_bad_line
FROM {ARCHIVE_LINES} GROUP BY 1, 2
"""

POLL_COMPLETENESS = f"""
SELECT poll_id, min(polled_at) AS polled_at, count(*) AS pages,
       coalesce(sum(len(results)), 0)::BIGINT AS records,
       max({json_integer("document", "total_count")}) FILTER (is_good) AS announced,
       CASE WHEN announced < records THEN 0 ELSE announced - records END AS missing,
       last(CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT is_good THEN 'bad_body'
                 WHEN len(results) > 0 THEN 'unfinished' ELSE 'empty_page' END ORDER BY page_offset) AS ending
FROM {PAGES} GROUP BY 1
"""

STALE_TERMINALS = f"""
WITH ages AS (SELECT station_id, (epoch_us(download_date) - epoch_us(last_update)) / 1e6 AS age FROM history_rows)
SELECT station_id, count(*) AS row_count, count(*) FILTER (age > 3600) AS stale_rows,
       count(*) FILTER (age < 0) AS future_rows, median(age) AS median_age_seconds, max(age) AS max_age_seconds
FROM ages WHERE station_id IS NOT NULL AND age IS NOT NULL GROUP BY 1
"""

REPORTING_GAPS = f"""
SELECT station_id, lag(ts_utc) OVER {STATION_TIME_WINDOW} AS gap_start, ts_utc AS gap_end,
       epoch_us(gap_end - gap_start) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT station_id, ts_utc FROM {OBSERVATIONS})
QUALIFY gap_start::DATE = gap_end::DATE AND gap_seconds > 3600
"""

FROZEN_COUNTERS = f"""
SELECT station_id, min(ts_utc) AS started_at, max(ts_utc) AS ended_at, bikes, count(*) AS readings
FROM {assign_run_ids(READINGS, "bikes", "3600")}
GROUP BY station_id, run, bikes
HAVING ended_at >= started_at + INTERVAL 3 HOURS AND bikes > 0 AND bikes < min(capacity)
"""

HOURLY_FEED_COVERAGE = f"""
WITH heard AS (SELECT DISTINCT station_id, date_trunc('hour', ts_utc) AS hour_start FROM {OBSERVATIONS}),
feed AS (
    SELECT hour_start, lead(hour_start) OVER (ORDER BY hour_start) - INTERVAL 1 HOUR AS silent_until
    FROM (SELECT DISTINCT hour_start FROM heard)
), collected AS (
    SELECT unnest(generate_series(
        hour_start, if(silent_until <= hour_start + INTERVAL 72 HOURS, silent_until, hour_start), INTERVAL 1 HOUR
    )) AS hour_start
    FROM feed
), due AS (
    SELECT station_id, hour_start
    FROM (SELECT station_id, min(hour_start) AS first_heard, max(hour_start) AS last_heard FROM heard GROUP BY 1)
    JOIN collected ON hour_start BETWEEN first_heard AND last_heard + INTERVAL 168 HOURS
)
SELECT hour_start, count(*) AS expected, count(*) - count(heard.station_id) AS silent,
       100 * silent / expected AS pct_silent
FROM due LEFT JOIN heard USING (station_id, hour_start) GROUP BY 1
"""

RIVAL_READINGS = f"""
WITH times AS (
    SELECT station_id, count(*) AS copies, max(bikes)::BIGINT - min(bikes) AS spread
    FROM observations GROUP BY station_id, ts_utc
)
SELECT station_id, count(*) AS readings, count(*) FILTER (copies > 1) AS repeated,
       count(*) FILTER (spread > 0) AS disputed, max(spread) AS max_spread
FROM times GROUP BY 1
"""
