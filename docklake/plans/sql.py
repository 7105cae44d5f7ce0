"""Expected outputs of the batch jobs, in DuckDB SQL."""

from docklake.analytics.sql import STANDARD_ANALYSES
from docklake.cleaning.sql import (
    CLEAN_LIVE,
    PREPARE_STATIONS,
    QUARANTINE_LIVE_ROWS,
    clean_history_sql,
    clean_live_sql,
)
from docklake.functions.sql import (
    BULK_SNAPSHOTS,
    HISTORY_ROWS,
    OBSERVATIONS,
    OCCUPANCY_RATE,
    OPEN_OBSERVATIONS,
    parse_integer,
    parse_time,
)
from docklake.streaming.sql import STATION_REPORTS

SELECTED_HISTORY = f"(SELECT * EXCLUDE (file_name) FROM {HISTORY_ROWS} WHERE file_name GLOB 'history_*.parquet')"
_SELECTED_LIVE = "(SELECT * EXCLUDE (file_name) FROM live_rows WHERE file_name GLOB 'live_*.parquet')"

LAND_STATION_EXPORT = "SELECT * FROM station_export"

LAND_BULK_DATASET = f"SELECT * FROM {BULK_SNAPSHOTS}"

BUILD_CURATED_TABLE = (
    f"{clean_history_sql(SELECTED_HISTORY)} UNION ALL {clean_live_sql(_SELECTED_LIVE)}"
)

READ_CLOSED_PARTITION = (
    f"SELECT * EXCLUDE (status) FROM {OBSERVATIONS} WHERE status = 'CLOSED'"
)

# CSV header and sort order for each standard analysis.
_RESULT_FILES = {
    "average_bike": ("year,month,avg_bikes,avg_capacity", "year"),
    "filling": ("year,month,occupancy_rate", "year, month"),
    "most_used_stations": (
        "station_id,avg_bikes,max_bikes,capacity",
        "avg_bikes DESC, station_id",
    ),
    "most_empty_stations": ("station_id,avg_bikes,capacity", "avg_bikes, station_id"),
    "almost_empty_stations": (
        "station_id,observations,nearly_empty,pct_nearly_empty",
        "pct_nearly_empty DESC, station_id",
    ),
    "frequently_full_stations": (
        "station_id,observations,nearly_full,pct_nearly_full",
        "pct_nearly_full DESC, station_id",
    ),
    "daily_usage": ("hour,avg_bikes,avg_capacity,occupancy_rate", "hour"),
}


def result_rows(open_rows: str) -> str:
    """Build SQL that unions all standard analyses of a relation, numbering the rows within each analysis."""
    union_sql = " UNION ALL BY NAME ".join(
        f"""SELECT '{name}' AS analysis, row_number() OVER (ORDER BY {order}) AS row_no,
                   * {"RENAME (year AS ts_utc)" if name == "average_bike" else ""}
            FROM ({STANDARD_ANALYSES[name]})"""
        for name, (_, order) in _RESULT_FILES.items()
    )
    return f"""
        WITH open_rows AS {open_rows}
        SELECT analysis, row_no, ts_utc, year, month, hour, station_id, avg_bikes, avg_capacity, occupancy_rate,
               max_bikes, capacity, observations, nearly_empty, pct_nearly_empty, nearly_full, pct_nearly_full
        FROM ({union_sql})
    """


RUN_ANALYSIS_CATALOG = result_rows(OPEN_OBSERVATIONS)

EXPORT_ANALYSIS_FILES = f"""
WITH open_rows AS {OPEN_OBSERVATIONS}
SELECT 'top_stations' AS analysis, false AS exported, NULL AS file_name, NULL AS header, NULL AS data_rows
""" + "".join(
    f"UNION ALL SELECT '{name}', true, '{name}.csv', '{header}', count(*) FROM ({STANDARD_ANALYSES[name]})\n"
    for name, (header, _) in _RESULT_FILES.items()
)

MERGE_LIVE_INTO_CURATED = f"""
WITH target AS {OBSERVATIONS},
source AS (
    SELECT * FROM ({CLEAN_LIVE}) QUALIFY row_number() OVER (
        PARTITION BY station_id, ts_utc ORDER BY bikes DESC, capacity DESC, ebike DESC, tbin_utc DESC NULLS LAST
    ) = 1
)
SELECT *, if((station_id, ts_utc) IN (SELECT (station_id, ts_utc) FROM target WHERE status IS NULL),
             'replaced', 'inserted') AS merge_action
FROM source
UNION ALL
SELECT *, 'kept' FROM target
WHERE status IS NOT NULL OR (station_id, ts_utc) NOT IN (SELECT (station_id, ts_utc) FROM source)
"""

REFRESH_MONTHLY_TOTALS = f"""
SELECT station_id, date_trunc('month', ts_utc)::DATE AS month_start, count(*) AS observations,
       sum(bikes)::BIGINT AS bikes_sum, sum(capacity)::BIGINT AS capacity_sum,
       {OCCUPANCY_RATE} AS occupancy_rate
FROM ({OBSERVATIONS} UNION ALL {clean_history_sql(SELECTED_HISTORY)}) WHERE status = 'OPEN' GROUP BY 1, 2
"""

COMPACT_LIVE_FILES = (
    f"SELECT *, {parse_time('ts_utc')}::DATE AS event_date FROM {_SELECTED_LIVE}"
)

EXPIRE_RAW_FILES = f"""
SELECT * EXCLUDE (file_name),
       if(max({parse_time("ts_utc")}) OVER (PARTITION BY file_name) < TIMESTAMP '2024-04-07 06:00:00',
          'compact', 'raw') AS held_in
FROM live_rows WHERE file_name GLOB 'live_*.parquet'
"""

EXPORT_STATION_DOCUMENTS = f"""
WITH by_month AS (
    SELECT station_id, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, count(*) AS observations,
           {OCCUPANCY_RATE} AS occupancy_rate
    FROM {OPEN_OBSERVATIONS} GROUP BY ALL
), by_hour AS (
    SELECT station_id, hour(ts_utc)::INT AS hour, count(*) AS observations, {OCCUPANCY_RATE} AS occupancy_rate
    FROM {OPEN_OBSERVATIONS} GROUP BY ALL
)
SELECT station_id, name, lat, lon, observations, months, hours
FROM (SELECT station_id, count(*) AS observations FROM {OPEN_OBSERVATIONS} GROUP BY 1)
JOIN (
    SELECT station_id, list(struct_pack(year, month, observations, occupancy_rate) ORDER BY year, month) AS months
    FROM by_month GROUP BY 1
) USING (station_id)
JOIN (
    SELECT station_id, list(struct_pack(hour, observations, occupancy_rate) ORDER BY hour) AS hours
    FROM by_hour GROUP BY 1
) USING (station_id)
LEFT JOIN (
    SELECT {parse_integer("stationcode")} AS station_id, min(name) AS name FROM station_export GROUP BY 1
) USING (station_id)
LEFT JOIN (SELECT * FROM ({PREPARE_STATIONS}) WHERE isfinite(lat) AND isfinite(lon)) USING (station_id)
"""

UPSERT_STATION_DIRECTORY = f"""
WITH updates AS (
    SELECT station_id, lat, lon, name, ts_utc AS updated_at FROM {STATION_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC, msg_offset DESC) = 1
)
SELECT station_id, coalesce(updates.lat, listed.lat) AS lat, coalesce(updates.lon, listed.lon) AS lon,
       name, updated_at,
       CASE WHEN updated_at IS NULL THEN 'unseen' WHEN listed.lat IS NULL THEN 'new'
            WHEN updates.lat = listed.lat AND updates.lon = listed.lon THEN 'confirmed'
            ELSE 'moved' END AS outcome
FROM ({PREPARE_STATIONS}) AS listed FULL JOIN updates USING (station_id)
"""

RECOVER_QUARANTINED_ROWS = clean_live_sql(
    f"({QUARANTINE_LIVE_ROWS})", stations=UPSERT_STATION_DIRECTORY
)
