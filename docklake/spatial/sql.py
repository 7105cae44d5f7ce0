"""DuckDB reference queries for the spatial reports, using brute-force pairwise distances."""

from docklake.cleaning.sql import PREPARE_STATIONS
from docklake.functions.sql import (
    IN_SERVICE_AREA,
    OBSERVATIONS,
    OCCUPANCY_RATE,
    OPEN_OBSERVATIONS,
    distance_m,
)
from docklake.streaming.sql import STATION_REPORTS

_SERVICE_AREA_STATIONS = f"SELECT * FROM ({PREPARE_STATIONS}) WHERE {IN_SERVICE_AREA}"

_FINITE_POSITION = (
    "if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon"
)

_OBSERVED_STATIONS = f"""
SELECT * REPLACE ({_FINITE_POSITION}) FROM (
    SELECT station_id, first(lat ORDER BY lat, lon) AS lat, first(lon ORDER BY lat, lon) AS lon,
           count(*) AS row_count, count(*) FILTER (bikes <= 1) AS nearly_empty
    FROM {OPEN_OBSERVATIONS} GROUP BY 1
)
"""


def _links(radius_m: int) -> str:
    return f"""
        SELECT a.station_id, b.station_id AS other_id, {distance_m("a", "b")} AS distance_m
        FROM stations AS a JOIN stations AS b ON a.station_id <> b.station_id
        WHERE distance_m <= {radius_m}
    """


OCCUPANCY_GRID = f"""
SELECT floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x, hour(ts_utc)::INT AS hour,
       count(DISTINCT station_id) AS stations, count(*) AS observations,
       count(*) FILTER (bikes <= 1) AS nearly_empty, {OCCUPANCY_RATE} AS occupancy_rate
FROM {OPEN_OBSERVATIONS} WHERE {IN_SERVICE_AREA} GROUP BY 1, 2, 3
"""

NEAREST_STATIONS = f"""
WITH stations AS ({_SERVICE_AREA_STATIONS})
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id))::INT AS neighbour_rank,
       other_id AS neighbour_id, distance_m
FROM ({_links(1000)}) QUALIFY neighbour_rank <= 3
"""

NEAREST_BIKE_WHEN_EMPTY = f"""
WITH kept AS (
    SELECT * FROM {OBSERVATIONS} WHERE tbin_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, tbin_utc ORDER BY ts_utc DESC, bikes DESC, lat, lon) = 1
), states AS (
    SELECT station_id, tbin_utc, bikes, {_FINITE_POSITION} FROM kept
), alternatives AS (
    SELECT a.station_id, tbin_utc, b.station_id AS alternative_id, b.bikes AS alternative_bikes,
           {distance_m("a", "b")} AS distance_m
    FROM states AS a JOIN states AS b USING (tbin_utc)
    WHERE a.bikes = 0 AND b.bikes >= 2 AND distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY a.station_id, tbin_utc ORDER BY distance_m, alternative_id) = 1
)
SELECT station_id, tbin_utc, alternative_id, alternative_bikes, distance_m
FROM states LEFT JOIN alternatives USING (station_id, tbin_utc) WHERE bikes = 0
"""

NEIGHBOUR_CORRELATION = f"""
WITH stations AS ({_OBSERVED_STATIONS}), links AS ({_links(300)}),
peaks AS (
    SELECT station_id, date_trunc('hour', ts_utc) AS hour, max(bikes) AS bikes
    FROM {OPEN_OBSERVATIONS} GROUP BY 1, 2
)
SELECT a.station_id AS station_a, b.station_id AS station_b, distance_m, count(*) AS shared_hours,
       CASE WHEN count(DISTINCT a.bikes) > 1 AND count(DISTINCT b.bikes) > 1
            THEN round(corr(a.bikes, b.bikes), 4) END AS correlation
FROM links JOIN peaks AS a ON a.station_id = links.station_id
           JOIN peaks AS b ON b.station_id = links.other_id AND b.hour = a.hour
WHERE a.station_id < b.station_id GROUP BY 1, 2, 3 HAVING count(*) >= 24
"""

WALKABLE_CLUSTERS = f"""
WITH RECURSIVE stations AS ({_SERVICE_AREA_STATIONS}), links AS ({_links(300)}),
connected AS (
    SELECT station_id, station_id AS origin FROM stations
    UNION SELECT other_id, origin FROM connected JOIN links USING (station_id)
)
SELECT station_id, min(origin) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.station_id = connected.station_id) AS links
FROM connected GROUP BY 1
"""

SHORTAGE_HOTSPOTS = f"""
WITH RECURSIVE stations AS (SELECT * FROM ({_OBSERVED_STATIONS}) WHERE row_count > 100 AND 10 * nearly_empty >= row_count),
links AS ({_links(500)}),
cores AS (SELECT station_id FROM links GROUP BY 1 HAVING count(*) >= 2),
connected AS (
    SELECT station_id, station_id AS origin FROM cores
    UNION SELECT other_id, origin FROM connected JOIN links USING (station_id) WHERE other_id IN (FROM cores)
),
hotspots AS (SELECT station_id AS core_id, min(origin) AS hotspot_id FROM connected GROUP BY 1),
members AS (
    SELECT core_id AS station_id, 'core' AS kind, hotspot_id FROM hotspots
    UNION ALL
    SELECT station_id, 'border', first(hotspot_id ORDER BY distance_m, core_id)
    FROM links JOIN hotspots ON other_id = core_id WHERE station_id NOT IN (FROM cores) GROUP BY 1
)
SELECT station_id, coalesce(kind, 'isolated') AS kind, hotspot_id,
       nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM stations LEFT JOIN members USING (station_id)
"""

HOPS_TO_RELIABLE_STATION = f"""
WITH RECURSIVE stations AS ({_OBSERVED_STATIONS}), links AS ({_links(500)}),
paths (station_id, hops, reliable_id) USING KEY (station_id) AS (
    SELECT station_id, 0, station_id FROM stations WHERE row_count > 100 AND 50 * nearly_empty <= row_count
    UNION ALL
    SELECT other_id, hops + 1, min(reliable_id) FROM paths JOIN links USING (station_id)
    WHERE other_id NOT IN (SELECT station_id FROM recurring.paths) GROUP BY 1, 2
)
SELECT station_id, hops, reliable_id FROM stations LEFT JOIN paths USING (station_id)
"""

STATION_CHANGES = f"""
WITH reports AS (
    SELECT * FROM {STATION_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc ORDER BY msg_offset DESC) = 1
)
SELECT later.station_id, later.ts_utc AS changed_at, earlier.name AS previous_name, later.name, later.lat, later.lon,
       {distance_m("earlier", "later")} AS moved_m
FROM reports AS later
ASOF JOIN reports AS earlier ON later.station_id = earlier.station_id AND later.ts_utc > earlier.ts_utc
WHERE (later.name, later.lat, later.lon) IS DISTINCT FROM (earlier.name, earlier.lat, earlier.lon)
"""
