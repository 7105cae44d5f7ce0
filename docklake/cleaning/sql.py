"""DuckDB SQL equivalents of the cleaning queries."""

from docklake.functions.sql import (
    BULK_SNAPSHOTS,
    HISTORY_ROWS,
    IN_SERVICE_AREA,
    OBSERVATIONS,
    little_endian_double,
    parse_integer,
    parse_time,
)

DECODED_EXPORT = f"""
SELECT *, {parse_integer("stationcode")} AS station_id,
       {little_endian_double("coordonnees_geo", 14)} AS lat,
       {little_endian_double("coordonnees_geo", 6)} AS lon
FROM station_export
"""

PREPARE_STATIONS = f"""
SELECT station_id, lat, lon FROM ({DECODED_EXPORT})
WHERE station_id IS NOT NULL AND lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) = 1
"""

_CURATED_COLUMNS = "station_id, capacity, bikes, mechanical, ebike, available_stands, lat, lon, ts_utc, tbin_utc, status"

_COMMON_RULES = {
    "station_id": "station_id > 0",
    "timestamp": "ts_utc IS NOT NULL",
    "station_known": "lat IS NOT NULL",
    "area": IN_SERVICE_AREA,
    "capacity": "capacity > 0",
}
_HISTORY_RULES = _COMMON_RULES | {
    "bikes": "bikes BETWEEN 0 AND capacity",
    "status": "status IN ('OPEN', 'CLOSED')",
}
_LIVE_RULES = _COMMON_RULES | {
    "counts": " AND ".join(
        f"{name} BETWEEN 0 AND capacity" for name in ("bikes", "mechanical", "ebike")
    ),
    "sum": "mechanical::BIGINT + ebike = bikes",
    "bin": "(tbin_utc IS NULL OR tbin_utc <= ts_utc)",
}

_SNAPSHOT_COUNTS = """
try_cast(raw.capacity AS INT) AS capacity, try_cast(raw.bikes AS INT) AS bikes,
try_cast(raw.mechanical AS INT) AS mechanical, try_cast(raw.ebike AS INT) AS ebike,
try_cast(raw.capacity::HUGEINT - raw.bikes AS INT) AS available_stands
"""


def _join_stations(converted_sql: str, stations: str = PREPARE_STATIONS) -> str:
    return f"({converted_sql}) LEFT JOIN ({stations}) USING (station_id)"


def _convert_history(relation: str) -> str:
    return _join_stations(f"""
        SELECT raw, station_id, try_cast(bike_stands AS INT) AS capacity,
               try_cast(available_bikes AS INT) AS bikes, NULL::INT AS mechanical, NULL::INT AS ebike,
               try_cast(available_bike_stands AS INT) AS available_stands,
               last_update AS ts_utc, NULL::TIMESTAMP AS tbin_utc, upper(trim(status, ' ')) AS status
        FROM {relation} AS raw
    """)


def _convert_live(relation: str, stations: str = PREPARE_STATIONS) -> str:
    converted_sql = f"""
        SELECT raw, {parse_integer("station_id")} AS station_id, {_SNAPSHOT_COUNTS},
               {parse_time("ts_utc")} AS ts_utc, {parse_time("tbin_utc")} AS tbin_utc, NULL::VARCHAR AS status
        FROM {relation} AS raw
    """
    return _join_stations(converted_sql, stations)


def _select_valid_rows(candidates: str, rules: dict[str, str]) -> str:
    return f"SELECT {_CURATED_COLUMNS} FROM {candidates} WHERE {' AND '.join(rules.values())}"


def _first_failed_rule(rules: dict[str, str]) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
        )
        + " END"
    )


def _select_rejected_rows(candidates: str, rules: dict[str, str]) -> str:
    return f"SELECT unnest(raw), {_first_failed_rule(rules)} AS reason FROM {candidates} WHERE reason IS NOT NULL"


def _count_rule_failures(candidates: str, rules: dict[str, str]) -> str:
    counts_sql = " UNION ALL ".join(
        f"""SELECT {rule_no} AS rule_no, '{name}' AS rule_name, count(*) FILTER (({rule}) IS NOT TRUE) AS failed,
                   count(*) FILTER (reason = '{name}') AS failed_first FROM judged"""
        for rule_no, (name, rule) in enumerate(rules.items(), start=1)
    )
    return f"WITH judged AS (SELECT *, {_first_failed_rule(rules)} AS reason FROM {candidates}) {counts_sql}"


def clean_history_sql(relation: str) -> str:
    """Build the SQL that cleans a relation of raw history rows into the curated schema."""
    return _select_valid_rows(_convert_history(relation), _HISTORY_RULES)


def clean_live_sql(relation: str, stations: str = PREPARE_STATIONS) -> str:
    """Build the SQL that cleans a relation of raw live rows into the curated schema."""
    return _select_valid_rows(_convert_live(relation, stations), _LIVE_RULES)


CLEAN_HISTORY = clean_history_sql(HISTORY_ROWS)

CLEAN_LIVE = clean_live_sql("live_rows")

CLEAN_BOTH_FEEDS = f"{CLEAN_HISTORY} UNION ALL {CLEAN_LIVE}"

CURATE_BULK_DATASET = _select_valid_rows(
    _join_stations(f"""
        SELECT station_id, {_SNAPSHOT_COUNTS}, ts_utc, tbin_utc,
               CASE upper(trim(status, ' ')) WHEN 'OPERATIVE' THEN 'OPEN' WHEN 'CLOSED' THEN 'CLOSED' END AS status
        FROM {BULK_SNAPSHOTS} AS raw
    """),
    _LIVE_RULES,
)

DEDUP_OBSERVATIONS = f"""
SELECT *, count(*) OVER (PARTITION BY station_id, ts_utc) AS copies FROM {OBSERVATIONS}
QUALIFY row_number() OVER (
    PARTITION BY station_id, ts_utc
    ORDER BY bikes DESC, capacity DESC, mechanical DESC, ebike DESC, available_stands DESC,
             lat DESC, lon DESC, tbin_utc DESC, status DESC
) = 1
"""

HISTORY_RULE_FAILURES = _count_rule_failures(
    _convert_history(HISTORY_ROWS), _HISTORY_RULES
)

LIVE_RULE_FAILURES = _count_rule_failures(_convert_live("live_rows"), _LIVE_RULES)

QUARANTINE_HISTORY_ROWS = _select_rejected_rows(
    _convert_history(HISTORY_ROWS), _HISTORY_RULES
)

QUARANTINE_LIVE_ROWS = _select_rejected_rows(_convert_live("live_rows"), _LIVE_RULES)
