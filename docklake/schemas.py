"""Explicit schemas for every dataset the lake reads, so that no job needs schema inference."""

STATION_EXPORT = (
    "stationcode string, name string, capacity bigint, coordonnees_geo binary"
)

ARCHIVE_DAYS = "archive_date date, source_folder string"

ARCHIVE_LINES = "line_id bigint, archive_date date, file_name string, line_text string"

RAW_HISTORY = (
    "status string, contract_name string, download_date timestamp, bike_stands bigint, "
    "station_id bigint, last_update timestamp, available_bike_stands bigint, available_bikes bigint"
)

RAW_LIVE = (
    "ts_utc string, tbin_utc string, station_id string, "
    "bikes bigint, capacity bigint, mechanical bigint, ebike bigint"
)

BULK_SNAPSHOTS = (
    "ts_utc timestamp, tbin_utc timestamp, station_id bigint, bikes bigint, capacity bigint, "
    "mechanical bigint, ebike bigint, status string, lat double, lon double, name string, "
    "temp_c double, precip_mm double, wind_mps double"
)

API_PAGES = "page_id bigint, poll_id bigint, polled_at timestamp, page_offset int, http_status int, body string"

MESSAGES = "msg_offset bigint, received_at timestamp, msg_key string, msg_value string"

CURATED = (
    "station_id bigint, capacity int, bikes int, mechanical int, ebike int, available_stands int, "
    "lat double, lon double, ts_utc timestamp, tbin_utc timestamp, status string"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string such as those above."""
    return [field.split()[0] for field in schema.split(",")]


CURATED_COLUMNS = column_names(CURATED)
