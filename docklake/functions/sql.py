"""Shared SQL fragments for each package's ``sql`` module.

Those modules define DuckDB reference queries, which are not optimized for scale. Each table in a data
directory is exposed as a view of the same name. Tests compare the Spark results against these queries.
"""


def with_utc_timestamps(table: str, *columns: str) -> str:
    """Build a subquery that converts the given columns to naive UTC timestamps."""
    replacements = ", ".join(f"timezone('UTC', {name}) AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


OBSERVATIONS = with_utc_timestamps("observations", "ts_utc", "tbin_utc")
OPEN_OBSERVATIONS = (
    f"(SELECT * EXCLUDE (status) FROM {OBSERVATIONS} WHERE status = 'OPEN')"
)
HISTORY_ROWS = with_utc_timestamps("history_rows", "download_date", "last_update")
BULK_SNAPSHOTS = with_utc_timestamps("bulk_snapshots", "ts_utc", "tbin_utc")
API_PAGES = with_utc_timestamps("api_pages", "polled_at")
STATUS_MESSAGES = with_utc_timestamps("status_messages", "received_at")

IN_SERVICE_AREA = "(lat BETWEEN 48 AND 49 AND lon BETWEEN 1.5 AND 3 AND isfinite(lat) AND isfinite(lon))"
NEARLY_FULL = "bikes >= capacity::BIGINT - 1"
OCCUPANCY_RATE = "100 * sum(bikes) / nullif(sum(capacity), 0)"

_WHITESPACE = r"[ \t\n\v\f\r]"


def divide_half_up(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Build SQL that divides two integers and rounds half away from zero using exact arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scaled_quotient = f"(2 * {10**decimals} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"sign({dividend}) * sign({divisor}) * ({scaled_quotient}) / {10**decimals}"


def is_blank(text: str) -> str:
    """Build SQL that checks whether a string is empty or contains only whitespace."""
    return f"regexp_full_match({text}, '{_WHITESPACE}*')"


def _extract_trimmed(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, '^{_WHITESPACE}*({pattern}){_WHITESPACE}*$', 1), '')"


def parse_integer(text: str) -> str:
    """Build SQL that parses an integer string as a BIGINT."""
    return f"try_cast({_extract_trimmed(text, '[+-]?[0-9]+')} AS BIGINT)"


def parse_time(text: str) -> str:
    """Build SQL that parses a string into a naive UTC timestamp."""
    timestamp = _extract_trimmed(
        text,
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?",
    )
    with_zone = rf"regexp_replace({timestamp}, '^(.{{19}}(\.\d+)?)$', '\1Z')"
    return f"timezone('UTC', try_cast({with_zone} AS TIMESTAMPTZ))"


def little_endian_double(data: str, first_byte: int) -> str:
    """Build SQL that decodes eight bytes of a blob as a little-endian double."""
    hex_digits = " || ".join(
        f"substr(hex({data}), {2 * (first_byte + offset) - 1}, 2)"
        for offset in range(7, -1, -1)
    )
    return f"CASE WHEN octet_length({data}) >= {first_byte + 7} THEN unhex({hex_digits})::BIT::DOUBLE END"


def parse_json(text: str) -> str:
    """Build SQL that parses a string as JSON, returning null if it is malformed."""
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def json_field(document: str, path: str, *types: str) -> str:
    """Build SQL that extracts a JSON field as a string. If ``types`` is given, other JSON types return null."""
    text = f"json_extract_string({document}, '$.{path}')"
    return (
        f"CASE WHEN json_type({document}, '$.{path}') IN {list(types)} THEN {text} END"
        if types
        else text
    )


def json_integer(document: str, path: str) -> str:
    """Build SQL that extracts an integer JSON field as a BIGINT."""
    return f"try_cast({json_field(document, path, 'BIGINT', 'UBIGINT')} AS BIGINT)"


def json_number(document: str, path: str) -> str:
    """Build SQL that extracts any numeric JSON field as a DOUBLE."""
    return f"try_cast({json_field(document, path, 'BIGINT', 'UBIGINT', 'DOUBLE')} AS DOUBLE)"


def distance_m(a: str, b: str) -> str:
    """Build SQL for the haversine distance between two rows' ``lat`` and ``lon``, rounded to the nearest metre."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2) "
        f"+ cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    return f"round(2 * 6371000 * asin(sqrt(greatest(0, least(1, {haversine})))))::INT"
