"""Strict parsers for numeric and timestamp strings. Invalid input returns null instead of raising an error.

Plain casts are too lenient for raw feeds: they accept ``2024`` or ``10:30`` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only ASCII whitespace."""
    return text.rlike(r"^\s*\z")


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding whitespace and leading zeros."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` or ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    # Time zone parsing is slow and unnecessary in a UTC session. Spark resolves this branch at planning time.
    as_utc = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    with_zone = F.coalesce(
        F.when(text.rlike(rf"^\s*{_DATETIME_PATTERN}\s*\z"), as_utc),
        F.when(text.rlike(rf"^\s*{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\s*\z"), text),
    )
    return with_zone.try_cast("timestamp")
