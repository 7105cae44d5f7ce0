"""Metric definitions shared by all reports: ratios, shortage thresholds and service area bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A station is nearly empty with at most this many bikes, and nearly full with at most this many free docks.
SHORTAGE_MARGIN = 1

# Metrics based on a share of a station's observations require more than this many observations.
OBSERVATION_COUNT_THRESHOLD = 100

# Bounding box of the service area in degrees (inclusive).
LAT_RANGE = (48.0, 49.0)
LON_RANGE = (1.5, 3.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null when the denominator is 0."""
    return F.try_divide(numerator, denominator)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0.

    Multiplying first leaves division as the only inexact operation, so exact ties round half up correctly.
    """
    return ratio((F.col(part) if isinstance(part, str) else part) * 100.0, total)


def occupancy_rate() -> Column:
    """Aggregate bikes as a percentage of docks. This is a ratio of sums, so stations are weighted by capacity."""
    return percent(F.sum("bikes"), F.sum("capacity"))


def nearly_empty() -> Column:
    """Check whether a station has at most one bike."""
    return F.col("bikes") <= SHORTAGE_MARGIN


def nearly_full() -> Column:
    """Check whether a station has at most one free dock."""
    return F.col("bikes") >= F.col("capacity").cast("bigint") - SHORTAGE_MARGIN


def is_valid_stock() -> Column:
    """Check whether capacity is positive and the bike count is between 0 and capacity."""
    return (F.col("capacity") > 0) & F.col("bikes").between(0, F.col("capacity"))


def in_service_area() -> Column:
    """Check whether ``lat`` and ``lon`` are within the service area. NaN coordinates return false."""
    return F.col("lat").between(*LAT_RANGE) & F.col("lon").between(*LON_RANGE)


def is_finite(value: Column | str) -> Column:
    """Check whether a double is finite. NaN fails the comparison because Spark orders it above infinity."""
    return F.abs(value) < float("inf")
