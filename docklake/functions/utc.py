"""UTC date and time functions that use epoch arithmetic to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def ceil_to(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds``."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def plus_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in integer microseconds, which can be summed exactly."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def date_of(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


def month_start(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(date_of(instant), "month")


def hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), F.lit(DAY)) / HOUR).cast("int")


def epoch_hour(instant: Column | str) -> Column:
    """Return whole hours since the Unix epoch, which uniquely identifies each hourly bucket."""
    return F.floor(F.unix_seconds(instant) / HOUR)


def format_seconds(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    elapsed = F.make_dt_interval(secs=F.unix_seconds(instant))
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed).cast("string")


def from_epoch(epoch_value: Column, units_per_second: int) -> Column:
    """Convert an epoch value to a timestamp, returning null on overflow."""
    return F.timestamp_micros(
        F.try_multiply(epoch_value, F.lit(MICROS_PER_SECOND // units_per_second))
    )
