"""Coordinates from well-known binary (WKB) points, decoded with built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A point is five header bytes, then longitude and latitude as little-endian doubles.
# The header, with its byte-order mark, is not looked at.
LON_FIRST_BYTE = 6
LAT_FIRST_BYTE = 14
POINT_BYTES = 21

# The IEEE 754 layout of a double.
_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023


def little_endian_bits(data: Column, first_byte: int) -> Column:
    """Eight bytes starting at ``first_byte`` (from 1) as a 64-bit integer, or null if the data ends earlier."""
    big_endian = F.regexp_replace(
        F.hex(F.substring(data, first_byte, 8)), "(..)" * 8, "$8$7$6$5$4$3$2$1"
    )
    return F.when(
        F.length(data) >= first_byte + 7, F.conv(big_endian, 16, -10).cast("bigint")
    )


def double_from_bits(bits: Column) -> Column:
    """The double that has these 64 bits. Pass a plain column, since it is used many times."""
    exponent = F.shiftrightunsigned(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND(2**_FRACTION_BITS - 1)
    unit = F.pow(
        F.lit(2.0), F.greatest(exponent, F.lit(1)) - (_EXPONENT_BIAS + _FRACTION_BITS)
    )
    magnitude = (
        F.when(exponent == 0, fraction * unit)
        .when(exponent < _EXPONENT_MASK, (fraction + 2**_FRACTION_BITS) * unit)
        .when(fraction == 0, float("inf"))
        .when(fraction != 0, float("nan"))
    )
    return F.when(bits < 0, -1.0).otherwise(1.0) * magnitude
