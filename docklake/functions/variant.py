"""Typed accessors for JSON values in variant columns. A type mismatch returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklake.functions.text import parse_integer


def as_string(value: Column) -> Column:
    """Extract the value of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Extract any JSON number as a double."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_integer(value: Column) -> Column:
    """Extract a JSON integer or integer string as a bigint. Numbers with a fraction or exponent return null."""
    variant_type = F.schema_of_variant(value)
    parsed = parse_integer(value.cast("string"))
    return F.when(variant_type == "BIGINT", value.try_cast("bigint")).when(
        variant_type == "STRING", parsed
    )
