"""Schema-based JSON parsing that accepts only complete, well-formed documents.

``from_json`` alone is too lenient in two ways. It ignores trailing content, so it accepts ``{"a": 1} junk``
as an object. It also skips unreadable fields without distinguishing type mismatches from syntax errors.
A fast path rules out both for most inputs: no field was skipped, and the only closing bracket is the last
character. All other inputs are parsed a second time.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.operators.frames import compute_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def is_json(json_col: Column | str) -> Column:
    """Check whether ``json_col`` contains exactly one well-formed JSON value of any type.

    The input is wrapped in an array with its own hash appended as a sentinel. It is valid only if the sentinel
    is parsed as the second and last element.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))


def _is_single_json_value(
    json_col: str, parsed: Column, opening: str, closing: str
) -> Column:
    """Check whether ``json_col`` contains exactly one well-formed JSON value enclosed in the given brackets."""
    closes_at_end = (
        F.octet_length(F.substring_index(json_col, closing, 1))
        == F.octet_length(json_col) - 1
    )
    passes_fast_path = (
        parsed["doubtful"].isNull()
        & F.col(json_col).startswith(opening)
        & closes_at_end
    )
    return passes_fast_path | (
        F.col(json_col).rlike(rf"^\s*{re.escape(opening)}") & is_json(json_col)
    )


def with_json_object(
    df: DataFrame, json_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into a struct of ``fields``, or null if the input is not a JSON object.

    A field that is missing or has the wrong type is set to null without affecting the others.
    """
    parsed = F.col(output_col)
    df = compute_once(
        df,
        **{output_col: F.from_json(json_col, f"{fields}, doubtful string", _OPTIONS)},
    )
    return compute_once(
        df,
        **{
            output_col: F.when(
                _is_single_json_value(json_col, parsed, "{", "}"),
                parsed.dropFields("doubtful"),
            )
        },
    )


def with_json_records(
    df: DataFrame, json_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into an array of structs, or null if the input is not a JSON array of objects."""
    # from_json only reports corrupt records for struct schemas, so wrap the array in an object.
    document = F.concat(F.lit('{"records":'), json_col, F.lit("}"))
    schema = f"records array<struct<{fields}>>, doubtful string"
    parsed = F.col(output_col)
    df = compute_once(df, **{output_col: F.from_json(document, schema, _OPTIONS)})
    is_valid = _is_single_json_value(json_col, parsed, "[", "]") & F.forall(
        parsed["records"], F.isnotnull
    )
    return compute_once(df, **{output_col: F.when(is_valid, parsed["records"])})
