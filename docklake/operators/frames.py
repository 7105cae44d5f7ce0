"""Helpers for creating and transforming DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression exactly once per row.

    Predicate pushdown inlines a projection's expressions into every filter condition, so a parser referenced
    by five conditions would run six times. Filters on a generator's output are not pushed down.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(*passthrough_cols, F.inline_outer(F.array(computed)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Convert driver-side rows, such as a job report, to a DataFrame that can be read without a Python worker."""
    if not (rows := list(rows)):
        return spark.sql(
            f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
        )
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
