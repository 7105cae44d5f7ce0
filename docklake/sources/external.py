"""Reader for external Parquet files, which are ingested with their source schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.session import configure


def read_external(
    spark: SparkSession, path: str, time_columns: Collection[str] = ()
) -> DataFrame:
    """Read a file with its own schema, truncating any nanosecond ``time_columns`` to microsecond timestamps.

    Files written by pandas often contain nanosecond timestamps, which Spark can only read as integers.
    """
    df = configure(spark).read.parquet(path)
    nanos_cols = [
        name for name, dtype in df.dtypes if name in time_columns and dtype == "bigint"
    ]
    return df.withColumns(
        {
            name: F.timestamp_micros(F.call_function("div", name, F.lit(1000)))
            for name in nanos_cols
        }
    )
