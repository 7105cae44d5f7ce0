"""Sorted CSV output, written in parallel as part files and merged into a single file for delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklake.storage import Storage

_CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with a sorted DataFrame. Reading the parts in numeric order preserves the sort order."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(folder)


def list_csv_parts(storage: Storage, folder: str) -> list[str]:
    """Return the part file paths in numeric order, or an empty list if the output doesn't exist."""
    names = storage.find(folder, "part-*.csv")
    return [
        f"{folder}/{name}" for name in sorted(names, key=lambda name: (len(name), name))
    ]


def concat_csv_parts(storage: Storage, parts: list[str], target: str) -> str:
    """Concatenate part files into one file with a single header, and return that header.

    Bytes are copied without parsing rows, so memory usage stays low regardless of file size.
    """
    header = storage.first_line(parts[0])
    header_bytes = len(f"{header}\n".encode())
    storage.concatenate(
        [(parts[0], 0), *((part, header_bytes) for part in parts[1:])], target
    )
    return header


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder or file, adding each row's file ``split`` and a ``position`` that increments within it."""
    df = spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST").csv(path)
    file_name = F.col("_metadata.file_name")
    split = F.struct(
        F.length(file_name).alias("digits"),
        file_name,
        F.col("_metadata.file_block_start"),
    )
    return df.select(
        "*", split.alias("split"), F.monotonically_increasing_id().alias("position")
    )


def add_row_numbers(df: DataFrame, group_col: str) -> DataFrame:
    """Add a 1-based ``row_no`` per ``group_col`` value to the output of ``read_csv``.

    Joining per-split offsets avoids a window over the data rows, and each file split is bounded in size.
    """
    splits = df.groupBy(group_col, "split").agg(
        F.count("*").alias("size"), F.max("position").alias("last_position")
    )
    last_row_no = F.sum("size").over(Window.partitionBy(group_col).orderBy("split"))
    offsets = splits.select(
        group_col, "split", (last_row_no - F.col("last_position")).alias("offset")
    )
    joined_df = df.join(offsets, [group_col, "split"])
    return joined_df.withColumn("row_no", F.col("position") + F.col("offset")).drop(
        "split", "position", "offset"
    )
