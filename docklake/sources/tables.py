"""Readers for the lake's input tables in a data directory, each a Parquet file or a folder of part files."""

from pyspark.sql import DataFrame, SparkSession

from docklake import schemas
from docklake.session import configure
from docklake.status import OPEN, filter_by_status
from docklake.storage import escape_glob

BATCH_BYTES_SETTING = "spark.docklake.stream.batchBytes"
DEFAULT_BATCH_BYTES = 4 << 30

TABLE_SCHEMAS = {
    "station_export": schemas.STATION_EXPORT,
    "archive_days": schemas.ARCHIVE_DAYS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "history_rows": f"{schemas.RAW_HISTORY}, file_name string",
    "live_rows": f"{schemas.RAW_LIVE}, file_name string",
    "bulk_snapshots": schemas.BULK_SNAPSHOTS,
    "api_pages": schemas.API_PAGES,
    "status_messages": schemas.MESSAGES,
    "observations": schemas.CURATED,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all curated observations."""
    return read_table(spark, data_dir, "observations")


def read_open_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations of open stations, the input to the standard analyses."""
    return filter_by_status(read_observations(spark, data_dir), OPEN)


def stream_files(
    spark: SparkSession, path: str, schema: str, *, in_order: bool = False
) -> DataFrame:
    """Stream Parquet files from the beginning, in micro-batches of ``spark.docklake.stream.batchBytes``.

    File order isn't guaranteed. With ``in_order``, all available files are read in a single micro-batch
    so that the job can sort the rows.
    """
    rate_limit = (
        {}
        if in_order
        else {
            "maxBytesPerTrigger": spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            )
        }
    )
    return (
        configure(spark).readStream.schema(schema).options(**rate_limit).parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, in_order: bool = False
) -> DataFrame:
    """Read a table as a stream; see ``stream_files``."""
    # The streaming file source requires a directory or a glob, so use a glob that matches only this table.
    pattern = table_path(escape_glob(str(data_dir)), f"{{{name}}}")
    return stream_files(spark, pattern, TABLE_SCHEMAS[name], in_order=in_order)
