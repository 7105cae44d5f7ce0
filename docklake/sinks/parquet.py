"""ZSTD Parquet writers with overwrite, write-once and append semantics."""

import json
import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from docklake.storage import Storage, base_name, parent_folder

PENDING_DIR = "_pending"
COMMIT_MARKERS_DIR = "_receipts"
SUPERSEDED_DIR = "_superseded"
MANIFEST_FILE = "_manifest.json"


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured with the lake's standard ZSTD compression."""
    return df.write.option("compression", "zstd")


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table, dropping all existing partitions, and read it back."""
    writer = (
        zstd_writer(df).mode("overwrite").option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df``, and read back the whole table."""
    writer = zstd_writer(df.hint("rebalance", partition_by)).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path)
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def publish_folder(storage: Storage, staging_path: str, target: str) -> None:
    """Move a staged folder to ``target``, failing if it is already complete.

    Partial output from an interrupted move is archived under ``_superseded``.
    """
    if storage.is_complete(target):
        raise FileExistsError(target)
    with storage.writing(target):
        if storage.exists(target):
            storage.move(
                target,
                f"{parent_folder(target)}/{SUPERSEDED_DIR}/{uuid.uuid4().hex}/{base_name(target)}",
            )
        storage.move(staging_path, target)


def create_table(df: DataFrame, path: str) -> None:
    """Stage and publish a new table. It is marked complete only after all files have moved to ``path``."""
    storage = Storage(df.sparkSession)
    with storage.staging_folder(parent_folder(path)) as staging_path:
        zstd_writer(df).parquet(staging_path)
        publish_folder(storage, staging_path, path)


def write_once(df: DataFrame, folder: str, max_rows_per_file: int = 0) -> None:
    """Write a batch to a folder unless it is already complete. A single marker commits all of its files."""
    storage = Storage(df.sparkSession)
    if not storage.is_complete(folder):
        # The marker guards against partial output, so tasks can commit their own files and avoid a serial job commit.
        writer = zstd_writer(df).option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        with storage.writing(folder):
            writer.option("maxRecordsPerFile", max_rows_per_file).mode(
                "overwrite"
            ).parquet(folder)


def has_commit_marker(storage: Storage, table: str, token: str) -> bool:
    """Return whether the append with this token has been committed."""
    return storage.exists(f"{table}/{COMMIT_MARKERS_DIR}/{token}/{MANIFEST_FILE}")


def write_commit_marker(storage: Storage, table: str, token: str) -> None:
    """Mark an append as committed when another operation has already written its rows."""
    storage.write_text(f"{table}/{COMMIT_MARKERS_DIR}/{token}/{MANIFEST_FILE}")


def append_once(
    df: DataFrame,
    table: str,
    token: str,
    *,
    partition_by: Sequence[str] = (),
    supersedes: Sequence[str] = (),
) -> None:
    """Append rows to a table exactly once per idempotency ``token``, even across failures and retries.

    Rows are staged in a hidden folder, and a manifest written last acts as the commit point. The staged files
    are then moved into the table with the token as a name prefix. The table stays plain Parquet, unlike
    one written by Spark's streaming file sink, whose metadata log would hide files added by batch jobs.

    ``supersedes`` lists the files that the new rows replace, as paths relative to the table. They are archived
    in the table's ``_superseded`` folder, which readers ignore.
    """
    storage = Storage(df.sparkSession)
    if has_commit_marker(storage, table, token):
        return
    pending_dir = f"{table}/{PENDING_DIR}/{token}"
    if not storage.exists(f"{pending_dir}/{MANIFEST_FILE}"):
        writer = (
            zstd_writer(df).mode("overwrite").option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_by).parquet(pending_dir)
        parts = storage.find(pending_dir, "*/" * len(partition_by) + "part-*")
        storage.write_text(
            f"{pending_dir}/_draft",
            json.dumps({"add": parts, "supersede": list(supersedes)}),
        )
        storage.move(f"{pending_dir}/_draft", f"{pending_dir}/{MANIFEST_FILE}")
    _commit_manifest(storage, table, token)


def read_append_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a table built by appends, returning an empty DataFrame if it doesn't exist yet."""
    return spark.read.schema(schema).parquet(
        *([table] if Storage(spark).exists(table) else [])
    )


def recover_pending_appends(spark: SparkSession, table: str, token_prefix: str) -> None:
    """Roll forward appends matching ``token_prefix`` that were interrupted after writing their manifest."""
    storage = Storage(spark)
    for manifest_path in storage.find(
        f"{table}/{PENDING_DIR}", f"{token_prefix}*/{MANIFEST_FILE}"
    ):
        if not has_commit_marker(storage, table, parent_folder(manifest_path)):
            _commit_manifest(storage, table, parent_folder(manifest_path))


def _commit_manifest(storage: Storage, table: str, token: str) -> None:
    """Apply a manifest's file moves, skipping those already completed by an interrupted attempt."""
    pending_dir = f"{table}/{PENDING_DIR}/{token}"
    manifest = json.loads(storage.read_text(f"{pending_dir}/{MANIFEST_FILE}"))
    # Add new files before removing superseded ones, so no row is ever missing from the table.
    moves = [
        (f"{pending_dir}/{part}", f"{parent_folder(part)}/{token}_{base_name(part)}")
        for part in manifest["add"]
    ]
    moves += [
        (f"{table}/{old_file}", f"{SUPERSEDED_DIR}/{token}/{old_file}")
        for old_file in manifest["supersede"]
    ]
    for source, relative_target in moves:
        with suppress(FileExistsError):
            storage.move(source, f"{table}/{relative_target}")
    marker_dir = f"{table}/{COMMIT_MARKERS_DIR}/{token}"
    if storage.exists(marker_dir):
        # A previous folder rename was interrupted; renames aren't atomic on object stores.
        storage.move(f"{pending_dir}/{MANIFEST_FILE}", f"{marker_dir}/{MANIFEST_FILE}")
    else:
        storage.move(pending_dir, marker_dir)
