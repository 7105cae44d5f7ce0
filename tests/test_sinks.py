"""Tests for sinks and the shared working directory, with a focus on interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docklake.operators.frames import create_local_frame
from docklake.session import materialize, get_shared_folder
from docklake.sinks import csv
from docklake.sinks.keyed import KeyedTable
from docklake.sinks.parquet import (
    append_once,
    create_table,
    read_append_table,
    overwrite_partitions,
    replace_table,
    write_once,
)
from docklake.storage import Storage
from tests.builders import observation, observations, session_settings
from tests.comparison import assert_same_rows, get_physical_plan
from tests.faults import crashing, fail_first_task_attempt

KEY_VALUE_SCHEMA = "key int, value string"


def pairs(spark, **keys_by_value):
    return create_local_frame(
        spark,
        ({"key": key, "value": value} for value, key in keys_by_value.items()),
        KEY_VALUE_SCHEMA,
    )


@pytest.mark.parametrize("failing_move", [1, 2, 3, 4, 5])
def test_retry_completes_interrupted_append_without_duplicates(
    spark, tmp_path, failing_move
):
    df = spark.range(0, 30, numPartitions=3)
    table_path = str(tmp_path)
    with crashing(Storage, "move", failing_move):
        append_once(df, table_path, "first")
    for _ in range(2):
        append_once(df, table_path, "first")
    assert_same_rows(read_append_table(spark, table_path, "id bigint"), df)
    append_once(df, table_path, "second")
    assert spark.read.parquet(table_path).count() == 60


def test_append_recovers_from_partially_renamed_commit_marker(spark, tmp_path):
    (tmp_path / "_receipts" / "first").mkdir(parents=True)
    for _ in range(2):
        append_once(spark.range(3), str(tmp_path), "first")
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_output_of_failed_task_attempts_is_discarded(spark, tmp_path):
    df = spark.range(0, 60_000, numPartitions=2)
    append_once(fail_first_task_attempt(df), f"{tmp_path}/appended", "retried")
    write_once(
        fail_first_task_attempt(df), f"{tmp_path}/written", max_rows_per_file=5000
    )
    for table in ("appended", "written"):
        assert_same_rows(
            read_append_table(spark, f"{tmp_path}/{table}", "id bigint"), df
        )
    assert_same_rows(materialize(fail_first_task_attempt(df)), df)


def test_create_table_is_atomic(spark, tmp_path):
    with crashing(Storage, "move"):
        create_table(spark.range(5), f"{tmp_path}/table")
    assert not list(tmp_path.rglob("*.parquet"))
    create_table(spark.range(0, 5, numPartitions=1), f"{tmp_path}/table")
    (part_file,) = (tmp_path / "table").glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path):
    overwrite_partitions(pairs(spark, a=1, b=2), str(tmp_path), "key")
    assert_same_rows(
        overwrite_partitions(pairs(spark, c=2), str(tmp_path), "key"),
        [(1, "a"), (2, "c")],
    )


def test_curated_overwrite_removes_old_partitions_in_dynamic_mode(spark, lake):
    lake.curated.overwrite(observations(spark, [observation(status="CLOSED")]))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        lake.curated.overwrite(observations(spark, [observation(status=None)]))
    assert_same_rows(lake.curated.read().select("status"), [(None,)])


def test_read_partition_prunes_other_status_partitions(spark, lake):
    lake.curated.overwrite(
        observations(spark, [observation(1), observation(2, status="CLOSED")])
    )
    # Add a corrupt file to verify that the pruned partition is never read.
    Path(lake.curated.path, "status=CLOSED", "broken.parquet").write_text("not Parquet")
    open_df = lake.curated.read_partition()
    assert (
        "status" not in open_df.columns
        and "PartitionFilters: [isnotnull(status" in get_physical_plan(open_df)
    )
    assert [row.station_id for row in open_df.collect()] == [1]


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every)
    assert table.read().isEmpty()
    table.upsert(pairs(spark, a=1, b=2, c=3), 0)
    table.upsert(pairs(spark, d=1), 1, remove=pairs(spark, b=2))
    table.upsert(pairs(spark, lost=4), 2)
    table.upsert(pairs(spark, e=2), 2, remove=pairs(spark, c=3))
    with crashing(Storage, "write_text"):
        table.upsert(pairs(spark, unfinished=1), 3)

    assert table.next_version() == 3
    assert_same_rows(table.read(), [(1, "d"), (2, "e")])
    assert_same_rows(table.read(before=2), [(1, "d"), (3, "c")])
    with pytest.raises(ValueError, match="version"):
        table.upsert(pairs(spark, stale=1), 1)


def test_keyed_table_read_does_not_list_or_open_old_versions(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    monkeypatch.delattr(Storage, "find")
    for version in range(5):
        assert table.next_version() == version
        table.upsert(pairs(spark, value=version), version)
    assert {Path(file).parent.name[-10:] for file in table.read().inputFiles()} == {
        "3-snapshot",
        "04-changes",
    }


def test_interrupted_export_preserves_existing_file(spark, tmp_path):
    part_file = tmp_path / "part"
    target = tmp_path / "result.csv"
    part_file.write_text("new\n")
    target.write_text("old\n")
    with pytest.raises(Exception, match="missing"):
        Storage(spark).concatenate(
            [(str(part_file), 0), (f"{tmp_path}/missing", 0)], str(target)
        )
    assert target.read_text() == "old\n" and set(tmp_path.iterdir()) == {
        part_file,
        target,
    }


def test_csv_concatenation_and_split_reads_preserve_row_order(spark, tmp_path):
    sorted_df = (
        spark.range(3000)
        .select(F.timestamp_micros("id").alias("time"), "id")
        .orderBy(F.desc("id"))
    )
    storage = Storage(spark)
    folder = f"{tmp_path}/result"
    file = f"{tmp_path}/result.csv"
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxPartitionBytes": 9000,
    }
    with session_settings(spark, small_partition_conf):
        csv.write_csv(sorted_df, folder)
        part_files = csv.list_csv_parts(storage, folder)
        assert (
            len(part_files) > 1
            and csv.concat_csv_parts(storage, part_files, file) == "time,id"
        )
        for path in (folder, file):
            numbered_df = csv.add_row_numbers(
                csv.read_csv(spark, path, sorted_df.schema).withColumn(
                    "name", F.lit("a")
                ),
                "name",
            )
            assert_same_rows(
                numbered_df.drop("name"),
                sorted_df.withColumn("row_no", 3000 - F.col("id")),
            )
    assert Path(file).read_text().splitlines()[:2] == [
        "time,id",
        "1970-01-01T00:00:00.002999Z,2999",
    ]


def test_materialize_writes_to_shared_folder(spark):
    root = urlparse(get_shared_folder(spark)).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(f"{root}/" in file for file in files)


def test_materialized_result_is_independent_of_source_and_cache(spark, tmp_path):
    materialized_df = materialize(replace_table(spark.range(3), str(tmp_path)))
    replace_table(spark.range(0), str(tmp_path))
    spark.catalog.clearCache()
    assert_same_rows(materialized_df, spark.range(3))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
