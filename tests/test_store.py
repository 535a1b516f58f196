import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from hemoline.runtime.files import create_text, read_text
from hemoline.runtime.workspace import materialize, scratch_space, get_shared_folder
from hemoline.sources.incremental import (
    NULL_PARTITION,
    DatePartitionedTable,
    KeyedTable,
)
from hemoline.sources.store import PARTITION_COLUMN, Table, publish_all
from tests.support import day, make_df, collect_sorted_rows


def make_failing_df(spark):
    error = raise_error(lit("made-up failure"))
    return spark.range(4, numPartitions=4).select(
        when(col("id") < 3, "id").otherwise(error)
    )


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_replace_from_same_table_preserves_previous_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.select((col("id") + 5).alias("id")))
    assert (collect_sorted_rows(snapshot), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(5,), (6,)],
    )
    (unused_folder,) = table.unused_folders()
    assert all(unused_folder in path for path in snapshot.inputFiles())


def test_publish_all_commits_nothing_if_any_write_fails(spark, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        publish_all(
            {"good": spark.range(1), "bad": make_failing_df(spark)}, str(tmp_path)
        )
    assert not any(
        Table(spark, f"{tmp_path}/{name}").exists() for name in ("good", "bad")
    )


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "a int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_is_idempotent_for_same_token(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), token="first")
    table.append(spark.range(1, 2), token="second")
    assert collect_sorted_rows(table.append(spark.range(7, 9), token="second")) == [
        (1,)
    ]
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/note"
    create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        create_text(spark, path, "second")
    assert read_text(spark, path) == "première"


def test_date_partitioned_table_overwrites_only_affected_partitions(spark, tmp_path):
    def make_batch(*rows):
        return make_df(
            spark,
            "day date, n int",
            [(date_str and day(date_str), n) for date_str, n in rows],
        )

    table = DatePartitionedTable(spark, str(tmp_path), "day", "month")
    table.replace(
        make_batch(("2023-12-31", 1), ("2024-01-05", 2), ("2024-03-31", 3), (None, 4))
    )
    reopened = DatePartitionedTable(spark, str(tmp_path), "day", "year")
    reopened.replace_parts(make_batch(("2024-01-20", 5)))

    assert collect_sorted_rows(reopened.read(), "n") == [(1,), (3,), (4,), (5,)]
    assert reopened.parts() == [
        "2023-12-01",
        "2024-01-01",
        "2024-03-01",
        NULL_PARTITION,
    ]
    assert reopened.latest_parts(49) == ["2024-01-01", "2024-03-01"]
    assert reopened.parts_of(make_batch(("2024-02-29", 0), (None, 0))) == [
        "2024-02-01",
        NULL_PARTITION,
    ]
    assert reopened.parts_near(["2024-01-01"], before=1, after=29) == [
        "2023-12-01",
        "2024-01-01",
    ]
    assert reopened.parts_near(["2024-01-01"], after=30) == ["2024-01-01", "2024-03-01"]


def test_changes_are_available_until_replaced_folders_are_deleted(spark, tmp_path):
    def make_batch(**partitions):
        return make_df(spark, f"{PARTITION_COLUMN} string, n int", partitions.items())

    table = Table(spark, str(tmp_path))
    table.replace(make_batch(a=1, b=2))
    table.replace_parts(make_batch(b=3, c=4))
    added, removed = table.changes_since(1)
    assert (collect_sorted_rows(added), collect_sorted_rows(removed)) == (
        [(3,), (4,)],
        [(2,)],
    )

    (unused_folder,) = table.unused_folders()
    shutil.rmtree(unused_folder)
    assert table.changes_since(1) is None
    assert collect_sorted_rows(table.read()) == [(1,), (3,), (4,)]


def test_upsert_keeps_latest_rows_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    steps = [
        ([("a", 1), ("a", 2), ("b", 3)], [("a", 1), ("a", 2), ("b", 3)]),
        ([("a", 4)], [("a", 4), ("b", 3)]),
        ([("c", 5)], [("a", 4), ("b", 3), ("c", 5)]),
        ([("b", 6), ("b", 7)], [("a", 4), ("b", 6), ("b", 7), ("c", 5)]),
    ]
    for changes, expected in steps:
        table.upsert(make_df(spark, "key string, n int", changes))
        assert collect_sorted_rows(table.read()) == expected


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_shared_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))


@pytest.mark.parametrize(
    "master, warehouse", [("local[2]", "file:/here"), ("yarn", "hdfs:/there")]
)
def test_get_shared_folder_falls_back_to_warehouse_dir(master, warehouse):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )
    assert get_shared_folder(session).startswith(f"{warehouse}/")


def test_scratch_tables_are_deleted_on_exit_and_materialized_result_remains(spark):
    with scratch_space(spark) as scratch:
        intermediate = scratch.store(spark.range(3, numPartitions=1))
        result = materialize(intermediate)
        scratch_file = Path(intermediate.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.exists()
    assert not scratch_file.exists() and result.count() == 3
