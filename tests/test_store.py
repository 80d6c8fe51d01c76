"""Check that store writes are atomic and idempotent per run."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from sendledger.schema import INTEGER, TEXT, struct_of
from sendledger.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from sendledger.sources.store import Store, read_table
from tests.support import collect_sorted_rows


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_appends_accumulate_and_replace_supersedes_them(spark, store):
    table = store.table("numbers")
    table.append("a", spark.range(2))
    table.append("b", spark.range(5, 7))
    assert ids(table.read()) == [0, 1, 5, 6]

    table.replace("c", table.read().filter("id > 0"))
    table.append("d", spark.range(0))
    assert ids(table.read()) == [1, 5, 6]
    assert ids(table.read(before_run="b")) == [0, 1]
    assert ids(table.read_run("b")) == [5, 6]
    assert table.last_id("id") == 6


def test_upserts_supersede_old_versions_and_trigger_compaction(
    spark, store, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(rows, table.schema)

    monkeypatch.setattr("sendledger.sources.table.UPSERTS_BEFORE_COMPACTION", 2)
    table = store.table("letters", struct_of(id=INTEGER, letter=TEXT), key=["id"])
    table.replace("a", make_df((1, "a"), (2, "a"), (3, "a")))
    table.upsert("b", make_df((2, "b"), (4, "b")), removed=make_df((3, None)))
    table.upsert("c", make_df((3, "c")), removed=make_df((4, None)))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]
    assert (table.last_id("id"), table.superseded_folders()) == (4, [])

    table.upsert("d", make_df((1, "d")))
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, "b"), (3, "c")]
    assert collect_sorted_rows(table.read_after("b", letter="kept")) == [
        (1, "kept"),
        (2, "b"),
        (4, "b"),
    ]
    assert len(table.superseded_folders()) == 3


def test_rewrite_replaces_only_affected_files(spark, store):
    table = store.table("numbers", struct_of(id=INTEGER), key=["id"])
    table.append("a", spark.range(0, 100, 1, numPartitions=10))
    for run_id, deleted_id in (("b", 15), ("b", 16), ("c", 17)):
        deletes_df = table.read_with_files().filter(col("id") == deleted_id)
        table.rewrite(
            run_id, deletes_df, incoming=spark.range(-deleted_id, 1 - deleted_id)
        )
    assert ids(table.read()) == [
        -17,
        -15,
        *(n for n in range(100) if n not in (15, 17)),
    ]
    assert table.read_run("b").count() == 10
    assert table.last_id("id") == 99


def test_writes_are_idempotent_per_run(spark, store):
    table = store.table("numbers")
    table.append("a", spark.range(2))
    assert ids(table.append("a", spark.range(9))) == ids(table.read()) == [0, 1]


def test_failed_write_is_not_visible_and_can_be_retried(spark, store):
    table = store.table("numbers")
    table.append("a", spark.range(2))
    with pytest.raises(PySparkException):
        table.replace("b", spark.range(50).filter("assert_true(id < 49) IS NULL"))
    assert ids(table.read()) == [0, 1]

    table.replace("b", spark.range(1))
    assert ids(table.read()) == [0]


def test_files_without_success_marker_are_ignored(spark, store):
    table = store.table("numbers")
    table.append("a", spark.range(2))
    writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{table.folder}/00000002-append-b")
    assert not table.has_run("b")
    assert ids(table.read()) == [0, 1]


def test_rejects_path_traversal_in_run_id(spark, store):
    with pytest.raises(ValueError, match="run id"):
        store.table("numbers").append("../a", spark.range(1))


def test_history_is_read_in_place_and_not_modified(spark, tmp_path, odd_dir):
    original_contents = {file: file.read_bytes() for file in Path(odd_dir).iterdir()}
    errors = Store(spark, str(tmp_path), odd_dir).errors
    assert (errors.read().count(), errors.last_id("id_error")) == (200, 1000)

    errors.replace("a", errors.read().filter("id_error < 900"))
    assert (errors.read().count(), errors.last_id("id_error")) == (99, 899)
    assert {
        file: file.read_bytes() for file in Path(odd_dir).iterdir()
    } == original_contents


def test_persistent_store_retains_history_path_and_is_readable_as_data_dir(
    spark, tmp_path, odd_dir, empty_dir
):
    errors = Store.open(spark, str(tmp_path), odd_dir).errors
    errors.append(
        "a", errors.read().filter("id_error = 1000").withColumn("id_error", lit(2**40))
    )

    assert Store.open(spark, str(tmp_path)).errors.read().count() == 201
    assert read_table(spark, str(tmp_path), "errores").count() == 201
    with pytest.raises(ValueError, match="history"):
        Store.open(spark, str(tmp_path), empty_dir)


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dir = scratch_folder(spark)
    assert (Path(unscoped_dir).exists(), Path(scoped_dir).exists()) == (True, False)


def test_cluster_requires_shared_scratch_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
