"""Tests for atomic commits, transaction isolation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallylake import Lakehouse
from tallylake.errors import ConcurrentWriteError
from tallylake.operators.merge import insert_missing, upsert
from tallylake.session import run_concurrently
from tallylake.sources.paths import ClusterPath
from tallylake.sources.scratch import (
    WorkingTable,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tallylake.sources.tables import Table
from tests.support.builders import bronze, make_trade
from tests.support.compare import values

FIRST_TABLE = Table("gold.first", ("id",), {"tens": "nullif(id div 10, 0)"})
SECOND_TABLE = Table("gold.second", ("id",))


def rows(spark, ids, text):
    return (
        spark.range(100).filter(F.col("id").isin(ids)).withColumn("text", F.lit(text))
    )


def test_multi_table_commit_is_atomic_and_old_snapshots_stay_readable(spark, lake):
    with lake.transaction() as txn:
        txn.replace(FIRST_TABLE, rows(spark, [1], "old"))
    old_snapshot = lake.snapshot()
    with lake.transaction() as txn:
        txn.replace(FIRST_TABLE, rows(spark, [1], "new"))
        txn.replace(SECOND_TABLE, rows(spark, [1], "new"))
        assert values(lake.snapshot().read(FIRST_TABLE), "text") == ["old"]
        assert not lake.snapshot().has(SECOND_TABLE)
    assert [
        values(lake.snapshot().read(t), "text") for t in (FIRST_TABLE, SECOND_TABLE)
    ] == [["new"], ["new"]]
    assert values(old_snapshot.read(FIRST_TABLE), "text") == ["old"]
    (superseded_path,) = lake.superseded()
    assert "/gold/first/write=v1-" in superseded_path


def test_failed_transaction_is_not_committed(spark, lake):
    with pytest.raises(TimeoutError), lake.transaction() as txn:
        txn.replace(FIRST_TABLE, rows(spark, [1], "lost"))
        raise TimeoutError
    assert not lake.snapshot().has(FIRST_TABLE)


def test_concurrent_transactions_conflict_only_on_shared_tables(spark, lake):
    with lake.transaction() as outer_txn:
        outer_txn.replace(FIRST_TABLE, rows(spark, [1], "slow"))
        with lake.transaction() as inner_txn:
            inner_txn.replace(SECOND_TABLE, rows(spark, [1], "quick"))
    assert sorted(lake.snapshot().table_names()) == [
        FIRST_TABLE.name,
        SECOND_TABLE.name,
    ]

    with pytest.raises(
        ConcurrentWriteError, match=SECOND_TABLE.name
    ), lake.transaction() as outer_txn:
        outer_txn.replace(FIRST_TABLE, outer_txn.read(SECOND_TABLE))
        with lake.transaction() as inner_txn:
            inner_txn.replace(SECOND_TABLE, rows(spark, [2], "quicker"))
    assert values(lake.snapshot().read(FIRST_TABLE), "text") == ["slow"]


def test_upsert_and_insert_do_not_rewrite_unaffected_partitions(spark, lake):
    with lake.transaction() as txn:
        txn.replace(FIRST_TABLE, rows(spark, [1, 2, 11, 21], "old"))
        folders_before = set(txn.folders_of(FIRST_TABLE.name))
        upsert(txn, FIRST_TABLE, rows(spark, [2, 3], "upserted"))
        insert_missing(txn, FIRST_TABLE, rows(spark, [11, 12], "inserted"))
        upsert(txn, FIRST_TABLE, rows(spark, [], "none"))
    assert dict(values(lake.snapshot().read(FIRST_TABLE), "id", "text")) == {
        **dict.fromkeys([1, 11, 21], "old"),
        **dict.fromkeys([2, 3], "upserted"),
        12: "inserted",
    }
    unchanged_folders = folders_before & set(
        lake.snapshot().folders_of(FIRST_TABLE.name)
    )
    assert {Path(folder).name for folder in unchanged_folders} == {"tens=1", "tens=2"}


def test_conflicting_bronze_append_is_rejected(spark, lake):
    lake.bronze.append(bronze(spark, [make_trade(1)]), after_loads=0)
    with pytest.raises(ConcurrentWriteError):
        lake.bronze.append(bronze(spark, [make_trade(2)]), after_loads=0)
    assert values(lake.bronze.read(), "id") == [1]


def test_invalid_paths_fail_fast(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="required"):
        Lakehouse(spark, "")
    with pytest.raises(FileNotFoundError):
        Lakehouse.existing(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        lake.attach_history(str(tmp_path / "missing.parquet"))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_path = create_scratch_folder(spark)
    with scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    assert unscoped_path.startswith(str(ClusterPath(spark, get_shared_folder(spark))))
    assert [
        path
        for path in (unscoped_path, *scoped_paths)
        if ClusterPath(spark, path).exists()
    ] == [unscoped_path]


def test_scratch_folder_uses_checkpoint_dir_or_falls_back_to_warehouse():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "w"}
    assert (
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
        == "w/scratch"
    )
    conf["spark.checkpoint.dir"] = "named"
    assert (
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context)) == "named"
    )


def test_working_table_replace_deletes_previous_files(spark):
    working_table = WorkingTable(spark)
    first_df = working_table.replace(spark.range(3))
    second_df = working_table.replace(first_df.filter("id > 0"))
    assert not any(ClusterPath(spark, file).exists() for file in first_df.inputFiles())
    assert values(second_df, "id") == [1, 2]


def test_compaction_merges_small_appends_and_skips_the_largest(spark, lake):
    with lake.transaction() as txn:
        txn.append(SECOND_TABLE, rows(spark, list(range(10, 100)), "large"))
        (largest_folder,) = txn.folders_of(SECOND_TABLE.name)
        for row_id in range(4):
            txn.append(SECOND_TABLE, rows(spark, [row_id], "small"))
        txn.merge_small_writes(SECOND_TABLE, max_writes=4)
    assert lake.snapshot().folders_of(SECOND_TABLE.name)[:-1] == [largest_folder]
    assert values(lake.snapshot().read(SECOND_TABLE), "id") == [
        *range(4),
        *range(10, 100),
    ]
