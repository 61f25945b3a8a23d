"""Tests for output tables and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from claimgraph import scratch
from claimgraph.sources.ledger import Ledger
from tests.support.tables import bag, create_df

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, SCHEMA, pairs)


def test_append_upsert_and_replace_apply_in_order(spark, tmp_path, rows):
    table = Ledger(spark, str(tmp_path), SCHEMA, key=["key"])
    assert table.read().isEmpty()
    table.append(rows(("a", 1), (None, 1), ("c", 1)))
    snapshot_df = table.read()
    table.upsert(rows(("a", 2), ("b", 2), (None, 2)))
    table.upsert(rows(("a", 3)))
    expected = bag([("a", 3), ("b", 2), (None, 2), ("c", 1)])
    assert bag(table.read()) == expected
    assert table.unused_folders() == []

    table.compact()
    assert bag(table.read()) == expected
    assert len(table.unused_folders()) == 3
    table.replace(rows())
    assert table.read().isEmpty()
    assert snapshot_df.count() == 3


def test_tagged_write_is_idempotent(spark, tmp_path, rows):
    table = Ledger(spark, str(tmp_path), SCHEMA)
    for value in (1, 2):
        assert bag(table.append(rows(("a", value)), "batch-0")) == bag([("a", 1)])
    assert table.read().count() == 1


def test_uncommitted_write_is_ignored(spark, tmp_path, rows):
    table = Ledger(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    uncommitted_path = str(tmp_path / "00000002.append.batch-1")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    rows(("half", 0)).write.options(**no_success_marker).parquet(uncommitted_path)
    table.append(rows(("b", 2)), "batch-1")
    assert bag(table.read()) == bag([("a", 1), ("b", 2)])
    assert table.unused_folders() == [f"file:{uncommitted_path}"]


def test_partitions_are_read_and_replaced_independently(spark, tmp_path, rows):
    table = Ledger(spark, str(tmp_path), SCHEMA, partition=col("key"))
    table.append(rows(("a", 1), ("b", 1), ("c", 1)))
    table.replace(rows(("a", 2)), partition="a")
    table.replace(rows(), partition="c")
    assert bag(table.read()) == bag([("a", 2), ("b", 1)])
    assert all("part=b" in path for path in table.read(["b"]).inputFiles())
    assert table.unused_folders() == []


def test_read_keys_pushes_semi_join_below_deduplication_window(spark, tmp_path, rows):
    table = Ledger(spark, str(tmp_path), SCHEMA, key=["key"])
    table.append(rows(("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 2), ("c", 2)))
    matched_df = table.read_keys(rows(("a", 0), (None, 0), ("absent", 0)))
    assert bag(matched_df) == bag([("a", 2), (None, 1)])
    plan = matched_df._jdf.queryExecution().optimizedPlan().toString()
    above_window, _, below_window = plan.rpartition("Window")
    assert "Join" not in above_window and below_window.count("Join LeftSemi") == 2


def test_auto_compaction_bounds_active_folders_and_keeps_replays_idempotent(
    spark, tmp_path, rows
):
    table = Ledger(spark, str(tmp_path), SCHEMA, key=["key"])
    table.append(rows(("base", 0), ("0", -1)))
    expected = {"base": 0}
    for batch_id in range(50):
        changes = {str(batch_id % 7): batch_id, f"own {batch_id}": batch_id}
        table.upsert(rows(*changes.items()).coalesce(1), f"batch-{batch_id}")
        expected |= changes
        assert len(list(tmp_path.iterdir())) - len(table.unused_folders()) <= 10
    for batch_id in (3, 49):
        table.upsert(rows(("replayed", 0)), f"batch-{batch_id}")
    assert bag(table.read()) == bag(expected.items())


def test_auto_compaction_skips_large_write_and_preserves_partition_overwrite(
    spark, tmp_path, rows
):
    table = Ledger(spark, str(tmp_path), SCHEMA, partition=col("key"))
    large_df = table.append(
        spark.range(50_000).selectExpr("'large' AS key", "hash(id) AS value")
    )
    table.append(rows(("a", 0), ("b", 0)))
    table.replace(rows(("a", 1)), partition="a")
    for value in range(1, 10):
        table.append(rows(("b", value)))
    assert len(table.unused_folders()) == 8
    assert set(large_df.inputFiles()) <= set(table.read().inputFiles())
    assert bag(table.read(["a", "b"])) == bag(
        [("a", 1), *(("b", value) for value in range(10))]
    )


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cleanup_deletes_only_released_or_temporary_scratch_tables(
    spark, tmp_path, rows
):
    source_df = Ledger(spark, str(tmp_path), SCHEMA).append(rows(("a", 1)))
    retained_df = scratch.materialize(source_df)
    released_df = scratch.materialize(source_df)
    with scratch.temporary_tables():
        temporary_df = scratch.materialize(source_df)
    scratch.release(source_df, released_df)
    dfs = (source_df, retained_df, released_df, temporary_df)
    assert [get_table_dir(df).exists() for df in dfs] == [True, True, False, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
