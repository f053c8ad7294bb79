"""Tests for upserts and deletes on Parquet-backed keyed tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from terrashelf.sinks.append_log import AppendLog, Bookmark
from terrashelf.sinks.keyed_table import KeyedTable
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_dataframe
from tests.support.settings import get_executed_plan, session_settings

SCHEMA = "key string, version int"


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, SCHEMA, list(records))


def test_latest_commit_replaces_all_rows_for_key(spark, rows, target):
    table = KeyedTable(spark, target, SCHEMA, ["key"])
    assert_same_rows(table.read(), [])
    table.seed(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.seed(rows(("ignored", 1)))
    snapshot_df = table.read()
    table.upsert(rows(("a", 0), ("b", 2)), clearing=rows(("b", 0), ("c", 0)))
    table.delete(rows(("a", 0), ("never stored", 0)))
    table.upsert(rows(("c", 5), ("c", 6)))
    assert_same_rows(table.read(), [("b", 2), ("c", 5), ("c", 6), ("d", 1)])
    assert snapshot_df.count() == 5


def test_keeps_latest_version_regardless_of_write_order(spark, rows, target):
    table = KeyedTable(
        spark, target, SCHEMA, ["key"], newest_by=["version"], partition_by=["key"]
    )
    table.upsert(rows(("a", 5), ("007", None), ("007", 0)))
    assert_same_rows(table.read(), [("a", 5), ("007", 0)])
    table.upsert(rows(("a", 4), ("007", 1)))
    assert_same_rows(table.read(), [("a", 5), ("007", 1)])
    table.delete(rows(("a", 5), ("007", 0)))
    assert_same_rows(table.read(), [("007", 1)])
    table.upsert(rows(("a", 5)))
    assert_same_rows(table.read(), [("a", 5), ("007", 1)])


def test_last_write_wins_on_version_tie(spark, target):
    schema = f"{SCHEMA}, note string"
    table = KeyedTable(spark, target, schema, ["key"], newest_by=["version"])
    for note in ("first", "second", "third"):
        table.upsert(make_dataframe(spark, schema, [("a", 1, note), ("b", None, note)]))
    assert_same_rows(table.read(), [("a", 1, "third"), ("b", None, "third")])


def test_filtered_out_rows_do_not_replace_existing_rows(spark, rows, target):
    table = KeyedTable(
        spark, target, SCHEMA, ["key"], newest_by=["version"], admits="version < 9"
    )
    table.upsert(rows(("a", 1), ("a", 9)))
    commit = table.upsert(rows(("a", 9), ("b", 9)), one_per_key=True)
    assert_same_rows(table.read(), [("a", 1)])
    assert table.log.scan([commit]).count() == 2


@pytest.mark.parametrize("newest_by", [[], ["version"]])
def test_read_after_small_upsert_does_not_shuffle_existing_rows(
    spark, rows, target, newest_by
):
    table = KeyedTable(spark, target, f"{SCHEMA}, load string", ["key"], newest_by)
    table.upsert(
        spark.range(20_000).selectExpr(
            "id AS key", "1 AS version", "md5(string(id)) AS load"
        )
    )
    table.upsert(rows(("7", 2)).withColumn("load", F.lit("new")))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan_above_scan = get_executed_plan(table.read()).partition("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_bookmark_tracks_progress_per_reader(spark, rows, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), SCHEMA)
    bookmark, other_bookmark = (
        Bookmark(log, str(tmp_path / "marks"), reader) for reader in ("one", "other")
    )
    first_commit = log.append(rows(("a", 1)))
    second_commit = log.append(rows(("b", 1)))
    bookmark.mark_read([second_commit])
    assert (bookmark.unread(), other_bookmark.unread()) == (
        [first_commit],
        [first_commit, second_commit],
    )


def test_commits_are_visible_when_success_markers_are_disabled(spark, rows, target):
    table = KeyedTable(spark, target, SCHEMA, ["key"])
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.upsert(rows(("a", 1)))
    assert_same_rows(table.read(), [("a", 1)])


def test_failed_write_is_not_visible(spark, rows, target):
    table = KeyedTable(spark, target, SCHEMA, ["key"])
    table.upsert(rows(("a", 1)))
    failing_col = F.when(F.col("id") < 7, 2).otherwise(
        F.raise_error("stopped by the test")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        table.upsert(
            spark.range(8).select(F.lit("a").alias("key"), failing_col.alias("version"))
        )
    table.upsert(rows(("b", 1)))
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])


def test_compaction_preserves_rows_and_existing_files(spark, rows, tmp_path):
    table_dir = tmp_path / "odd [name], {with} spaces"
    table = KeyedTable(spark, str(table_dir), SCHEMA, ["key"])
    table.upsert(rows(("a", 1), ("b", 1)))
    table.delete(rows(("a", 1)))
    files_before = set(Path(table_dir).rglob("*.parquet"))
    table.compact()
    table.upsert(rows(("c", 1)))
    assert len(table.live_commits()) == 2
    assert_same_rows(table.read(), [("b", 1), ("c", 1)])
    assert files_before < set(Path(table_dir).rglob("*.parquet"))


def test_commit_completed_after_compaction_is_preserved(spark, rows, target):
    table = KeyedTable(spark, target, SCHEMA, ["key"])
    delayed_commit = table.log.next_name()
    for version in (1, 2):
        table.upsert(rows(("a", version), ("b", version)))
    table.compact()
    table.log.append(
        rows(("a", 3)).withColumn("_cleared", F.lit(False)), delayed_commit
    )
    for _ in range(2):
        assert_same_rows(table.read(), [("a", 3), ("b", 2)])
        table.compact()
