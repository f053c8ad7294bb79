"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from terrashelf.sinks.append_log import AppendLog
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.item_store import ItemStore
from terrashelf.streaming import catalog_refresh, runner
from tests.brute_force import catalogs, items, messages
from tests.brute_force.common import Tables
from tests.support import odd_archive
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.odd_archive import HOT_KEY, K9, START, TILE
from tests.support.queries import REFERENCE_IMPLEMENTATIONS, QUERIES
from tests.support.rows import (
    parse_utc,
    make_capabilities_xml,
    make_layer_xml,
    log,
    make_message_body,
    metadata,
    make_realtime_group_xml,
    write_archive,
)
from tests.support.settings import inject_write_failure

STREAMED_TABLES = {
    "stats_landing_stream": ["stats_fetches"],
    "usage_totals_stream": ["stats_fetches"],
    "item_conversion_stream": ["queue_messages"],
    "item_publish_stream": ["queue_messages"],
    "dead_letter_stream": ["queue_messages"],
    "item_upsert_stream": ["dataset_docs"],
    "catalog_refresh_stream": ["queue_messages"],
    "redelivery_stream": ["queue_messages"],
    "queue_load_stream": ["queue_messages"],
    "upload_burst_stream": ["dataset_docs"],
    "notification_delay_stream": ["dataset_docs", "queue_messages"],
    "layer_alert_stream": ["capability_docs"],
    "function_cost_stream": ["function_logs"],
}


def inject_failure_after_write(patch):
    """Make jobs fail right after a table write, before their progress is checkpointed."""
    original_append = AppendLog.append

    def append_and_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    patch.setattr(AppendLog, "append", append_and_fail)


def test_every_stream_is_covered():
    assert set(STREAMED_TABLES) == {
        name for name in QUERIES if name.endswith("_stream")
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_input_matches_reference_after_restart(
    spark, odd, tmp_path, target, monkeypatch, name
):
    tables = odd_archive.make_edge_case_tables()
    streamed = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    archive_dir = write_archive(tmp_path / "archive", tables)
    monkeypatch.setattr(runner, "MAX_LIVE_COMMITS", 2)
    for batch_index in range(3):
        write_archive(
            Path(archive_dir),
            {table: rows[batch_index::3] for table, rows in streamed.items()},
            f"arrival-{batch_index}",
        )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                inject_failure_after_write(patch)
                QUERIES[name](spark, archive_dir, target)
        else:
            result_df = QUERIES[name](spark, archive_dir, target)
    assert_same_rows(result_df, REFERENCE_IMPLEMENTATIONS[name](odd))


def test_conversion_writes_items_dead_letters_and_counts(spark, odd, target):
    QUERIES["item_conversion_stream"](spark, odd.folder, target)
    store = ItemStore(spark, target)
    expected = [(row[0], row[-1]) for row in items.item_documents(odd)]
    assert_same_rows(store.items.read().select("item_key", "item_json"), expected)

    deliveries = {row.delivery_id: row for row in messages.deliveries(odd)}
    failed_bodies = {
        row[0]: deliveries[row[0]].body for row in items.dead_letter_stream(odd)
    }
    assert (
        dict(rows_of(store.dead_letters.read().select("delivery_id", "body")))
        == failed_bodies
    )
    skipped_count = sum(
        row.outcome in ("no_records", "not_yaml", "no_product")
        for row in deliveries.values()
    )
    converted_count = len(deliveries) - skipped_count - len(failed_bodies)
    assert rows_of(store.batches.read()) == [
        (
            "queue",
            0,
            len(deliveries),
            converted_count,
            skipped_count,
            len(failed_bodies),
        )
    ]

    commits = store.items.log.commits()
    QUERIES["item_conversion_stream"](spark, odd.folder, target)
    assert store.items.log.commits() == commits


def test_large_backlog_is_split_into_batches_and_commits_are_compacted(
    spark, odd, tmp_path, target, monkeypatch
):
    monkeypatch.setattr("terrashelf.sources.tables.BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(runner, "MAX_LIVE_COMMITS", 3)
    tables = odd_archive.make_edge_case_tables()
    store = ItemStore(spark, target)
    for part in range(1, 6):
        write_archive(
            tmp_path / "archive",
            {"queue_messages": tables["queue_messages"][part::6]},
            f"more-{part}",
        )
    archive_dir = write_archive(
        tmp_path / "archive", tables | {"queue_messages": tables["queue_messages"][::6]}
    )
    assert_same_rows(
        QUERIES["item_conversion_stream"](spark, archive_dir, target),
        items.item_conversion_stream(odd),
    )
    assert store.batches.read().count() == 6
    assert max(len(table.live_commits()) for table in store.tables) == 2


def test_all_records_option_processes_every_record_in_message(spark, tmp_path, target):
    body = make_message_body(f"{TILE}/red.tif", HOT_KEY, None, f"{TILE}/absent.yaml")
    deliveries = [(1, 1, 1, START, START, 1, body), (2, 2, 1, START, START, 1, "{cut")]
    archive_dir = write_archive(
        tmp_path / "archive",
        odd_archive.make_edge_case_tables() | {"queue_messages": deliveries},
    )
    converted_df = QUERIES["item_conversion_stream"](
        spark, archive_dir, target, all_records=True
    )
    assert rows_of(converted_df.select("dataset_id")) == [("a",)]
    dead_letters_df = (
        ItemStore(spark, target)
        .dead_letters.read()
        .select("delivery_id", "record_no", "reason")
    )
    assert_same_rows(
        dead_letters_df, [(1, 2, "no_key"), (1, 3, "no_document"), (2, 0, "bad_json")]
    )


@pytest.mark.parametrize(
    "name", ["redelivery_stream", "queue_load_stream", "function_cost_stream"]
)
def test_late_rows_are_never_dropped(spark, tmp_path, target, name):
    archive_dir = tmp_path / "archive"
    write_archive(archive_dir, odd_archive.make_config_tables())
    for batch_index, days in enumerate([[0, 0, 1, 2, 30], [29, 30, 60], [-400, 1]]):
        event_times = [(day, START + timedelta(days=day)) for day in days]
        rows = {
            "queue_messages": [
                (day, day, day, time, time, 1, make_message_body(HOT_KEY))
                for day, time in event_times
            ],
            "function_logs": [
                (day, None, "writer", 128, time, log("START"))
                for day, time in event_times
            ],
        }
        result_df = QUERIES[name](
            spark, write_archive(archive_dir, rows, f"arrival-{batch_index}"), target
        )
    assert_same_rows(result_df, REFERENCE_IMPLEMENTATIONS[name](Tables(archive_dir)))


def test_landed_files_are_partitioned_by_period(spark, odd, target):
    QUERIES["stats_landing_stream"](spark, odd.folder, target)
    partition_dirs = {
        "/".join(path.parts[-3:-1])
        for path in Path(target, "landed_stats").rglob("*.parquet")
    }
    assert {
        "period_kind=week/period=202053",
        "period_kind=month/period=202012",
    } < partition_dirs


def run_micro_batches(spark, archive_dir, target, query_name, table, *batches):
    """Append each batch of rows to the source table, run the query and yield its result."""
    write_archive(archive_dir, odd_archive.make_config_tables())
    for batch_index, rows in enumerate(batches):
        yield QUERIES[query_name](
            spark,
            write_archive(archive_dir, {table: rows}, f"arrival-{batch_index}"),
            target,
        )


def test_late_upload_merges_two_bursts(spark, tmp_path, target):
    initial_rows, late_rows = (
        [
            (upload_id, HOT_KEY, parse_utc(f"2020-01-01 {time}"), None)
            for upload_id, time in uploads
        ]
        for uploads in ([(1, "10:10"), (2, "11:10")], [(3, "10:40")])
    )
    results = run_micro_batches(
        spark,
        tmp_path / "archive",
        target,
        "upload_burst_stream",
        "dataset_docs",
        initial_rows,
        late_rows,
    )
    counts = [
        rows_of(result_df.select("upload_count", "key_count")) for result_df in results
    ]
    assert counts == [[(1, 1), (1, 1)], [(3, 1)]]


def test_late_snapshot_backdates_alert(spark, tmp_path, target):
    def make_stale_snapshot(day):
        return (
            day,
            "service",
            parse_utc(f"2020-01-{day}"),
            make_capabilities_xml(
                make_realtime_group_xml(make_layer_xml("quick", "2020-01-01"))
            ),
        )

    batches = (
        [make_stale_snapshot(20)],
        [make_stale_snapshot(30)],
        [make_stale_snapshot(10)],
    )
    results = run_micro_batches(
        spark,
        tmp_path / "archive",
        target,
        "layer_alert_stream",
        "capability_docs",
        *batches,
    )
    alerts = [
        rows_of(result_df.select("snapshot_id", "event")) for result_df in results
    ]
    assert alerts == [[(20, "raised")], [(20, "raised")], [(10, "raised")]]


def test_late_snapshot_rewrites_alerts_only_for_affected_service(
    spark, tmp_path, target
):
    def make_stale_snapshot(day, service):
        return (
            day,
            service,
            parse_utc(f"2020-01-{day}"),
            make_capabilities_xml(
                make_realtime_group_xml(make_layer_xml("quick", "2020-01-01"))
            ),
        )

    batches = [make_stale_snapshot(20, "late"), make_stale_snapshot(21, "other")], [
        make_stale_snapshot(10, "late")
    ]
    *_, result_df = run_micro_batches(
        spark,
        tmp_path / "archive",
        target,
        "layer_alert_stream",
        "capability_docs",
        *batches,
    )
    assert_same_rows(result_df.select("snapshot_id"), [(10,), (21,)])
    last_commit_df = spark.read.parquet(
        str(max(Path(target, "layer_alerts").glob("commit=*")))
    )
    assert_same_rows(
        last_commit_df.select("snapshot_id", "_cleared"), [(10, False), (20, True)]
    )


def test_refresh_matches_only_new_keys_and_counts_exactly_once_after_restart(
    spark, tmp_path, target, monkeypatch
):
    matched_keys = []
    original_chain_steps = catalog_refresh.chain_steps

    def spy_chain_steps(keys_df, config):
        matched_keys.append({row.object_key for row in keys_df.collect()})
        return original_chain_steps(keys_df, config)

    def write_notifications(day, *keys):
        rows = [
            (
                hash((day, key)),
                1,
                1,
                START,
                START + timedelta(days=day),
                1,
                make_message_body(key),
            )
            for key in keys
        ]
        return write_archive(
            tmp_path / "archive", {"queue_messages": rows}, f"day-{day}"
        )

    monkeypatch.setattr(catalog_refresh, "chain_steps", spy_chain_steps)
    write_archive(tmp_path / "archive", odd_archive.make_config_tables())
    refresh = QUERIES["catalog_refresh_stream"]
    second_key = f"{TILE}/b.yaml"
    third_key = f"{K9}/x_1/y_1/c.yaml"
    refresh(spark, write_notifications(1, HOT_KEY), target)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        inject_write_failure(patch, f"{target}/refresh/counts")
        refresh(spark, write_notifications(2, HOT_KEY, second_key), target)
    result_df = refresh(
        spark, archive_dir := write_notifications(3, HOT_KEY, third_key), target
    )
    assert matched_keys == [{HOT_KEY}, {second_key}, {second_key, third_key}]
    assert_same_rows(result_df, catalogs.catalog_refresh_stream(Tables(archive_dir)))


def test_each_batch_publishes_only_its_items_with_content_type(spark, tmp_path, target):
    def publish(delivery_id, key):
        delivery = {
            "queue_messages": [
                (delivery_id, delivery_id, 1, START, START, 1, make_message_body(key))
            ]
        }
        QUERIES["item_publish_stream"](
            spark,
            write_archive(tmp_path / "archive", delivery, str(delivery_id)),
            target,
        )
        return {
            path.name: path.stat().st_mtime_ns
            for path in Path(target, "bucket").rglob("*")
            if path.is_file()
        }

    keys = [HOT_KEY, f"{TILE}/b.yaml", f"{TILE}/../c.yaml"]
    uploads = [
        (upload_id, key, START, metadata()) for upload_id, key in enumerate(keys)
    ]
    write_archive(
        tmp_path / "archive",
        odd_archive.make_config_tables() | {"dataset_docs": uploads},
    )
    first_mtimes, second_mtimes, third_mtimes = (
        publish(*indexed_key) for indexed_key in enumerate(keys)
    )
    assert first_mtimes.keys() == {"a_STAC.json", ".a_STAC.json.content-type"}
    assert first_mtimes.items() < second_mtimes.items() == third_mtimes.items()
    assert (
        Path(target, "bucket", TILE, ".b_STAC.json.content-type").read_text()
        == "application/json"
    )
    assert rows_of(
        ItemStore(spark, target).dead_letters.read().select("delivery_id", "reason")
    ) == [(2, "unsafe_key")]


def test_refresh_writes_each_affected_catalog_once_with_all_links(
    spark, tmp_path, target, monkeypatch
):
    def write_notifications(*keys):
        rows = [
            (hash(key), 1, 1, START, START, 1, make_message_body(f"{K9}/{key}.yaml"))
            for key in keys
        ]
        return write_archive(
            tmp_path / "archive",
            {"queue_messages": rows * 2},
            keys[0].replace("/", "-"),
        )

    write_archive(tmp_path / "archive", odd_archive.make_config_tables())
    refresh = QUERIES["catalog_refresh_stream"]
    store = CatalogStore(spark, target)
    refresh(spark, write_notifications("x_1/y_1/a", "x_2/y_2/b"), target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CatalogStore, "write", lambda *_: 1 / 0)
        refresh(spark, write_notifications("x_1/y_1/c"), target)
    refresh(spark, archive_dir := write_notifications("x_1/y_3/d"), target)

    _, second_commit = store.document_table.log.commits()
    rewritten_keys = rows_of(
        store.document_table.log.scan([second_commit]).select("catalog_key")
    )
    assert sorted(rewritten_keys) == [
        (f"{K9}/{path}catalog.json",) for path in ("", "x_1/", "x_1/y_1/", "x_1/y_3/")
    ]
    tables = Tables(archive_dir)
    tree = catalogs.build(tables, messages.get_latest_arrivals(tables))
    expected = [
        (key, json.dumps(catalogs.document(tables, key, catalog)))
        for key, catalog in tree.items()
    ]
    assert_same_rows(store.parts().select("catalog_key", "body"), expected)
