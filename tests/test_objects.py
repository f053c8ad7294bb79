"""Tests that object listing takes few passes and that only high-latency requests use threads."""

import threading

import pytest
from pyarrow import fs

from terrashelf.sinks.objects import put_concurrently, put_json_objects
from terrashelf.sources import objects
from terrashelf.sources.objects import REQUESTS_PER_TASK, get_objects, list_keys
from terrashelf.workspace import checkpointed
from tests.support.comparison import rows_of
from tests.support.rows import make_dataframe


def make_files(root, keys):
    for key in keys:
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).touch()


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrame checkpointed in each listing pass."""
    checkpoints = []
    monkeypatch.setattr(
        objects, "checkpointed", lambda df: checkpoints.append(df) or checkpointed(df)
    )
    return checkpoints


def test_deep_tree_is_listed_in_one_pass(spark, tmp_path, passes):
    keys = [f"{'down/' * depth}é, \"{depth}\".json" for depth in range(12)]
    make_files(tmp_path, keys)
    (tmp_path / "down" / "empty").mkdir()
    assert sorted(
        key for (key,) in list_keys(spark, str(tmp_path)).collect()
    ) == sorted(keys)
    assert len(passes) == 1


def test_wide_tree_is_repartitioned_and_fully_listed(spark, tmp_path, passes):
    keys = [f"tiles/{i}/2020/01/item.json" for i in range(1500)]
    make_files(tmp_path, keys)
    assert sorted(
        key for (key,) in list_keys(spark, str(tmp_path)).collect()
    ) == sorted(keys)
    assert len(passes) == 2


def test_empty_or_missing_bucket_has_no_keys(spark, tmp_path):
    assert (
        list_keys(spark, str(tmp_path)).isEmpty()
        and list_keys(spark, str(tmp_path / "absent")).isEmpty()
    )


def test_only_local_mounts_are_single_threaded(tmp_path, monkeypatch):
    local_fs = fs.LocalFileSystem()
    mount_table = tmp_path / "mounts"
    monkeypatch.setattr(objects, "_MOUNT_TABLE", str(mount_table))
    assert objects.get_request_concurrency(local_fs, "/bucket") == REQUESTS_PER_TASK

    # Synthetic mount table: a local disk, an NFS mount under it, and a tmpfs mount nested in the NFS mount.
    mount_table.write_text(
        "/dev/a / ext4 rw\nfiler:/ /our\\040share nfs4 rw\nnone /our\\040share/fast tmpfs rw\n"
    )
    (tmp_path / "link").symlink_to("/our share")
    for path in ("/bucket", "/our shares", "/our share/fast/bucket"):
        assert objects.get_request_concurrency(local_fs, path) == 1
    for path in ("/our share", "/our share/bucket", f"{tmp_path}/link/bucket"):
        assert objects.get_request_concurrency(local_fs, path) == REQUESTS_PER_TASK
    assert (
        objects.get_request_concurrency(fs.SubTreeFileSystem("/", local_fs), "bucket")
        == REQUESTS_PER_TASK
    )


@pytest.mark.parametrize("at_once", [1, REQUESTS_PER_TASK])
def test_requests_preserve_order_and_use_worker_threads_only_when_concurrent(at_once):
    keys = [f"k{i}" for i in range(100)]
    caller_thread = threading.current_thread()

    def fake_request(key, *_):
        return key, threading.current_thread() is caller_thread

    expected = [(key, at_once == 1) for key in keys]
    assert list(objects._map_with_prefetch(fake_request, keys, at_once)) == expected
    rows = ({"key": key, "text": "{}", "is_storable": True} for key in keys)
    assert list(put_concurrently(rows, fake_request, at_once)) == list(
        zip(keys, expected)
    )


@pytest.mark.parametrize("kind", ["ext4", "nfs4"])
def test_edge_case_objects_round_trip_on_local_and_network_mounts(
    spark, tmp_path, monkeypatch, kind
):
    # Synthetic mount table with a single entry.
    (tmp_path / "mounts").write_text(f"none / {kind} rw\n")
    monkeypatch.setattr(objects, "_MOUNT_TABLE", str(tmp_path / "mounts"))
    root = str(tmp_path / "bucket")

    def put_objects(*rows):
        return rows_of(
            put_json_objects(
                make_dataframe(spark, "key string, text string", list(rows)).coalesce(
                    1
                ),
                root,
            )
        )

    assert put_objects() == [] and put_objects((None, "{}")) == [(None, None)]
    put_results = put_objects(
        ("a", "1"),
        ("", "{}"),
        ("a/b", "{}"),
        ("x/ é", "["),
        ("x/ é", "]"),
        ("e", ""),
        ("a", "22"),
    )
    assert put_results == [
        ("a", 1),
        ("", None),
        ("a/b", None),
        ("x/ é", 2),
        ("e", 0),
        ("a", 2),
    ]

    keys_df = make_dataframe(
        spark, "key string", [(None,), *((key,) for key, _ in put_results)]
    )
    fetched_rows = rows_of(
        get_objects(keys_df, "key", root, with_type=True).selectExpr(
            "key", "string(content)", "content_type"
        )
    )
    assert sorted(row[:2] for row in fetched_rows) == [
        ("a", "22"),
        ("a", "22"),
        ("e", ""),
        ("x/ é", "[]"),
    ]
    assert {row[2] for row in fetched_rows} == {"application/json"}
