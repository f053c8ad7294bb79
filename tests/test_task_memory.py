"""Tests that Python task memory stays bounded regardless of input batch size or output size."""

import json
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from terrashelf.functions.yaml_text import from_yaml
from terrashelf.plans.items.datasets import FIELDS, validation_report
from terrashelf.sinks.objects import put_json_objects
from terrashelf.sources import objects
from terrashelf.sources.objects import get_objects, list_keys
from tests.support.rows import metadata
from tests.support.settings import session_settings

MB = 2**20


@pytest.fixture
def tasks(spark, monkeypatch):
    """Capture the functions passed to `arrow_udf` and `mapInArrow` so tests can run them in-process."""
    captured_tasks = []
    df_class = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = df_class.mapInArrow

    def capture_task(task):
        captured_tasks.append(task)
        return task

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda schema: lambda task: arrow_udf(capture_task(task), schema),
    )
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, task, schema: map_in_arrow(df, capture_task(task), schema),
    )
    return captured_tasks


def run_with_memory_tracing(task, batch):
    """Run the task and return its rows and peak bytes (peak Python allocations plus the largest Arrow result)."""
    # Warm up before tracing: Arrow imports pandas the first time it converts values.
    pa.array([""])
    tracemalloc.start()
    try:
        results = list(task(iter([batch])))
        _, python_peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return [
        row for result in results for row in result.to_pylist()
    ], python_peak_bytes + max(result.nbytes for result in results)


def test_yaml_parsing_uses_bounded_memory(tasks):
    ids = [f"{i}-{'x' * 10_000}" for i in range(2000)]
    from_yaml("text", FIELDS)
    rows, peak_bytes = run_with_memory_tracing(
        tasks[-1], pa.array([f"id: {dataset_id}" for dataset_id in ids])
    )
    assert [json.loads(row)["dataset_id"] for row in rows] == ids
    assert peak_bytes < 8 * MB


def test_object_writes_use_bounded_memory(spark, tasks, tmp_path):
    payloads = {f"{i}.json": json.dumps([i, "x" * 20_000]) for i in range(1000)}
    put_json_objects(
        spark.createDataFrame([], "key string, text string"), str(tmp_path)
    )
    batch = pa.record_batch(
        {
            "key": list(payloads),
            "text": list(payloads.values()),
            "is_storable": [True] * len(payloads),
        }
    )
    rows, peak_bytes = run_with_memory_tracing(tasks[-1], batch)
    assert rows == [
        {"key": key, "size_bytes": len(text)} for key, text in payloads.items()
    ]
    assert {key: (tmp_path / key).read_text() for key in payloads} == payloads
    assert peak_bytes < 8 * MB


def test_object_reads_use_bounded_memory(spark, tasks, tmp_path):
    contents = {
        f"{i}.json": json.dumps([i, "x" * 20_000]).encode() for i in range(1000)
    }
    for key, content in contents.items():
        (tmp_path / key).write_bytes(content)
    keys = ["absent.json", *contents, "absent.json"]
    get_objects(spark.createDataFrame([], "key string"), "key", str(tmp_path))
    rows, peak_bytes = run_with_memory_tracing(tasks[-1], pa.array(keys))
    assert [row and row["content"] for row in rows] == [
        contents.get(key) for key in keys
    ]
    assert peak_bytes < 8 * MB


def test_large_directory_listing_uses_bounded_memory(spark, tasks, tmp_path):
    keys = [f"{i:0200}.json" for i in range(20_000)]
    for key in keys:
        (tmp_path / key).touch()
    assert Counter(
        key for (key,) in list_keys(spark, str(tmp_path)).collect()
    ) == Counter(keys)
    rows, peak_bytes = run_with_memory_tracing(
        tasks[-1], pa.record_batch({"key": [""]})
    )
    assert sorted(row["key"] for row in rows) == keys
    assert peak_bytes < 3 * MB


def test_local_listing_matches_generic_filesystem_listing(tmp_path):
    (tmp_path / "tiles").mkdir()
    (tmp_path / 'é, "1".json').touch()
    (tmp_path / "link.json").symlink_to(tmp_path / 'é, "1".json')
    expected = [("link.json", True), ("tiles", False), ('é, "1".json', True)]
    local_fs = fs.LocalFileSystem()
    for filesystem, base in (local_fs, str(tmp_path)), (
        fs.SubTreeFileSystem(str(tmp_path.parent), local_fs),
        tmp_path.name,
    ):
        assert sorted(objects._list_folder(filesystem, f"{base}/")) == [
            (f"{base}/{key}", is_file) for key, is_file in expected
        ]
        assert list(objects._list_folder(filesystem, f"{base}/absent")) == []
        assert list(objects._list_folder(filesystem, f"{base}/link.json/below")) == []


def test_layout_cache_uses_bounded_memory(tasks):
    documents = [f"id: d{i}\n# note{i} {'word ' * 3800}" for i in range(1500)]
    from_yaml("text", FIELDS)
    rows, peak_bytes = run_with_memory_tracing(tasks[-1], pa.array(documents * 2))
    assert [json.loads(row)["dataset_id"] for row in rows] == [
        f"d{i}" for i in range(1500)
    ] * 2
    assert peak_bytes < 20 * MB


def test_malformed_documents_are_returned_intact_with_bounded_memory(tasks):
    # Synthetic data: long documents with an unterminated list.
    documents = [f"id: [{i}, {'x' * 30_000}" for i in range(700)]
    from_yaml("text", FIELDS)
    rows, peak_bytes = run_with_memory_tracing(tasks[-1], pa.array(documents))
    assert [json.loads(row)["unparsed_text"] for row in rows] == documents
    assert peak_bytes < 8 * MB


def test_upload_statuses_stay_aligned_across_chunk_and_batch_boundaries(spark):
    # Synthetic data: a valid document interleaved with invalid ones.
    cases = [
        (metadata(), "ok"),
        ("id: [", "bad_yaml"),
        (None, "bad_yaml"),
        ("id: a", "missing_field"),
    ] * 600
    cases.insert(900, (metadata("x" * MB), "ok"))
    rows = [
        (upload_id, f"{upload_id}.yaml", text)
        for upload_id, (text, _) in enumerate(cases)
    ]
    uploads_df = spark.createDataFrame(
        rows, "upload_id bigint, object_key string, yaml_text string"
    ).coalesce(1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}
    ):
        report = validation_report(
            uploads_df.withColumn("uploaded_at", F.timestamp_seconds("upload_id"))
        ).collect()
    assert sorted((row.upload_id, row.status) for row in report) == list(
        enumerate(status for _, status in cases)
    )
