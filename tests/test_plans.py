"""Tests for predicate pushdown, column pruning and shuffle counts in the main query plans."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from terrashelf.plans.catalogs.tree import CatalogTree
from terrashelf.plans.inventory import objects
from terrashelf.plans.items import datasets, documents
from terrashelf.plans.operations.invocations import compute_batch_sizes
from terrashelf.plans.usage import entries, report
from terrashelf.sources.uploads import UploadTable
from terrashelf.streaming.conversion import Converter
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.odd_archive import HOT_KEY, K9, TILE
from tests.support.queries import REFERENCE_IMPLEMENTATIONS, QUERIES
from tests.support.settings import LARGE_DATA_CONF, get_executed_plan, session_settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def get_scan_filters_and_columns(plan):
    """Return the pushed filters and the columns read by the plan's only scan."""
    ((filters, schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    return filters, [column.partition(":")[0] for column in schema.split(",")]


def test_dataset_key_scan_prunes_columns_and_pushes_down_filters(archive):
    filters, columns = get_scan_filters_and_columns(
        get_executed_plan(
            objects.get_dataset_keys(archive.table("object_inventory"), archive.config)
        )
    )
    assert (
        f"StringStartsWith(object_key,{K9})" in filters
        and "StringEndsWith(object_key,.yaml)" in filters
    )
    assert columns == ["object_key"]


def test_usage_report_pushes_down_file_filters_and_shuffles_once(archive):
    plan = get_executed_plan(
        report.aggregate_entries(
            entries.filter_closed_month_files(archive.table("usage_files"), "202101")
        )
    )
    filters, _ = get_scan_filters_and_columns(plan)
    assert (
        "StringStartsWith(file_key,stats/month/)" in filters
        and "LessThan(file_key,stats/month/202101)" in filters
    )
    assert plan.count("Exchange") == 1


def test_conversion_shuffles_once_and_parses_only_current_uploads(archive):
    converted_df = documents.convert(
        datasets.get_current_datasets(archive.table("dataset_docs")), archive.config
    )
    plan = get_executed_plan(
        documents.filter_valid_items(converted_df).select("item_key", "item_json")
    )
    operators_top_down = re.findall(
        r"ArrowEvalPython|Exchange|Join|Partial|Final$", plan, re.MULTILINE
    )
    assert operators_top_down == ["ArrowEvalPython", "Final", "Exchange", "Partial"]


def test_batch_sizes_never_read_message_bodies(archive):
    assert get_scan_filters_and_columns(
        get_executed_plan(compute_batch_sizes(archive.table("queue_messages")))
    )[1] == ["delivery_id", "invocation_id"]


def test_skewed_catalog_items_are_balanced_across_partitions(spark, archive):
    keys_df = spark.range(8000).select(
        F.concat(F.lit(f"{TILE}/"), "id", F.lit(".yaml")).alias("object_key")
    )
    members_df = CatalogTree.build(keys_df, archive.config).members()
    partition_sizes = [
        row["count"]
        for row in members_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8002 and max(partition_sizes) < 1200
    assert (
        CatalogTree.build(keys_df, archive.config, with_items=False).steps.count() == 3
    )


def test_large_batch_prefilters_uploads_and_shuffles_text_once(spark, archive):
    keys_df = (
        spark.range(2000)
        .selectExpr("string(id) AS object_key")
        .union(spark.sql(f"SELECT '{HOT_KEY}'"))
    )
    converter = Converter(
        None, UploadTable(partial(archive.table, "dataset_docs")), archive.config
    )
    attempts_df = converter.attempt(keys_df).select("dataset_id")
    plan_above_scan, scan = get_executed_plan(attempts_df).split("FileScan")
    operators = re.findall(
        r"ArrowEvalPython|SortMergeJoin|Exchange|BroadcastHashJoin", plan_above_scan
    )
    assert operators == [
        "ArrowEvalPython",
        "SortMergeJoin",
        "Exchange",
        "BroadcastHashJoin",
    ]
    assert f"LessThanOrEqual(object_key,{HOT_KEY})" in scan and rows_of(
        attempts_df
    ) == [("a",)]


def test_metadata_search_pushes_down_bbox_and_time_filters(
    spark, odd, target, monkeypatch
):
    plans = []
    metadata_path = f"{target}/dataset_metadata"
    QUERIES["dataset_metadata_table"](spark, odd.folder, target)
    monkeypatch.setattr(
        documents, "checkpointed", lambda df: plans.append(get_executed_plan(df)) or df
    )
    for name in ("item_search", "item_footprints", "missing_assets"):
        assert_same_rows(
            QUERIES[name](spark, odd.folder, metadata=metadata_path),
            REFERENCE_IMPLEMENTATIONS[name](odd),
        )
    filters, _ = get_scan_filters_and_columns(plans[0])
    assert all(
        predicate in filters
        for predicate in (
            "LessThanOrEqual(west,146.0)",
            "GreaterThanOrEqual(center_at,2010",
        )
    )
    assert "Python" not in plans[0] and "Exchange" not in plans[0]
