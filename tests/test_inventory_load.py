"""Test that an inventory load scans its input once and handles edge-case rows in both outputs."""

import csv
import re

import pytest
from pyspark.sql import functions as F

from terrashelf.jobs import inventory
from terrashelf.plans.inventory import objects
from terrashelf.sources.inventory import read_inventory
from terrashelf.sources.tables import read_output
from tests.support.comparison import assert_same_rows
from tests.support.rows import parse_utc
from tests.support.settings import LARGE_DATA_CONF, get_executed_plan, session_settings

# Synthetic data: valid rows mixed with duplicates, missing keys and malformed values.
DELIVERED_ROWS = [
    ("a", "v1", "b", 1, "2020-01-01T12:00:00+10:00", "e1"),
    ("a", "v0", "b", 2, "2020-01-01T03:00:00Z", "e2"),
    ("a", "v0", "b", 2, "2020-01-01T03:00:00Z", "e2"),
    ("a", "v9", "b", 3, "yesterday", "e3"),
    ("a", "v9", "b", 3, "yesterday", "e3"),
    ("a", "v9", "b", 3, "last week", "e3"),
    ("same id", "v1", "b", None, "2020-01-01", "e1"),
    ("same id", "v1", "b", 5, "2020-01-01", "e1"),
    ("same id", "v1", "b", 5, "2020-01-01T00:00:00Z", "e1"),
    (' é,"\n', "v1", "b", "many", None, ""),
    (None, None, None, None, "2020-13-01", None),
]
EXPECTED_CURRENT_ROWS = [
    ("a", "v0", 2, "e2", parse_utc("2020-01-01T03:00:00"), 3),
    ("same id", "v1", 5, "e1", parse_utc("2020-01-01T00:00:00"), 2),
    (' é,"\n', "v1", None, None, None, 1),
    ("", "", None, None, None, 1),
]
INVALID_TIMESTAMP_ROWS = [
    ("a", "v9", "yesterday"),
    ("a", "v9", "last week"),
    (' é,"\n', "v1", None),
    ("", "", "2020-13-01"),
]


def deliver(folder, rows):
    with (folder / "delivery.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    return file.name


def test_each_input_row_is_read_once(spark, tmp_path, target, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    count_udf = F.udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        inventory,
        "read_inventory",
        lambda *args: read_inventory(*args).where(count_udf("bucket")),
    )
    inventory.load_inventory(spark, deliver(tmp_path, DELIVERED_ROWS), target).collect()
    assert rows_read.value == len(DELIVERED_ROWS)


@pytest.mark.parametrize(
    ("delivered", "current", "unreadable"),
    [(DELIVERED_ROWS, EXPECTED_CURRENT_ROWS, INVALID_TIMESTAMP_ROWS), ([], [], [])],
)
def test_writes_current_and_quarantine_tables_for_edge_case_and_empty_input(
    spark, tmp_path, target, delivered, current, unreadable
):
    assert_same_rows(
        inventory.load_inventory(spark, deliver(tmp_path, delivered), target), current
    )
    assert_same_rows(read_output(spark, f"{target}/current_objects"), current)
    assert_same_rows(
        read_output(spark, f"{target}/quarantine/inventory_times"), unreadable
    )


def test_non_skewed_keys_are_shuffled_and_sorted_once(spark, tmp_path):
    with session_settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(
            objects.build_object_table(
                read_inventory(spark, deliver(tmp_path, DELIVERED_ROWS))
            )
        )
    assert re.findall(r"\b(?:Exchange|Sort)\b", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize("most_rows", [0, 3, 100])
def test_output_is_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, most_rows
):
    monkeypatch.setattr(objects, "MAX_WINDOW_ROWS", most_rows)
    inventory_df = read_inventory(spark, deliver(tmp_path, DELIVERED_ROWS))
    objects_df = objects.build_object_table(
        inventory_df.withColumn("object_key", F.nullif("object_key", F.lit("")))
    )
    assert_same_rows(
        objects_df, [(key or None, *rest) for key, *rest in EXPECTED_CURRENT_ROWS]
    )
    assert dict(objects_df.dtypes)["version_count"] == "bigint"
