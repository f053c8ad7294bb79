"""Tests that the single-shuffle window (regular keys) and the sweep (skewed keys) compute the same delays."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from terrashelf.operators import crowding
from terrashelf.streaming import notifications
from terrashelf.streaming.notifications import MICROS_PER_HOUR, notification_delays
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.queries import QUERIES
from tests.support.rows import parse_utc, make_dataframe
from tests.support.settings import LARGE_DATA_CONF, get_executed_plan, session_settings

EVENT_SCHEMA = "object_key string, at bigint, upload_id bigint, message_id bigint, received_at timestamp"


def micros_to_datetime(micros):
    return (
        None
        if micros is None
        else parse_utc("1970-01-01T00:00:00") + timedelta(microseconds=micros)
    )


def make_upload_event(key, micros, upload_id):
    return key, micros, upload_id, None, None


def sent(key, micros, message_id, received_micros):
    return key, micros, None, message_id, micros_to_datetime(received_micros)


def generate_events_and_delays():
    """Return events on and near one-hour window boundaries, with duplicates, and their brute-force delays."""
    rng = random.Random(7)

    def sample_key_and_time():
        key = rng.choice(["busy", f"k{rng.randrange(12)}"])
        return key, rng.randrange(-6, 6) * MICROS_PER_HOUR // 2 + rng.randrange(-1, 2)

    uploads = [(*sample_key_and_time(), upload_id) for upload_id in range(150)]
    messages = [
        (*sample_key_and_time(), rng.randrange(20), rng.randrange(5 * MICROS_PER_HOUR))
        for _ in range(400)
    ]
    delays = []
    for key, start, upload_id in uploads:
        matches = [
            row
            for row in messages
            if row[0] == key and start <= row[1] <= start + MICROS_PER_HOUR
        ]
        first_received = min((row[3] for row in matches), default=None)
        delay_ms = (first_received - start) // 1000 if matches else None
        delays.append(
            (
                upload_id,
                key,
                len({row[2] for row in matches}),
                micros_to_datetime(first_received),
                delay_ms,
            )
        )
    events = [make_upload_event(*row) for row in uploads] + [
        sent(*row) for row in messages
    ]
    events += events[::3]
    rng.shuffle(events)
    return events, delays


@pytest.mark.parametrize("most_events", [0, 100, 10_000])
def test_window_and_sweep_match_brute_force(spark, monkeypatch, most_events):
    monkeypatch.setattr(notifications, "MAX_WINDOW_EVENTS", most_events)
    events, delays = generate_events_and_delays()
    assert_same_rows(
        notification_delays(make_dataframe(spark, EVENT_SCHEMA, events)), delays
    )


@pytest.mark.parametrize("most_events", [0, 100])
def test_window_and_sweep_agree_on_edge_cases(spark, monkeypatch, most_events):
    monkeypatch.setattr(notifications, "MAX_WINDOW_EVENTS", most_events)
    # Synthetic data: null keys, timestamps and IDs, plus an ID shared by two uploads.
    uploads = [
        (None, 0, 1),
        (None, 0, 1),
        ("", 0, 2),
        ("a", 0, 3),
        ("a", 2000, 3),
        ("a", None, 4),
    ]
    messages = [
        ("", 0, 1, None),
        ("a", 0, None, 5000),
        ("a", 1, None, 6000),
        ("a", 2000, 2, 9000),
        ("a", None, 3, 7),
    ]
    events = [make_upload_event(*row) for row in uploads] + [
        sent(*row) for row in messages
    ]
    expected = [
        (1, None, 0, None, None),
        (2, "", 1, None, None),
        (3, "a", 2, micros_to_datetime(5000), 5),
        (3, "a", 1, micros_to_datetime(9000), 7),
        (4, "a", 0, micros_to_datetime(7), None),
    ]
    assert_same_rows(
        notification_delays(make_dataframe(spark, EVENT_SCHEMA, events)), expected
    )


def test_regular_keys_are_shuffled_and_sorted_once(spark):
    events_df = make_dataframe(
        spark,
        EVENT_SCHEMA,
        [
            row
            for n in range(50)
            for row in (make_upload_event(f"k{n}", 0, n), sent(f"k{n}", 1, n, 2))
        ],
    )
    with session_settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(notification_delays(events_df))
    assert re.findall(r"\b(?:Exchange|Sort)\b", plan) == ["Sort", "Exchange"]


def test_incremental_batch_recomputes_full_windows_for_affected_keys_only(spark):
    events, delays = generate_events_and_delays()
    new_events = [row for row in events[:200] if row[0] != "busy"]
    logged_df = make_dataframe(
        spark, EVENT_SCHEMA, [row for row in events if row not in new_events]
    )
    updated_rows = rows_of(
        notification_delays(
            notifications._get_related_events(
                make_dataframe(spark, EVENT_SCHEMA, new_events), logged_df
            )
        )
    )
    assert "busy" not in {row[1] for row in updated_rows}
    latest_by_id = {
        row[0]: row for row in rows_of(notification_delays(logged_df)) + updated_rows
    }
    assert sorted((*row[:3], row[4]) for row in latest_by_id.values()) == [
        (*row[:3], row[4]) for row in delays
    ]


def test_small_batch_appends_one_file_to_log(spark, odd, target):
    QUERIES["notification_delay_stream"](spark, odd.folder, target)
    assert len(list(Path(target, "notification_events").rglob("*.parquet"))) == 1


@pytest.mark.parametrize(("slots", "least_ordinary"), [(2**18, 300), (8, 100)])
def test_split_isolates_all_rows_of_skewed_keys(
    spark, monkeypatch, slots, least_ordinary
):
    monkeypatch.setattr(crowding, "_KEY_SLOTS", slots)
    key_col = F.expr(
        "CASE WHEN id < 300 THEN string(id % 100) WHEN id < 304 THEN 'busy' END"
    )
    regular_rows, skewed_rows = map(
        rows_of,
        crowding.split_by_key_skew(
            spark.range(400).withColumn("key", key_col), ["key"], 3
        ),
    )
    assert sorted(row_id for row_id, _ in regular_rows + skewed_rows) == list(
        range(400)
    )
    skewed_keys = {key for _, key in skewed_rows}
    assert skewed_keys >= {"busy", None} and skewed_keys.isdisjoint(
        key for _, key in regular_rows
    )
    assert len(regular_rows) >= least_ordinary
