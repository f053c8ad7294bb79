"""Reference implementations of queue message processing and replay."""

import json
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

from tests.brute_force import common
from tests.brute_force.common import (
    MILLISECOND,
    get_nested,
    group_by,
    json_object,
    deduplicate,
)
from tests.brute_force.inventory import dataset_keys


def get_bucket_and_key(record):
    return get_nested(record, "s3", "bucket", "name"), get_nested(
        record, "s3", "object", "key"
    )


def decode(tables, body):
    message = json_object(body)
    if message is None:
        return None, None, "bad_json"
    records = message.get("Records")
    if not isinstance(records, list) or not records:
        return None, None, "no_records"
    bucket, key = get_bucket_and_key(records[0])
    if bucket is None or key is None:
        return None, None, "no_key"
    return bucket, key, common.get_key_rule_violation(tables, key) or "accepted"


@cache
def deliveries(tables):
    return [
        SimpleNamespace(
            **vars(row),
            **dict(
                zip(("bucket", "key", "outcome"), decode(tables, row.body), strict=True)
            ),
        )
        for row in deduplicate(tables.queue_messages, "delivery_id")
    ]


def get_latest_arrivals(tables):
    """Return the latest received_at for each accepted key in the archive bucket."""
    accepted_rows = [
        row
        for row in deliveries(tables)
        if row.outcome == "accepted" and row.bucket == tables.site.bucket
    ]
    return {
        key: max(row.received_at for row in rows)
        for key, rows in group_by(accepted_rows, lambda row: row.key).items()
    }


def message_triage(tables):
    return [
        (row.delivery_id, row.bucket, row.key, row.outcome)
        for row in deliveries(tables)
    ]


def message_records(tables):
    records = [
        (row.delivery_id, i, row.message_id, *get_bucket_and_key(record))
        for row in deliveries(tables)
        if isinstance(raw_records := get_nested(json_object(row.body), "Records"), list)
        for i, record in enumerate(raw_records)
    ]
    first_record_keys = {record[4] for record in records if record[1] == 0}
    return [
        (*record, record[4] is not None and record[4] not in first_record_keys)
        for record in records
    ]


def build_message_body(bucket, key):
    return json.dumps(
        {"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}]}
    )


def replay_from_inventory(tables):
    keys = sorted(dataset_keys(tables, common.LAST_FULL_RUN))
    bucket = tables.site.bucket
    return [
        (key, bucket, build_message_body(bucket, key), i // 10, str(i % 10), len(keys))
        for i, key in enumerate(keys)
    ]


def replay_from_url_dumps(tables):
    prefix = f"s3://{tables.site.bucket}/"
    for list_id, rows in group_by(tables.key_lists, lambda row: row.list_id).items():
        urls = sorted(
            (row.line_no, common.trim(row.line or ""))
            for row in rows
            if row.list_kind == "urls"
        )
        valid_lines = [
            (line_no, url[len(prefix) :])
            for line_no, url in urls
            if url.startswith(prefix) and url.endswith(".yaml")
        ]
        for i, (line_no, key) in enumerate(valid_lines):
            yield list_id, line_no, key, i // 10, str(i % 10), build_message_body(
                tables.site.bucket, key
            )


def wait_ms(row):
    return (row.received_at - row.sent_at) // MILLISECOND


def redelivery_stream(tables):
    for message_id, rows in group_by(
        deliveries(tables), lambda row: row.message_id
    ).items():
        first_delivery = min(rows, key=lambda row: (row.received_at, row.delivery_id))
        last_received_at = max(row.received_at for row in rows)
        retries_exhausted = any(row.receive_count >= 5 for row in rows)
        yield message_id, first_delivery.delivery_id, wait_ms(first_delivery), len(
            rows
        ), last_received_at, retries_exhausted


def queue_load_stream(tables):
    windowed_rows = []
    for row in deliveries(tables):
        latest_window_start = row.received_at.replace(
            minute=row.received_at.minute // 15 * 15, second=0, microsecond=0
        )
        name = common.product_name(tables, row.key, "(none)")
        windowed_rows += [
            (latest_window_start - timedelta(minutes=15 * offset), name, row)
            for offset in range(4)
        ]
    for group_key, entries in group_by(windowed_rows, lambda entry: entry[:2]).items():
        rows = [entry[2] for entry in entries]
        accepted = sum(row.outcome == "accepted" for row in rows)
        retries = sum(row.receive_count > 1 for row in rows)
        yield *group_key, len(rows), accepted, retries, max(map(wait_ms, rows))


def notification_delay_stream(tables):
    deliveries_by_object = group_by(
        deliveries(tables), lambda row: (row.bucket, row.key)
    )
    for upload in tables.dataset_docs:
        rows = [
            row
            for row in deliveries_by_object.get(
                (tables.site.bucket, upload.object_key), []
            )
            if upload.uploaded_at
            <= row.sent_at
            <= upload.uploaded_at + timedelta(hours=1)
        ]
        first_received_at = min((row.received_at for row in rows), default=None)
        delay_ms = (
            first_received_at
            and (first_received_at - upload.uploaded_at) // MILLISECOND
        )
        yield upload.upload_id, upload.object_key, len(
            {row.message_id for row in rows}
        ), first_received_at, delay_ms
