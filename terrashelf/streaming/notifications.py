"""Matching of uploads to their notification messages, to detect delayed and missing notifications.

A stream-stream join needs a watermark to emit unmatched uploads, which would drop late rows, and
it pairs every upload of a key with every message in the same hour. Instead, both streams are appended
to one event log, and each batch recomputes only the affected keys and hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.times import MICROS_PER_SECOND, floor_div, millis_between
from terrashelf.operators.crowding import split_by_key_skew
from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.operators.joins import skew_aware_join
from terrashelf.operators.sequences import aggregate_as_of
from terrashelf.plans.items.messages import classify_deliveries
from terrashelf.sinks.append_log import AppendLog
from terrashelf.sinks.keyed_table import KeyedTable
from terrashelf.streaming.runner import run_stream
from terrashelf.workspace import checkpointed, run_concurrently

# A message matches an upload if it was sent at most this long after the upload.
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
# A window rescans the hour after each event, all in one task. Keys with more events use the sweep algorithm instead.
MAX_WINDOW_EVENTS = 250
_EVENTS_PER_FILE = 100_000

# "at" is the event time in microseconds: the upload time or the message's send time.
_EVENTS_SCHEMA = "object_key string, at bigint, upload_id bigint, message_id bigint, received_at timestamp"
_DELAYS_SCHEMA = "upload_id bigint, object_key string, message_count bigint, first_received_at timestamp, delay_ms bigint"


def track_notifications(
    uploads: DataFrame, deliveries: DataFrame, config: ArchiveConfig, target: str
) -> DataFrame:
    """Maintain the ``notification_delays`` table, with one row per upload, including those with no notification."""
    spark = uploads.sparkSession
    event_log = AppendLog(spark, f"{target}/notification_events", _EVENTS_SCHEMA)
    delays = KeyedTable(
        spark, f"{target}/notification_delays", _DELAYS_SCHEMA, ["upload_id"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_events = checkpointed(events(repartition_small_scan(batch_df), config))
        related_events = (
            _get_related_events(new_events, event_log.read())
            if event_log.commits()
            else new_events
        )
        run_concurrently(
            spark,
            lambda: event_log.append(
                new_events.coalesce(1 + new_events.count() // _EVENTS_PER_FILE)
            ),
            lambda: delays.upsert(notification_delays(related_events)),
        )

    combined_stream = uploads.selectExpr(
        "upload_id", "object_key AS uploaded_key", "uploaded_at"
    ).unionByName(
        deliveries.select("message_id", "sent_at", "received_at", "body"),
        allowMissingColumns=True,
    )
    run_stream(
        combined_stream, target, "notification_delays", process_batch, tables=[delays]
    )
    return delays.read()


def events(uploads_and_deliveries: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Normalize uploads, and deliveries for the archive's bucket, to a common event schema."""
    classified = classify_deliveries(uploads_and_deliveries, config)
    return classified.where(
        F.col("upload_id").isNotNull() | (F.col("bucket") == config.bucket)
    ).select(
        F.coalesce("uploaded_key", "object_key").alias("object_key"),
        F.unix_micros(F.coalesce("uploaded_at", "sent_at")).alias("at"),
        "upload_id",
        "message_id",
        "received_at",
    )


def _affected_upload_hours() -> Column:
    """Explode an event into the upload hour buckets it affects: its own and, for a message, the previous one."""
    hour = floor_div(F.col("at"), MICROS_PER_HOUR)
    return F.explode(
        F.when(F.col("upload_id").isNull(), F.array(hour - 1, hour)).otherwise(
            F.array(hour)
        )
    )


def _get_related_events(new: DataFrame, logged_events: DataFrame) -> DataFrame:
    """Return the uploads in the keys and hours affected by ``new``, and all their messages. May contain duplicates."""
    min_time, max_time = new.agg(F.min("at"), F.max("at")).first()
    if min_time is None:
        return new
    valid_events = new.dropna(subset=["object_key", "at"])
    # Hash collisions are harmless: the colliding key's hour is recomputed with the same result.
    join_keys = F.xxhash64("object_key").alias(
        "key_hash"
    ), _affected_upload_hours().alias("hour")
    candidates = logged_events.where(
        F.col("at").between(
            min_time - 2 * MICROS_PER_HOUR, max_time + 2 * MICROS_PER_HOUR
        )
    ).select("*", *join_keys)
    related_events = skew_aware_join(
        candidates,
        valid_events.select(*join_keys).distinct(),
        ["key_hash", "hour"],
        "left_semi",
    )
    return checkpointed(related_events.drop("key_hash", "hour")).unionByName(
        valid_events
    )


def notification_delays(all_events: DataFrame) -> DataFrame:
    """Return the matching message count, first receive time and delay per upload. Input may contain duplicates."""
    unskewed_events, skewed_events = split_by_key_skew(
        all_events, ["object_key"], MAX_WINDOW_EVENTS
    )
    upload_stats = _match_notifications_by_window(unskewed_events).unionByName(
        _match_notifications_by_sweep(checkpointed(skewed_events.distinct()))
    )
    return upload_stats.withColumn(
        "delay_ms", millis_between(F.timestamp_micros("at"), "first_received_at")
    ).drop("at")


def _match_notifications_by_window(unskewed_events: DataFrame) -> DataFrame:
    """Aggregate each upload's notifications over a range window, using one shuffle and one sort."""
    key_window = Window.partitionBy("object_key")
    upload_id = F.col("upload_id")
    next_hour_window = key_window.orderBy("at").rangeBetween(
        Window.currentRow, MICROS_PER_HOUR
    )
    # Wrap the ID in a struct so that a null ID also counts as one message.
    message = F.when(
        upload_id.isNull() & F.col("at").isNotNull(), F.struct("message_id")
    )
    aggregates = {
        "message_count": F.size(F.collect_set(message).over(next_hour_window)).cast(
            "bigint"
        ),
        "first_received_at": F.min("received_at").over(next_hour_window),
    }
    return (
        unskewed_events.withColumn(
            "previous_id", F.lag(upload_id).over(key_window.orderBy("at", upload_id))
        )
        .withColumns(aggregates)
        .where(upload_id.isNotNull() & ~upload_id.eqNullSafe(F.col("previous_id")))
        .select("upload_id", "object_key", "at", *aggregates)
    )


def _match_notifications_by_sweep(distinct_events: DataFrame) -> DataFrame:
    """Aggregate each upload's notifications, distributing the work across all tasks regardless of key skew.

    The hour after an upload spans the rest of its own hour bucket and the start of the next one. Scanning
    outward from the hour boundary turns each side into a cumulative aggregate. To avoid double counting, a
    message sent on both sides counts on the later side only for uploads it does not match on the earlier side.
    """
    event_time = F.col("at")
    hour = floor_div(F.col("at"), MICROS_PER_HOUR)

    def explode_sides(later_hour: Column, later_time: Column) -> Column:
        earlier_side = F.struct(
            hour.alias("hour"),
            F.lit(False).alias("later"),
            (-event_time).alias("reach"),
        )
        later_side = F.struct(
            later_hour.alias("hour"),
            F.lit(True).alias("later"),
            later_time.alias("reach"),
        )
        return F.inline(F.array(earlier_side, later_side))

    is_upload = F.col("upload_id").isNotNull()
    upload_sides = distinct_events.where(is_upload).select(
        "upload_id", "object_key", "at", explode_sides(hour, event_time)
    )
    message_sides = distinct_events.where(~is_upload).select(
        "object_key",
        "message_id",
        "received_at",
        explode_sides(hour - 1, event_time - MICROS_PER_HOUR),
    )
    is_later = F.col("later")
    sweep_position = F.col("reach")
    min_positions = message_sides.groupBy("object_key", "hour", "message_id").agg(
        F.min(F.when(~is_later, sweep_position)).alias("backward"),
        F.min(F.when(is_later, sweep_position)).alias("forward"),
    )
    backward = F.col("backward")
    forward = F.col("forward")
    adjusted_forward = F.when(forward <= -backward, 1 - backward).otherwise(forward)
    start_positions = F.stack(
        F.lit(2), F.lit(False), backward, F.lit(True), adjusted_forward
    ).alias("later", "reach")
    count_increments = min_positions.select(
        "object_key", "hour", start_positions, F.lit(1).alias("message_count")
    ).dropna()
    message_facts = message_sides.drop("message_id").unionByName(
        count_increments, allowMissingColumns=True
    )

    side_aggregates = aggregate_as_of(
        upload_sides,
        message_facts,
        ["object_key", "hour", "later"],
        "reach",
        {"message_count": F.sum, "received_at": F.min},
    )
    return side_aggregates.groupBy("upload_id", "object_key", "at").agg(
        F.coalesce(F.sum("message_count"), F.lit(0)).alias("message_count"),
        F.min("received_at").alias("first_received_at"),
    )
