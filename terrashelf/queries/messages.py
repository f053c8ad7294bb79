"""Queries that read, monitor and replay messages on the file notification queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.jobs import replay
from terrashelf.plans.items import messages
from terrashelf.queries.catalogs import LAST_FULL_RUN
from terrashelf.sinks.inbox import Inbox
from terrashelf.sources.archive import Archive
from terrashelf.streaming import monitors, notifications
from terrashelf.workspace import resolve_target


def message_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the object each delivery references and whether it is a dataset to convert."""
    archive = Archive(spark, folder)
    classified = messages.classify_deliveries(
        archive.spread_table("queue_messages"), archive.config
    )
    return classified.select(
        "delivery_id", "bucket", "object_key", "outcome"
    ).distinct()


def message_records(spark: SparkSession, folder: str) -> DataFrame:
    """Explode deliveries into records, flagging objects that are missed if only the first record is read."""
    return messages.explode_records(
        Archive(spark, folder).spread_table("queue_messages")
    )


def replay_from_inventory(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    from_date: str = LAST_FULL_RUN,
) -> DataFrame:
    """Replay notifications for datasets modified after ``from_date``, in batches of ten."""
    archive = Archive(spark, folder)
    inbox = Inbox(spark, resolve_target(spark, target))
    result = replay.replay_datasets(
        archive.config,
        inbox,
        inventory=archive.table("object_inventory"),
        from_date=from_date,
    )
    return result.messages.select(
        "object_key",
        F.lit(archive.config.bucket).alias("bucket"),
        "body",
        "batch_no",
        "entry_id",
        F.lit(result.message_count).cast("bigint").alias("message_total"),
    )


def replay_from_url_dumps(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay notifications for datasets in object URL dumps, in batches of ten, preserving each dump's order."""
    archive = Archive(spark, folder)
    inbox = Inbox(spark, resolve_target(spark, target))
    result = replay.replay_url_dumps(
        archive.table("key_lists"), archive.site.bucket, inbox
    )
    return result.messages.select(
        "list_id", "line_no", "object_key", "batch_no", "entry_id", "body"
    )


def redelivery_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track retries and wait time, with one row per message."""
    deliveries = Archive(spark, folder).stream("queue_messages")
    return monitors.track_redeliveries(deliveries, resolve_target(spark, target))


def queue_load_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track queue load and delay per product over one-hour sliding windows."""
    archive = Archive(spark, folder)
    deliveries = archive.stream("queue_messages")
    return monitors.track_queue_load(
        deliveries, archive.config, resolve_target(spark, target)
    )


def notification_delay_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track the delay between each upload and its notification, if any."""
    archive = Archive(spark, folder)
    return notifications.track_notifications(
        archive.stream("dataset_docs"),
        archive.stream("queue_messages"),
        archive.site,
        resolve_target(spark, target),
    )
