"""Jobs that chain replay, conversion and catalog building, then report on the stored output.

``run_id`` is used as the replay id. A rerun with the same id enqueues only datasets it has not yet
sent and reconverts those whose upload has changed. A new id enqueues every dataset again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.keys import to_item_key
from terrashelf.functions.products import product_name, skip_reason
from terrashelf.jobs.catalogs import build_catalogs
from terrashelf.jobs.replay import ReplayResult, replay_keys
from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.inventory.objects import get_dataset_keys, sync_status
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.inbox import INBOX, MESSAGE_KEY_COLUMNS, Inbox
from terrashelf.sinks.item_store import ItemStore
from terrashelf.streaming.conversion import Converter
from terrashelf.workspace import checkpointed


def _replay_and_convert(
    keys: DataFrame, converter: Converter, run_id: str
) -> DataFrame:
    """Enqueue the keys, run the converter on the inbox, and return the replay outcomes for the current uploads."""
    store = converter.store
    inbox = Inbox(store.spark, store.target)
    is_rerun = inbox.has_begun(run_id)
    replay = replay_keys(keys, converter.config.bucket, inbox, replay_id=run_id)
    converter.run(inbox.stream(), INBOX)
    if is_rerun:
        processed_uploads = _get_replay_outcomes(replay, store).selectExpr(
            "object_key", "coalesce(item.upload_id, failure.upload_id) AS met"
        )
        current_uploads = converter.uploads.fetch(
            checkpointed(replay.messages.select("object_key"))
        )
        changed_uploads = processed_uploads.join(
            current_uploads, "object_key", "left"
        ).where("NOT met <=> upload_id")
        to_redeliver = checkpointed(
            replay.messages.join(changed_uploads, "object_key", "left_semi").drop(
                "object_key"
            )
        )
        if not to_redeliver.isEmpty():
            routed = converter.deliver(to_redeliver)
            store.dead_letters.upsert(
                routed.where(F.col("reason").isNotNull()), clearing=routed
            )
    return _get_replay_outcomes(replay, store)


def _get_replay_outcomes(replay: ReplayResult, store: ItemStore) -> DataFrame:
    """Return the ``item_key`` and either the ``item`` or the ``failure`` for each replayed ``object_key``."""
    failures = store.dead_letters.read().select(
        *MESSAGE_KEY_COLUMNS, F.struct("reason", "upload_id").alias("failure")
    )
    items = store.items.read().select(
        "item_key", F.struct("upload_id", "dataset_id", "datetime").alias("item")
    )
    return (
        replay.messages.select(
            *MESSAGE_KEY_COLUMNS, to_item_key(F.col("object_key")).alias("item_key")
        )
        .join(failures, MESSAGE_KEY_COLUMNS, "left")
        .join(items, "item_key", "left")
        # If conversion failed, any stored item must be from an earlier run.
        .withColumn("item", F.when(F.col("failure").isNull(), F.col("item")))
    )


def backfill_items(
    inventory: DataFrame, converter: Converter, run_id: str
) -> DataFrame:
    """Replay and convert every dataset whose item is missing or stale, and return the outcome for each."""
    to_backfill = checkpointed(
        sync_status(inventory, converter.config)
        .where(F.col("status").isin("missing", "stale"))
        .selectExpr("dataset_key AS object_key", "status AS sync_status")
    )
    return (
        _replay_and_convert(to_backfill, converter, run_id)
        .join(to_backfill, "object_key")
        .selectExpr(
            "object_key AS dataset_key",
            "item_key",
            "sync_status",
            "if(item IS NULL, failure.reason, 'written') AS outcome",
            "coalesce(item.upload_id, failure.upload_id) AS upload_id",
            "item.dataset_id",
            "item.datetime",
        )
    )


def redrive_dead_letters(converter: Converter) -> DataFrame:
    """Retry dead-lettered datasets and return ``object_key, retried_key, outcome``.

    Their metadata may have arrived or been fixed since the failure. Object stores also URL-encode
    keys in their messages, so each key is tried both raw and decoded. Only keys that now convert
    successfully are re-enqueued, and their dead letters are removed. The remaining dead letters are
    updated with their current failure reason; no new ones are added.
    """
    store = converter.store
    config = converter.config
    key = F.col("object_key")
    dead_letters = store.dead_letters.read().where(F.col("bucket") == config.bucket)
    key_variants = F.array_distinct(
        F.array_compact(F.array(key, F.try_url_decode(key)))
    )
    failed_keys = dead_letters.select(key).distinct()
    retries = checkpointed(
        failed_keys.select(
            key.alias("failed_key"), F.explode(key_variants).alias("object_key")
        )
    )
    attempts = converter.attempt(retries.select(key).distinct()).select(
        key, "upload_id", "problem"
    )
    outcome = (
        F.when(skip_reason(key, config.products).isNotNull(), "skipped")
        .when(F.col("upload_id").isNull(), "no_document")
        .otherwise(F.coalesce("problem", F.lit("written")))
    )
    retry_results = skew_aware_join(retries, attempts, "object_key").select(
        "failed_key", key, outcome, "upload_id"
    )
    report = checkpointed(
        retry_results.toDF("object_key", "retried_key", "outcome", "upload_id")
    )

    recovered = report.where(F.col("outcome") == "written")
    inbox = Inbox(store.spark, store.target)
    if not recovered.isEmpty():
        replay_keys(
            recovered.selectExpr("retried_key AS object_key"), config.bucket, inbox
        )
        converter.run(inbox.stream(), INBOX)
    unrecovered = report.where(key == F.col("retried_key")).join(
        recovered.select(key), "object_key", "left_anti"
    )
    reasons = unrecovered.selectExpr("object_key", "upload_id", "outcome AS reason")
    still_failing = skew_aware_join(
        dead_letters.drop("upload_id", "reason"), reasons, "object_key", "inner"
    )
    store.dead_letters.upsert(still_failing, clearing=dead_letters)
    return report.drop("upload_id")


def publish_archive(
    inventory: DataFrame, converter: Converter, run_id: str
) -> DataFrame:
    """Replay and convert the full inventory, build all catalogs, and reconcile the three stages by product.

    ``dangling_count`` counts datasets that are listed in a catalog but have no item.
    ``unlisted_count`` counts datasets that have an item but are not listed in any catalog.
    """
    config = converter.config
    catalogs = CatalogStore(inventory.sparkSession, converter.store.target)
    outcomes = _replay_and_convert(
        get_dataset_keys(inventory, config), converter, run_id
    )
    build_catalogs(config, catalogs, inventory=inventory)

    item_links = catalogs.links(config).where(F.col("rel") == "item")
    listed_items = item_links.selectExpr(
        "target_key AS item_key", "true AS is_listed"
    ).distinct()
    key = F.col("object_key")
    has_item = F.col("item").isNotNull()
    is_listed = F.col("is_listed").isNotNull()
    return (
        outcomes.join(listed_items, "item_key", "left")
        .groupBy(product_name(key, config.products).alias("product_name"))
        .agg(
            F.count("*").alias("announced_count"),
            F.count(skip_reason(key, config.products)).alias("skipped_count"),
            F.count("failure").alias("failed_count"),
            F.count("item").alias("item_count"),
            F.count_if(is_listed & ~has_item).alias("dangling_count"),
            F.count_if(has_item & ~is_listed).alias("unlisted_count"),
        )
    )
