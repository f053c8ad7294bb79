"""Incremental updates to the item store from queue messages or directly from uploads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.plans.items import datasets, documents, footprints, messages
from terrashelf.sinks.item_store import ItemStore
from terrashelf.sinks.objects import repartition_by_object_count, put_json_objects
from terrashelf.sources.schemas import UPLOAD_ORDER_COLUMNS
from terrashelf.sources.uploads import UploadSource
from terrashelf.streaming.runner import run_stream
from terrashelf.workspace import checkpointed, run_concurrently


@dataclass(frozen=True)
class Converter:
    """Converts the latest upload of each notified dataset to an item and writes it to the store.

    Only the first record of a message is processed unless ``all_records`` is set. If ``bucket_root`` is set, each
    item is also published there immediately as a JSON object. ``crs_codes`` is used by the ``any_crs`` setting.
    """

    store: ItemStore
    uploads: UploadSource
    config: ArchiveConfig
    all_records: bool = False
    bucket_root: str | None = None
    crs_codes: DataFrame | None = None

    def run(
        self, deliveries: DataFrame, source: str = "queue", every: str | None = None
    ) -> None:
        """Convert a stream of deliveries. Each ``source`` has its own stream name and checkpoint.

        Messages without records and keys that are not dataset metadata are skipped. Failed deliveries go to
        the dead-letter table with a reason and do not block the others. Counts are recorded for every batch.
        """
        store = self.store

        def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
            results = self.deliver(batch_df)
            run_concurrently(
                store.spark,
                lambda: store.dead_letters.upsert(
                    results.where(F.col("reason").isNotNull())
                ),
                lambda: store.batches.upsert(
                    _build_batch_report(results, source, batch_id)
                ),
            )

        tables = store.items, store.dead_letters, store.batches
        run_stream(
            deliveries,
            store.target,
            f"conversion-{source}",
            convert_batch,
            tables=tables,
            every=every,
        )

    def deliver(self, deliveries: DataFrame) -> DataFrame:
        """Write the items for ``deliveries``. Return the deduplicated deliveries, with a ``reason`` for failures."""
        deduplicated = get_latest_per_key(
            deliveries, ["delivery_id", "body"], ["received_at"]
        )
        classified = checkpointed(
            messages.classify_deliveries(deduplicated, self.config, self.all_records)
        )
        attempts = self.store.write(
            self.attempt(messages.get_notified_datasets(classified, self.config))
        )
        return messages.with_failure_reason(
            classified, self._publish(attempts), self.config
        )

    def attempt(self, requested_keys: DataFrame) -> DataFrame:
        """Return the item or ``problem`` for each distinct ``object_key`` that has an upload. Nothing is written."""
        return documents.convert(
            datasets.validated_uploads(self.uploads.fetch(requested_keys)),
            self.config,
            self.crs_codes,
        )

    def _publish(self, attempts: DataFrame) -> DataFrame:
        """Write the items to the bucket, setting ``problem`` to ``unsafe_key`` for any whose key is rejected."""
        if self.bucket_root is None:
            return attempts
        put_results = put_json_objects(
            repartition_by_object_count(documents.to_storage_objects(attempts)),
            self.bucket_root,
        )
        failed_puts = put_results.where(F.col("size_bytes").isNull())
        rejected_keys = checkpointed(
            failed_puts.selectExpr("key AS item_key", "'unsafe_key' AS why")
        )
        return attempts.join(rejected_keys, "item_key", "left").withColumn(
            "problem", F.coalesce("problem", "why")
        )


def _build_batch_report(results: DataFrame, source: str, batch_id: int) -> DataFrame:
    return results.agg(
        F.lit(source).alias("source"),
        F.lit(batch_id).alias("batch_id"),
        F.count("*").alias("received"),
        F.count_if((F.col("outcome") == "accepted") & F.col("reason").isNull()).alias(
            "converted"
        ),
        F.count_if(F.col("outcome").isin(*messages.SKIPPED_OUTCOMES)).alias("skipped"),
        F.count("reason").alias("failed"),
    )


def convert_uploads(
    uploads: DataFrame, config: ArchiveConfig, target: str
) -> DataFrame:
    """Convert a stream of uploads and return the items, each with a ``version_count`` of valid uploads.

    The latest valid upload per key is used, so late or invalid uploads never overwrite a valid item.
    Invalid uploads are written to ``quarantine/uploads`` with the failure reason.
    """
    spark = uploads.sparkSession
    store = ItemStore(spark, target)

    def convert_batch(batch_df: DataFrame, _: int) -> None:
        validated = datasets.validated_uploads(repartition_small_scan(batch_df))
        if config.any_crs:
            validated = footprints.with_footprint_in_any_crs(
                validated, corner_order=config.corner_order
            )
        candidate_items = checkpointed(documents.with_item_links(validated, config))
        valid_items = documents.filter_valid_items(candidate_items)
        latest_items = get_latest_per_key(
            valid_items, ["item_key"], UPLOAD_ORDER_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: store.write(documents.with_item_json(latest_items, config)),
            lambda: store.good_uploads.upsert(valid_items),
            lambda: store.faulty_uploads.upsert(
                documents.get_conversion_failures(candidate_items)
            ),
        )

    tables = store.items, store.good_uploads, store.faulty_uploads
    run_stream(uploads, target, "uploads", convert_batch, tables=tables)
    version_counts = (
        store.good_uploads.read()
        .groupBy("item_key")
        .agg(F.count("*").alias("version_count"))
    )
    return store.items.read().join(version_counts, "item_key")
