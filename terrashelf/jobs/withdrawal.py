"""Remove items whose datasets were deleted from the bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.keys import is_metadata, to_item_key
from terrashelf.jobs.catalogs import DELETES_PER_BATCH
from terrashelf.operators.joins import skew_aware_join
from terrashelf.operators.sequences import assign_batches
from terrashelf.plans.inventory.objects import get_item_keys
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.files import write_table
from terrashelf.sinks.item_store import ItemStore
from terrashelf.workspace import checkpointed

DELETE_BATCHES = "item_delete_batches"


def withdraw_items(
    inventory: DataFrame,
    config: ArchiveConfig,
    items: ItemStore,
    catalogs: CatalogStore,
    dry_run: bool = False,
) -> DataFrame:
    """Unlink and remove orphaned items: those in the store or bucket with no metadata file in the inventory.

    Links are removed first so that no catalog points to a deleted item. The keys are then written to
    ``item_delete_batches`` in the target, one batch per delete request, and deleted from the item store.
    Rerunning completes an interrupted run. The inventory must be newer than the last conversion.

    Returns each ``item_key`` with its counts of removed links and affected catalogs, its first catalog,
    the number of remaining items, and its batch. With ``dry_run``, only this report is produced.
    """
    key = F.col("object_key")
    expected_keys = (
        inventory.where(is_metadata(key))
        .select(to_item_key(key).alias("item_key"))
        .distinct()
    )
    stored_items = items.items.read()
    existing_keys = (
        stored_items.select("item_key").union(get_item_keys(inventory)).distinct()
    )
    orphaned_keys = checkpointed(
        existing_keys.join(expected_keys, "item_key", "left_anti")
    )
    batches = assign_batches(orphaned_keys, DELETES_PER_BATCH, ["item_key"]).select(
        "item_key", "batch_no"
    )
    item_links = catalogs.links(config).where(F.col("rel") == "item")
    orphaned_links = checkpointed(
        skew_aware_join(
            item_links, orphaned_keys.toDF("target_key"), "target_key", "left_semi"
        )
    )

    if not dry_run:
        catalogs.unlink(orphaned_links, config)
        write_table(
            batches.toDF("object_key", "batch_no"), items.target, DELETE_BATCHES
        )
        items.items.delete(stored_items.join(orphaned_keys, "item_key", "left_semi"))

    link_stats = orphaned_links.groupBy(F.col("target_key").alias("item_key")).agg(
        F.count("*").alias("link_count"),
        F.count_distinct("catalog_key").alias("catalog_count"),
        F.min("catalog_key").alias("first_catalog"),
    )
    remaining_count = (
        stored_items.join(orphaned_keys, "item_key", "left_anti")
        .select(F.count("*"))
        .scalar()
    )
    report = batches.join(link_stats, "item_key", "left").fillna(0)
    return report.select(
        *link_stats.columns, remaining_count.alias("remaining_items"), "batch_no"
    )
