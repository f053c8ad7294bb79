"""Queries over the bucket's object inventory."""

from pyspark.sql import DataFrame, SparkSession

from terrashelf.plans.inventory import discovery, key_lists, objects, storage
from terrashelf.sources.archive import Archive


def product_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each metadata key to a product using every job's prefix rule, and report whether the results agree."""
    archive = Archive(spark, folder)
    return objects.compare_product_matches(
        archive.table("object_inventory"), archive.config
    )


def item_parent_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each metadata key to its product, item key and expected parent catalog."""
    archive = Archive(spark, folder)
    return objects.resolve_item_parents(
        archive.table("object_inventory"), archive.config
    )


def item_sync_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each dataset's item as missing, stale or fresh, and identify orphaned items."""
    archive = Archive(spark, folder)
    return objects.sync_status(archive.table("object_inventory"), archive.config)


def key_list_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines in operator-supplied key files that a catalog run rejects, with the reason."""
    archive = Archive(spark, folder)
    return key_lists.get_rejected_lines(archive.table("key_lists"), archive.config)


def storage_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate object counts, dataset counts and bytes for every folder in the bucket, at all depths."""
    return storage.aggregate_storage_by_folder(
        Archive(spark, folder).table("object_inventory")
    )


def duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Find images with identical content, and report the storage used by the duplicates."""
    archive = Archive(spark, folder)
    return storage.find_duplicate_images(
        archive.table("object_inventory"), archive.config
    )


def inventory_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct object counts and typical sizes in a raw inventory, by product and kind."""
    archive = Archive(spark, folder)
    return storage.profile_inventory(archive.table("object_inventory"), archive.config)


def heavy_hitter_tiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find tile folders that dominate the inventory and would produce oversized catalogs."""
    return storage.find_heavy_hitter_tiles(
        Archive(spark, folder).table("object_inventory")
    )


def path_template_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a prefix and catalog templates for datasets that match no configured product."""
    archive = Archive(spark, folder)
    return discovery.propose_products(archive.table("object_inventory"), archive.config)
