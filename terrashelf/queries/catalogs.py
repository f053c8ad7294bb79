"""Queries that build the STAC catalog tree and audit published catalogs."""

from pyspark.sql import DataFrame, SparkSession

from terrashelf.functions.times import parse_time_argument
from terrashelf.jobs import catalogs as catalog_jobs
from terrashelf.jobs.export import export_documents
from terrashelf.plans.catalogs import (
    audits,
    changes,
    published,
    reachability,
    rendering,
    tree,
)
from terrashelf.plans.inventory.objects import get_dataset_keys
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sources.archive import Archive
from terrashelf.streaming.catalog_refresh import refresh_catalogs
from terrashelf.workspace import resolve_target

LAST_FULL_RUN = "2020-10-01T00:00:00Z"


def _inventory_keys(archive: Archive) -> DataFrame:
    return get_dataset_keys(archive.table("object_inventory"), archive.config)


def _build_full_tree(archive: Archive) -> tree.CatalogTree:
    return tree.CatalogTree.build(_inventory_keys(archive), archive.config)


def _build_tree_without_items(archive: Archive) -> tree.CatalogTree:
    return tree.CatalogTree.build(
        _inventory_keys(archive), archive.config, with_items=False
    )


def _open_seeded_store(archive: Archive, target: str | None) -> CatalogStore:
    """Open the target's catalog store, seeding it with the current published documents if it is empty."""
    store = CatalogStore(archive.spark, resolve_target(archive.spark, target))
    store.adopt(published.get_current_documents(archive.table("catalog_docs")))
    return store


def catalog_tree_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish all collections and catalogs from the inventory, and return their links."""
    archive = Archive(spark, folder)
    store = CatalogStore(spark, resolve_target(spark, target))
    catalog_jobs.build_catalogs(
        archive.config, store, inventory=archive.table("object_inventory")
    )
    return store.links(archive.config).drop("target_key")


def catalog_export(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bucket_root: str | None = None,
) -> DataFrame:
    """Build all catalogs and write each as a JSON object under its key, by default in the target's ``bucket``."""
    archive = Archive(spark, folder)
    store = CatalogStore(spark, resolve_target(spark, target))
    catalog_jobs.build_catalogs(
        archive.config, store, inventory=archive.table("object_inventory")
    )
    return export_documents(
        spark, store.target, bucket_root or f"{store.target}/bucket"
    )


def catalog_build_from_key_lists(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and publish catalogs for the datasets listed in operator-supplied key files."""
    archive = Archive(spark, folder)
    store = CatalogStore(spark, resolve_target(spark, target))
    return catalog_jobs.build_catalogs(
        archive.config, store, key_files=archive.table("key_lists")
    ).catalogs()


def catalog_update_since(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    from_date: str = LAST_FULL_RUN,
) -> DataFrame:
    """Overwrite the catalogs of datasets modified after ``from_date``, and report the dropped links."""
    archive = Archive(spark, folder)
    parse_time_argument(from_date)
    store = _open_seeded_store(archive, target)
    links_before = store.links(archive.config)
    catalog_tree = catalog_jobs.build_catalogs(
        archive.config,
        store,
        inventory=archive.table("object_inventory"),
        from_date=from_date,
    )
    return changes.update_report(
        links_before, store.links(archive.config), catalog_tree
    )


def catalog_merge_since(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    from_date: str = LAST_FULL_RUN,
) -> DataFrame:
    """Merge datasets modified after ``from_date`` into the published catalogs, preserving existing links."""
    archive = Archive(spark, folder)
    parse_time_argument(from_date)
    store = _open_seeded_store(archive, target)
    links_before = store.links(archive.config)
    catalog_tree = catalog_jobs.build_catalogs(
        archive.config,
        store,
        inventory=archive.table("object_inventory"),
        from_date=from_date,
        merge=True,
    )
    return changes.merge_report(links_before, store.links(archive.config), catalog_tree)


def catalog_repair(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rewrite only the published catalogs that omit items in the bucket or link to nonexistent items."""
    archive = Archive(spark, folder)
    store = _open_seeded_store(archive, target)
    return catalog_jobs.repair_catalogs(
        archive.table("object_inventory"), archive.config, store
    )


def catalog_purge(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    product_prefix: str = "fractional-cover/scene/v4.1.0/k9",
) -> DataFrame:
    """Delete one product's catalogs in batches, and report the removed versions and remaining catalogs."""
    archive = Archive(spark, folder)
    store = CatalogStore(spark, resolve_target(spark, target))
    store.adopt(archive.table("catalog_docs"))
    documents_before = store.document_table.read()
    batches = catalog_jobs.purge_catalogs(
        archive.table("object_inventory"), store, product_prefix
    )
    return changes.purge_report(batches, documents_before, store.document_table.read())


def product_catalog_rebuild(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    product_prefix: str = "fractional-cover/scene/v4.1.0/k7",
) -> DataFrame:
    """Purge one product's catalogs and rebuild them from the inventory, leaving other products unchanged."""
    archive = Archive(spark, folder)
    store = _open_seeded_store(archive, target)
    links_before = store.links(archive.config)
    rebuilt = catalog_jobs.rebuild_product(
        archive.table("object_inventory"), archive.config, store, product_prefix
    )
    return changes.rebuild_report(links_before, store.links(archive.config), rebuilt)


def catalog_refresh_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the catalogs of datasets referenced by queue messages, preserving links from earlier runs."""
    archive = Archive(spark, folder)
    return refresh_catalogs(
        archive.stream("queue_messages"), archive.config, resolve_target(spark, target)
    )


def catalog_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report what a full rebuild would change in the published catalogs, without publishing anything."""
    archive = Archive(spark, folder)
    links = published.get_current_links(
        archive.table("catalog_docs"), archive.config.base_url, keep_empty=True
    )
    return changes.dry_run_report(links, _build_full_tree(archive))


def catalog_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's catalog prefix for each of its product's templates."""
    archive = Archive(spark, folder)
    return tree.apply_catalog_templates(_inventory_keys(archive), archive.config)


def catalog_parent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalogs whose datasets imply conflicting parents or levels."""
    archive = Archive(spark, folder)
    return tree.find_parent_conflicts(_inventory_keys(archive), archive.config)


def catalog_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Render the STAC JSON for every mid-level and item catalog, regardless of link count."""
    archive = Archive(spark, folder)
    return rendering.catalog_documents(_build_full_tree(archive), archive.config)


def collection_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Render the STAC JSON for every collection, including its extent, optional fields and parent."""
    archive = Archive(spark, folder)
    return rendering.collection_documents(
        _build_tree_without_items(archive), archive.config
    )


def suite_catalog_links(spark: SparkSession, folder: str) -> DataFrame:
    """List the child links required in the manually maintained root and suite catalogs, and whether each exists."""
    archive = Archive(spark, folder)
    links = published.get_current_links(
        archive.table("catalog_docs"), archive.config.base_url
    )
    return rendering.suite_links(
        _build_tree_without_items(archive).catalogs(), links, archive.config
    )


def catalog_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return every link in the published catalogs, resolved to an object key."""
    archive = Archive(spark, folder)
    return published.get_current_links(
        archive.table("catalog_docs"), archive.site.base_url
    )


def catalog_document_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the first validation error and the descriptive fields of every published catalog."""
    archive = Archive(spark, folder)
    return audits.audit_documents(archive.table("catalog_docs"), archive.site.base_url)


def catalog_broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find broken links in the published catalogs."""
    archive = Archive(spark, folder)
    return audits.find_broken_links(
        archive.table("catalog_docs"),
        archive.table("object_inventory"),
        archive.site.base_url,
    )


def catalog_lost_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find links dropped when partial runs overwrote more complete catalogs."""
    archive = Archive(spark, folder)
    versions = archive.spread_table("catalog_docs")
    return audits.find_dropped_links(
        versions, archive.table("object_inventory"), archive.site.base_url
    )


def uncatalogued_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find items in the bucket that no published catalog lists, with the expected catalog for each."""
    archive = Archive(spark, folder)
    return audits.find_uncatalogued_items(
        archive.table("catalog_docs"), archive.table("object_inventory"), archive.config
    )


def catalog_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each catalog's depth from the root, if it is reachable."""
    archive = Archive(spark, folder)
    return reachability.compute_catalog_depths(
        archive.table("catalog_docs"), archive.site.base_url
    )


def catalog_subtree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the descendant catalogs and distinct items reachable from each published catalog."""
    archive = Archive(spark, folder)
    return reachability.compute_subtree_totals(
        archive.table("catalog_docs"), archive.site.base_url
    )


def catalog_parent_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each published catalog's chain of parent links ends at the root."""
    archive = Archive(spark, folder)
    return reachability.resolve_parent_chains(
        archive.table("catalog_docs"), archive.site.base_url
    )
