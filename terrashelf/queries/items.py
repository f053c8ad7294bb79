"""Queries on dataset metadata and the STAC items generated from it.

Queries with a ``metadata`` option parse the folder's uploads by default. Point the option at a
target's ``dataset_metadata`` table to skip all YAML parsing and avoid a shuffle.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.functions.geometry import BBOX_FIELDS
from terrashelf.functions.keys import is_item
from terrashelf.functions.times import parse_time_argument
from terrashelf.jobs import items as item_jobs
from terrashelf.jobs import publishing, withdrawal
from terrashelf.plans.catalogs.published import get_current_documents
from terrashelf.plans.grids import grid_tiles
from terrashelf.plans.inventory.objects import (
    get_current_images,
    current_objects,
    get_item_keys,
)
from terrashelf.plans.items import datasets, documents, footprints, quality
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.item_store import ItemStore
from terrashelf.sources.archive import Archive
from terrashelf.sources.locations import read_location, create_upload_source
from terrashelf.sources.objects import get_objects, list_keys
from terrashelf.streaming import bursts, conversion
from terrashelf.workspace import resolve_target


def _load_current_datasets(
    spark: SparkSession, folder: str, metadata: str | None
) -> DataFrame:
    location = metadata or Archive(spark, folder).path("dataset_docs")
    return datasets.get_current_datasets(read_location(spark, "dataset_docs", location))


def _load_valid_datasets(
    spark: SparkSession, folder: str, metadata: str | None
) -> DataFrame:
    return _load_current_datasets(spark, folder, metadata).where(
        F.col("status") == "ok"
    )


def dataset_metadata_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Parse every metadata upload once into a typed table, and return its scalar columns."""
    uploads = Archive(spark, folder).spread_table("dataset_docs")
    return item_jobs.build_metadata_table(
        uploads, resolve_target(spark, target)
    ).select(
        "upload_id",
        "object_key",
        "parsed",
        "dataset_id",
        "product_type",
        "platform",
        "instrument",
        "file_format",
        "spatial_reference",
        "created_at",
        "center_at",
        "band_count",
        "source_count",
    )


def dataset_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report each metadata upload's first validation error and whether it is the current version of its key."""
    return datasets.validation_report(
        Archive(spark, folder).spread_table("dataset_docs")
    )


def item_bbox_datetime(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Return the bounding box and timezone-aware centre time of each valid dataset."""
    datasets_with_bbox = datasets.with_bbox_and_datetime(
        _load_valid_datasets(spark, folder, metadata)
    )
    return datasets_with_bbox.select(
        "object_key", *BBOX_FIELDS, "datetime", "center_at"
    )


def item_footprints(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Return the footprint vertices of each valid dataset as longitude and latitude."""
    return footprints.footprint_points(_load_valid_datasets(spark, folder, metadata))


def item_footprints_any_crs(spark: SparkSession, folder: str) -> DataFrame:
    """Convert archive and partner footprints in any CRS to GeoJSON, reporting the reason for each failure."""
    archive = Archive(spark, folder)
    current = datasets.get_current_datasets(
        archive.table("dataset_docs"), archive.table_if_any("partner_docs")
    )
    return footprints.footprints_in_any_crs(current, archive.table_if_any("crs_codes"))


def item_assets(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Return the bands of each valid dataset as item assets, with their image keys."""
    assets = datasets.assets(_load_valid_datasets(spark, folder, metadata))
    return assets.select("object_key", "band", "href", "media_type", "asset_key")


def item_documents(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Convert all current metadata to STAC items in one batch."""
    archive = Archive(spark, folder)
    converted = item_jobs.convert_all(
        archive.table("dataset_docs"), archive.config, resolve_target(spark, target)
    )
    return documents.filter_valid_items(converted).select(
        "item_key", "dataset_id", "self_href", "parent_href", "item_json"
    )


def item_conversion_any_crs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Convert current archive and partner metadata in any CRS to items, and report each outcome."""
    archive = Archive(spark, folder)
    target = resolve_target(spark, target)
    uploads, partner_uploads, crs_codes = map(
        archive.table, ("dataset_docs", "partner_docs", "crs_codes")
    )
    converted = item_jobs.convert_all(
        uploads,
        replace(archive.config, any_crs=True),
        target,
        partner_uploads,
        crs_codes,
    )
    columns = (
        "item_key",
        "dataset_id",
        "parent_href",
        "vertex_count",
        "outer_mean_lon",
        "outer_mean_lat",
        "item_json",
    )
    outcome = F.coalesce("problem", F.lit("written"))
    return converted.where(~outcome.isin("not_yaml", "no_product")).select(
        "object_key",
        outcome.alias("outcome"),
        *(F.when(outcome == "written", F.col(name)).alias(name) for name in columns),
    )


def _create_converter(
    archive: Archive, target: str | None, **options: bool | str
) -> conversion.Converter:
    store = ItemStore(archive.spark, resolve_target(archive.spark, target))
    uploads = create_upload_source(archive.spark, archive.path("dataset_docs"))
    return conversion.Converter(store, uploads, archive.config, **options)


def _convert_queue(
    archive: Archive, target: str | None, **options: bool | str
) -> conversion.Converter:
    converter = _create_converter(archive, target, **options)
    converter.run(archive.stream("queue_messages"))
    return converter


def item_conversion_stream(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    all_records: bool = False,
) -> DataFrame:
    """Convert each queued dataset, keeping one current item per key."""
    items = _convert_queue(
        Archive(spark, folder), target, all_records=all_records
    ).store.items.read()
    return items.drop(
        "object_key", "uploaded_at", "item_json", "problem", "from_partner"
    )


def item_publish_stream(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bucket_root: str | None = None,
) -> DataFrame:
    """Publish items for queued datasets to a bucket, by default the target's ``bucket``, and read them back."""
    target = resolve_target(spark, target)
    root = bucket_root or f"{target}/bucket"
    _convert_queue(Archive(spark, folder), target, bucket_root=root)
    published_keys = list_keys(spark, root).where(is_item(F.col("key")))
    return documents.describe_objects(
        get_objects(published_keys, "key", root, with_type=True)
    )


def dead_letter_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Convert queued datasets, and return the dead-lettered deliveries with their failure reasons."""
    dead_letters = _convert_queue(
        Archive(spark, folder), target
    ).store.dead_letters.read()
    return dead_letters.select(
        "delivery_id", "message_id", "object_key", "reason", "exhausted"
    )


def dead_letter_redrive(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Convert queued datasets, then retry the failed keys both as received and URL-decoded."""
    return publishing.redrive_dead_letters(
        _convert_queue(Archive(spark, folder), target)
    )


def item_upsert_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert items from the upload stream; late or invalid uploads never overwrite valid items."""
    archive = Archive(spark, folder)
    items = conversion.convert_uploads(
        archive.stream("dataset_docs"), archive.config, resolve_target(spark, target)
    )
    return items.select(
        "item_key",
        "upload_id",
        "uploaded_at",
        "dataset_id",
        "datetime",
        "west",
        "asset_count",
        "version_count",
    )


def item_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_id: str = "backfill",
) -> DataFrame:
    """Replay and convert the datasets whose items are missing or stale."""
    archive = Archive(spark, folder)
    return publishing.backfill_items(
        archive.table("object_inventory"), _create_converter(archive, target), run_id
    )


def archive_publish_all(
    spark: SparkSession, folder: str, target: str | None = None, run_id: str = "publish"
) -> DataFrame:
    """Publish all items and catalogs from scratch, and reconcile them by product."""
    archive = Archive(spark, folder)
    return publishing.publish_archive(
        archive.table("object_inventory"), _create_converter(archive, target), run_id
    )


def item_withdrawal(
    spark: SparkSession, folder: str, target: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Unlink the items of deleted datasets from all published catalogs, then withdraw them in batches of 1000."""
    archive = Archive(spark, folder)
    target = resolve_target(spark, target)
    inventory = archive.table("object_inventory")
    item_store = ItemStore(spark, target)
    catalog_store = CatalogStore(spark, target)
    item_store.adopt(get_item_keys(inventory))
    catalog_store.adopt(get_current_documents(archive.table("catalog_docs")))
    return withdrawal.withdraw_items(
        inventory, archive.site, item_store, catalog_store, dry_run
    )


def item_search(
    spark: SparkSession,
    folder: str,
    box: Sequence[float] = (144.8, -30.5, 146.0, -28.9),
    start: str = "2010-01-01T00:00:00Z",
    end: str = "2020-01-01T00:00:00Z",
    metadata: str | None = None,
) -> DataFrame:
    """Search items by bounding box (west, south, east, north) and time range, latest first per product."""
    config = Archive(spark, folder).config
    time_range = parse_time_argument(start), parse_time_argument(end)
    return documents.search_items(
        _load_valid_datasets(spark, folder, metadata), config, box, *time_range
    )


def bbox_footprint_mismatches(
    spark: SparkSession,
    folder: str,
    tolerance: float = 0.1,
    metadata: str | None = None,
) -> DataFrame:
    """Find datasets whose declared bounding box does not contain their footprint."""
    return footprints.box_mismatches(
        _load_valid_datasets(spark, folder, metadata), tolerance
    )


def footprint_grid_cover(
    spark: SparkSession, folder: str, grid: str = "mgrs", metadata: str | None = None
) -> DataFrame:
    """Return the grid tiles that intersect each dataset's footprint."""
    tiles = grid_tiles(Archive(spark, folder).table("grid_features"))
    return footprints.grid_cover(
        _load_valid_datasets(spark, folder, metadata),
        tiles.where(tiles["source"] == grid),
    )


def duplicate_dataset_ids(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Find dataset IDs used by multiple metadata files, which would produce duplicate item IDs."""
    return quality.find_duplicate_ids(_load_valid_datasets(spark, folder, metadata))


def dataset_lineage(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Trace each dataset's upstream lineage to assess the impact of a bad input."""
    return quality.compute_lineage(_load_valid_datasets(spark, folder, metadata))


def missing_assets(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Find band images that are referenced in metadata but are empty or missing from the bucket."""
    objects = current_objects(Archive(spark, folder).table("object_inventory"))
    return quality.missing_assets(
        _load_valid_datasets(spark, folder, metadata), objects
    )


def orphan_images(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Find images in the bucket that no dataset metadata references, so no item will link to them."""
    archive = Archive(spark, folder)
    images = get_current_images(archive.table("object_inventory"))
    return quality.find_orphan_images(
        _load_current_datasets(spark, folder, metadata), images, archive.config
    )


def collection_observed_extents(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Compare each product's configured spatial and temporal extent with the extent of its datasets."""
    return quality.compute_observed_extents(
        _load_valid_datasets(spark, folder, metadata), Archive(spark, folder).config
    )


def catalog_time_coverage(
    spark: SparkSession, folder: str, metadata: str | None = None
) -> DataFrame:
    """Compute the time span and the longest gap between acquisitions for each item catalog."""
    return quality.compute_time_coverage(
        _load_valid_datasets(spark, folder, metadata), Archive(spark, folder).config
    )


def upload_burst_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track upload bursts per product; a product's catalogs are safe to rebuild when a burst ends."""
    archive = Archive(spark, folder)
    return bursts.track_bursts(
        archive.stream("dataset_docs"), archive.config, resolve_target(spark, target)
    )
