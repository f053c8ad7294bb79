"""Audit published catalogs for invalid documents and broken, dropped or missing links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.geometry import BBOX_FIELDS
from terrashelf.functions.keys import is_item, to_metadata_key
from terrashelf.functions.products import parent_catalog_key, product_name
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.joins import broadcast_if_small, skew_aware_join
from terrashelf.plans.catalogs import published
from terrashelf.workspace import checkpointed

_DESCRIPTIVE_FIELDS_SCHEMA = """
    stac_version string, id string, description string, license string,
    links array<string>, providers array<string>, extent struct<spatial: array<string>>
"""


def _is_blank(column: str) -> Column:
    return F.coalesce(column, F.lit("")) == ""


def audit_documents(versions: DataFrame, base_url: str) -> DataFrame:
    """Return each current document's first validation error (or ``ok``) and its descriptive fields."""
    parsed = published.parse_documents(
        published.get_current_documents(versions), _DESCRIPTIVE_FIELDS_SCHEMA
    )
    document = F.col("document")
    required_fields = ("stac_version", "id", "description", "links")
    spatial_extent = document["extent"]["spatial"]
    fields = F.struct(
        F.when(document.isNull(), "unreadable")
        .when(
            F.greatest(*(document[name].isNull() for name in required_fields)),
            "missing_field",
        )
        .alias("fault"),
        "document.stac_version",
        "document.id",
        "document.license",
        F.array_size("document.links").cast("bigint").alias("link_count"),
        F.array_size("document.providers").cast("bigint").alias("provider_count"),
        *(
            F.get(spatial_extent, index).try_cast("double").alias(name)
            for index, name in enumerate(BBOX_FIELDS)
        ),
    )
    links = published.explode_links(
        compute_once(parsed, fields=fields), base_url, keep_empty=True
    )
    # The documents are already partitioned by key, so this needs no further shuffle.
    link_checks = links.groupBy("catalog_key", "fields").agg(
        F.bool_or(
            F.col("link_no").isNotNull() & (_is_blank("href") | _is_blank("rel"))
        ).alias("has_bad_link"),
        F.bool_or(
            (F.col("rel") == "self") & (F.col("target_key") == F.col("catalog_key"))
        ).alias("has_self"),
    )
    link_status = (
        F.when(F.col("has_bad_link"), "bad_link")
        .when(F.col("has_self"), "ok")
        .otherwise("no_self")
    )
    status = F.coalesce("fields.fault", link_status).alias("status")
    return link_checks.select("catalog_key", status, "fields.*").drop("fault")


def find_broken_links(
    versions: DataFrame, inventory: DataFrame, base_url: str
) -> DataFrame:
    """Return parent, root, child and item links with a missing or unreadable target. External links are skipped."""
    parsed = checkpointed(
        published.parse_documents(
            published.get_current_documents(versions).select("catalog_key", "body")
        )
    )
    is_external = F.col("target_key").isNull() & ~_is_blank("href")
    links = (
        published.explode_links(parsed, base_url)
        .where(F.col("rel").isin("parent", "root", "child", "item") & ~is_external)
        .withColumn("to_item", F.col("rel") == "item")
    )
    catalogs = parsed.selectExpr(
        "false AS to_item",
        "catalog_key AS target_key",
        "document IS NOT NULL AS readable",
    )
    objects = inventory.selectExpr(
        "true AS to_item", "object_key AS target_key", "true AS readable"
    ).distinct()
    problem = (
        F.when(F.col("target_key").isNull(), "no_href")
        .when(~F.col("readable"), "unreadable_catalog")
        .when(F.col("to_item"), "no_item")
        .otherwise("no_catalog")
    )
    return (
        skew_aware_join(links, catalogs.unionByName(objects), ["to_item", "target_key"])
        .where(~F.col("readable").eqNullSafe(True))
        .select("catalog_key", "link_no", "rel", "target_key", problem.alias("problem"))
    )


def find_dropped_links(
    versions: DataFrame, inventory: DataFrame, base_url: str
) -> DataFrame:
    """Return members listed in an earlier version of a catalog but missing from its current version."""
    member_versions = (
        published.extract_document_links(versions, base_url)
        .where(published.is_member_link())
        .select("catalog_key", "target_key", *published.LATEST_WRITE_ORDER)
        .distinct()
    )
    member_history = member_versions.groupBy("catalog_key", "target_key").agg(
        F.max("written_at").alias("last_seen_at"),
        F.count("*").alias("version_count"),
        F.max_by("write_id", F.struct(*published.LATEST_WRITE_ORDER)).alias("write_id"),
    )
    current_write_ids = published.get_current_documents(versions).select("write_id")
    dropped_links = checkpointed(
        skew_aware_join(member_history, current_write_ids, "write_id", "left_anti")
    )
    # The inventory is by far the larger side, so filter it with a semi join before any other processing.
    objects = inventory.selectExpr("object_key AS target_key", "true AS is_listed")
    existing_targets = skew_aware_join(
        objects,
        broadcast_if_small(dropped_links.select("target_key")),
        "target_key",
        "left_semi",
    ).distinct()
    return skew_aware_join(dropped_links, existing_targets, "target_key").selectExpr(
        "catalog_key",
        "target_key",
        "last_seen_at",
        "version_count",
        "is_listed IS NOT NULL AS still_exists",
    )


def find_uncatalogued_items(
    versions: DataFrame, inventory: DataFrame, config: ArchiveConfig
) -> DataFrame:
    """Return items in the bucket that no current catalog lists, with their expected parent catalog."""
    stored_items = inventory.where(is_item(F.col("object_key"))).selectExpr(
        "object_key AS item_key", "false AS is_listed"
    )
    item_links = published.get_current_links(versions, config.base_url).where(
        F.col("rel") == "item"
    )
    unlisted_items = (
        stored_items.union(item_links.select("target_key", F.lit(True)))
        .groupBy("item_key")
        .agg(F.bool_or("is_listed").alias("is_listed"))
        .where(~F.col("is_listed"))
        .withColumn("dataset_key", to_metadata_key(F.col("item_key")))
    )
    dataset_key = F.col("dataset_key")
    items_with_parent = compute_once(
        unlisted_items,
        product_name=product_name(dataset_key, config.products),
        parent_key=parent_catalog_key(dataset_key, config.products),
    )
    catalogs = versions.selectExpr(
        "catalog_key AS parent_key", "true AS is_published"
    ).distinct()
    return skew_aware_join(items_with_parent, catalogs, "parent_key").selectExpr(
        "item_key",
        "product_name",
        "parent_key",
        "is_published IS NOT NULL AS parent_published",
    )
