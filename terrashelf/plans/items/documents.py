"""STAC items: one GeoJSON feature per dataset."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.geometry import BBOX_FIELDS, boxes_intersect
from terrashelf.functions.json_text import parse_json_element
from terrashelf.functions.keys import build_href, to_item_key
from terrashelf.functions.products import parent_catalog_key, product_name, skip_reason
from terrashelf.functions.stac import build_link
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.sequences import add_row_numbers
from terrashelf.plans.items.datasets import ASSET_MEDIA_TYPE, with_bbox_and_datetime
from terrashelf.plans.items.footprints import (
    polygon,
    with_footprint,
    with_footprint_in_any_crs,
)
from terrashelf.workspace import checkpointed


def with_item_links(datasets: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Add ``item_key``, ``self_href``, ``parent_href`` and ``problem`` to validated uploads.

    ``problem`` explains why no item can be built: the converter skips the key, the key does not match
    its product's last template (``no_template``), or the document is invalid.
    """
    key, status = F.col("object_key"), F.col("status")
    resolved = compute_once(
        datasets,
        _skipped=skip_reason(key, config.products),
        _parent=parent_catalog_key(key, config.products),
    )
    failure_reason = F.when(F.col("_parent").isNull(), "no_template").when(
        status != "ok", status
    )
    return resolved.withColumns(
        {
            "item_key": to_item_key(key),
            "self_href": build_href(to_item_key(key), config.base_url),
            "parent_href": build_href("_parent", config.base_url),
            "problem": F.coalesce("_skipped", failure_reason),
        }
    ).drop("_skipped", "_parent")


def with_item_json(linked_datasets: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Add ``item_json`` and searchable summary columns to the output of ``with_item_links``."""
    return with_footprint(
        with_bbox_and_datetime(linked_datasets), corner_order=config.corner_order
    ).withColumns(
        {
            "vertex_count": F.array_size(F.flatten("footprint")),
            "outer_mean_lon": _outer_ring_mean(0),
            "outer_mean_lat": _outer_ring_mean(1),
            "asset_count": F.size("bands"),
            "item_json": F.when(F.col("problem").isNull(), _item_json(config)),
        }
    )


def convert(
    datasets: DataFrame, config: ArchiveConfig, crs_codes: DataFrame | None = None
) -> DataFrame:
    """Convert each validated upload to a STAC item, or record the ``problem`` that prevents conversion.

    If ``config.any_crs`` is set, any usable CRS is accepted, including those in ``crs_codes``.
    """
    if config.any_crs:
        datasets = with_footprint_in_any_crs(datasets, crs_codes, config.corner_order)
    return with_item_json(with_item_links(datasets, config), config)


def filter_valid_items(converted: DataFrame) -> DataFrame:
    """Return the rows whose ``problem`` is null."""
    return converted.where(F.col("problem").isNull())


def to_storage_objects(converted: DataFrame) -> DataFrame:
    """Return the storage object's ``key`` and ``text`` for each row with a non-null ``item_json``."""
    return converted.where(F.col("item_json").isNotNull()).selectExpr(
        "item_key AS key", "item_json AS text"
    )


def describe_objects(objects: DataFrame) -> DataFrame:
    """Extract the dataset ID, links and asset count from the ``content`` of published item objects."""
    item_schema = "id string, links array<struct<rel string, href string>>, assets map<string, string>"
    item = parse_json_element("item_json", item_schema)

    def get_href(rel: str) -> Column:
        return F.get(F.filter("item.links", lambda link: link["rel"] == rel), 0)[
            "href"
        ].alias(f"{rel}_href")

    parsed = compute_once(
        objects.withColumn("item_json", F.col("content").cast("string")), item=item
    )
    asset_count = F.array_size(F.map_keys("item.assets")).alias("asset_count")
    item_columns = (
        F.col("item.id").alias("dataset_id"),
        get_href("self"),
        get_href("parent"),
        asset_count,
    )
    return parsed.select(
        F.col("key").alias("item_key"), "content_type", *item_columns, "item_json"
    )


def get_conversion_failures(converted: DataFrame) -> DataFrame:
    """Return ``upload_id, object_key, reason`` for the rows with a non-null ``problem``."""
    return converted.where(F.col("problem").isNotNull()).selectExpr(
        "upload_id", "object_key", "problem AS reason"
    )


def _outer_ring_mean(axis: int) -> Column:
    return F.expr(
        f"aggregate(footprint[0], 0D, (total, point) -> total + point[{axis}]) / size(footprint[0])"
    )


def _item_json(config: ArchiveConfig) -> Column:
    properties = F.struct(
        "datetime",
        F.lit(config.contact_name).alias("provider"),
        F.lit(config.license.name).alias("license"),
        F.lit(config.license.copyright).alias("copyright"),
        "product_type",
        F.lit(config.homepage).alias("homepage"),
    )
    assets = F.transform_values(
        "bands",
        lambda _, band: F.struct(
            band["path"].alias("href"), F.lit(ASSET_MEDIA_TYPE).alias("type")
        ),
    )
    item = F.struct(
        F.col("dataset_id").alias("id"),
        F.lit("Feature").alias("type"),
        F.array(*BBOX_FIELDS).alias("bbox"),
        polygon(F.col("footprint")).alias("geometry"),
        properties.alias("properties"),
        F.array(
            build_link(F.col("self_href"), "self"),
            build_link(F.col("parent_href"), "parent"),
        ).alias("links"),
        assets.alias("assets"),
    )
    return F.to_json(item, {"ignoreNullFields": "false"})


def search_items(
    datasets: DataFrame,
    config: ArchiveConfig,
    bbox: Sequence[float],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return items that intersect ``bbox`` in the time range ``[start, end)``, ranked per product by recency."""
    search_bbox = F.struct(
        *(
            F.lit(bound).alias(name)
            for name, bound in zip(BBOX_FIELDS, bbox, strict=True)
        )
    )
    in_time_range = (F.col("center_at") >= start) & (F.col("center_at") < end)
    if "center_at" in datasets.columns:
        # Pre-filter the metadata table for predicate pushdown. Its timestamps are not yet truncated to seconds.
        in_padded_range = F.col("center_at").between(start, end + timedelta(seconds=1))
        datasets = datasets.where(
            boxes_intersect(F.struct(*BBOX_FIELDS), search_bbox) & in_padded_range
        )
    candidates = with_bbox_and_datetime(datasets).where(
        boxes_intersect(F.struct(*BBOX_FIELDS), search_bbox) & in_time_range
    )
    matches = filter_valid_items(with_item_links(candidates, config)).select(
        "item_key",
        "dataset_id",
        "self_href",
        product_name(F.col("object_key"), config.products).alias("product_name"),
        "center_at",
    )
    ranked = add_row_numbers(
        checkpointed(matches), [F.desc("center_at"), "item_key"], by=["product_name"]
    )
    return ranked.select(*matches.columns, (F.col("row_no") + 1).alias("recency"))
