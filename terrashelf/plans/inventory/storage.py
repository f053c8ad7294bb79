"""Storage usage reports for the bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions import keys
from terrashelf.functions.products import product_label, product_name
from terrashelf.functions.sketches import distinct_sketch
from terrashelf.operators.evaluation import compute_once
from terrashelf.plans.inventory.objects import get_current_images, current_objects

_TILE_FOLDER_PATTERN = r"(?s)\A(?:.*?/)??x_[^/]*/y_[^/]*(?=/)"
# The relative rank error of a size quantile is at most 1 / _SIZE_ACCURACY.
_SIZE_ACCURACY = 1000


def aggregate_storage_by_folder(inventory: DataFrame) -> DataFrame:
    """Return total objects, metadata files and bytes under every folder, including the bucket root.

    Objects are pre-aggregated by their own folder, and only those totals are rolled up to its ancestors.
    """
    key = F.col("object_key")
    leaf_totals = (
        current_objects(inventory)
        .groupBy(keys.folder_with_slash(key).alias("leaf"))
        .agg(
            F.count("*").alias("object_count"),
            F.count_if(keys.is_metadata(key)).alias("yaml_count"),
            F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
            F.max("modified_at").alias("newest_at"),
        )
    )
    depths = F.explode(F.sequence(F.lit(0), keys.slash_count(F.col("leaf"))))
    folder = F.expr("if(depth = 0, '', substring_index(leaf, '/', depth) || '/')")
    return (
        leaf_totals.withColumn("depth", depths)
        .groupBy(folder.alias("folder"), "depth")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("object_count", "yaml_count", "total_bytes")
            ),
            F.max("newest_at").alias("newest_at"),
        )
    )


def find_duplicate_images(inventory: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Find groups of images with the same ETag and size, and the bytes used by the redundant copies."""
    images = get_current_images(inventory).where(
        F.col("etag").isNotNull() & (F.col("size_bytes") > 0)
    )
    groups = images.groupBy("etag", "size_bytes").agg(
        F.count("*").alias("object_count"),
        F.min("object_key").alias("first_key"),
        # The set is bounded by the number of products, and avoids the second shuffle of a distinct count.
        F.size(F.collect_set(product_name(F.col("object_key"), config.products)))
        .cast("bigint")
        .alias("product_count"),
    )
    return groups.where(F.col("object_count") > 1).selectExpr(
        "etag",
        "size_bytes",
        "object_count",
        "first_key",
        "size_bytes * (object_count - 1) AS spare_bytes",
        "product_count",
    )


def profile_inventory(inventory: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Count rows per product and file type, and estimate distinct keys and size quantiles using sketches."""
    key = F.col("object_key")
    file_type = (
        F.when(keys.is_image(key), "image")
        .when(keys.is_metadata(key), "metadata")
        .when(keys.is_item(key), "item")
        .when(keys.is_catalog(key), "catalog")
        .otherwise("other")
    )
    return (
        inventory.groupBy(
            product_label(key, config.products).alias("product_name"),
            file_type.alias("kind"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(distinct_sketch(key)).alias("key_estimate"),
            F.percentile_approx("size_bytes", [0.5, 0.99], _SIZE_ACCURACY).alias(
                "sizes"
            ),
        )
        .withColumns({"p50_bytes": F.get("sizes", 0), "p99_bytes": F.get("sizes", 1)})
        .drop("sizes")
    )


def find_heavy_hitter_tiles(
    inventory: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find tile folders that account for at least ``1 / share_denominator`` of all rows in tile folders.

    The grid bounds the number of tile folders, so each task's counters are as small as a sketch
    would be, and ``row_estimate`` is exact.
    """
    with_tile_folder = compute_once(
        inventory, tile_folder=F.regexp_extract("object_key", _TILE_FOLDER_PATTERN, 0)
    )
    counts = (
        with_tile_folder.where(F.col("tile_folder") != "")
        .groupBy("tile_folder")
        .agg(F.count("*").alias("row_estimate"))
    )
    return counts.where(
        F.col("row_estimate") * share_denominator
        >= counts.select(F.sum("row_estimate")).scalar()
    )
