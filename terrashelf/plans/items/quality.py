"""Data quality checks across datasets and against the configuration and the bucket.

Unless noted otherwise, these functions take the output of ``datasets.get_valid_datasets``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.products import (
    parent_catalog_key,
    product_details,
    product_list,
    product_name,
)
from terrashelf.functions.times import parse_timestamp, utc_date
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.graphs import compute_shortest_distances
from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.items.datasets import (
    UPLOAD_ORDER_COLUMNS,
    assets,
    with_bbox_and_datetime,
)
from terrashelf.workspace import checkpointed


def find_duplicate_ids(datasets: DataFrame) -> DataFrame:
    """Return the IDs shared by multiple datasets, with the first and last object key uploaded for each."""
    upload_order = F.struct(*UPLOAD_ORDER_COLUMNS)
    return (
        datasets.groupBy("dataset_id")
        .agg(
            F.count("*").alias("key_count"),
            F.count_distinct("product_type").alias("type_count"),
            F.min_by("object_key", upload_order).alias("first_key"),
            F.max_by("object_key", upload_order).alias("last_key"),
        )
        .where(F.col("key_count") > 1)
    )


def compute_lineage(datasets: DataFrame) -> DataFrame:
    """Return each dataset ID's ancestors, their shortest distance, and whether each is a known dataset."""
    sources = checkpointed(
        datasets.select("dataset_id", F.map_values("sources").alias("source_ids"))
    )
    edges = sources.select(
        F.col("dataset_id").alias("src"), F.explode("source_ids").alias("dst")
    )
    known_ids = sources.select(
        F.col("dataset_id").alias("dst"), F.lit(True).alias("carried")
    ).distinct()
    return skew_aware_join(
        compute_shortest_distances(edges), known_ids, "dst"
    ).selectExpr(
        "src AS dataset_id",
        "dst AS ancestor_id",
        "distance",
        "carried IS NOT NULL AS known",
    )


def missing_assets(datasets: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the band images that are missing or empty in ``objects``, the current bucket inventory."""
    stored_objects = objects.selectExpr(
        "object_key AS asset_key", "size_bytes <=> 0 AS is_empty"
    )
    expected_assets = assets(datasets).where(F.col("asset_key").isNotNull())
    problem = F.when(F.col("is_empty").isNull(), "absent").when(
        F.col("is_empty"), "empty"
    )
    return (
        skew_aware_join(expected_assets, stored_objects, "asset_key")
        .select(
            "object_key", "band", "asset_key", problem.alias("problem"), "band_count"
        )
        .where(F.col("problem").isNotNull())
        # Each window partition is bounded by the number of bands in one document.
        .withColumn(
            "problem_count", F.count("*").over(Window.partitionBy("object_key"))
        )
    )


def find_orphan_images(
    datasets: DataFrame, images: DataFrame, config: ArchiveConfig
) -> DataFrame:
    """Return the current ``images`` not referenced by a band of any current upload, valid or invalid."""
    referenced_keys = (
        assets(datasets).select(F.col("asset_key").alias("object_key")).distinct()
    )
    product = product_name(F.col("object_key"), config.products).alias("product_name")
    return images.join(referenced_keys, "object_key", "left_anti").select(
        "object_key", product, "size_bytes", "modified_at"
    )


def compute_observed_extents(datasets: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Compute each product's observed extent and count the datasets outside its configured extent."""
    enriched = compute_once(
        with_bbox_and_datetime(datasets),
        product=product_details(F.col("object_key"), config.products),
    )
    west, south, east, north = (
        F.get("product.extent.spatial", index) for index in range(4)
    )
    start, end = (
        parse_timestamp(F.get("product.extent.temporal", index)) for index in range(2)
    )
    below_min_bounds = (F.col("west") < west) | (F.col("south") < south)
    above_max_bounds = (F.col("east") > east) | (F.col("north") > north)
    observed_extents = enriched.groupBy(F.col("product.ord").alias("ord")).agg(
        F.count("*").alias("dataset_count"),
        F.min("west").alias("west"),
        F.min("south").alias("south"),
        F.max("east").alias("east"),
        F.max("north").alias("north"),
        F.min("center_at").alias("first_at"),
        F.max("center_at").alias("last_at"),
        F.count_if(below_min_bounds | above_max_bounds).alias("outside_space"),
        F.count_if((F.col("center_at") < start) | (F.col("center_at") > end)).alias(
            "outside_time"
        ),
    )
    products = datasets.sparkSession.range(1, numPartitions=1).select(
        F.inline(product_list(config.products))
    )
    return (
        products.select("ord", F.col("name").alias("product_name"))
        .join(observed_extents, "ord", "left")
        .fillna(0, ["dataset_count", "outside_space", "outside_time"])
    )


def compute_time_coverage(datasets: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Compute each item catalog's acquisition date range and longest gap between consecutive dates."""
    enriched = compute_once(
        with_bbox_and_datetime(datasets),
        parent_key=parent_catalog_key(F.col("object_key"), config.products),
    )
    daily_counts = (
        enriched.where(F.col("parent_key").isNotNull())
        .groupBy("parent_key", utc_date("center_at").alias("day"))
        .agg(F.count("*").alias("datasets"))
        # Each window partition has only one row per day, regardless of catalog size.
        .withColumn(
            "gap",
            F.datediff(
                F.lead("day").over(Window.partitionBy("parent_key").orderBy("day")),
                "day",
            ),
        )
    )
    longest_gap_order = F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), "day"))
    return daily_counts.groupBy("parent_key").agg(
        F.sum("datasets").alias("dataset_count"),
        F.count("*").alias("day_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").alias("longest_gap_days"),
        F.min_by("day", longest_gap_order).alias("gap_start"),
    )
