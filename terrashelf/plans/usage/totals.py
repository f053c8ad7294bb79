"""Download totals by product and month, aggregated from ``entries.get_monthly_entries``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.download_paths import normalize_path
from terrashelf.functions.keys import is_image
from terrashelf.functions.sketches import distinct_sketch
from terrashelf.operators.joins import skew_aware_join
from terrashelf.operators.ranking import top_n_per_group
from terrashelf.plans.usage.entries import with_product

ROLLUP_LABEL = "(all)"


def sum_hits_and_bytes() -> list[Column]:
    """Return aggregate expressions that sum ``hits`` and ``bytes``."""
    return [F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes")]


def rollup_by_product(entries: DataFrame) -> DataFrame:
    """Aggregate downloads per product and month, per product, per month and overall.

    Distinct files and feeds are counted separately at each level. Entries are pre-aggregated to one
    row per file and one per feed for each month, so only those rows are exploded to the four levels.
    """
    pre_aggregated = (
        with_product(entries)
        .groupingSets(
            [("product", "month", "folder"), ("product", "month", "feed_id")],
            "product",
            "month",
            "folder",
            "feed_id",
        )
        .agg(*sum_hits_and_bytes())
    )
    exploded = pre_aggregated.withColumn(
        "product", _explode_with_rollup_label("product")
    ).withColumn("month", _explode_with_rollup_label("month"))
    is_feed = F.col("feed_id").isNotNull()
    return (
        exploded.groupBy("product", "month", "folder", "feed_id")
        .agg(*sum_hits_and_bytes())
        .groupBy("product", "month")
        .agg(
            F.sum(F.when(is_feed, F.col("hits"))).alias("hits"),
            F.sum(F.when(is_feed, F.col("bytes"))).alias("bytes"),
            F.count("folder").alias("file_count"),
            F.count("feed_id").alias("feed_count"),
        )
    )


def _explode_with_rollup_label(column: str) -> Column:
    return F.explode(F.array(column, F.lit(ROLLUP_LABEL)))


def get_top_files(entries: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` files by bytes downloaded for each product and month."""
    file_totals = with_product(
        entries.groupBy("month", "folder").agg(*sum_hits_and_bytes())
    )
    ranked = top_n_per_group(
        file_totals,
        ["product", "month"],
        [F.desc("bytes"), F.desc("hits"), F.asc("folder")],
        count,
    )
    return ranked.select("product", "month", "place", "folder", "hits", "bytes")


def estimate_distinct_files(entries: DataFrame) -> DataFrame:
    """Estimate the distinct file count per product by month, by year and overall.

    Only monthly HLL sketches are shuffled; they are unioned to cover the longer periods.
    """
    monthly_sketches = (
        with_product(entries)
        .groupBy("product", "month")
        .agg(
            F.count("*").alias("entry_count"), distinct_sketch("folder").alias("files")
        )
    )
    periods = F.array("month", F.substring("month", 1, 4), F.lit(ROLLUP_LABEL))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("product", "period")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.hll_sketch_estimate(F.hll_union_agg("files")).alias("file_estimate"),
        )
    )


def summarise_cold_storage(
    images: DataFrame, entries: DataFrame, since_month: str
) -> DataFrame:
    """Summarise, per product, the stored images last downloaded before ``since_month`` or never downloaded."""
    last_downloads = (
        entries.where(F.col("hits") > 0)
        .groupBy(F.col("folder").alias("object_key"))
        .agg(F.max(F.col("month").cast("int")).alias("last_month"))
    )
    never_downloaded = F.col("last_month").isNull()
    is_cold = never_downloaded | (F.col("last_month") < int(since_month))
    size_bytes = F.coalesce("size_bytes", F.lit(0))
    return (
        with_product(images.join(last_downloads, "object_key", "left"), "object_key")
        .groupBy("product")
        .agg(
            F.count("*").alias("image_count"),
            F.sum(size_bytes).alias("total_bytes"),
            F.count_if(is_cold).alias("cold_count"),
            F.sum(F.when(is_cold, size_bytes).otherwise(0)).alias("cold_bytes"),
            F.count_if(never_downloaded).alias("never_count"),
        )
    )


def find_unmatched_paths(entries: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return requested image paths that match no inventory key, with their download totals.

    ``stored_key`` is the inventory key, if any, that matches the normalized path (empty and ``.``
    segments removed). A match indicates a malformed link; no match indicates a dead link.
    """
    images = (
        inventory.where(is_image(F.col("object_key")))
        .select(F.col("object_key").alias("stored_key"))
        .distinct()
    )
    paths = entries.groupBy("folder").agg(
        *sum_hits_and_bytes(), F.max(F.col("month").cast("int")).alias("last_month")
    )
    unmatched = paths.join(images, F.col("folder") == F.col("stored_key"), "left_anti")
    normalized = unmatched.withColumn("meant", normalize_path(F.col("folder")))
    return skew_aware_join(
        normalized, images.withColumn("meant", F.col("stored_key")), "meant"
    ).selectExpr(
        "folder",
        "hits",
        "bytes",
        "lpad(last_month, 6, '0') AS last_month",
        "stored_key",
    )
