"""Download statistics joined with dataset metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.times import utc_date
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.ranking import top_n_per_group
from terrashelf.plans.items.datasets import assets, with_bbox_and_datetime
from terrashelf.plans.usage.totals import sum_hits_and_bytes


def aggregate_usage_by_band_and_year(
    entries: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Aggregate downloads by product type, band and acquisition year.

    An image referenced by multiple bands is attributed to the first, ordered by dataset key and then band.
    """
    datasets_with_year = compute_once(
        with_bbox_and_datetime(datasets), year=F.year(utc_date("center_at"))
    )
    asset_refs = assets(datasets_with_year).select(
        F.col("asset_key").alias("folder"), "object_key", "band", "product_type", "year"
    )
    deduplicated_refs = top_n_per_group(
        asset_refs, ["folder"], [F.asc("object_key"), F.asc("band")], 1
    )
    file_totals = entries.groupBy("folder").agg(
        *sum_hits_and_bytes(), F.max(F.col("month").cast("int")).alias("last_month")
    )
    return (
        file_totals.join(deduplicated_refs, "folder")
        .groupBy("product_type", "band", "year")
        .agg(
            *sum_hits_and_bytes(),
            F.count_distinct("object_key").alias("dataset_count"),
            F.lpad(F.max("last_month").cast("string"), 6, "0").alias("last_month"),
        )
    )
