"""Download usage queries."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.functions.times import parse_time_argument
from terrashelf.jobs import usage_report
from terrashelf.plans.grids import grid_tiles
from terrashelf.plans.inventory.objects import get_current_images
from terrashelf.plans.items.datasets import get_valid_datasets
from terrashelf.plans.usage import (
    bands,
    entries,
    fetches,
    places,
    report,
    totals,
    trends,
)
from terrashelf.sources.archive import Archive
from terrashelf.streaming import landing
from terrashelf.workspace import checkpointed, resolve_target


def usage_report_publish(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the CSV report of hits and gigabytes per image file and closed month, and read it back."""
    archive = Archive(spark, folder)
    return usage_report.publish_usage_report(
        spark,
        archive.path("usage_files"),
        archive.path("grid_features"),
        resolve_target(spark, target),
    )


def usage_report_release(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cut_offs: Sequence[str] = ("2020-10-01T00:00:00Z",),
) -> DataFrame:
    """Release the report to a fixed path as of each cutoff, then in full, and return monthly totals per release."""
    archive = Archive(spark, folder)
    target = resolve_target(spark, target)
    files = archive.table("usage_files")
    run_inputs = [
        *(
            files.where(F.col("landed_at") < parse_time_argument(cut_off))
            for cut_off in cut_offs
        ),
        files,
    ]

    def compute_run_totals(run_no: int, report_df: DataFrame) -> DataFrame:
        return report.compute_control_totals(report_df).select(
            F.lit(run_no).alias("run_no"), "*"
        )

    control_totals = compute_run_totals(
        0,
        spark.range(0).select(
            *(F.lit("0").alias(name) for name in report.REPORT_HEADERS)
        ),
    )
    for run_no, landed_files in enumerate(run_inputs, 1):
        with suppress(usage_report.NoCompleteMonthError):
            report_df = usage_report.release_usage_report(
                landed_files, archive.table("grid_features"), target
            )
            control_totals = control_totals.union(
                checkpointed(compute_run_totals(run_no, report_df))
            )
    return control_totals


def usage_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits and bytes for each image in each monthly statistics file."""
    return entries.get_monthly_entries(
        Archive(spark, folder).spread_table("usage_files")
    )


def usage_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each landed statistics file is readable and included in the usage report."""
    archive = Archive(spark, folder)
    _, open_month = entries.get_month_range(archive.table("usage_files"))
    return entries.audit_files(archive.spread_table("usage_files"), open_month)


def _load_requested_paths(spark: SparkSession, folder: str) -> DataFrame:
    return entries.with_path_attributes(
        usage_entries(spark, folder).select("folder").distinct()
    )


def usage_path_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the product and tile from each requested image path."""
    return _load_requested_paths(spark, folder).select(
        "folder", "product", "spatial_id"
    )


def usage_path_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the latitude and longitude from the name of each requested coastal image."""
    return _load_requested_paths(spark, folder).select("folder", "lat", "lon")


def grid_tile_centroids(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the centroid for each tile label in the grids. Later features override earlier ones."""
    features = Archive(spark, folder).table("grid_features")
    return usage_report.merge_grids(features, resolve_target(spark, target)).drop(
        "ring"
    )


def usage_product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up downloads by product and month, with subtotals and a grand total."""
    return totals.rollup_by_product(usage_entries(spark, folder))


def usage_top_files(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top images by bytes downloaded, per product and month."""
    return totals.get_top_files(usage_entries(spark, folder), count)


def usage_distinct_files_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct images downloaded per product, by month, by year and overall."""
    return totals.estimate_distinct_files(usage_entries(spark, folder))


def _load_closed_month_entries(archive: Archive, open_month: str | None) -> DataFrame:
    return entries.get_monthly_entries(
        entries.filter_closed_month_files(
            archive.spread_table("usage_files"), open_month
        )
    )


def usage_product_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return downloads per product and closed month, with the change, moving average and running total."""
    archive = Archive(spark, folder)
    first_month, open_month = entries.get_month_range(archive.table("usage_files"))
    return trends.compute_product_trend(
        _load_closed_month_entries(archive, open_month),
        trends.list_closed_months(first_month, open_month),
    )


def usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a three-month forecast of hits per product, alongside actuals for the latest closed months."""
    return trends.forecast_usage(usage_product_trend(spark, folder))


def usage_tile_map(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly downloads per grid tile, with its centroid and top product."""
    return places.aggregate_usage_by_tile(
        usage_entries(spark, folder),
        grid_tiles(Archive(spark, folder).table("grid_features")),
    )


def usage_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Group each month's adjacent high-traffic tiles into regions."""
    return places.group_adjacent_tiles(
        places.find_high_traffic_tiles(usage_entries(spark, folder))
    )


def tile_demand_clusters(
    spark: SparkSession, folder: str, cluster_count: int = 4
) -> DataFrame:
    """Cluster grid tiles by the quarterly distribution of their downloads."""
    archive = Archive(spark, folder)
    _, open_month = entries.get_month_range(archive.table("usage_files"))
    tiles = grid_tiles(archive.table("grid_features"))
    return places.cluster_profiles(
        places.build_seasonal_profiles(
            _load_closed_month_entries(archive, open_month), tiles
        ),
        cluster_count,
    )


def usage_by_band_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate downloads by band and acquisition year."""
    datasets = get_valid_datasets(Archive(spark, folder).table("dataset_docs"))
    return bands.aggregate_usage_by_band_and_year(
        usage_entries(spark, folder), datasets
    )


def cold_storage_by_product(
    spark: SparkSession, folder: str, since_month: str = "202007"
) -> DataFrame:
    """Summarise how much of each product's imagery has not been downloaded since ``since_month``."""
    images = get_current_images(Archive(spark, folder).table("object_inventory"))
    return totals.summarise_cold_storage(
        images, usage_entries(spark, folder), since_month
    )


def usage_unknown_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find requested image paths with no matching object, to identify broken and malformed links."""
    return totals.find_unmatched_paths(
        usage_entries(spark, folder), Archive(spark, folder).table("object_inventory")
    )


def stats_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise whether each feed's statistics were fetched in each week and month."""
    return fetches.summarise_fetches(Archive(spark, folder).table("stats_fetches"))


def stats_landing_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert fetched statistics under their period keys, keeping the latest fetch of each file."""
    archive = Archive(spark, folder)
    landed_files = landing.ingest_fetches(
        archive.stream("stats_fetches"),
        resolve_target(spark, target),
        archive.table("usage_files"),
    )
    return landed_files.drop("period_kind", "period")


def usage_totals_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update weekly and monthly totals per product as fetched files replace earlier versions."""
    archive = Archive(spark, folder)
    return landing.track_usage_totals(
        archive.stream("stats_fetches"),
        resolve_target(spark, target),
        archive.table("usage_files"),
    )
