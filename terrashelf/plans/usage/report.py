"""The published usage report: hits and gigabytes per image file and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.text import format_two_decimals
from terrashelf.functions.times import month_start
from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.usage.entries import explode_image_entries, with_path_attributes

BYTES_PER_GB = 1e9

# Maps report columns to CSV headers, in output order.
REPORT_HEADERS = {
    "date": "date",
    "product": "product",
    "spatial_id": "spatial_id",
    "lat": "Lat",
    "lon": "Lon",
    "hits": "hits",
    "bytes_gb": "bytes/GB",
    "folder": "folder",
}


def aggregate_entries(monthly_files: DataFrame) -> DataFrame:
    """Aggregate entries across feeds by ``month`` and ``folder``, taking maximum ``hits`` and total ``bytes``.

    Unreadable files and invalid entries pass through as separate rows with details in ``rejected``,
    so a single scan of the files produces both the report and its quarantine records.
    """
    entries = explode_image_entries(
        monthly_files.select("feed_id", "file_key", "month", "body")
    )
    rejected = F.when(
        F.col("problem").isNotNull(),
        F.struct("feed_id", "file_key", "problem", "value"),
    )
    return entries.groupBy("month", "folder", rejected.alias("rejected")).agg(
        F.max("hits").alias("hits"), F.sum("bytes").alias("bytes")
    )


def get_rejected_entries(aggregated_entries: DataFrame) -> DataFrame:
    """Return the unreadable files and invalid entries from the output of ``aggregate_entries``."""
    return aggregated_entries.where(F.col("rejected").isNotNull()).select(
        "rejected.*", "folder"
    )


def format_report_rows(aggregated_entries: DataFrame, tiles: DataFrame) -> DataFrame:
    """Format the report columns as strings. Files on a known tile use the tile's centre coordinates."""
    tile_centres = tiles.select(
        F.col("label").alias("spatial_id"),
        format_two_decimals(F.col("lat")).alias("tile_lat"),
        format_two_decimals(F.col("lon")).alias("tile_lon"),
    )
    valid_entries = with_path_attributes(
        aggregated_entries.where(F.col("rejected").isNull())
    )
    return skew_aware_join(valid_entries, tile_centres, "spatial_id").select(
        F.date_format(month_start("month"), "dd-MMMM-yyyy").alias("date"),
        "product",
        "spatial_id",
        F.coalesce("tile_lat", "lat").alias("lat"),
        F.coalesce("tile_lon", "lon").alias("lon"),
        F.col("hits").cast("string").alias("hits"),
        format_two_decimals(F.col("bytes") / BYTES_PER_GB).alias("bytes_gb"),
        "folder",
    )


def compute_control_totals(published_report: DataFrame) -> DataFrame:
    """Compute reconciliation totals per ``date`` from the report's formatted values, exactly as published."""
    return published_report.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("product").alias("product_count"),
        F.sum(F.col("hits").cast("bigint")).alias("hits"),
        F.sum(F.replace("bytes_gb", F.lit(".")).cast("bigint")).alias("gb_hundredths"),
        F.min("folder").alias("first_folder"),
        F.max("folder").alias("last_folder"),
    )
