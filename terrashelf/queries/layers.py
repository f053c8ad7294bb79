"""Queries on the freshness of map service layers."""

from pyspark.sql import DataFrame, SparkSession

from terrashelf.jobs.layers import report_freshness
from terrashelf.plans.items.datasets import validated_uploads
from terrashelf.plans.operations import layers
from terrashelf.sources.archive import Archive
from terrashelf.streaming.layer_alerts import track_layer_alerts
from terrashelf.workspace import resolve_target


def layer_freshness_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Report the latest date and age of every nested layer in each service snapshot."""
    snapshots = Archive(spark, folder).spread_table("capability_docs")
    return report_freshness(snapshots, resolve_target(spark, target)).drop("fetched_at")


def realtime_layer_freshness(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Report the latest date and age of the layers in each snapshot's near-real-time group."""
    snapshots = Archive(spark, folder).spread_table("capability_docs")
    return report_freshness(
        snapshots, resolve_target(spark, target), realtime_only=True
    )


def layer_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the dates that the services currently advertise."""
    return layers.find_date_gaps(Archive(spark, folder).table("capability_docs"))


def layer_archive_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how far each product's layer lagged behind the archive's data at snapshot time."""
    archive = Archive(spark, folder)
    freshness = layers.compute_freshness(
        layers.parse_snapshots(archive.spread_table("capability_docs"))
    )
    return layers.compute_archive_lag(
        freshness,
        validated_uploads(archive.spread_table("dataset_docs")),
        archive.config,
    )


def layer_alert_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Raise an alert when a near-real-time layer goes stale, and clear it when it recovers."""
    return track_layer_alerts(
        Archive(spark, folder).stream("capability_docs"), resolve_target(spark, target)
    )
