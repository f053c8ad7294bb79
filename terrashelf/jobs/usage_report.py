"""Publish the usage report."""

from pyspark.sql import DataFrame, SparkSession

from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.plans import grids
from terrashelf.plans.usage import entries, report
from terrashelf.sinks.files import quarantine, read_csv, publish_csv
from terrashelf.sources.locations import read_location
from terrashelf.workspace import checkpointed, run_concurrently

REPORT = "usage_report"
# Path, relative to the target, where external consumers read the latest report.
REPORT_PATH = "s3-csv/data.csv"


class NoCompleteMonthError(ValueError):
    """Raised when the statistics cover fewer than two months, since the latest month is still open."""


def publish_usage_report(
    spark: SparkSession, stats_location: str, grid_location: str, target: str
) -> DataFrame:
    """Read the statistics and grids from their locations and run ``release_usage_report``."""
    files = read_location(spark, "usage_files", stats_location)
    return release_usage_report(
        files, read_location(spark, "grid_features", grid_location), target
    )


def release_usage_report(
    files: DataFrame, features: DataFrame, target: str
) -> DataFrame:
    """Overwrite ``REPORT_PATH`` in ``target`` with a CSV of all complete months and read it back.

    Unreadable files, invalid entries and invalid grid features are quarantined. With fewer than
    two months of data no month is complete, and the job fails before writing anything.
    """
    spark = files.sparkSession
    first_month, latest_month = entries.get_month_range(files)
    if first_month == latest_month:
        raise NoCompleteMonthError(
            "the statistics hold fewer than two months, so none is finished yet"
        )

    aggregates = checkpointed(
        report.aggregate_entries(
            entries.filter_closed_month_files(
                repartition_small_scan(files), latest_month
            )
        )
    )
    report_rows = report.format_report_rows(aggregates, grids.grid_tiles(features))
    run_concurrently(
        spark,
        lambda: publish_csv(
            report_rows.withColumnsRenamed(report.REPORT_HEADERS),
            target,
            REPORT,
            REPORT_PATH,
        ),
        lambda: quarantine(
            report.get_rejected_entries(aggregates), target, "usage_entries"
        ),
        lambda: quarantine(grids.unusable_features(features), target, "grid_features"),
    )
    return read_csv(
        spark, f"{target}/{REPORT_PATH}", list(report.REPORT_HEADERS.values())
    ).toDF(*report.REPORT_HEADERS)


def merge_grids(features: DataFrame, target: str) -> DataFrame:
    """The merged tiles of the grids. Features without a label or a ring are quarantined."""
    quarantine(grids.unusable_features(features), target, "grid_features")
    return grids.grid_tiles(features)
