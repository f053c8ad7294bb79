"""Readers for bucket inventories in the formats that the object store produces."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.functions.times import format_timestamp
from terrashelf.operators.joins import skew_aware_join
from terrashelf.sources.files import read_quoted_csv
from terrashelf.sources.filesystem import escape_glob, glob_paths

MANIFEST_NAME = "manifest.json"

_INVENTORY_CSV_SCHEMA = "object_key string, version_id string, bucket string, size string, last_modified string, etag string"
_MANIFEST_SCHEMA = (
    "fileFormat string, fileSchema string, files array<struct<key: string>>"
)
# The S3 inventory report columns used here, as named in Parquet and ORC reports.
_REPORT_COLUMNS = {
    "bucket": "string",
    "key": "string",
    "version_id": "string",
    "is_latest": "boolean",
    "is_delete_marker": "boolean",
    "size": "bigint",
    "last_modified_date": "timestamp",
    "e_tag": "string",
}


def read_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Read ``object_inventory`` from a report manifest, the latest report in a folder, or plain CSV files."""
    if location.endswith(f"/{MANIFEST_NAME}"):
        return read_inventory_report(spark, location)
    # Report folders are named by timestamp, so the latest one sorts last.
    if manifest_paths := glob_paths(spark, location, f"*/{MANIFEST_NAME}"):
        return read_inventory_report(spark, manifest_paths[-1])
    return read_inventory_csv(spark, location)


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``object_inventory`` from headerless, quoted CSV files. Rows with malformed values are kept."""
    df = read_quoted_csv(spark, path, _INVENTORY_CSV_SCHEMA)
    return _fill_null_identifiers(df).selectExpr(
        "object_key",
        "version_id",
        "bucket",
        "try_cast(size AS bigint) AS size_bytes",
        "last_modified",
        "etag",
    )


def read_inventory_report(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Read ``object_inventory`` from an S3 inventory report in CSV, Parquet or ORC format.

    The manifest, ``<folder>/<time>/manifest.json``, lists the files in ``<folder>/data`` that belong
    to the report. Objects whose latest version is a delete marker are excluded. ORC timestamps have
    no time zone and are read in the executors' time zone, which must therefore be UTC for ORC reports.
    """
    manifest = spark.read.json(
        escape_glob(manifest_path), _MANIFEST_SCHEMA, multiLine=True, mode="FAILFAST"
    ).first()
    folder = manifest_path.rsplit("/", 2)[0]
    paths = [
        escape_glob(f"{folder}/data/{file.key.rpartition('/')[2]}")
        for file in manifest.files
    ]
    match manifest.fileFormat.lower():
        case "csv":
            report_df = _read_csv_report(spark, paths, manifest.fileSchema)
        case "parquet" | "orc" as file_format:
            report_df = _read_columnar_report(spark, paths, file_format)
        case unknown_format:
            raise ValueError(
                f"{manifest_path} names the unknown file format {unknown_format!r}"
            )

    is_delete_marker = F.col("is_delete_marker").try_cast("boolean").eqNullSafe(True)
    if re.search("is_?delete_?marker", manifest.fileSchema, re.IGNORECASE):
        deleted_keys_df = report_df.where(
            is_delete_marker & F.col("is_latest").try_cast("boolean")
        ).select("key")
        report_df = skew_aware_join(
            report_df.where(~is_delete_marker), deleted_keys_df, "key", "left_anti"
        )
    return _fill_null_identifiers(
        report_df.selectExpr(
            "key AS object_key",
            "version_id",
            "bucket",
            "try_cast(size AS bigint) AS size_bytes",
            "last_modified_date AS last_modified",
            "e_tag AS etag",
        )
    )


def _read_csv_report(
    spark: SparkSession, paths: list[str], file_schema: str
) -> DataFrame:
    """Read a CSV report, converting the manifest's CamelCase column names to snake_case and URL-decoding keys."""
    column_names = [
        re.sub("(?<=.)(?=[A-Z])", "_", name.strip()).lower()
        for name in file_schema.split(",")
    ]
    df = spark.read.csv(
        paths, ", ".join(f"`{name}` string" for name in column_names), escape='"'
    )
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in _REPORT_COLUMNS
        if name not in column_names
    }
    return df.withColumns(
        {**missing_columns, "key": F.coalesce(F.try_url_decode("key"), "key")}
    )


def _read_columnar_report(
    spark: SparkSession, paths: list[str], file_format: str
) -> DataFrame:
    df = spark.read.load(
        paths,
        file_format,
        ", ".join(f"{name} {dtype}" for name, dtype in _REPORT_COLUMNS.items()),
    )
    return df.withColumn("last_modified_date", format_timestamp("last_modified_date"))


def _fill_null_identifiers(df: DataFrame) -> DataFrame:
    return df.fillna("", ["object_key", "version_id", "bucket"])
