"""Read a table from a job's input location, which may be Parquet, raw files or another job's output."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terrashelf.config import ArchiveConfig
from terrashelf.functions.times import format_timestamp
from terrashelf.sinks.stats_store import LANDED_STATS, StatsStore
from terrashelf.sources import files
from terrashelf.sources.archive import Archive, read_config_file
from terrashelf.sources.filesystem import glob_paths, qualify_path
from terrashelf.sources.inventory import read_inventory
from terrashelf.sources.tables import read_output, read_table, stream_table
from terrashelf.sources.uploads import UploadBucket, UploadSource, UploadTable

# Table names of the parsed uploads and the loaded inventory within a target folder.
METADATA_TABLE = "dataset_metadata"
OBJECT_TABLE = "current_objects"


def _read_grid_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<source>.geojson`` files in name order. Later files override earlier ones."""
    paths = glob_paths(spark, folder, "*.geojson")
    if not paths:
        raise ValueError(f"{folder} holds no .geojson files")
    return files.read_grid_files(
        spark,
        {path.rpartition("/")[2].removesuffix(".geojson"): path for path in paths},
    )


def _read_landed_stats(spark: SparkSession, path: str) -> DataFrame:
    landed_df = StatsStore(spark, path.removesuffix(f"/{LANDED_STATS}")).files.read()
    return landed_df.select("feed_id", "file_key", "landed_at", "body")


def _read_object_table(spark: SparkSession, path: str) -> DataFrame:
    objects_df = read_output(spark, path)
    return objects_df.withColumn("last_modified", format_timestamp("modified_at")).drop(
        "modified_at", "version_count"
    )


# Readers for job outputs that can substitute for an input table, keyed by (table name, output name).
SUBSTITUTE_TABLE_READERS: dict[
    tuple[str, str], Callable[[SparkSession, str], DataFrame]
] = {
    ("dataset_docs", METADATA_TABLE): read_output,
    ("object_inventory", OBJECT_TABLE): _read_object_table,
    ("usage_files", LANDED_STATS): _read_landed_stats,
}
RAW_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "usage_files": files.read_stats_files,
    "grid_features": _read_grid_folder,
    "object_inventory": read_inventory,
    "dataset_docs": files.read_dataset_files,
    "catalog_docs": files.read_catalog_files,
    "queue_messages": files.read_queue_events,
    "function_logs": files.read_log_files,
    "capability_docs": files.read_capability_files,
}
RAW_STREAM_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "usage_files": partial(files.read_stats_files, streaming=True),
    "queue_messages": partial(files.read_queue_events, streaming=True),
}


def _is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _basename(location: str) -> str:
    return location.rstrip("/").rpartition("/")[2]


def read_location(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read a table from a substitute job output, Parquet (if ``location`` ends in ``.parquet``) or raw files."""
    if substitute_reader := SUBSTITUTE_TABLE_READERS.get((table, _basename(location))):
        return substitute_reader(spark, qualify_path(spark, location))
    if _is_parquet(location) or table not in RAW_READERS:
        return read_table(spark, table, location)
    return RAW_READERS[table](spark, location)


def stream_location(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read a table as a stream of incoming files. This is the streaming counterpart of ``read_location``."""
    if _is_parquet(location) or table not in RAW_STREAM_READERS:
        return stream_table(spark, table, location)
    return RAW_STREAM_READERS[table](spark, location)


def create_upload_source(spark: SparkSession, location: str) -> UploadSource:
    """Create a source that fetches ``dataset_docs`` by key from a Parquet table or directly from a bucket."""
    if _is_parquet(location) or _basename(location) == METADATA_TABLE:
        return UploadTable(partial(read_location, spark, "dataset_docs", location))
    return UploadBucket(spark, location)


def read_config(
    spark: SparkSession, location: str, bucket: str | None = None
) -> ArchiveConfig:
    """Read the configuration from a YAML file or an archive folder's tables, optionally overriding the bucket."""
    if location.endswith((".yaml", ".yml")):
        return read_config_file(spark, location, bucket)
    config = Archive(spark, location).config
    return replace(config, bucket=bucket or config.bucket)
