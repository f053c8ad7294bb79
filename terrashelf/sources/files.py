"""Readers that load raw files into the schemas of the archive tables.

Reading millions of small files is slow on any storage system. For repeated use, read them once with
these functions and write the result to the corresponding Parquet table.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.functions.keys import (
    CATALOG_NAME,
    METADATA_SUFFIX,
    folder_of,
    strip_prefix,
)
from terrashelf.operators.sequences import add_row_numbers
from terrashelf.sources.filesystem import qualify_path

_FEATURE_COLLECTION_SCHEMA = """features array<struct<
    properties: struct<label: string, MGRS: string>, geometry: struct<type: string, coordinates: string>
>>"""
_QUEUE_EVENT_SCHEMA = """Records array<struct<
    messageId: string, body: string, attributes: struct<ApproximateReceiveCount: string, SentTimestamp: string>
>>"""
_FEATURES_PER_GRID = 2**32


def _read_whole_files(
    spark: SparkSession, root: str, name_pattern: str, streaming: bool = False
) -> DataFrame:
    """Recursively read matching files as ``key, modified_at, text``, with keys relative to ``root``."""
    reader = spark.readStream if streaming else spark.read
    files_df = reader.text(
        root, wholetext=True, pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # Normalize local URIs: streaming reads report file:///, while batch reads report file:/.
    key = strip_prefix(
        F.regexp_replace(path, r"\Afile:///", "file:/"),
        f"{qualify_path(spark, root).rstrip('/')}/",
    )
    return files_df.select(
        key.alias("key"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("text"),
    )


def _file_id() -> Column:
    return F.xxhash64("key", "modified_at")


def read_stats_files(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read ``usage_files`` from ``[<feed>/]stats/<kind>/<period>.json`` under ``root``."""
    file_key = F.substring_index("key", "/", -3)
    feed_prefix = F.left("key", F.length("key") - F.length(file_key))
    return _read_whole_files(spark, root, "*.json", streaming).select(
        F.xxhash64(feed_prefix).alias("feed_id"),
        file_key.alias("file_key"),
        F.col("modified_at").alias("landed_at"),
        F.col("text").alias("body"),
    )


def read_dataset_files(spark: SparkSession, bucket_root: str) -> DataFrame:
    """Read ``dataset_docs`` from the metadata files in a bucket."""
    files_df = _read_whole_files(spark, bucket_root, f"*{METADATA_SUFFIX}").withColumn(
        "upload_id", _file_id()
    )
    return files_df.selectExpr(
        "upload_id",
        "key AS object_key",
        "modified_at AS uploaded_at",
        "text AS yaml_text",
    )


def read_catalog_files(spark: SparkSession, bucket_root: str) -> DataFrame:
    """Read ``catalog_docs`` from the catalog files in a bucket, including manually maintained ones."""
    files_df = _read_whole_files(spark, bucket_root, CATALOG_NAME).withColumn(
        "write_id", _file_id()
    )
    return files_df.selectExpr(
        "write_id", "key AS catalog_key", "modified_at AS written_at", "text AS body"
    )


def read_capability_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``capability_docs`` from ``<service>/<any name>.xml`` under ``root``."""
    return _read_whole_files(spark, root, "*.xml").select(
        _file_id().alias("snapshot_id"),
        folder_of(F.col("key")).alias("service_url"),
        F.col("modified_at").alias("fetched_at"),
        F.col("text").alias("xml_text"),
    )


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``function_logs`` from ``<function>/[<run id>/]<any name>.log``, one plain-text log per invocation."""
    segments = F.split(folder_of(F.col("key")), "/")
    return _read_whole_files(spark, root, "*.log").select(
        _file_id().alias("invocation_id"),
        F.get(segments, 1).try_cast("bigint").alias("run_id"),
        F.get(segments, 0).alias("function_name"),
        F.regexp_extract("text", r"\tMemory Size: (\d+) MB", 1)
        .try_cast("int")
        .alias("memory_mb"),
        F.col("modified_at").alias("invoked_at"),
        F.replace(F.base64("text"), F.lit("\r\n")).alias("log_result"),
    )


def read_queue_events(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read ``queue_messages`` from JSON files that each contain one invocation's batch under ``Records``."""
    records = F.posexplode(F.from_json("text", _QUEUE_EVENT_SCHEMA)["Records"]).alias(
        "place", "record"
    )
    delivery_id = F.xxhash64("key", "place")
    sent_at = F.timestamp_millis(
        F.col("record.attributes.SentTimestamp").try_cast("bigint")
    )
    receive_count = F.col("record.attributes.ApproximateReceiveCount").try_cast("int")
    message_id = F.when(F.col("record.messageId").isNull(), delivery_id).otherwise(
        F.xxhash64("record.messageId")
    )
    return (
        _read_whole_files(spark, root, "*.json", streaming)
        .select("key", "modified_at", records)
        .select(
            delivery_id.alias("delivery_id"),
            message_id.alias("message_id"),
            F.xxhash64("key").alias("invocation_id"),
            F.coalesce(sent_at, "modified_at").alias("sent_at"),
            F.col("modified_at").alias("received_at"),
            F.coalesce(receive_count, F.lit(1)).alias("receive_count"),
            "record.body",
        )
    )


def read_grid_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read ``grid_features`` from one GeoJSON file per source name. Later sources override earlier ones."""

    def read_features(source_index: int, source: str, path: str) -> DataFrame:
        features_df = spark.read.json(
            path, _FEATURE_COLLECTION_SCHEMA, multiLine=True
        ).select(F.posexplode("features"))
        # Parse coordinates separately so that a non-polygon geometry affects one feature, not the whole file.
        rings = F.from_json("col.geometry.coordinates", "array<array<array<double>>>")
        return features_df.select(
            (F.col("pos").cast("bigint") + source_index * _FEATURES_PER_GRID).alias(
                "ord"
            ),
            F.lit(source).alias("source"),
            F.struct(
                "col.properties.label", F.col("col.properties.MGRS").alias("mgrs")
            ).alias("properties"),
            F.struct("col.geometry.type", rings.alias("coordinates")).alias("geometry"),
        )

    return reduce(
        DataFrame.unionByName,
        (read_features(index, *entry) for index, entry in enumerate(paths.items())),
    )


def read_quoted_csv(
    spark: SparkSession, path: str, schema: str, **options: str | bool
) -> DataFrame:
    """Read RFC 4180 CSV files, preserving quoted values exactly.

    By default, Spark auto-detects the line ending and also normalizes it inside values, and it treats
    a NUL next to a quote as an escape character.
    """
    rfc4180_options = {
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.csv(path, schema, **rfc4180_options, **options)


def read_line_files(spark: SparkSession, path: str, list_kind: str) -> DataFrame:
    """Read ``key_lists`` from text files of ``keys`` or ``urls``. Large files are read in parallel."""
    lines_df = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("list_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    return add_row_numbers(lines_df, ["block", "place"], by=["list_id"]).select(
        "list_id",
        F.lit(list_kind).alias("list_kind"),
        (F.col("row_no") + 1).alias("line_no"),
        "line",
    )


def create_key_list(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    """Create a ``key_lists`` DataFrame containing the given keys as a single list."""
    exploded_keys = F.posexplode(F.lit(list(keys)).cast("array<string>"))
    return (
        spark.range(1, numPartitions=1)
        .select("id", exploded_keys)
        .selectExpr(
            "id AS list_id", "'keys' AS list_kind", "pos + 1L AS line_no", "col AS line"
        )
    )
