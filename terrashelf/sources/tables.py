"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from terrashelf.sources.filesystem import escape_glob, get_latest_run_path
from terrashelf.sources.schemas import TABLE_SCHEMAS

# Cap the micro-batch size so that little work is lost if a job is interrupted while processing a large backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet files using the schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed run of a Parquet table or quarantine in a target folder."""
    return spark.read.parquet(escape_glob(get_latest_run_path(spark, path)))


def stream_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Stream the named table's Parquet files as they arrive, searching ``path`` recursively."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    # The streaming file source rejects a literal path to a single file, but accepts a glob that matches it.
    folder, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{basename}}}")
