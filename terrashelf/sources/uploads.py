"""Fetch dataset uploads by key, so that small message batches are cheap to process.

Sources re-read storage on every fetch, so a running stream also finds files that were uploaded
after it started.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.operators.joins import bloom_prefilter
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.sources.objects import get_objects
from terrashelf.sources.schemas import UPLOAD_ORDER_COLUMNS

# Maximum number of keys to push down as a scan filter, which lets Parquet skip most row groups.
MAX_PUSHDOWN_KEYS = 1000


class UploadSource(Protocol):
    """Source of dataset metadata for the converter."""

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest ``dataset_docs`` row for each distinct ``object_key``, with the columns of ``keys_df``."""


@dataclass(frozen=True)
class UploadTable:
    """Upload source backed by a table of raw or parsed uploads. Lookups are fastest if it is sorted by key."""

    open_table: Callable[[], DataFrame]
    max_pushed_keys: int = MAX_PUSHDOWN_KEYS

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest upload for each requested key.

        Other keys are filtered out during the scan, and the document text is shuffled only once.
        """
        uploads_df = self.open_table()
        key_col = F.col("object_key")
        key_count, min_key, max_key = keys_df.agg(
            F.count(key_col), F.min(key_col), F.max(key_col)
        ).first()
        if key_count <= self.max_pushed_keys:
            uploads_df = uploads_df.where(
                key_col.isin([key for (key,) in keys_df.select(key_col).collect()])
            )
        else:
            uploads_df = bloom_prefilter(
                uploads_df.where(key_col.between(min_key, max_key)),
                keys_df,
                ["object_key"],
            )
        return get_latest_per_key(
            uploads_df, ["object_key"], UPLOAD_ORDER_COLUMNS
        ).join(keys_df, "object_key")


@dataclass(frozen=True)
class UploadBucket:
    """Upload source backed by a bucket. Tasks fetch objects by key, so the bucket is never listed."""

    spark: SparkSession
    root: str

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the object currently stored under each requested key, skipping keys that do not exist."""
        files_df = get_objects(keys_df, "object_key", self.root).withColumnRenamed(
            "modified_at", "uploaded_at"
        )
        return files_df.withColumns(
            {
                "upload_id": F.xxhash64("object_key", "uploaded_at"),
                "yaml_text": F.try_validate_utf8("content"),
            }
        ).drop("content")
