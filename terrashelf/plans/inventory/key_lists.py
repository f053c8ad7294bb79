"""Parse and validate the key lists and URL lists that operators supply as job input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.keys import is_metadata, strip_prefix
from terrashelf.functions.text import trim_whitespace
from terrashelf.plans.catalogs.tree import with_catalog_folders


def validate_key_lines(lines: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return ``list_id, line_no, object_key, reason`` for the non-empty lines of key lists.

    ``reason`` explains why no catalog can be built for the line, and is null for valid lines.
    """
    key = F.col("object_key")
    key_lines = (
        lines.where(F.col("list_kind") == "keys")
        .withColumn("object_key", trim_whitespace("line"))
        .where(key != "")
    )
    reason = (
        F.when(key.startswith("s3:"), "full_url")
        .when(~is_metadata(key), "not_yaml")
        .otherwise(F.col("problem"))
    )
    return with_catalog_folders(key_lines, config).select(
        "list_id", "line_no", key, reason.alias("reason")
    )


def get_rejected_lines(lines: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return the invalid key list lines with their rejection reasons."""
    return validate_key_lines(lines, config).where(F.col("reason").isNotNull())


def get_valid_keys(lines: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return the ``object_key`` of each valid key list line."""
    return (
        validate_key_lines(lines, config)
        .where(F.col("reason").isNull())
        .select("object_key")
    )


def extract_url_dump_keys(lines: DataFrame, bucket: str) -> DataFrame:
    """Return ``list_id, line_no, object_key`` for URL dump lines that point to metadata files in the bucket."""
    url = trim_whitespace("line")
    bucket_prefix = f"s3://{bucket}/"
    metadata_lines = lines.where(
        (F.col("list_kind") == "urls")
        & url.startswith(bucket_prefix)
        & is_metadata(url)
    )
    return metadata_lines.select(
        "list_id", "line_no", strip_prefix(url, bucket_prefix).alias("object_key")
    )
