"""Parsing and validation of statistics files and their entries.

Each file contains one feed's downloads for one period, as JSON whose ``Files`` object maps each
requested path to ``[hits, bytes, ...]``. The path column is named ``folder`` to match the published report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.download_paths import (
    normalize_path,
    extract_lat_lon,
    extract_product,
    extract_tile,
)
from terrashelf.functions.json_text import json_map_entries, parse_json_object
from terrashelf.functions.keys import is_image
from terrashelf.operators.evaluation import compute_once

_MONTHLY_KEY_PATTERN = r"\Astats/month/\d{4}(0[1-9]|1[0-2])\.json\z"
_WEEKLY_KEY_PATTERN = r"\Astats/week/\d{6}\.json\z"
# Matches a JSON array that starts with two counts of up to 15 digits, each optionally quoted.
_COUNTS_PATTERN = r'\A\[("?)\d{1,15}\1,("?)\d{1,15}\2[,\]]'


def with_period(files: DataFrame) -> DataFrame:
    """Add ``period_kind`` (month, week or other) and ``period``, the six digits from a valid file key."""
    key = F.col("file_key")
    kind = F.when(key.rlike(_MONTHLY_KEY_PATTERN), "month").when(
        key.rlike(_WEEKLY_KEY_PATTERN), "week"
    )
    return files.withColumns(
        {
            "period_kind": kind.otherwise("other"),
            "period": F.when(kind.isNotNull(), _period_digits(key)),
        }
    )


def _period_digits(key: Column) -> Column:
    return F.substring(key, -len("YYYYMM.json"), len("YYYYMM"))


def filter_monthly_files(files: DataFrame) -> DataFrame:
    """Filter to files named ``stats/month/YYYYMM.json`` and add ``month``."""
    key = F.col("file_key")
    # The prefix filter can be pushed down to the scan, but the regex cannot.
    is_monthly = key.startswith("stats/month/") & key.rlike(_MONTHLY_KEY_PATTERN)
    return files.where(is_monthly).withColumn("month", _period_digits(key))


def get_month_range(files: DataFrame) -> tuple[str | None, str | None]:
    """Return the earliest and latest months that have a file. The latest month is still incomplete."""
    return tuple(
        filter_monthly_files(files).agg(F.min("month"), F.max("month")).first()
    )


def filter_closed_month_files(files: DataFrame, open_month: str | None) -> DataFrame:
    """Return the monthly files for months before ``open_month``."""
    return filter_monthly_files(files).where(
        F.col("file_key") < f"stats/month/{open_month or ''}"
    )


def with_entries(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status`` (unreadable, no_files or ok) and ``entries``.

    Each entry has a ``key`` and a ``value`` as JSON text. For duplicate keys, the last value is kept.
    """
    document = parse_json_object(
        F.col("body"), "Files map<string, string>", keep_member_texts=False
    )
    parsed = compute_once(
        compute_once(files, document=document),
        members=json_map_entries(F.col("document.Files")),
    )
    members = F.col("members")
    status = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(members.isNull(), "no_files")
        .otherwise("ok")
    )
    return compute_once(
        parsed, status=status, entries=_deduplicate_entries(members)
    ).drop("body", "document", "members")


def _deduplicate_entries(entries: Column) -> Column:
    """Keep the last entry for each key. Skips sorting in the common case where all keys are unique."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        deduplicated = F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, index + 1)["key"]
            ),
        )
        return F.transform(deduplicated, lambda entry: entry.dropFields("place"))

    indexed_entries = F.transform(
        entries,
        lambda entry, index: F.struct(
            entry["key"], index.alias("place"), entry["value"]
        ),
    )
    has_unique_keys = F.size(F.array_distinct(entries["key"])) == F.size(entries)
    return F.when(has_unique_keys, entries).otherwise(
        F.transform(F.array(F.sort_array(indexed_entries)), keep_last_per_key)[0]
    )


def has_counts(value: Column) -> Column:
    """Check whether an entry's value starts with valid hit and byte counts."""
    return F.coalesce(value.rlike(_COUNTS_PATTERN), F.lit(False))


def explode_image_entries(files: DataFrame) -> DataFrame:
    """Return one row per image entry, with the file's columns and ``folder, value, hits, bytes, problem``.

    ``problem`` is null for valid entries and ``invalid_entry`` otherwise. A file whose entries cannot
    be parsed produces one row with a null folder and its status as the problem.
    """
    parsed = with_entries(files)
    exploded = parsed.select("*", F.inline_outer("entries").alias("folder", "value"))
    status, value = F.col("status"), F.col("value")
    is_valid = has_counts(value)

    def parse_count(position: int) -> Column:
        element = F.substring_index(F.substring_index(value, ",", position), ",", -1)
        return F.when(is_valid, F.btrim(element, F.lit('[]"')).try_cast("bigint"))

    problem = F.when(status != "ok", status).when(~is_valid, "invalid_entry")
    return (
        exploded.where(is_image(F.col("folder")) | (status != "ok"))
        .withColumns(
            {"hits": parse_count(1), "bytes": parse_count(2), "problem": problem}
        )
        .drop("entries", "status")
    )


def get_valid_entries(files: DataFrame) -> DataFrame:
    """Return one row per valid image entry, with the file's columns and ``folder, hits, bytes``."""
    return (
        explode_image_entries(files)
        .where(has_counts(F.col("value")))
        .drop("value", "problem")
    )


def get_monthly_entries(files: DataFrame) -> DataFrame:
    """Return ``feed_id, month, folder, hits, bytes`` for the valid image entries in all monthly files."""
    return get_valid_entries(
        filter_monthly_files(files).select("feed_id", "month", "body")
    )


def with_path_attributes(df: DataFrame) -> DataFrame:
    """Add ``product``, ``spatial_id``, ``lat`` and ``lon``, parsed from ``folder``."""
    path = F.col("_path")
    lat, lon = extract_lat_lon(path)
    return _with_tile(df).withColumns({"lat": lat, "lon": lon}).drop("_path")


def with_tile(df: DataFrame) -> DataFrame:
    """Add only ``product`` and ``spatial_id``, parsed from ``folder``."""
    return _with_tile(df).drop("_path")


def _with_tile(df: DataFrame) -> DataFrame:
    path = F.col("_path")
    normalized = compute_once(df, _path=normalize_path(F.col("folder")))
    return compute_once(normalized, spatial_id=extract_tile(path)).withColumn(
        "product", extract_product(path)
    )


def with_product(df: DataFrame, path_column: str = "folder") -> DataFrame:
    """Add only ``product``, parsed from ``path_column``."""
    normalized = compute_once(df, _path=normalize_path(F.col(path_column)))
    return normalized.withColumn("product", extract_product(F.col("_path"))).drop(
        "_path"
    )


def audit_files(files: DataFrame, open_month: str | None) -> DataFrame:
    """Return each file's period kind, status and entry counts, and whether the usage report includes it."""
    entries = F.coalesce("entries", F.array())
    image_entries = F.filter(entries, lambda entry: is_image(entry["key"]))
    is_closed_month = (F.col("period_kind") == "month") & (
        F.col("period") < (open_month or "")
    )
    return with_entries(with_period(files)).select(
        "feed_id",
        "file_key",
        "period_kind",
        "status",
        F.size(entries).cast("bigint").alias("entry_count"),
        F.size(image_entries).cast("bigint").alias("image_count"),
        F.size(F.filter(image_entries, lambda entry: ~has_counts(entry["value"])))
        .cast("bigint")
        .alias("invalid_count"),
        (is_closed_month & (F.col("status") == "ok")).alias("in_report"),
    )
