"""Query the inventory for current objects and for the keys that jobs take as input."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions import keys, products
from terrashelf.functions.times import parse_timestamp
from terrashelf.operators.crowding import split_by_key_skew
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.ranking import get_latest_per_key

LATEST_VERSION_ORDER = ("modified_at", "version_id")
# A window processes all rows of a key in one task. Keys with more rows than this are aggregated across tasks.
MAX_WINDOW_ROWS = 1000


def with_modified_at(inventory: DataFrame) -> DataFrame:
    """Add ``modified_at``, the timestamp parsed from ``last_modified``, or null if parsing fails."""
    return inventory.withColumn("modified_at", parse_timestamp(F.col("last_modified")))


def current_objects(inventory: DataFrame) -> DataFrame:
    """Each key's latest version. An unreadable time counts as oldest."""
    return get_latest_per_key(
        with_modified_at(inventory), ["object_key"], LATEST_VERSION_ORDER
    )


def get_current_images(inventory: DataFrame) -> DataFrame:
    """Return the latest version of each image."""
    return current_objects(inventory.where(keys.is_image(F.col("object_key"))))


def parse_versions(inventory: DataFrame) -> DataFrame:
    """Parse rows for ``build_object_table`` and ``find_invalid_timestamps``, keeping ``last_modified`` only if invalid.

    Already parsed input is returned unchanged, so both functions can share one parse.
    """
    if "modified_at" in inventory.columns:
        return inventory
    invalid_timestamp = F.when(
        F.col("modified_at").isNull(), F.col("last_modified")
    ).alias("last_modified")
    return with_modified_at(inventory).select(
        "object_key", *LATEST_VERSION_ORDER, "size_bytes", "etag", invalid_timestamp
    )


def build_object_table(inventory: DataFrame) -> DataFrame:
    """Return each key's latest version and version count. Only skewed keys are shuffled twice.

    The rows are counted first, so checkpoint the output of ``parse_versions`` if they are expensive to read.
    """
    version_columns = (*LATEST_VERSION_ORDER, "size_bytes", "etag")
    versions = parse_versions(inventory).select("object_key", *version_columns)
    non_skewed, skewed = split_by_key_skew(versions, ["object_key"], MAX_WINDOW_ROWS)

    # Duplicate rows share a dense rank, so the rank of a key's last row is its distinct version count.
    oldest_first = Window.partitionBy("object_key").orderBy(*version_columns)
    is_latest = F.lead(F.lit(False), default=True).over(oldest_first)
    ranked = non_skewed.withColumns(
        {"version_count": F.dense_rank().over(oldest_first), "is_latest": is_latest}
    )
    skewed_latest = (
        skewed.distinct()
        .groupBy("object_key")
        .agg(
            F.max(F.struct(*version_columns)).alias("latest"),
            F.count("*").alias("version_count"),
        )
        .select("object_key", "latest.*", "version_count")
    )
    latest = ranked.where("is_latest").drop("is_latest").unionByName(skewed_latest)
    return latest.select(
        "object_key", "version_id", "size_bytes", "etag", "modified_at", "version_count"
    )


def find_invalid_timestamps(inventory: DataFrame) -> DataFrame:
    """Return the versions whose ``last_modified`` is missing or cannot be parsed."""
    invalid_versions = parse_versions(inventory).where(F.col("modified_at").isNull())
    return invalid_versions.select(
        "object_key", "version_id", "last_modified"
    ).distinct()


def get_dataset_keys(
    inventory: DataFrame, config: ArchiveConfig, modified_after: datetime | None = None
) -> DataFrame:
    """Return each metadata ``object_key`` that starts with a product's prefix, without deduplicating."""
    datasets = inventory.where(
        products.is_product_metadata(F.col("object_key"), config.products)
    )
    if modified_after is not None:
        datasets = datasets.where(
            parse_timestamp(F.col("last_modified")) > modified_after
        )
    return datasets.select("object_key")


def get_converted_dataset_keys(
    inventory: DataFrame, config: ArchiveConfig
) -> DataFrame:
    """Return ``get_dataset_keys`` for the datasets that have an item in the inventory."""
    key = F.col("object_key")
    return get_dataset_keys(
        inventory.where(keys.is_item(key)).withColumn(
            "object_key", keys.to_metadata_key(key)
        ),
        config,
    )


def catalog_keys(inventory: DataFrame, product_prefix: str) -> DataFrame:
    """Return each distinct catalog ``object_key`` that contains the prefix as a substring."""
    key = F.col("object_key")
    return (
        inventory.where(key.contains(product_prefix) & keys.is_catalog(key))
        .select(key)
        .distinct()
    )


def get_item_keys(inventory: DataFrame) -> DataFrame:
    """Return the distinct ``item_key`` of all items in the bucket."""
    key = F.col("object_key")
    return inventory.where(keys.is_item(key)).select(key.alias("item_key")).distinct()


def get_metadata_keys(inventory: DataFrame) -> DataFrame:
    """Return the distinct ``object_key`` of all metadata files, including those with no configured product."""
    return (
        inventory.where(keys.is_metadata(F.col("object_key")))
        .select("object_key")
        .distinct()
    )


def compare_product_matches(inventory: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return each metadata key's product under every prefix matching rule, and whether the rules agree."""
    key = F.col("object_key")
    longest_first = sorted(config.products, key=lambda product: -len(product.prefix))
    matches = {
        "by_start": products.product_name(key, config.products, products.starts_with),
        "by_folder": products.product_name(
            F.col("folder"), config.products, products.strictly_contains
        ),
        "by_content": products.product_name(key, config.products),
        "by_either": products.product_name(
            key, config.products, products.contains_either_way
        ),
        "by_longest": products.product_name(key, longest_first),
    }
    with_matches = (
        get_metadata_keys(inventory)
        .withColumn("folder", keys.folder_of(key))
        .withColumns(matches)
    )
    return with_matches.select(
        key, *matches, (F.size(F.array_distinct(F.array(*matches))) == 1).alias("agree")
    )


def resolve_item_parents(inventory: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Resolve the item key, product and expected parent catalog for each metadata key."""
    key = F.col("object_key")
    resolved = compute_once(
        get_metadata_keys(inventory),
        item_key=keys.to_item_key(key),
        product_name=products.product_name(key, config.products),
        parent_key=products.parent_catalog_key(key, config.products),
    )
    status = F.when(F.col("product_name").isNull(), "no_product").when(
        F.col("parent_key").isNull(), "no_template"
    )
    return resolved.withColumn("status", status.otherwise("ok"))


def sync_status(inventory: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Reconcile datasets with their items, classifying each pair as missing, orphan, unknown, stale or fresh.

    Both file types are grouped by item key, so a single aggregation replaces selecting the
    latest versions and joining them.
    """
    key = F.col("object_key")
    is_item = keys.is_item(key)
    items_and_datasets = inventory.where(
        is_item
        | (keys.is_metadata(key) & products.skip_reason(key, config.products).isNull())
    )
    modified_at = parse_timestamp(F.col("last_modified"))
    pairs = items_and_datasets.groupBy(
        F.when(is_item, key).otherwise(keys.to_item_key(key)).alias("item_key")
    ).agg(
        F.bool_or(is_item).alias("has_item"),
        F.bool_or(~is_item).alias("has_dataset"),
        F.max(F.when(is_item, modified_at)).alias("item_at"),
        F.max(F.when(~is_item, modified_at)).alias("dataset_at"),
    )
    is_stale = F.col("item_at") < F.col("dataset_at")
    status = (
        F.when(~F.col("has_item"), "missing")
        .when(~F.col("has_dataset"), "orphan")
        .when(is_stale.isNull(), "unknown")
        .when(is_stale, "stale")
        .otherwise("fresh")
    )
    dataset_key = F.when(F.col("has_dataset"), keys.to_metadata_key(F.col("item_key")))
    return pairs.select(
        "item_key",
        dataset_key.alias("dataset_key"),
        "dataset_at",
        "item_at",
        status.alias("status"),
    )
