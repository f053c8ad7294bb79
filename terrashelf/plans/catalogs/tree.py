"""Build the catalog tree for a set of dataset keys.

Each key defines a path through the tree: a *collection* in the parent of its first catalog folder,
a *mid* catalog in every catalog folder but the last, an *item* catalog in the last, and then its item.
The tree is the union of all paths, stored as an edge list, so a large catalog is spread across
many rows and partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.keys import build_catalog_key, folder_of, to_item_key
from terrashelf.functions.products import catalog_folders, product_name
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.joins import broadcast_if_small, skew_aware_join
from terrashelf.workspace import checkpointed

EDGE_COLUMNS = ("catalog_key", "level", "parent_key", "target_key")


def with_catalog_folders(keys: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Add each ``object_key``'s catalog ``folders`` and its ``problem``: no_product, no_template or null."""
    folders = F.col("folders")
    problem = F.when(folders.isNull(), "no_product").when(
        F.array_contains(folders, ""), "no_template"
    )
    with_folders = compute_once(
        keys, folders=catalog_folders(F.col("object_key"), config.products)
    )
    return with_folders.withColumn("problem", problem)


def apply_catalog_templates(keys: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return the catalog folder for each distinct key and each of its product's templates."""
    with_folders = with_catalog_folders(keys.distinct(), config).select(
        "object_key",
        "folders",
        product_name(F.col("object_key"), config.products).alias("product_name"),
        F.col("problem").isNotNull().alias("rejected"),
    )
    return with_folders.select(
        "*", F.posexplode("folders").alias("template_no", "prefix")
    ).selectExpr(
        "object_key",
        "template_no",
        "product_name",
        "nullif(prefix, '') AS prefix",
        "rejected",
    )


def chain_steps(keys: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Explode each key into one row per catalog on its path, adding ``EDGE_COLUMNS`` and ``problem``.

    ``parent_key`` is null for a collection. A rejected key produces one row with a null catalog
    and the key itself as ``target_key``.
    """
    with_folders = with_catalog_folders(keys, config)
    depth = F.col("_depth")
    max_depth = F.size("folders")

    def catalog_key_at(index: Column) -> Column:
        return build_catalog_key(
            F.when(index == 0, folder_of(F.get("folders", 0))).otherwise(
                F.get("folders", index - 1)
            )
        )

    depths = F.when(F.col("problem").isNull(), F.sequence(F.lit(0), max_depth))
    key = F.col("object_key")
    edge_exprs = {
        "catalog_key": catalog_key_at(depth),
        "level": F.when(depth == 0, "collection")
        .when(depth < max_depth, "mid")
        .when(depth == max_depth, "item"),
        "parent_key": catalog_key_at(depth - 1),
        "target_key": F.when(depth < max_depth, catalog_key_at(depth + 1))
        .when(depth == max_depth, to_item_key(key))
        .otherwise(key),
    }
    return (
        with_folders.withColumn("_depth", F.explode_outer(depths))
        .withColumns(edge_exprs)
        .drop("folders", "_depth")
    )


def member_rel() -> Column:
    """Return the link ``rel`` for an edge."""
    return F.when(F.col("level") == "item", "item").otherwise("child")


def summarise_catalogs(edges: DataFrame) -> DataFrame:
    """Aggregate distinct edges into one row per catalog with its level, parent and child statistics.

    A catalog is ``conflicting`` if its edges disagree on the level or parent, in which case the
    minimum ``(level, parent_key)`` is reported.
    """
    position = F.struct("level", "parent_key")
    return (
        edges.groupBy("catalog_key")
        .agg(
            F.min(position).alias("place"),
            (F.min(position) != F.max(position)).alias("conflicting"),
            F.count("*").alias("child_count"),
            F.min("target_key").alias("first_child"),
            F.max("target_key").alias("last_child"),
        )
        .select(
            "catalog_key",
            "place.*",
            "child_count",
            "first_child",
            "last_child",
            "conflicting",
        )
    )


@dataclass(frozen=True)
class CatalogTree:
    """The deduplicated edge list and its per-catalog summary, both checkpointed.

    Conflicting catalogs are excluded from the tree, but links to them are kept.
    """

    steps: DataFrame
    summary: DataFrame
    conflicting_keys: DataFrame

    @classmethod
    def build(
        cls, keys: DataFrame, config: ArchiveConfig, with_items: bool = True
    ) -> "CatalogTree":
        """Build the tree from the metadata keys in ``object_key``, which may contain duplicates.

        With ``with_items=False`` only the levels above the items are described, which avoids shuffling a row per dataset.
        """
        edges = chain_steps(keys.select("object_key"), config).select(
            *EDGE_COLUMNS, "problem"
        )
        if not with_items:
            edges = edges.withColumn(
                "target_key", F.when(F.col("level") != "item", F.col("target_key"))
            )
        edges = checkpointed(edges.distinct())
        summary = checkpointed(
            summarise_catalogs(edges.where(F.col("problem").isNull()))
        )
        return cls(
            edges,
            summary,
            broadcast_if_small(summary.where("conflicting").select("catalog_key")),
        )

    def catalogs(self) -> DataFrame:
        """Return ``catalog_key, level, parent_key, child_count, first_child, last_child`` per non-conflicting catalog."""
        return self.summary.where(~F.col("conflicting")).drop("conflicting")

    def members(self) -> DataFrame:
        """Return ``catalog_key, level, rel, target_key`` for each child and item that a catalog links to."""
        edges = skew_aware_join(
            self.steps.where(F.col("problem").isNull()),
            self.conflicting_keys,
            "catalog_key",
            "left_anti",
        )
        return edges.select(
            "catalog_key", "level", member_rel().alias("rel"), "target_key"
        )

    def conflicts(self) -> DataFrame:
        """Return the child count and first child for each level and parent of a conflicting catalog."""
        edges = skew_aware_join(
            self.steps, self.conflicting_keys, "catalog_key", "left_semi"
        )
        return edges.groupBy("catalog_key", "level", "parent_key").agg(
            F.count("*").alias("child_count"), F.min("target_key").alias("first_child")
        )

    def rejected_keys(self) -> DataFrame:
        """Return ``object_key, reason`` for keys that cannot be mapped to a catalog."""
        rejected = self.steps.where(F.col("problem").isNotNull())
        return rejected.selectExpr("target_key AS object_key", "problem AS reason")

    def check(self) -> None:
        """Raise ValueError if any key was rejected or any catalog is conflicting."""
        if rejected := self.rejected_keys().first():
            raise ValueError(
                f"no catalog can be built for {rejected.object_key!r}: {rejected.reason}"
            )
        if conflicting := self.conflicting_keys.first():
            raise ValueError(
                f"datasets give {conflicting.catalog_key!r} different parents or levels"
            )


def find_parent_conflicts(keys: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return each level and parent assigned to a conflicting catalog, with a dataset count and an example key."""
    # Datasets with the same folders share a catalog path, so the minimum key represents the group.
    folder_groups = (
        with_catalog_folders(keys, config)
        .where(F.col("problem").isNull())
        .distinct()
        .groupBy("folders")
        .agg(F.min("object_key").alias("object_key"), F.count("*").alias("datasets"))
    )
    edges = (
        chain_steps(folder_groups.drop("folders"), config)
        .drop("target_key")
        .distinct()
        .fillna({"parent_key": ""})
    )
    positions = checkpointed(
        edges.groupBy("catalog_key", "level", "parent_key").agg(
            F.sum("datasets").alias("dataset_count"),
            F.min("object_key").alias("example_key"),
        )
    )
    conflicting = positions.groupBy("catalog_key").count().where(F.col("count") > 1)
    return skew_aware_join(positions, conflicting, "catalog_key", "left_semi")
