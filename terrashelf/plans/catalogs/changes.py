"""Report the catalog changes made by a run by diffing the links before and after it.

Each side is a DataFrame of links (``catalog_key, rel, target_key``) in which every existing catalog
has at least one row. A catalog without links has a placeholder row with null link columns.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.keys import build_href
from terrashelf.functions.stac import STRUCTURAL_RELS
from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.catalogs.published import is_member_link
from terrashelf.plans.catalogs.tree import CatalogTree


def compare_members(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``members_before``, ``members_after``, ``added`` and ``removed`` counts per catalog.

    A side's member count is null if the catalog does not exist there. Rows are grouped by
    catalog and target, so a very large catalog is spread over all tasks instead of causing skew.
    """

    def tag_members(links: DataFrame, is_after: bool) -> DataFrame:
        member = F.when(is_member_link(), F.col("target_key"))
        return links.select(
            "catalog_key", member.alias("member"), F.lit(is_after).alias("is_after")
        )

    membership = (
        tag_members(before, False)
        .union(tag_members(after, True))
        .groupBy("catalog_key", "member")
        .agg(
            F.bool_or(~F.col("is_after")).alias("was"),
            F.bool_or("is_after").alias("now"),
        )
    )
    in_before = F.col("was")
    in_after = F.col("now")
    is_member = F.col("member").isNotNull()
    return membership.groupBy("catalog_key").agg(
        F.when(F.bool_or(in_before), F.count_if(is_member & in_before)).alias(
            "members_before"
        ),
        F.when(F.bool_or(in_after), F.count_if(is_member & in_after)).alias(
            "members_after"
        ),
        F.count_if(is_member & ~in_before).alias("added"),
        F.count_if(is_member & ~in_after).alias("removed"),
    )


def dry_run_report(stored_links: DataFrame, tree: CatalogTree) -> DataFrame:
    """Report what publishing the tree would do to each catalog: create, change, same or untouched."""
    is_untouched = F.col("members_after").isNull()
    action = (
        F.when(is_untouched, "untouched")
        .when(F.col("members_before").isNull(), "create")
        .when(F.col("added") + F.col("removed") == 0, "same")
        .otherwise("change")
    )
    return compare_members(stored_links, tree.members()).select(
        "catalog_key",
        action.alias("action"),
        F.col("added").alias("added_count"),
        F.when(is_untouched, 0).otherwise(F.col("removed")).alias("removed_count"),
    )


def _compare_with_tree(
    before: DataFrame, after: DataFrame, tree: CatalogTree
) -> DataFrame:
    written_catalogs = tree.catalogs().select(
        "catalog_key", F.lit(True).alias("written")
    )
    return compare_members(before, after).join(written_catalogs, "catalog_key", "left")


def update_report(before: DataFrame, after: DataFrame, tree: CatalogTree) -> DataFrame:
    """Report whether publishing the tree created, replaced or kept each catalog, and how many members it dropped."""
    action = (
        F.when(F.col("members_before").isNull(), "created")
        .when(F.col("written"), "replaced")
        .otherwise("kept")
    )
    return _compare_with_tree(before, after, tree).select(
        "catalog_key",
        action.alias("action"),
        F.col("members_after").alias("member_count"),
        F.col("removed").alias("dropped_count"),
    )


def rebuild_report(before: DataFrame, after: DataFrame, tree: CatalogTree) -> DataFrame:
    """Report whether a purge and rebuild created, rebuilt, deleted or kept each catalog."""
    action = (
        F.when(F.col("members_before").isNull(), "created")
        .when(F.col("members_after").isNull(), "deleted")
        .when(F.col("written"), "rebuilt")
        .otherwise("kept")
    )
    return _compare_with_tree(before, after, tree).select(
        "catalog_key", action.alias("action"), "members_before", "members_after"
    )


def purge_report(
    batches: DataFrame, parts_before: DataFrame, parts_after: DataFrame
) -> DataFrame:
    """Report each purged key with its batch, its removed version count and the number of remaining catalogs."""
    first_parts = parts_before.where(F.col("part_no") == 0)
    version_counts = first_parts.groupBy(F.col("catalog_key").alias("object_key")).agg(
        F.count("*").alias("removed_versions")
    )
    remaining_count = parts_after.select(F.count_distinct("catalog_key")).scalar()
    return (
        batches.join(version_counts, "object_key", "left")
        .fillna(0)
        .withColumn("remaining_catalogs", remaining_count)
    )


def merge_report(before: DataFrame, after: DataFrame, tree: CatalogTree) -> DataFrame:
    """Report every member link after a merge, with its ``origin``: stored, new or both."""
    link_cols = ("catalog_key", "rel", "target_key")
    links_by_side = {"stored": before, "new": tree.members(), "kept": after}
    tagged_links = (
        links.where(is_member_link()).select(*link_cols, F.lit(side).alias("side"))
        for side, links in links_by_side.items()
    )
    side_flags = (
        F.bool_or(F.col("side") == side).alias(side) for side in links_by_side
    )
    membership = (
        reduce(DataFrame.union, tagged_links).groupBy(*link_cols).agg(*side_flags)
    )
    origin = (
        F.when(~F.col("new"), "stored").when(~F.col("stored"), "new").otherwise("both")
    )
    return membership.where("kept").select(*link_cols, origin.alias("origin"))


def merge_links(
    catalogs: DataFrame, stored_links: DataFrame, new_members: DataFrame, base_url: str
) -> DataFrame:
    """Return the links of ``catalogs`` after merging ``new_members`` into ``stored_links``.

    Member hrefs are normalized and deduplicated. Other links, such as license or external links,
    keep their original href. Self, parent and root links are dropped, as rendering regenerates them.
    """
    is_structural = F.col("rel").isin(*STRUCTURAL_RELS).eqNullSafe(True)
    retained_links = stored_links.where(F.col("href").isNotNull() & ~is_structural)
    href = F.when(is_member_link(), build_href("target_key", base_url)).otherwise(
        F.col("href")
    )
    links = (
        retained_links.unionByName(new_members, allowMissingColumns=True)
        .withColumn("href", href)
        .drop("level")
    )
    return skew_aware_join(
        links, catalogs.select("catalog_key", "level"), "catalog_key", "inner"
    ).distinct()


def with_child_count(catalogs: DataFrame, links: DataFrame) -> DataFrame:
    """Set each catalog's ``child_count`` to its number of rows in ``links``."""
    child_counts = links.groupBy("catalog_key").agg(F.count("*").alias("child_count"))
    return catalogs.drop("child_count").join(child_counts, "catalog_key")
