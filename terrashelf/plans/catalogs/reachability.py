"""Graph analysis of the published catalogs: descendant reachability and parent chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.keys import ROOT_CATALOG_KEY
from terrashelf.operators import graphs
from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.catalogs.published import get_current_links, is_member_link
from terrashelf.workspace import checkpointed


def _distinct_catalog_keys(
    versions: DataFrame, output_col: str = "catalog_key"
) -> DataFrame:
    return versions.select(F.col("catalog_key").alias(output_col)).distinct()


def _child_edges(links: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the distinct child links from one catalog to another as ``src, dst`` edges."""
    child_links = links.where(F.col("rel") == "child").selectExpr(
        "catalog_key AS src", "target_key AS dst"
    )
    return skew_aware_join(
        child_links.where("src != dst").distinct(),
        _distinct_catalog_keys(versions, "dst"),
        "dst",
        "left_semi",
    )


def compute_catalog_depths(versions: DataFrame, base_url: str) -> DataFrame:
    """Return each catalog's depth from the root, its shortest-path predecessor and its inbound link count."""
    edges = checkpointed(_child_edges(get_current_links(versions, base_url), versions))
    nodes = _distinct_catalog_keys(versions, "node")
    depths = graphs.compute_bfs_depths(
        edges, nodes.where(F.col("node") == ROOT_CATALOG_KEY)
    )
    in_degrees = edges.groupBy(F.col("dst").alias("node")).count()
    return (
        nodes.join(depths, "node", "left")
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS catalog_key",
            "depth",
            "via AS via_key",
            "coalesce(count, 0) AS inbound_count",
        )
    )


def compute_subtree_totals(versions: DataFrame, base_url: str) -> DataFrame:
    """Count the descendant catalogs and distinct items reachable from each catalog.

    Items listed by a single catalog are pre-aggregated there, and only the count is propagated to
    its ancestors. Only items shared by several catalogs become graph nodes.
    """
    members = get_current_links(versions, base_url).where(is_member_link())
    links = checkpointed(members.select("catalog_key", "rel", "target_key").distinct())
    item_links = links.where(F.col("rel") == "item")
    shared_items = (
        item_links.groupBy("target_key")
        .agg((F.count("*") > 1).alias("is_shared"))
        .where("is_shared")
    )
    flagged_links = skew_aware_join(item_links, shared_items, "target_key")
    item_counts = flagged_links.groupBy("catalog_key").agg(
        F.count("*").alias("own_items"), F.count("is_shared").alias("shared")
    )
    catalogs = checkpointed(
        _distinct_catalog_keys(versions)
        .join(item_counts, "catalog_key", "left")
        .fillna(0)
    )
    shared_links = checkpointed(
        flagged_links.where("is_shared").select(
            _typed_node_id("catalog_key"), _typed_node_id("target_key", "item")
        )
    )

    edges = (
        _child_edges(links, versions)
        .select(_typed_node_id("src"), _typed_node_id("dst"))
        .union(shared_links)
    )
    weights = catalogs.select(
        _typed_node_id("catalog_key"), F.lit(1), F.col("own_items") - F.col("shared")
    ).union(shared_links.select("target_key", F.lit(0), F.lit(1)).distinct())
    totals = graphs.sum_reachable_weights(
        checkpointed(edges), weights.toDF("node", "catalogs", "total_items")
    )
    return catalogs.join(
        totals, _typed_node_id("catalog_key") == F.col("node")
    ).selectExpr(
        "catalog_key", "catalogs - 1 AS descendant_count", "own_items", "total_items"
    )


def _typed_node_id(key_col: str, node_type: str = "catalog") -> Column:
    """Prefix the key with its node type, because the same key can be linked as both a child and an item."""
    return F.concat(F.lit(f"{node_type} "), key_col).alias(key_col)


def resolve_parent_chains(versions: DataFrame, base_url: str) -> DataFrame:
    """Follow first parent links from each catalog and report how the chain ends: root, no_parent, broken or cycle."""
    parent_link = F.when(F.col("rel") == "parent", F.struct("link_no", "target_key"))
    parents = (
        get_current_links(versions, base_url, keep_empty=True)
        .groupBy("catalog_key")
        .agg(F.min(parent_link).alias("link"))
        .withColumn("parent", F.col("link.target_key"))
    )
    stop_reason = (
        F.when(F.col("catalog_key") == ROOT_CATALOG_KEY, "root")
        .when(F.col("link").isNull(), "no_parent")
        .when(F.col("is_catalog").isNull(), "broken")
    )
    nodes = checkpointed(
        skew_aware_join(
            parents,
            _distinct_catalog_keys(versions, "parent").withColumn(
                "is_catalog", F.lit(True)
            ),
            "parent",
        ).select(
            F.col("catalog_key").alias("node"),
            F.when(stop_reason.isNull(), F.col("parent")).alias("next"),
            # A walk only stops at a catalog with a valid parent if it has already visited that parent.
            stop_reason.otherwise("cycle").alias("ending"),
        )
    )
    stop_reasons = nodes.select(F.col("node").alias("end"), "ending")
    return skew_aware_join(
        graphs.find_terminal_nodes(nodes), stop_reasons, "end"
    ).selectExpr("node AS catalog_key", "ending", "end AS end_key", "hops")
