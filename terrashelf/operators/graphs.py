"""Graph algorithms implemented as iterative joins over an edge list ``src, dst``.

All of them support paths of any length and terminate on cyclic graphs. Each iteration is
checkpointed to shared storage, so lineage stays short and a lost executor costs at most one iteration.

A node with in-degree 1 is *owned* by the source of its incoming edge and, transitively, by that
source's owners. Any other node is a *junction*. A graph that is nearly a tree has few junctions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.operators.joins import skew_aware_join
from terrashelf.workspace import checkpointed, run_concurrently


def compute_bfs_depths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``node, depth, via`` for every node reachable from the ``node`` values of ``starts``.

    ``via`` is the node's smallest predecessor at the previous depth. A shortest path never backtracks,
    so an edge with only one possible preceding edge (excluding its reverse) extends a linear chain.
    Chain lengths are computed first. The search then runs only between branch nodes, and each
    iteration writes only the branch nodes whose depth improved.
    """
    edges = checkpointed(
        edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    chains = checkpointed(_build_chains_from_branches(edges, starts))
    branch_chains = checkpointed(
        skew_aware_join(
            chains, chains.selectExpr("fork AS dst").distinct(), "dst", "left_semi"
        )
    )

    def extend_paths(chain_edges: DataFrame, branch_depths: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            chain_edges,
            branch_depths.selectExpr("node AS fork", "depth"),
            "fork",
            "inner",
        )
        return joined.selectExpr("dst AS node", "depth + hops AS depth", "src AS via")

    def get_min_depths(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("depth").alias("depth"))

    visited = frontier = roots = starts.selectExpr("node", "0 AS depth")
    while not frontier.isEmpty():
        candidates = get_min_depths(extend_paths(branch_chains, frontier)).join(
            get_min_depths(visited).toDF("node", "known"), "node", "left"
        )
        frontier = checkpointed(
            candidates.where("known IS NULL OR depth < known").drop("known")
        )
        visited = visited.union(frontier)
    all_paths = extend_paths(chains, get_min_depths(visited)).unionByName(
        roots, allowMissingColumns=True
    )
    return (
        all_paths.groupBy("node")
        .agg(F.min(F.struct("depth", "via")).alias("way"))
        .select("node", "way.*")
    )


def _build_chains_from_branches(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``fork, hops, src, dst`` for each traversable edge, as the end of a chain from branch node ``fork``."""
    # Count each start node as three incoming edges so that it is always a branch node.
    incoming = edges.selectExpr("dst AS src", "src AS before", "1 AS ways").union(
        starts.selectExpr("node", "NULL", "3")
    )
    predecessor_aggs = F.min("before").alias("one"), F.max("before").alias("other")
    sources = incoming.groupBy("src").agg(
        F.sum("ways").alias("ways"), *predecessor_aggs
    )
    other_predecessors = F.expr(
        "filter(array_distinct(array(one, other)), before -> before != dst)"
    )
    is_branch = (F.col("ways") > 2) | (F.size(other_predecessors) == 2)
    previous_edge = F.struct(
        F.get(other_predecessors, 0).alias("src"), F.col("src").alias("dst")
    )
    pointer_cols = (
        F.struct("src", "dst"),
        F.when(~is_branch & (F.size(other_predecessors) == 1), previous_edge),
        is_branch,
    )
    edge_pointers = checkpointed(
        skew_aware_join(edges, sources, "src")
        .select(*pointer_cols)
        .toDF("node", "next", "is_fork")
    )
    first_edges = edge_pointers.where("is_fork").selectExpr("node AS at")
    walks = skew_aware_join(
        _apply_pointer_jumping(edge_pointers).where("ended"),
        first_edges,
        "at",
        "left_semi",
    )
    return walks.selectExpr("at.src AS fork", "int(hops) + 1 AS hops", "node.*")


def compute_shortest_distances(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, distance`` for the shortest path from each node to every other reachable node.

    Once all distances up to some length are known, any longer shortest path passes through a node
    at exactly that distance. Each iteration therefore doubles the covered length by extending only
    the pairs on the frontier.
    """
    non_loop_edges = edges.where(F.col("src") != F.col("dst"))
    distances = checkpointed(
        non_loop_edges.select("src", "dst", F.lit(1).alias("distance")).distinct()
    )
    max_distance = 1
    while not (
        frontier := distances.where(F.col("distance") == max_distance)
    ).isEmpty():
        prefixes = frontier.select(
            "src", F.col("dst").alias("middle"), F.col("distance").alias("so_far")
        )
        extended = skew_aware_join(
            prefixes, distances.withColumnRenamed("src", "middle"), "middle", "inner"
        ).select("src", "dst", (F.col("so_far") + F.col("distance")).alias("distance"))
        candidates = distances.unionByName(extended.where(F.col("src") != F.col("dst")))
        distances = checkpointed(
            candidates.groupBy("src", "dst").agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
    return distances


def sum_reachable_weights(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """For each ``node`` of ``weights``, sum the other columns over the node and all nodes reachable from it.

    The reachable set splits into disjoint parts: the node's own subtree, and each reachable *group*,
    a strongly connected set of junctions plus the nodes they own. Sums propagate up to the owners
    with one row per node, and each group is summed once, so an edge into a group costs one row.

    ``edges`` must be distinct and connect two different nodes of ``weights``. Both are read several times.
    """
    sum_exprs = [F.sum(name).alias(name) for name in weights.columns if name != "node"]
    owners, roots = _build_ownership_forest(edges, weights.select("node"))
    subtree_sums = _aggregate_subtrees(
        owners, weights, lambda df: df.groupBy("node").agg(*sum_exprs)
    )
    junction_edges = checkpointed(
        skew_aware_join(
            edges,
            owners.where("next IS NULL").selectExpr("node AS dst"),
            "dst",
            "left_semi",
        )
    )
    if junction_edges.isEmpty():
        return subtree_sums

    groups, closure = _compute_condensed_closure(
        _compose_edges(roots.toDF("dst", "src"), junction_edges),
        roots.toDF("src", "dst"),
    )
    adjacent_groups = (
        _compose_edges(junction_edges, groups).toDF("node", "dst").distinct()
    )
    nearest_groups = _aggregate_subtrees(
        owners, adjacent_groups, lambda df: df.distinct()
    ).toDF("src", "dst")
    reachable_groups = checkpointed(
        nearest_groups.union(_compose_edges(nearest_groups, closure)).distinct()
    )

    group_sums = (
        weights.join(groups.toDF("node", "dst"), "node").groupBy("dst").agg(*sum_exprs)
    )
    partial_sums = (
        skew_aware_join(reachable_groups, group_sums, "dst", "inner")
        .drop("dst")
        .withColumnRenamed("src", "node")
    )
    # Avoid double counting: a node that reaches its own group is already in that sum, along with its subtree.
    cyclic_nodes = reachable_groups.join(
        groups, ["src", "dst"], "left_semi"
    ).selectExpr("src AS node")
    return (
        partial_sums.unionByName(subtree_sums.join(cyclic_nodes, "node", "left_anti"))
        .groupBy("node")
        .agg(*sum_exprs)
    )


def _build_ownership_forest(
    edges: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map each node to its direct owner (``node, next``) and to its root junction (``node, at``).

    A cycle with no junction is broken at its smallest node.
    """
    sole_predecessors = edges.groupBy(F.col("dst").alias("node")).agg(
        F.when(F.count("*") == 1, F.max("src")).alias("next")
    )
    owners = checkpointed(nodes.join(sole_predecessors, "node", "left"))
    walks = _apply_pointer_jumping(owners)
    if not (cyclic_walks := walks.where("NOT ended")).isEmpty():
        cycle_nodes = cyclic_walks.join(
            cyclic_walks.selectExpr("at AS node").distinct(), "node"
        )
        cycle_roots = cycle_nodes.selectExpr(
            "least AS node", "true AS is_cut"
        ).distinct()
        owners = checkpointed(
            owners.join(cycle_roots, "node", "left").selectExpr(
                "node", "IF(is_cut, NULL, next) AS next"
            )
        )
        walks = _apply_pointer_jumping(owners)
    return owners, walks.select("node", "at")


def _aggregate_subtrees(
    owners: DataFrame, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge each ``node``'s rows with those of its descendants, doubling the levels covered per iteration."""
    pointers = owners.where("next IS NOT NULL").toDF("src", "dst")
    while not pointers.isEmpty():
        descendants = skew_aware_join(
            df, pointers.toDF("node", "above"), "node", "inner"
        )
        propagated = descendants.drop("node").withColumnRenamed("above", "node")
        next_state = merge(df.unionByName(propagated)), _compose_edges(
            pointers, pointers
        )
        df, pointers = run_concurrently(
            df.sparkSession,
            *(partial(checkpointed, state_df) for state_df in next_state),
        )
    return df


def _compute_condensed_closure(
    edges: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``groups`` with strongly connected components merged, and the transitive closure between groups.

    ``groups`` maps nodes to endpoints of ``edges``. Each iteration doubles the known path length.
    Mutually reachable groups are merged first, so back edges to a parent or the root never
    inflate the number of pairs.
    """

    def simplify_edges(pairs: DataFrame) -> DataFrame:
        return checkpointed(pairs.where(F.col("src") != F.col("dst")).distinct())

    def relabel(
        pairs: DataFrame, endpoint_col: str, components: DataFrame
    ) -> DataFrame:
        labelled = skew_aware_join(
            pairs, components.toDF(endpoint_col, "name"), endpoint_col
        )
        return labelled.withColumn(
            endpoint_col, F.coalesce("name", endpoint_col)
        ).select("src", "dst")

    closure = simplify_edges(edges)
    while True:
        mutual_edges = closure.join(
            closure.toDF("dst", "src"), ["src", "dst"], "left_semi"
        )
        if not mutual_edges.isEmpty():
            components = connected_components(mutual_edges)
            groups = checkpointed(relabel(groups, "dst", components))
            closure = simplify_edges(
                relabel(relabel(closure, "src", components), "dst", components)
            )
            continue
        extended = simplify_edges(closure.union(_compose_edges(closure, closure)))
        if extended.count() == closure.count():
            return groups, closure
        closure = extended


def _compose_edges(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return ``src, dst`` for each two-hop path made of an edge in ``first`` followed by one in ``second``."""
    join_inputs = first.selectExpr("src", "dst AS middle"), second.selectExpr(
        "src AS middle", "dst"
    )
    return skew_aware_join(*join_inputs, "middle", "inner").drop("middle")


def find_terminal_nodes(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` from every ``node`` until it is null or leads to a node already visited.

    Every non-null ``next`` must be a node. Returns ``node, end, hops``: where the walk stopped and
    how many steps it took. ``nodes`` is read several times and should be checkpointed.
    """
    nodes = nodes.select("node", "next")
    walks = _apply_pointer_jumping(nodes)
    finished_walks = walks.where("ended").select(
        "node", F.col("at").alias("end"), F.col("hops").cast("int")
    )
    cyclic_walks = walks.where(~F.col("ended"))
    if cyclic_walks.isEmpty():
        return finished_walks

    # Identify each cycle by its smallest node. A walk that enters one stops just before revisiting its entry node.
    cycle_nodes = cyclic_walks.join(
        cyclic_walks.select(F.col("at").alias("node")).distinct(), "node"
    )
    cycle_lengths = cycle_nodes.groupBy("least").agg(F.count("*").alias("length"))
    cycle_edges = skew_aware_join(cycle_nodes, cycle_lengths, "least").join(
        nodes, "node"
    )
    entry_nodes = cycle_edges.select(
        F.col("next").alias("at"), F.col("node").alias("end"), "length"
    )
    tail_pointers = (
        nodes.join(cyclic_walks, "node", "left_semi")
        .join(cycle_nodes.select("node", "least"), "node", "left")
        .select("node", F.when(F.col("least").isNull(), F.col("next")).alias("next"))
    )
    walks_to_entry = skew_aware_join(
        _apply_pointer_jumping(checkpointed(tail_pointers)), entry_nodes, "at"
    )
    hops = (F.col("hops") + F.col("length") - 1).cast("int")
    return finished_walks.unionByName(
        walks_to_entry.select("node", "end", hops.alias("hops"))
    )


def _apply_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Double the length of all walks until each has terminated or covered a whole cycle.

    A walk from ``node`` reaches ``at`` after ``hops`` steps, and ``least`` is the smallest node it
    has passed. Once an iteration terminates no walks, merges none and finds no smaller node, the
    positions of the active walks are exactly the nodes on cycles.
    """
    has_next = F.col("next").isNotNull()
    walks = nodes.select(
        "node",
        F.coalesce("next", "node").alias("at"),
        has_next.cast("long").alias("hops"),
        F.col("node").alias("least"),
        (~has_next).alias("ended"),
    )
    has_ended, previous_counts = F.col("ended"), None
    while True:
        continuations = walks.select(
            F.col("node").alias("at"),
            F.struct("at", "hops", "least", "ended").alias("rest"),
        )
        extended = skew_aware_join(
            walks.where(~has_ended), continuations, "at", "inner"
        ).select(
            "node",
            "rest.at",
            (F.col("hops") + F.col("rest.hops")).alias("hops"),
            F.least("least", "rest.least").alias("least"),
            "rest.ended",
            (F.col("rest.least") < F.col("least")).alias("lowered"),
        )
        walks = checkpointed(
            extended.unionByName(
                walks.where(has_ended), allowMissingColumns=True
            ).repartition("node")
        )
        active_count, position_count, lowered_count = (
            walks.where(~has_ended)
            .agg(F.count("*"), F.count_distinct("at"), F.count_if("lowered"))
            .first()
        )
        if active_count == 0 or (
            lowered_count == 0 and (active_count, position_count) == previous_counts
        ):
            return walks
        previous_counts = (active_count, position_count)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of an undirected graph; a component's ID is its smallest node.

    Uses the alternating large-star and small-star steps of Kiveris et al., *Connected Components
    in MapReduce and Beyond* (2014). They never add edges and shrink long paths quickly.
    """
    oriented_edges = edges.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")
    )
    links = checkpointed(
        oriented_edges.where(F.col("node") != F.col("other")).distinct()
    )
    while not _is_star_forest(links):
        links = checkpointed(_small_star(_large_star(links)))
    members = links.select("node", F.col("other").alias("component"))
    return members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller still."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "other")
    return (
        skew_aware_join(links, min_neighbours, "other")
        .select("node", F.coalesce("least", "other").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    larger_endpoint = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = skew_aware_join(links, _min_neighbours(links), "node")
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = links.select("node", F.lit(True).alias("is_upper")).union(
        links.select("other", F.lit(False))
    )
    is_unconverged = (F.bool_or("is_upper") & (F.count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).where("unsettled").isEmpty()
