"""Tests for the general-purpose operators, using generated data that spans many partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from terrashelf.operators import graphs, sequences
from terrashelf.operators.evaluation import compute_once, repartition_small_scan
from terrashelf.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    bloom_prefilter,
)
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.workspace import checkpointed
from tests.brute_force import geometry
from tests.brute_force.common import shortest_distances
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_dataframe
from tests.support.settings import LARGE_DATA_CONF, get_executed_plan, session_settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def chance():
    return random.Random(0)


def sample_skewed_key(chance):
    return "hot" if chance.random() < 0.7 else f"g{chance.randrange(20)}"


def build_adjacency_map(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return dict(adjacency)


def test_row_numbers_are_contiguous_across_partitions(spark, chance):
    rows = [
        (sample_skewed_key(chance), position)
        for position in chance.sample(range(10**9), 2000)
    ]
    group_counts, expected = Counter(), []
    for group, position in sorted(rows, reverse=True):
        expected.append((group, position, group_counts[group]))
        group_counts[group] += 1
    numbered_df = sequences.add_row_numbers(
        make_dataframe(spark, "g string, p bigint", rows), [F.desc("p")], by=["g"]
    )
    assert_same_rows(numbered_df, expected)


def test_only_last_batch_is_partial(spark):
    batches_df = sequences.assign_batches(spark.range(2503), 1000, ["id"])
    assert_same_rows(
        batches_df.select("id", "batch_no", "entry_no"),
        [(n, n // 1000, n % 1000) for n in range(2503)],
    )


@pytest.mark.parametrize("size", [0, -1, 2.5, True, None])
def test_batch_size_must_be_positive_integer(spark, size):
    with pytest.raises(ValueError, match="batch size"):
        sequences.assign_batches(spark.range(1), size, ["id"])


def test_as_of_aggregate_includes_facts_with_equal_timestamp(spark, chance):
    facts = [
        (sample_skewed_key(chance), chance.randrange(40), chance.randrange(99))
        for _ in range(300)
    ]
    probes = [
        (sample_skewed_key(chance), chance.choice([7, chance.randrange(-5, 45)]), n)
        for n in range(900)
    ]
    expected = []
    for group, probe_time, probe_id in probes:
        amounts = [
            amount
            for fact_group, fact_time, amount in facts
            if fact_group == group and fact_time <= probe_time
        ]
        expected.append(
            (group, probe_time, probe_id, sum(amounts) if amounts else None)
        )
    actual_df = sequences.aggregate_as_of(
        make_dataframe(spark, "g string, at int, n int", probes),
        make_dataframe(spark, "g string, at int, v int", facts),
        ["g"],
        "at",
        {"v": F.sum},
    )
    assert_same_rows(actual_df, expected)


def test_latest_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(0, 10_000, numPartitions=4).withColumn("key", F.col("id") % 2)
    latest_df = get_latest_per_key(df, ["key"], ["id"])
    assert_same_rows(latest_df, [(9998, 0), (9999, 1)])
    assert (
        "Partial" in get_executed_plan(latest_df).split("Exchange hashpartitioning")[1]
    )


def test_skew_aware_join_splits_hot_key_when_joining_aggregate(spark):
    facts_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "md5(string(id)) AS load"
    )
    counts_df = spark.range(60_000).groupBy((F.col("id") % 30_000).alias("key")).count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, low_threshold_conf):
        assert "skew=true" not in get_executed_plan(
            facts_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            skew_aware_join(facts_df, counts_df, "key")
        )


def test_broadcast_if_small_respects_size_limit(spark):
    large_df = spark.range(1000)
    small_df = spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        skew_aware_join(large_df, broadcast_if_small(small_df, max_bytes=10_000), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        skew_aware_join(large_df, broadcast_if_small(small_df, max_bytes=100), "id")
    )


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(spark.range(10), digest=F.md5(F.col("id").cast("string")))
    assert (
        get_executed_plan(
            df.where("digest > '4' AND digest < 'c'").select(F.upper("digest"))
        ).count("md5(")
        == 1
    )


def test_only_scans_with_fewer_partitions_than_cores_are_repartitioned(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=num_cores + 1)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == num_cores
    )


@pytest.fixture
def edges(chance):
    """Return the edges of a random graph with cycles and self-loops, plus a chain leading into it."""
    random_edges = [(chance.randrange(40), chance.randrange(40)) for _ in range(55)]
    return [
        *random_edges,
        *random_edges[:5],
        (3, 3),
        (100, 0),
        *((node + 1, node) for node in range(100, 118)),
    ]


def assert_depths_and_least_predecessors(spark, edges, start):
    depths = shortest_distances(build_adjacency_map(edges), start)
    expected = [
        (
            node,
            depth,
            min(
                (
                    src
                    for src, dst in edges
                    if dst == node and depths.get(src) == depth - 1
                ),
                default=None,
            ),
        )
        for node, depth in depths.items()
    ]
    actual_df = graphs.compute_bfs_depths(
        make_dataframe(spark, "src int, dst int", edges),
        make_dataframe(spark, "node int", [(start,)]),
    )
    assert_same_rows(actual_df, expected)


def test_bfs_depths_on_random_cyclic_graph(spark, edges):
    assert_depths_and_least_predecessors(spark, edges, 118)


def test_bfs_depths_on_long_cycle_with_shortcuts_through_junctions(spark):
    cycle_edges = [(node, (node + 1) % 1000) for node in range(1000)]
    shortcut_edges = [
        (0, -1),
        (-1, -1),
        (-1, -2),
        (-2, -2),
        (-2, 500),
        (2, 500),
        (500, 600),
        (-7, -8),
        (-8, -7),
        (-8, 3),
    ]
    assert_depths_and_least_predecessors(
        spark, [*cycle_edges, *shortcut_edges, (-2, 700)], 0
    )


def test_shortest_distances_between_all_connected_nodes(spark, edges):
    graph = build_adjacency_map(edges)
    expected = [
        (src, dst, hops)
        for src in graph
        for dst, hops in shortest_distances(graph, src).items()
        if hops
    ]
    assert_same_rows(
        graphs.compute_shortest_distances(
            make_dataframe(spark, "src int, dst int", edges)
        ),
        expected,
    )


def test_reachable_sums_count_each_node_once(spark, chance, edges):
    cycle_edges = [(200, 201), (201, 202), (202, 200), (202, 203), (203, 204), (203, 0)]
    random_edges = [
        (base + chance.randrange(8), base + chance.randrange(8))
        for base in [*range(300, 700, 8)] * 9
    ]
    unique_edges = sorted(
        {(src, dst) for src, dst in edges + cycle_edges + random_edges if src != dst}
    )
    graph = build_adjacency_map(unique_edges)
    weights = {node: chance.randrange(10**6) for node in range(700)}
    expected = [
        (node, sum(weights[reachable] for reachable in shortest_distances(graph, node)))
        for node in weights
    ]
    input_dfs = make_dataframe(spark, "src int, dst int", unique_edges), make_dataframe(
        spark, "node int, weight int", list(weights.items())
    )
    assert_same_rows(graphs.sum_reachable_weights(*input_dfs), expected)


def test_back_edges_to_root_do_not_cause_all_pairs_expansion(spark):
    num_nodes = 100_000
    tree_df = spark.range(1, num_nodes).selectExpr(
        "(id - 1) div 400 AS src", "id AS dst"
    )
    edges_df = tree_df.union(spark.range(1, num_nodes).selectExpr("id", "0L"))
    totals_df = graphs.sum_reachable_weights(
        edges_df, spark.range(num_nodes).selectExpr("id AS node", "1 AS nodes")
    )
    assert_same_rows(totals_df.groupBy("nodes").count(), [(num_nodes, num_nodes)])


@pytest.fixture
def written(monkeypatch):
    """Record the columns and row count of each checkpoint written by the graph traversals."""
    checkpoint_stats = []

    def record_checkpoint(df):
        df = checkpointed(df)
        checkpoint_stats.append((df.columns, df.count()))
        return df

    monkeypatch.setattr(graphs, "checkpointed", record_checkpoint)
    return checkpoint_stats


@pytest.mark.parametrize("has_back_links", [False, True])
def test_long_chain_has_bounded_checkpoint_count_and_size(
    spark, written, has_back_links
):
    num_nodes = 10_000
    edges_df = spark.range(1, num_nodes).selectExpr("id - 1 AS src", "id AS dst")
    edges_df = (
        edges_df.union(edges_df.select("dst", "src")) if has_back_links else edges_df
    )
    totals_df = graphs.sum_reachable_weights(
        edges_df, spark.range(num_nodes).selectExpr("id AS node", "1 AS nodes")
    )
    assert_same_rows(
        totals_df,
        [
            (node, num_nodes if has_back_links else num_nodes - node)
            for node in range(num_nodes)
        ],
    )
    depths_df = graphs.compute_bfs_depths(edges_df, spark.range(1).toDF("node"))
    assert_same_rows(depths_df.drop("via"), [(node, node) for node in range(num_nodes)])
    assert max(count for _, count in written) < 2 * num_nodes and len(written) < 80


def test_bfs_iteration_checkpoints_only_its_frontier(spark, written):
    diamond_edges = [
        (3 * n + a, 3 * n + b)
        for n in range(8)
        for a, b in [(0, 1), (0, 2), (1, 3), (2, 3)]
    ]
    assert_depths_and_least_predecessors(spark, diamond_edges, 0)
    assert [count for columns, count in written if "depth" in columns] == [1] * 7 + [0]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(0, 200_000, 10)) and len(candidate_ids) < 20_100


def test_traversal_stops_at_sink_or_before_revisiting_node(spark, chance):
    successors = {node: chance.choice([None, *range(60)]) for node in range(60)}
    successors |= {node: node + 1 for node in range(100, 170)} | {170: 130}
    successors |= {node: node - 1 for node in range(201, 240)} | {
        200: 200,
        300: None,
        301: 300,
    }
    expected = []
    for start in successors:
        path = [start]
        while successors[path[-1]] not in (None, *path):
            path.append(successors[path[-1]])
        expected.append((start, path[-1], len(path) - 1))
    assert_same_rows(
        graphs.find_terminal_nodes(
            checkpointed(
                make_dataframe(spark, "node int, next int", list(successors.items()))
            )
        ),
        expected,
    )


def test_connected_components_are_labeled_by_min_node(spark, chance):
    chain_nodes = chance.sample(range(1000, 1300), 300)
    edge_list = [
        (a, b)
        for a, b in ((chance.randrange(200), chance.randrange(200)) for _ in range(120))
        if a != b
    ]
    edge_list += list(zip(chain_nodes, chain_nodes[1:], strict=False))
    graph = build_adjacency_map(edge_list + [(b, a) for a, b in edge_list])
    expected = [(node, min(shortest_distances(graph, node))) for node in graph]
    assert_same_rows(
        graphs.connected_components(
            make_dataframe(spark, "src int, dst int", edge_list)
        ),
        expected,
    )
