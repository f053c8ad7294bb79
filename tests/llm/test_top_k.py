"""Tests that branch-and-bound top-k search matches brute-force scoring of all pairs."""

from random import Random

import numpy as np
import pytest

from terrashelf.llm import queries
from terrashelf.llm.top_k import ColumnarBlock, quantize, top_inner_products
from tests.llm.support import (
    collect_sorted_rows,
    run_duckdb_query,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector) for vec_id, vector in candidate_rows if vec_id != query_id
        ]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results, key=repr)


def run_top_k_search(spark, query_rows, candidate_rows, k, **options):
    input_dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "id", "score", "rank"
        )
        for rows in (query_rows, candidate_rows)
    )
    return collect_sorted_rows(top_inner_products(*input_dfs, k, **options))


@pytest.mark.parametrize(
    ("largest", "block_components"), [(1, 300), (100, 2000), (10**8, 10**6)]
)
def test_random_vectors_with_ties_and_skew_match_brute_force(
    spark, largest, block_components
):
    rng = Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(20)] for _ in range(200)]
    rows = list(enumerate(vectors + vectors[:1] * 100, -50))
    assert run_top_k_search(
        spark, rows[::9], rows, 5, block_components=block_components
    ) == brute_force_top_k(rows[::9], rows, 5)


def test_handles_nulls_duplicates_and_mixed_dimensions(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [5]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [-1] * 5000),
        (6, [1, 1]),
        (6, [1, 1]),
    ]
    rows = [*valid_rows, (7, None), (8, [1, None]), (None, [9, 9, 9])]
    assert run_top_k_search(spark, rows, rows, 9) == brute_force_top_k(
        valid_rows[:-1], valid_rows, 9
    )


def test_clamps_scores_to_int64_and_optionally_includes_self_matches(spark):
    rows = [(1, [2**62]), (2, [-(2**62)])]
    assert run_top_k_search(spark, rows[:1], rows, 2, skip_own=False) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 2, -(2**63)),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    rows = [(1, [1])]
    assert (
        run_top_k_search(spark, [], rows, 3)
        == run_top_k_search(spark, rows, [], 3)
        == run_top_k_search(spark, rows, rows, 3)
        == []
    )


def test_bounds_prune_most_candidates_early():
    vectors = np.rint(
        np.random.default_rng(0).normal(size=(5000, 64)) * 100 * 0.93 ** np.arange(64)
    )
    candidate_counts = [
        len(candidates)
        for candidates, _ in ColumnarBlock(vectors).narrow(
            vectors[0], np.arange(5000), 5
        )
    ]
    assert (
        candidate_counts == sorted(candidate_counts, reverse=True)
        and candidate_counts[4] < 100
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1, 0],
        [],
        *[None] * 4,
    ]


def test_nearest_embeddings_match_duckdb_on_sample_corpus(spark, corpus_folder):
    expected = run_duckdb_query(queries.NEAREST_EMBEDDINGS_SQL, corpus_folder)
    assert (
        collect_sorted_rows(queries.find_nearest_embeddings(spark, corpus_folder))
        == expected
    )
