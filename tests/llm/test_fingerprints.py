"""Test that the fingerprint collision rate matches the generalised Jaccard similarity of the word counts."""

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from terrashelf.llm.fingerprints import (
    NUM_SAMPLES,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

# Pairs of word count vectors over a shared synthetic vocabulary. In the first two pairs, only the weights differ.
COUNTS = [
    ([1] * 40, [3] * 40),
    ([100, 1, 1, 1], [10, 1, 1, 1]),
    ([1] * 300 + [0] * 100, [0] * 100 + [1] * 300),
    ([200 // rank for rank in range(1, 200)], [150 // rank for rank in range(1, 200)]),
    ([1, 0], [0, 1]),
]
TRIALS = 150


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(
                f"t{trial}w{word}"
                for word, count in enumerate(counts)
                for _ in range(count)
            ),
        )
        for case, count_pair in enumerate(COUNTS)
        for side, counts in enumerate(count_pair)
        for trial in range(TRIALS)
    ]
    texts_df = spark.createDataFrame(rows, "kind int, trial int, side int, text string")
    pivoted = (
        compute_fingerprints(texts_df, ["kind", "trial", "side"])
        .groupBy("kind", "trial")
        .pivot("side", [0, 1])
    )
    results = (
        pivoted.agg(F.first("fingerprint"))
        .select("kind", fingerprint_similarity("0", "1"))
        .collect()
    )
    for case, (left, right) in enumerate(COUNTS):
        expected = sum(map(min, left, right)) / sum(map(max, left, right))
        tolerance = 4 * (expected * (1 - expected) / TRIALS / NUM_SAMPLES) ** 0.5
        assert mean(rate for kind, rate in results if kind == case) == pytest.approx(
            expected, abs=tolerance
        )


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS, 100)]
    rows += [(None, "A b, a"), (50, "b a a"), (50, "b a a"), (50, "c")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "term", "weight", "fingerprint", "words"
    )
    results = compute_fingerprints(
        docs_df, ["doc_id", "weight", "odd.name", "fingerprint"], samples=8
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {(row.weight, row["odd.name"], len(row.fingerprint)) for row in results} == {
        ("mine", "mine", 64)
    }

    fingerprints = {row.doc_id: row.fingerprint for row in results}
    edge_fingerprints = [fingerprints[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert edge_fingerprints == [
        fingerprints[100 + doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert (
        edge_fingerprints[0] == edge_fingerprints[1]
        and len(set(edge_fingerprints)) == len(edge_fingerprints) - 1
    )
    assert [row.fingerprint for row in results].count(fingerprints[None]) == 3


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = compute_fingerprints(create_documents_df(spark, []), samples=2)
    assert result_df.collect() == []
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_similarity_is_null_when_either_fingerprint_is_null(spark):
    rows = [("0" * 16, "0" * 8 + "1" * 8), (None, "0" * 16), ("0" * 16, None)]
    pairs_df = spark.createDataFrame(rows, "a string, b string")
    assert [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ] == [0.5, None, None]
