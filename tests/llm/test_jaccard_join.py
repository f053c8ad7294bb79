"""Test that the sharded T-occurrence search finds the same connected components as an all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrashelf.llm import jaccard_join, queries
from terrashelf.llm.divide_skip import InvertedIndex
from terrashelf.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from terrashelf.llm.shingles import compute_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    collect_sorted_rows,
    run_duckdb_query,
    with_conflicting_columns,
)


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets, labels = [get_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[a] != labels[b]
            and left
            and len(left & right) >= Fraction(str(threshold)) * len(left | right)
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    sizes = Counter(labels)
    return sorted(
        (
            (doc_id, len(shingle_sets[doc_id]), label, sizes[label])
            for doc_id, label in enumerate(labels)
        ),
        key=repr,
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 2)] = generate_random_words(
            rng, rng.randint(0, 2), 30
        )
    return words


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\u00a0", max_size=30), min_size=1),
    words=st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, words):
    hashed_sets = [
        set(hashes.tolist()) for hashes in compute_shingle_sets(pa.array(texts), words)
    ]
    raw_sets = [get_shingles(text, words) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in raw_sets] for b in raw_sets
    ]


@pytest.mark.parametrize("threshold", ["1/10", "1/2", "4/5", "17/20", "1"])
@pytest.mark.parametrize("universe", [6, 40, 600])
def test_divide_skip_matches_brute_force(threshold, universe):
    rng, threshold = Random(universe), Fraction(threshold)
    sets = sorted(
        (
            set(rng.sample(range(universe), rng.randint(1, universe)))
            for _ in range(120)
        ),
        key=len,
    )
    index = InvertedIndex(
        [np.array(list(tokens)) for tokens in sets], list(map(len, sets)), threshold
    )
    for query in [*sets[::8], {*sets[-1], -1, universe}]:
        candidate_mask = np.array([rng.random() < 0.8 for _ in sets])
        is_similar = [
            len(tokens & query) >= threshold * len(tokens | query) for tokens in sets
        ]
        expected = [
            (set_id, len(sets[set_id] & query))
            for set_id in np.flatnonzero(candidate_mask & is_similar)
        ]
        assert (
            list(index.similar(np.array(list(query)), len(query), candidate_mask))
            == expected
        )


def generate_near_duplicate_texts(rng):
    texts, footer = [], generate_random_words(rng, 25)
    for _ in range(25):
        base = mutated = generate_random_words(
            rng, rng.choice([3, 30, 120])
        ) + footer * rng.randint(0, 1)
        for _ in range(rng.choice([1, 4, 25])):
            mutated = apply_random_edits(rng, mutated, 1)
            texts += [
                " ".join(mutated),
                " ".join(apply_random_edits(rng, base, rng.randint(0, 4))),
            ]
    rng.shuffle(texts)
    return texts


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = [*generate_near_duplicate_texts(Random(0)), None, ""]
    shingle_sets = [frozenset(get_shingles(text, 3)) for text in texts]
    canonical_ids = {
        shingles: shingle_sets.index(shingles) for shingles in shingle_sets if shingles
    }
    all_pairs = (
        (canonical_ids[a], canonical_ids[b], len(a & b), len(a | b))
        for a, b in combinations(canonical_ids, 2)
    )
    pairs_df, membership_df = find_similar_pairs(
        create_documents_df(spark, texts), 3, 0.8, shard_shingles=1500
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (pair for pair in all_pairs if 5 * pair[2] >= 4 * pair[3]), key=repr
    )
    assert dict(membership_df.collect()) == dict(
        enumerate(map(canonical_ids.get, shingle_sets))
    )


@pytest.mark.parametrize(
    ("words", "threshold", "shard_shingles"),
    [(4, 0.85, 1), (5, 0.8, 2000), (1, 0.5, 600)],
)
def test_components_match_brute_force(spark, words, threshold, shard_shingles):
    texts = generate_near_duplicate_texts(Random(words))
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, texts),
        words,
        threshold,
        shard_shingles=shard_shingles,
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        texts, words, threshold
    )


def test_large_component_across_many_shards_requires_few_probes(spark, monkeypatch):
    rng = Random(7)
    probe_counts = []
    original_search = jaccard_join._search
    base = generate_random_words(rng, 200)
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(3000)
    ]

    def search_spy(members_df, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.distinct().count())
        return original_search(members_df, probes_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), shard_shingles=10_000
    )
    assert collect_sorted_rows(
        result_df.select("component_id", "component_size").distinct()
    ) == [(0, 3000)]
    assert sum(probe_counts) < len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    assert [
        row[2]
        for row in collect_sorted_rows(
            find_near_duplicate_groups(create_documents_df(spark, texts), 1, 0.85)
        )
    ] == [0, 0, 2]


def test_edge_case_texts_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB", "É", "é"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts),
        "shingles",
        "size",
        "label",
        "own",
        "component_id",
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df, 4, 0.85)
    ) == brute_force_clusters(texts, 4, 0.85)


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a b"), (7, "A B"), (8, "a b"), (None, "alone")]
    rows += [(9, "twice"), (9, "twice"), (9, "other"), (1, None), (2, "")]
    docs_df = create_documents_df(spark, rows)
    component_ids = [7, 7, 7, None, 9, 9, 9, 1, 2]
    expected = [
        (doc_id, component_id) for (doc_id, _), component_id in zip(rows, component_ids)
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    ) == sorted(expected, key=repr)

    deduped_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "label", "place")
    )
    assert (
        deduped_df.columns
        == with_conflicting_columns(docs_df, "label", "place").columns
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sorted(
        [rows[i] for i in (1, 3, 4, 6, 7, 8)], key=repr
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(create_documents_df(spark, []), threshold=0)


def test_sample_components_match_duckdb_reference(spark, corpus_folder):
    expected = run_duckdb_query(queries.NEAR_DUPLICATE_COMPONENTS_SQL, corpus_folder)
    assert (
        collect_sorted_rows(
            queries.find_near_duplicate_components(spark, corpus_folder)
        )
        == expected
    )
