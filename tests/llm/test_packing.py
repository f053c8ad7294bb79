"""Test that packing places each piece exactly once, without gaps or overlaps, in a near-optimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrashelf.llm import packing, queries, tokens
from terrashelf.llm.packing_plan import solve_bin_configurations, plan_packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_reference_token_ids,
    packed,
    collect_sorted_rows,
    with_conflicting_columns,
)


def validate_and_count_sequences(placements, capacity):
    """Assert that ``(sequence_id, offset, length)`` placements are contiguous and fit; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def plan_placements(counts, capacity, large_share, groups):
    lengths = sorted(Counter(counts).elements(), reverse=True)
    plan = plan_packing(counts, capacity, large_share, groups)
    end_ranks = [*(rule.first_rank for rule in plan[1:]), len(lengths)]
    placements = [
        (
            rule.first_bin + i // rule.per_bin,
            rule.first_offset + i % rule.per_bin * length,
            length,
        )
        for rule, end_rank in zip(plan, end_ranks)
        for i, length in enumerate(lengths[rule.first_rank : end_rank])
    ]
    assert len(placements) == len(lengths)
    return placements


@settings(max_examples=200, deadline=None, database=None)
@given(
    counts=st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    large_share=st.sampled_from([0.1, 0.25, 1 / 3, 1]),
    groups=st.integers(1, 20),
)
def test_plan_always_produces_valid_packing(counts, large_share, groups):
    validate_and_count_sequences(plan_placements(counts, 60, large_share, groups), 60)


def test_bin_configurations_outperform_best_fit_on_its_worst_case():
    counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert (
        validate_and_count_sequences(plan_placements(counts, 1000, 1, 5), 1000) == 1100
    )
    assert (
        validate_and_count_sequences(plan_placements(counts, 1000, 0.2, 5), 1000) == 900
    )


def test_bin_configurations_satisfy_capacity_and_demand():
    configurations = solve_bin_configurations([60, 40, 30], np.array([10, 30, 40]), 100)
    assert sorted(configurations) == [([0, 1], 10), ([1, 2, 2], 20)]


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**10 // length for length in range(1, 4097)}
    assert (
        len(
            plan_packing(
                counts, 4096, packing.LARGE_PIECE_RATIO, packing.NUM_SIZE_GROUPS
            )
        )
        < 50_000
    )


def test_splits_packs_and_assembles_edge_case_texts(spark, word_vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (60, "twice"), (60, "twice")]
    tokenized_df = with_conflicting_columns(
        tokens.tokenize(create_documents_df(spark, rows), word_vocabulary, end_id=1),
        "piece",
        "start",
    )
    packed_df = packing.pack(packing.split_documents(tokenized_df, 500), 500)
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(word_vocabulary, text), 1]
        expected += [
            (doc_id, start // 500, start, packed(ids[start : start + 500]))
            for start in range(0, len(ids), 500)
        ]
    assert sorted(
        ((p.doc_id, p.piece, p.start, p.ids) for p in pieces), key=repr
    ) == sorted(expected, key=repr)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 500
    )
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_invalid_lengths_get_null_placements(spark):
    lengths_df = spark.createDataFrame(
        [(None,), (0,), (-1,), (11,), (10,), (4,), (6,)], "size int"
    )
    packed_df = packing.pack(
        with_conflicting_columns(lengths_df, "length", "row_no", "OFFSET"),
        10,
        "size",
        tie_breaks=(),
    )
    assert {
        row["size"]: (row.sequence_id, row.offset) for row in packed_df.collect()
    } == {
        **dict.fromkeys([None, 0, -1, 11], (None, None)),
        **{6: (0, 0), 4: (0, 6), 10: (1, 0)},
    }
    assert collect_sorted_rows(
        packed_df.select("length", "row_no", "`odd.name`").distinct()
    ) == [("mine",) * 3]


def test_handles_empty_input_and_rejects_invalid_capacity(spark):
    assert queries.build_sequence_layout(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        packing.pack(create_documents_df(spark, []), capacity=0)


def test_sample_packing_is_within_one_sequence_of_lower_bound(
    spark, corpus_folder, corpus, word_vocabulary
):
    pieces = queries.pack_document_sequences(spark, corpus_folder).collect()
    expected = set()
    for doc_id, doc in corpus.items():
        ids = [*get_reference_token_ids(word_vocabulary, doc["text"]), 1]
        for start in range(0, len(ids), 4096):
            piece_tokens = ids[start : start + 4096]
            expected.add(
                (
                    doc_id,
                    start // 4096,
                    start,
                    len(piece_tokens),
                    zlib.crc32(packed(piece_tokens)),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 4096)
    assert (
        validate_and_count_sequences(
            [(p.sequence_id, p.offset, p.length) for p in pieces], 4096
        )
        <= lower_bound + 1
    )
