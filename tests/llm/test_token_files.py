"""Tests for token file round trips and compact Elias-Fano encoding of document offsets."""

import math
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrashelf.llm import queries
from terrashelf.llm.elias_fano import EliasFano
from terrashelf.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_reference_token_ids,
    packed,
    collect_sorted_rows,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(
    gaps=st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1),
    repeats=st.integers(1, 90),
    data=st.data(),
)
def test_elias_fano_select_decodes_any_range(gaps, repeats, data):
    values = np.cumsum(gaps * repeats)
    encoded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    assert encoded.select(0, len(values)).tolist() == values.tolist()


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_value = 8 * len(EliasFano.of(values).to_bytes()) / len(values)
    assert bits_per_value < math.log2(values[-1] / len(values)) + 2.2


def test_edge_case_rows_round_trip_in_doc_id_order(spark, byte_vocabulary, target):
    rows = [
        (None, "no id"),
        (-(2**62), "low"),
        *enumerate(EDGE_CASE_TEXTS),
        (70, "twice"),
        (70, "twice"),
        (2**62, "high"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows[::-1]), "ids", "start", "place"
    )
    manifest_df = write_token_files(
        docs_df, byte_vocabulary, target, end_id=0, shard_tokens=40
    )
    manifest = manifest_df.orderBy("docs_before").collect()

    ids_per_doc = [
        [*get_reference_token_ids(byte_vocabulary, text), 0] for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (index, row[0], offset, packed(ids))
        for index, (row, offset, ids) in enumerate(zip(rows, offsets, ids_per_doc))
    ]
    assert collect_sorted_rows(read_token_files(spark, target)) == sorted(
        expected, key=repr
    )
    assert (
        collect_sorted_rows(read_token_files(spark, target, first=3, count=6))
        == expected[3:9]
    )

    ids_per_shard = [
        np.fromfile(f"{target}/shards/{shard.name}.ids", "<u2") for shard in manifest
    ]
    assert np.concatenate(ids_per_shard).tolist() == sum(ids_per_doc, [])
    assert all(shard.n_tokens <= 40 or shard.n_docs == 1 for shard in manifest)


def test_empty_documents_and_32_bit_token_ids_round_trip(
    spark, byte_vocabulary, target
):
    write_token_files(create_documents_df(spark, [None, ""]), byte_vocabulary, target)
    assert collect_sorted_rows(read_token_files(spark, target)) == [
        (0, 0, 0, b""),
        (1, 1, 0, b""),
    ]
    write_token_files(
        create_documents_df(spark, ["a"]), byte_vocabulary, target, end_id=2**31
    )
    assert collect_sorted_rows(read_token_files(spark, target)) == [
        (0, 0, 0, packed([64, 2**31]))
    ]


def test_empty_input_writes_no_shards(spark, byte_vocabulary, target):
    assert (
        write_token_files(
            create_documents_df(spark, []), byte_vocabulary, target
        ).collect()
        == []
    )
    assert read_token_files(spark, target).collect() == []


def test_reading_truncated_shard_raises(spark, byte_vocabulary, target):
    (shard,) = write_token_files(
        create_documents_df(spark, ["some words"]), byte_vocabulary, target
    ).collect()
    Path(f"{target}/shards/{shard.name}.ids").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="does not have the size"):
        read_token_files(spark, target).collect()


def test_token_file_round_trip_on_sample_corpus(
    spark, corpus_folder, corpus, byte_vocabulary
):
    expected, offset = [], 0
    for doc_id in sorted(corpus):
        ids = [*get_reference_token_ids(byte_vocabulary, corpus[doc_id]["text"]), 0]
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    assert collect_sorted_rows(
        queries.token_file_round_trip(spark, corpus_folder)
    ) == sorted(expected, key=repr)
