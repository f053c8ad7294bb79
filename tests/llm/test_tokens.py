"""Tests that word-by-word encoding and decoding match the tokenizers library."""

import hashlib
import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrashelf.llm import bpe, queries, tokens
from terrashelf.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    library,
    get_reference_token_ids,
    packed,
    collect_sorted_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,'aZséÀßİ1\u00a0\u2003\u3000\u0085\u0301\x1c",
    "'ll",
    "<|endoftext|>",
    "the",
    "  ",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=2)), max_size=12
).map("".join)


@cache
def forgetful_encoder(vocabulary):
    return tokens.Encoder(Path(vocabulary).read_text(encoding="utf-8"), words_kept=16)


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY])
@settings(max_examples=600, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    vocabulary = tokens.vocabulary_path(name)
    encoder = forgetful_encoder(vocabulary)
    assert encoder.word_by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        packed(get_reference_token_ids(vocabulary, text)) for text in texts
    ]


def test_split_words_preserves_leading_whitespace():
    words = split_words(pa.array(["to be, or  to be.", "", "\nbe"]))
    actual = words.distinct.take(words.slots).to_pylist()
    assert actual == [b"to", b" be", b",", b" or", b"  to", b" be", b".", b"\nbe"]
    assert (words.offsets.tolist(), len(words.distinct)) == ([0, 7, 7, 8], 7)


def test_context_dependent_vocabulary_requires_full_text_encoding(
    spark, byte_vocabulary, tmp_path
):
    tokenizer_config = json.loads(Path(byte_vocabulary).read_text(encoding="utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    docs_df = create_documents_df(spark, ["one, two"])
    assert collect_sorted_rows(tokens.tokenize(docs_df, str(path))) == [
        (0, packed(get_reference_token_ids(str(path), "one, two")))
    ]
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(docs_df, str(path))


def test_tokenize_appends_end_token_to_each_document(spark, word_vocabulary):
    encoded_df = tokens.tokenize(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS), "ids"),
        word_vocabulary,
        end_id=1,
    )
    expected = {
        doc_id: [*get_reference_token_ids(word_vocabulary, text), 1]
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert (
        dict(encoded_df.select("doc_id", tokens.unpack_token_ids("ids")).collect())
        == expected
    )


@pytest.mark.parametrize("frequent_words", [0, 10, bpe.MAX_FREQUENT_WORDS])
def test_word_join_round_trips_edge_case_rows(spark, byte_vocabulary, frequent_words):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "none again"),
        *[(50, "twice over")] * 2,
        (50, "b"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "word", "ranks", "position"
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df, byte_vocabulary, frequent_words=frequent_words),
        byte_vocabulary,
    )
    expected = [
        (doc_id, packed(get_reference_token_ids(byte_vocabulary, text)), text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(decoded_df) == sorted(expected, key=repr)


def test_word_table_has_one_row_per_distinct_word(spark, byte_vocabulary):
    words_df = bpe.build_word_table(
        create_documents_df(spark, ["a b b", "a b", None]), byte_vocabulary
    )
    assert collect_sorted_rows(words_df.select("word", "occurrences")) == [
        (b" b", 3),
        (b"a", 2),
    ]


def test_empty_input_returns_no_rows(spark, byte_vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), byte_vocabulary), byte_vocabulary
        ).collect()
        == []
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, byte_vocabulary):
    multibyte_ids = get_reference_token_ids(byte_vocabulary, "日本語 👩 é")
    sequences = [
        [],
        [50256, 0],
        [99_999, 64],
        *(
            multibyte_ids[start:stop]
            for stop in range(len(multibyte_ids))
            for start in range(stop)
        ),
    ]
    encoded_df = spark.createDataFrame(
        [*enumerate(map(packed, sequences)), (-1, None)], "number long, ids binary"
    )
    expected = dict(
        enumerate(
            library(byte_vocabulary).decode(ids, skip_special_tokens=False)
            for ids in sequences
        )
    )
    assert dict(
        bpe.decode(encoded_df, byte_vocabulary).drop("ids").collect()
    ) == expected | {-1: None}


def test_bpe_round_trip_on_sample_corpus(spark, corpus_folder, corpus, byte_vocabulary):
    expected = []
    for doc_id, doc in corpus.items():
        ids = get_reference_token_ids(byte_vocabulary, doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), (doc["text"] or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus_folder)) == sorted(
        expected, key=repr
    )
