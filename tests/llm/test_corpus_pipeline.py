"""Test that each pipeline stage removes the expected content and leaves clean documents unchanged."""

from random import Random

import pytest

import corpus_pipeline
from terrashelf.llm.frames import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_reference_token_ids,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "made up", len(row[1] or "")) for row in rows], SCHEMA
    )


def run_pipeline_stages(spark, docs_df):
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(docs_df := materialize_to_parquet(stage(spark, docs_df, "")))
    return stage_dfs


def test_invalid_and_duplicate_documents_are_dropped_at_expected_stages(
    spark, corpus, word_vocabulary
):
    rng = Random(3)
    words = " ".join(
        doc["text"] for doc in corpus.values() if doc["lang"] == "en" and doc["text"]
    ).split()

    def generate_text(num_lines, words_per_line=30):
        return "\n".join(
            " ".join(rng.choices(words, k=words_per_line)) for _ in range(num_lines)
        )

    boilerplate = generate_text(40)
    single_line = generate_text(1, 300)
    page = generate_text(6)
    clean = {
        1: page,
        2: single_line,
        3: f"{generate_text(3)}\n{boilerplate}",
        4: "the",
        5: generate_text(2000),
    }
    dirty = {6: f"{boilerplate}\n{generate_text(3)}", 7: page, 8: f"{single_line} more"}
    dirty |= {9: None, 10: "1234 ---", 11: "только русский"}
    rows = [
        (doc_id, text, "en" if doc_id < 4 else None)
        for doc_id, text in (clean | dirty).items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "score", "lang_pred", "removed_lines", "label", "length"
    )
    *filtered_dfs, pieces_df = run_pipeline_stages(spark, docs_df)

    assert all(df.columns == docs_df.columns for df in filtered_dfs)
    lang_filtered, trimmed, deduped = (
        {row.doc_id: row for row in df.collect()} for df in filtered_dfs
    )
    assert (sorted(lang_filtered), sorted(trimmed), sorted(deduped)) == (
        [*clean, 6, 7, 8],
        [*clean, 6, 8],
        [*clean, 6],
    )
    assert {doc_id: deduped[doc_id].text for doc_id in clean} == clean
    assert {(row.lang, row.score, row.removed_lines) for row in deduped.values()} == {
        ("en", "mine", "mine")
    }
    assert deduped[6].n_chars == len(deduped[6].text) < len(dirty[6]) / 3
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(get_reference_token_ids(word_vocabulary, row.text)) + 1
        for doc_id, row in deduped.items()
    }


@pytest.mark.parametrize("lang", ["en", None])
def test_handles_edge_cases_and_duplicates_with_and_without_labels(spark, lang):
    rows = [(doc_id, text, lang) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "many more words", lang)
    ]
    lang_filtered_df, _, deduped_df, pieces_df = run_pipeline_stages(
        spark, table(spark, rows)
    )
    assert all(any(map(str.isalpha, row.text)) for row in lang_filtered_df.collect())
    assert (
        deduped_df.count()
        == lang_filtered_df.distinct().count()
        == pieces_df.where("piece = 0").count()
    )
    # The long text dominates the only language profile. Without labels, every text containing a letter is retained.
    expected = (
        {EDGE_CASE_TEXTS[-1], "many more words"}
        if lang
        else {*EDGE_CASE_TEXTS[4:], "many more words"}
    )
    assert {row.text for row in deduped_df.collect()} >= expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
