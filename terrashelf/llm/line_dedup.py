"""Removing runs of lines that repeat anywhere in the corpus, in SQL expressions only.

Texts are cut into chunks of lines where a rolling hash over the line hashes has a local minimum.
A cut depends only on the lines around it, so a passage is cut alike wherever it stands. Short passages
and the ends of long ones fill no chunk, so the shortest run from each line on counts as a chunk too.
Only chunks whose hash occurs twice are fetched, and their bytes decide whether they are the same.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.llm.frames import (
    ROW_KEY,
    column,
    select_keyed_texts,
    unpack_row,
    materialize_to_parquet,
)
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.joins import skew_aware_join, bloom_prefilter

_SPANS_SCHEMA = "array<struct<first_line: int, n_lines: int>>"
# Within a lambda, slice would copy all lines of the text for each chunk.
_CHUNK_LINES_SQL = "transform(array_repeat(0, span.n_lines), (zero, line_no) -> lines[span.first_line + line_no])"


def remove_repeated_chunks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2,
    min_lines: int = 2,
) -> DataFrame:
    """Every row, without the runs of lines whose very bytes also start at an earlier place.

    Earlier means a lesser id (null last), then an earlier line; rows that share an id follow a hash
    of their text. A run needs ``min_lines`` lines that are not blank, and goes from the first of them
    to the last. Blank lines around it go if their chunk repeats. A run may overlap its earlier self,
    so three equal lines leave one, but no line is ever removed where it first occurs.

    Adds or replaces ``n_lines`` (before the removal), ``removed_lines`` and ``removed_spans``, a list
    of ``first_line`` (from 0) and ``n_lines`` in which no two spans touch. Null and empty texts have
    no lines and stay as they are. Rows equal in both id and text count as one document, and each
    gets its result.
    """
    others = (
        F.lit(None).alias(name) if name in (id_col, text_col) else column(name)
        for name in docs.columns
    )
    carried = F.struct(*others).alias("row"), column(text_col).isNull().alias("absent")
    texts = select_keyed_texts(docs, id_col, text_col, *carried)
    removals = _find_duplicate_spans(texts, window, min_lines)

    marked = texts.join(removals, ROW_KEY, "left")
    split = compute_once(
        marked,
        lines=F.split("text", "\n"),
        spans=F.coalesce("removed", F.array().cast(_SPANS_SCHEMA)),
    )
    # What stays are the gaps before, between and after the removed spans.
    gap_starts = (
        "array_prepend(transform(spans, span -> span.first_line + span.n_lines), 0)"
    )
    gap_ends = "array_append(spans.first_line, size(lines))"
    gap_spans = f"zip_with({gap_starts}, {gap_ends}, (a, b) -> struct(a AS first_line, b - a AS n_lines))"
    gaps = f"transform({gap_spans}, span -> {_CHUNK_LINES_SQL})"
    results = {
        id_col: F.col("doc_id"),
        text_col: F.expr(
            rf"IF(size(spans) > 0, array_join(flatten({gaps}), '\n'), IF(absent, NULL, text))"
        ),
        "n_lines": F.expr("IF(text = '', 0, size(lines))"),
        "removed_lines": F.expr(
            "aggregate(spans, 0, (sum, span) -> sum + span.n_lines)"
        ),
        "removed_spans": F.col("spans"),
    }
    return unpack_row(split, results)


def extract_line_chunks(
    texts: DataFrame, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Id and row key, ``span``, ``chunk`` and ``chunk_hash`` of each chunk of keyed texts that has enough lines.

    The rolling hash is a cyclic polynomial: the XOR of the last ``window`` line hashes, each rotated
    by its age. It skips blank lines, which belong to the line before them, or at the top to the first
    chunk. No cut leaves a single line, so every line of a text of several lies in a chunk of several.
    Every ``min_lines`` successive lines that are not blank, with the blank ones between, are a chunk as well.
    """
    rotated = (
        f"(get(hashes, i - {age}) << {age} | get(hashes, i - {age}) >>> {64 - age})"
        for age in range(1, window)
    )
    rolled = " ^ ".join(["hash", *(f"coalesce({older}, 0L)" for older in rotated)])
    is_cut = "i BETWEEN 2 AND size(filled) - 2 AND rolling[i] < rolling[i - 1] AND rolling[i] <= rolling[i + 1]"
    first = "IF(i = 0, 0, filled[start])"
    end = "coalesce(get(filled, get(starts, i + 1)), size(lines))"
    span = f"struct({first} AS first_line, {end} - {first} AS n_lines)"
    has_enough = f"coalesce(get(starts, i + 1), size(filled)) - start >= {min_lines}"
    run = f"struct(start AS first_line, get(filled, i + {max(min_lines, 1) - 1}) + 1 - start AS n_lines)"
    new_span = (
        f"IF({has_enough} AND {span} IS DISTINCT FROM get(runs, start), {span}, NULL)"
    )
    steps = {
        "lines": r"split(text, '\n')",
        "filled": r"filter(sequence(0, size(lines) - 1), i -> btrim(lines[i], ' \t\r') != '')",
        "hashes": "transform(filled, i -> xxhash64(lines[i]))",
        "rolling": f"transform(hashes, (hash, i) -> {rolled})",
        "starts": f"filter(transform(filled, (line_no, i) -> i), i -> i = 0 OR {is_cut})",
        "runs": f"filter(transform(filled, (start, i) -> {run}), run -> run.n_lines IS NOT NULL)",
        "cut": f"array_compact(transform(starts, (start, i) -> {new_span}))",
    }
    for name, expression in steps.items():
        texts = compute_once(texts, **{name: F.expr(expression)})
    chunks = rf"transform(concat(cut, runs), span -> struct(span, array_join({_CHUNK_LINES_SQL}, '\n') AS chunk))"
    return texts.selectExpr("doc_id", *ROW_KEY, f"inline({chunks})").withColumn(
        "chunk_hash", F.xxhash64("chunk")
    )


def _find_duplicate_spans(texts: DataFrame, window: int, min_lines: int) -> DataFrame:
    """By row key, the ``removed`` spans in order: those whose very bytes occur at an earlier place."""
    hashes = materialize_to_parquet(
        extract_line_chunks(texts, window, min_lines).drop("doc_id", "chunk")
    )
    repeated = hashes.groupBy("chunk_hash").count().where(F.col("count") > 1)
    suspects = materialize_to_parquet(
        skew_aware_join(hashes, repeated, "chunk_hash", "left_semi")
    )

    # Bloom filters pick out the bytes to compare. A chunk that slips through is only the first of its kind.
    cut_again = extract_line_chunks(
        bloom_prefilter(texts, suspects, ROW_KEY), window, min_lines
    )
    fetched = bloom_prefilter(cut_again, suspects, ["chunk_hash"])
    place = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY, "span")
    firsts = fetched.groupBy("chunk").agg(F.min(place).alias("place")).select("place.*")
    removed = suspects.join(firsts, [*ROW_KEY, "span"], "left_anti")
    return _merge_spans(
        removed.groupBy(*ROW_KEY).agg(F.collect_set("span").alias("spans"))
    )


def _merge_spans(rows: DataFrame) -> DataFrame:
    """The row key and ``removed``: the ``spans`` in order, with those that overlap or touch made one."""
    ends = F.expr("transform(spans, span -> span.first_line + span.n_lines)")
    edges = compute_once(
        rows, starts=F.sort_array("spans.first_line"), ends=F.sort_array(ends)
    )
    # With starts and ends each sorted, a gap lies wherever a start comes after the end before it.
    opening = "filter(starts, (edge, i) -> i = 0 OR edge > ends[i - 1])"
    closing = "filter(ends, (edge, i) -> i = size(ends) - 1 OR edge < starts[i + 1])"
    spans = f"zip_with({opening}, {closing}, (a, b) -> struct(a AS first_line, b - a AS n_lines))"
    return edges.selectExpr(*ROW_KEY, f"{spans} AS removed")
