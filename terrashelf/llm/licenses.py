"""Detect the license of each file in a directory tree using only Spark SQL expressions.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors.
Unrelated words in a passage lower its score, so template-length sliding windows are scored too. A file
that declares no license inherits one from the nearest enclosing directory that has a license file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.llm.frames import column, materialize_to_parquet, text_or_empty
from terrashelf.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.joins import broadcast_if_small, skew_aware_join
from terrashelf.operators.ranking import top_n_per_group

MIN_SCORE = 0.7

# Every template contains one of these keywords; passages without one are not scored.
_KEYWORD_PATTERN = r"licen[cs]|copyright|rights reserved|public domain|cc0"
_LICENSE_FILE_PATTERN = r"(?i)(\A|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*(\.\d[^/.]*)?)?(\.(txt|md|rst|lesser))?\z"
# Matches words and version numbers, dropping a trailing ".0".
_TERM_PATTERN = r"(cc0|\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0)?"
# Delimiters for comment blocks (a blank line), paragraphs (also a line of comment markers), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[ \t\r]*+\n", r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|\.\s")


def scan_licenses(
    files: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    path_col: str = "path",
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the ``keep`` columns and ``path, license, score, origin, stated_in`` for every row.

    ``origin`` is ``own`` if any passage or word window in the text scores at least ``min_score`` against
    a template, ``inherited`` if a file such as LICENSE or COPYING in the nearest directory does, and
    otherwise ``none``, with null results. ``stated_in`` is the path of the file that declares the license.
    Matches are ranked by highest score, then passages before windows, then by license name and path;
    "all rights reserved" ranks below any license.

    Null and empty texts declare no license. A null path has no directory, and a path without a slash is
    in the root. Duplicate rows are preserved, and rows that share a path are each scored on their own text.
    """
    result_cols = ["path", "license", "score", "origin", "stated_in"]
    passthrough_cols = [name for name in keep if name.lower() not in result_cols]
    temp_cols = [f"kept_{i}" for i in range(len(passthrough_cols))]
    text = F.lower(text_or_empty(text_col))
    texts = files.select(*map(column, passthrough_cols), column(path_col), text).toDF(
        *temp_cols, "path", "text"
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    passages = materialize_to_parquet(_extract_passages(texts))
    num_licenses = len({name for name, _ in templates})
    vectors = materialize_to_parquet(
        _build_template_vectors(files.sparkSession, templates, num_licenses)
    )
    scores = _match_licenses(passages, vectors, num_licenses, min_score)
    match_order = F.struct(
        F.col("license") == RIGHTS_RESERVED,
        -F.col("score"),
        "in_window",
        "license",
        "path",
        "score",
    )
    matches = skew_aware_join(passages, scores, "passage_hash", "inner")
    declared = materialize_to_parquet(
        matches.groupBy("path", "text_hash").agg(F.min(match_order).alias("own"))
    )

    directory = F.regexp_extract("path", r"(?s)\A(.*/)?", 0).alias("directory")
    dir_licenses = (
        declared.where(F.col("path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(directory)
        .agg(F.min("own").alias("inherited"))
    )
    inherited = _resolve_inherited_licenses(
        texts.select(directory).distinct(), dir_licenses
    )

    # A struct join key makes the path comparison null-safe.
    file_key = F.struct("path", "text_hash").alias("file")
    with_declared = skew_aware_join(
        texts.select(*temp_cols, "path", file_key, directory),
        declared.select(file_key, "own"),
        "file",
    )
    best = F.coalesce("own", "inherited")
    origin = F.expr(
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END"
    )
    resolved = skew_aware_join(with_declared, inherited, "directory")
    return resolved.select(
        *temp_cols, "path", best["license"], best["score"], origin, best["path"]
    ).toDF(*passthrough_cols, *result_cols)


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Extract candidate passages: each full text and its segments at every granularity, if they contain a keyword."""
    segments = F.concat(
        F.array("text"), *(F.split("text", pattern) for pattern in _PASSAGE_DELIMITERS)
    )
    candidates = _filter_by_keyword(segments)
    passages = texts.where(F.col("text").rlike(_KEYWORD_PATTERN)).select(
        "path", "text_hash", F.explode(candidates).alias("passage")
    )
    return passages.withColumn("passage_hash", F.xxhash64("passage"))


def _match_licenses(
    passages: DataFrame, vectors: DataFrame, num_licenses: int, min_score: float
) -> DataFrame:
    """Return ``passage_hash, license, score, in_window`` per match. Window matches use the full text's hash."""
    is_match = F.col("score") >= min_score
    passage_matches = materialize_to_parquet(
        _score_passages(passages, vectors, num_licenses).where(is_match)
    )
    # Skip texts where a passage already matches a license perfectly, since no window can outrank it.
    perfect_matches = passage_matches.where(
        (F.col("score") >= 1) & (F.col("license") != RIGHTS_RESERVED)
    )
    resolved = (
        skew_aware_join(passages, perfect_matches, "passage_hash", "left_semi")
        .select("text_hash")
        .distinct()
    )
    texts = skew_aware_join(
        passages.where("passage_hash = text_hash"),
        broadcast_if_small(resolved),
        "text_hash",
        "left_anti",
    )
    windows = materialize_to_parquet(
        _extract_windows(
            materialize_to_parquet(_deduplicate_passages(texts)), vectors, min_score
        )
    )
    scores = _score_windows(windows, vectors, num_licenses).where(is_match)
    window_matches = skew_aware_join(windows, scores, "passage_hash", "inner").select(
        "text_hash", "license", "score", F.lit(True)
    )
    return passage_matches.withColumn("in_window", F.lit(False)).union(window_matches)


def _extract_windows(
    texts: DataFrame, vectors: DataFrame, min_score: float
) -> DataFrame:
    """Return ``text_hash, passage, passage_hash`` for each template-length word window that contains a keyword.

    The norm of a template's weights over a text's terms is an upper bound on any window's score, so
    templates whose bound is below ``min_score`` are pruned.
    """
    tokenized = texts.select(
        F.col("passage_hash").alias("text_hash"), _words("passage").alias("words")
    )
    terms = tokenized.select(
        "text_hash", F.explode(F.array_distinct("words")).alias("term")
    )
    shared_terms = terms.join(broadcast_if_small(vectors), "term").groupBy(
        "text_hash", "template", "length"
    )
    bounds = shared_terms.agg(
        F.round(F.sqrt(F.sum(F.col("weight") ** 2)), 6).alias("bound")
    )
    lengths = (
        bounds.where(F.col("bound") >= min_score)
        .groupBy("text_hash")
        .agg(F.collect_set("length").alias("sizes"))
    )

    # Every n-word window is contained in a block of 2n - 1 words that starts at a multiple of n.
    block_sql = "array_join(transform(sequence(block * n, block * n + 2 * n - 2), i -> get(words, i)), ' ')"
    blocks = F.expr(
        f"transform(sequence(0, int(size(words) DIV n)), block -> {block_sql})"
    )
    windows = F.expr(
        "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))"
    )
    with_lengths = tokenized.join(lengths, "text_hash").select(
        "text_hash", "words", F.explode("sizes").alias("n")
    )
    keyword_blocks = with_lengths.select(
        "text_hash", "n", F.explode(_filter_by_keyword(blocks)).alias("stretch")
    )
    tokenized_blocks = compute_once(
        keyword_blocks, words=F.split("stretch", " ")
    ).where("size(words) >= n")
    candidates = tokenized_blocks.select(
        "text_hash", F.explode(_filter_by_keyword(windows)).alias("passage")
    )
    return candidates.withColumn("passage_hash", F.xxhash64("passage"))


def _filter_by_keyword(segments: Column) -> Column:
    return F.array_distinct(
        F.filter(segments, lambda segment: segment.rlike(_KEYWORD_PATTERN))
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return top_n_per_group(
        passages.select("passage_hash", "passage"),
        ["passage_hash"],
        [F.col("passage")],
        1,
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_TERM_PATTERN), 1)


def _compute_term_frequencies(
    texts: DataFrame, key_cols: Sequence[str], text_col: str
) -> DataFrame:
    terms = texts.select(*key_cols, F.explode(_words(text_col)).alias("term"))
    return terms.groupBy(*key_cols, "term").agg((1 + F.ln(F.count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]], num_licenses: int
) -> DataFrame:
    """Build unit TF-IDF vectors as ``template, license, length, term, idf, weight``. IDF counts distinct licenses."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))
    )
    with_lengths = templates_df.toDF("template", "license", "text").withColumn(
        "length", F.size(_words("text"))
    )
    key_cols = ["template", "license", "length"]
    terms = _compute_term_frequencies(with_lengths, key_cols, "text")
    idf = terms.groupBy("term").agg(
        F.ln(1 + num_licenses / F.count_distinct("license")).alias("idf")
    )
    weighted = terms.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    return weighted.join(norms, "template").selectExpr(
        *key_cols, "term", "idf", "weight / norm AS weight"
    )


def _score_passages(
    passages: DataFrame, vectors: DataFrame, num_licenses: int
) -> DataFrame:
    """Return ``passage_hash, license, score`` for each distinct passage and template that share a term."""
    # All later aggregations group by passage, so this is the only shuffle and terms stay in their partition.
    terms = _compute_term_frequencies(
        _deduplicate_passages(passages), ["passage_hash"], "passage"
    )
    # Out-of-vocabulary terms get the IDF of a term that appears in exactly one license.
    with_idf = terms.join(
        broadcast_if_small(vectors.select("term", "idf").distinct()), "term", "left"
    )
    weighted = with_idf.withColumn(
        "own", F.col("tf") * F.coalesce("idf", F.ln(F.lit(1 + num_licenses)))
    ).drop("idf")
    norms = weighted.groupBy("passage_hash").agg(
        F.sqrt(F.sum(F.col("own") ** 2)).alias("norm")
    )
    pairs = weighted.join(broadcast_if_small(vectors), "term").groupBy(
        "passage_hash", "template", "license"
    )
    dot_products = pairs.agg(F.sum(F.col("own") * F.col("weight")).alias("dot")).join(
        norms, "passage_hash"
    )
    return dot_products.select(
        "passage_hash",
        "license",
        F.round(F.col("dot") / F.col("norm"), 6).alias("score"),
    )


def _score_windows(
    windows: DataFrame, vectors: DataFrame, num_licenses: int
) -> DataFrame:
    """Return ``passage_hash, license, score`` for each distinct window against templates of the same length.

    Terms missing from the template get the maximum IDF. Otherwise a common word next to a partial
    notice could replace the missing word with almost no score penalty.
    """
    with_lengths = compute_once(
        _deduplicate_passages(windows), length=F.size(F.split("passage", " "))
    )
    terms = _compute_term_frequencies(
        with_lengths, ["passage_hash", "length"], "passage"
    )
    sum_sq_tf = F.sum(F.col("tf") ** 2)
    tf_idf = F.col("tf") * F.col("idf")
    totals = terms.groupBy("passage_hash").agg(sum_sq_tf.alias("total"))
    pairs = terms.join(broadcast_if_small(vectors), ["length", "term"]).groupBy(
        "passage_hash", "template", "license"
    )
    sums = pairs.agg(
        F.sum(tf_idf * F.col("weight")).alias("dot"),
        F.sum(tf_idf**2).alias("known"),
        sum_sq_tf.alias("shared"),
    )
    norm = F.sqrt(
        F.col("known")
        + (F.col("total") - F.col("shared")) * F.ln(F.lit(1 + num_licenses)) ** 2
    )
    score = F.round(F.col("dot") / norm, 6).alias("score")
    return sums.join(totals, "passage_hash").select("passage_hash", "license", score)


def _resolve_inherited_licenses(
    directories: DataFrame, dir_licenses: DataFrame
) -> DataFrame:
    """Return the license of each directory's nearest licensed ancestor, including the directory itself."""
    split_paths = compute_once(directories, names=F.split("directory", "/"))
    ancestor_paths = F.expr(
        "transform(names, (name, depth) -> array_join(array_append(slice(names, 1, depth), ''), '/'))"
    )
    ancestors = split_paths.select(
        "directory", F.posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    candidates = skew_aware_join(
        ancestors,
        dir_licenses.withColumnRenamed("directory", "ancestor"),
        "ancestor",
        "inner",
    )
    return candidates.groupBy("directory").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )
