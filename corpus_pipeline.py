"""Pipeline that turns raw documents into packed training sequences using the ``terrashelf.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.llm import jaccard_join, language_id, line_dedup, queries
from terrashelf.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    unpack_row,
    materialize_to_parquet,
    pack_row,
)
from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.operators.joins import broadcast_if_small, skew_aware_join


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or score too low against every labelled language.

    Missing labels are filled with the predicted language. If no document has both a label and letters,
    no language profiles can be learned, so every document that contains letters is kept.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    texts_df = select_keyed_texts(docs, "doc_id", "text", pack_row())
    scored_df = language_id.identify_languages(
        texts_df.select(*ROW_KEY, "row.lang", "text"), profiles
    )
    flagged_df = language_id.with_acceptance(
        materialize_to_parquet(
            scored_df.withColumn("n_chars", F.length("text")).drop("text")
        )
    )
    changes_df = (
        flagged_df.where("NOT accepted OR lang IS NULL")
        .select(*ROW_KEY, "lang_pred", "accepted")
        .distinct()
    )
    accepted_df = skew_aware_join(
        texts_df.select("row", *ROW_KEY), broadcast_if_small(changes_df), ROW_KEY
    ).where("accepted IS NOT false")
    return unpack_row(accepted_df, {"lang": F.coalesce("row.lang", "lang_pred")})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents left blank as a result."""
    row_without_text = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    deduped_df = line_dedup.remove_repeated_chunks(
        docs.select(row_without_text, "doc_id", "text")
    )
    is_changed = F.col("removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    filtered_df = deduped_df.where(~is_changed | F.col("text").rlike(r"\S"))
    return unpack_row(filtered_df, {"text": F.col("text"), "n_chars": n_chars})


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest ID per group."""
    return jaccard_join.drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to Parquet in shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, repartition_small_scan(docs), sf_dir)
        )
    return docs
