"""Run the corpus operators with production settings on the ``documents``, ``pages`` and ``embeddings`` tables.

Constants ending in ``_SQL`` are brute-force DuckDB reference queries that produce the same results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.llm import (
    bpe,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    token_files,
    tokens,
    top_k,
    url_filters,
)
from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.workspace import resolve_target

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = (
    ("org", "/", url_filters.ALLOW),
    ("example.org", "/es/", url_filters.BLOCK),
    ("example.org", "/en/1", url_filters.BLOCK),
    ("com", "/fr/", url_filters.ALLOW),
    ("com", "/de/", url_filters.BLOCK),
)

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM split),
postings AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of both results."""
    vocab_path = tokens.vocabulary_path(BYTE_VOCABULARY, vocab_dir)
    decoded = bpe.decode(
        bpe.encode(
            repartition_small_scan(read_corpus_table(spark, data_dir)), vocab_path
        ),
        vocab_path,
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select(
        "doc_id", tokens.count_token_ids("ids").alias("n_tokens"), *digests
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the most specific matching URL rule; unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.apply_url_rules(
        pages, spark.createDataFrame(URL_RULES, url_filters.RULE_SCHEMA)
    ).drop("url")


def pack_document_sequences(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4096-token sequences as possible."""
    return build_sequence_layout(
        repartition_small_scan(read_corpus_table(spark, data_dir)), vocab_dir
    )


def build_sequence_layout(docs: DataFrame, vocab_dir: str | None = None) -> DataFrame:
    """Tokenize documents with end token id 1 and return each piece with its token checksum and sequence position."""
    encoded = tokens.tokenize(
        docs, tokens.vocabulary_path(WORD_VOCABULARY, vocab_dir), end_id=1
    )
    return packing.pack(
        packing.split_documents(encoded)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line chunks from each document and report the removed spans."""
    return line_dedup.remove_repeated_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join.find_near_duplicate_groups(
        repartition_small_scan(read_corpus_table(spark, data_dir)),
        words=4,
        threshold=0.85,
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    vocab_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files with end token id 0, then read them back and summarize each document."""
    target = resolve_target(spark, target)
    vocab_path = tokens.vocabulary_path(BYTE_VOCABULARY, vocab_dir)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), vocab_path, target, end_id=0
    )
    summary_cols = tokens.count_token_ids("ids").alias("n_tokens"), F.crc32(
        "ids"
    ).alias("ids_crc32")
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", *summary_cols
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    return top_k.top_inner_products(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus; the rest is held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = repartition_small_scan(read_corpus_table(spark, data_dir)).withColumn(
        "held_out", F.coalesce(is_held_out, F.lit(False))
    )
    profiles = language_id.learn_profiles(docs.where("NOT held_out"))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
