"""Synthetic texts and helpers for the corpus operator tests."""

import struct
from functools import cache

import duckdb
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Synthetic edge cases: unusual whitespace, combining marks, non-Latin scripts, special tokens and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "It's  they'll   we've\n\n  done. 'Tis 12,345.67,ok...  ",
    "tab\tsep\u00a0 nbsp\u2003 em\u3000\nwide\u0085 next\u1680 ogham\u205f math\u2028 line\x1c file\x00nul",
    "İstanbul. ΟΔΟΣ. STRAẞE, Éé. e\u0301. \u0301x ÿ×Þ÷",
    "日本語のテキスト。한국어 العربية 👩‍👩‍👧 \U0001e4d0\U000e01ef",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>.<|ENDOFTEXT|> <|endoftext",
    "z" * 5000,
    "many words, over and over. " * 8000,
]


def create_documents_df(spark, texts):
    """Create a ``doc_id, text`` DataFrame from tuples, or from plain texts using their zero-based index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with those an operator uses, plus one whose name requires quoting."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in ("row", "row_hash", "text_hash", "odd.name", *column_names)
        }
    )


def generate_random_words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall(), key=repr)


@cache
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def get_reference_token_ids(vocabulary, text):
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)
