"""Tests that range joins select the same rule as brute-force matching of every rule against every URL."""

import re
from random import Random

from pyspark.sql import functions as F

from terrashelf.llm import queries
from terrashelf.llm.prefix_join import join_matching_prefixes
from terrashelf.llm.url_filters import RULE_SCHEMA, apply_url_rules
from tests.llm.support import (
    collect_sorted_rows,
    run_duckdb_query,
    with_conflicting_columns,
)

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/x?q=/en/1#top",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org./es/",
    "http://.example.org/en/15",
    "http://example.org:80/es/",
    "http://me@example.org/es/",
    "http://example.org?x=/es/",
    "http://a.com#/fr/",
    "a://b.com/de/://c.org/",
    "http://İÉ.com/fr/\nline\0é😀",
    "http://x.com/de/" + "long/" * 20_000,
]


def brute_force_match_url(url, rules, default="allow"):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matches = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if (host == h or host.endswith(f".{h}")) and path.startswith(p)
    ]
    return (host, path, *(max(matches)[2:] if matches else (None, default)))


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return collect_sorted_rows(
        apply_url_rules(pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options)
    )


def test_edge_case_and_duplicate_urls_match_brute_force(spark):
    urls = EDGE_CASE_URLS * 2
    expected = [(url, *brute_force_match_url(url, queries.URL_RULES)) for url in urls]
    assert run_url_filter(spark, urls, queries.URL_RULES) == sorted(expected, key=repr)


def test_nested_rules_with_host_skew_match_brute_force(spark):
    rng = Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/.", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(2000)] + [
        f"http://a.b/{n}" for n in range(1000)
    ]
    expected = [(url, *brute_force_match_url(url, rules, "block")) for url in urls]
    assert run_url_filter(spark, urls, rules, default="block") == sorted(
        expected, key=repr
    )


def test_ignores_invalid_rules_and_normalizes_valid_rules(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a.org", "/", None),
        ("a.org", "/", "?"),
    ]
    rules += [("B.org", None, "block")]
    assert [
        row[3:]
        for row in run_url_filter(spark, ["x://a.org/", "x://b.org", None], rules)
    ] == [
        (None, "allow"),
        ("b.org", "block"),
        (None, "allow"),
    ]


def test_handles_empty_inputs(spark):
    assert run_url_filter(spark, [], queries.URL_RULES) == []
    assert run_url_filter(spark, ["x://a.org/"], []) == [
        ("x://a.org/", "a.org", "/", None, "allow")
    ]


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([("x://a.com/de/",)], "url string"),
        "Host",
        "key",
        "verdict",
    )
    row = apply_url_rules(
        pages_df, spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    ).first()
    assert (row.host, row.verdict, row.key, row["odd.name"], len(row)) == (
        "a.com",
        "block",
        "mine",
        "mine",
        10,
    )


def test_hot_key_is_spread_across_range_partitions(spark):
    keys_df = spark.range(4000).withColumn("key", F.lit("abc"))
    prefixes_df = spark.createDataFrame(
        [("", 0), ("ab", 1), ("abc", 2), ("abcd", 3)], "key string, value int"
    )
    partition_counts = (
        join_matching_prefixes(keys_df, prefixes_df)
        .groupBy(F.spark_partition_id(), "matches")
        .count()
        .collect()
    )
    assert all(
        row.matches == [0, 1, 2] and row["count"] < 1000 for row in partition_counts
    )
    assert sum(row["count"] for row in partition_counts) == 4000


def test_url_verdicts_match_duckdb_on_sample_corpus(spark, corpus_folder):
    assert collect_sorted_rows(
        queries.classify_page_urls(spark, corpus_folder)
    ) == run_duckdb_query(queries.URL_VERDICTS_SQL, corpus_folder)
