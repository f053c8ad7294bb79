"""URL allowlist and blocklist matching on host and path, for rule lists of any size.

With its labels reversed, a host's key (``org.example.``) is a prefix of all its subdomains' keys. One
range join matches each URL's host and parent domains to hosts that have rules, and a second, on host key
and path, finds the matching rules. Rules are never broadcast, and no host is concentrated in a single task.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.llm.frames import (
    unpack_row,
    materialize_to_parquet,
    text_or_empty,
    pack_row,
)
from terrashelf.llm.prefix_join import join_matching_prefixes
from terrashelf.operators.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host, path, rule, verdict`` on every row, preserving duplicate rows.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``host, path, verdict``) matches its host and all subdomains when its path is a prefix of the
    URL path. The longest combined host and path takes precedence, then the longer host, then block. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A null rule path matches every path.
    Rules with no host, or with a verdict other than allow or block, are ignored.
    """
    url = text_or_empty(url_col)
    host = _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    parsed_df = pages.select(pack_row(), host.alias("host"), path.alias("path"))
    best_rules = _select_best_rules(
        materialize_to_parquet(parsed_df.select("host", "path").distinct()),
        _normalize_rules(rules),
    )
    output_cols = {name: F.col(name) for name in ("host", "path", "rule")}
    joined_df = skew_aware_join(parsed_df, best_rules, ["host", "path"])
    return unpack_row(
        joined_df, output_cols | {"verdict": F.coalesce("verdict", F.lit(default))}
    )


def reversed_host_key(host: Column | str) -> Column:
    """Return the host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    valid_rules = rules.where((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        verdict.alias("verdict")
    )


def _select_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    host_prefixes = (
        rules.select(reversed_host_key("host").alias("key"))
        .distinct()
        .withColumn("value", F.col("key"))
    )
    host_matches = join_matching_prefixes(
        urls.withColumn("key", reversed_host_key("host")), host_prefixes
    )

    exploded_df = host_matches.select(
        "host", "path", F.explode("matches").alias("ruled_host")
    )
    probes = materialize_to_parquet(
        exploded_df.select(
            "host", "path", F.concat_ws("/", "ruled_host", "path").alias("key")
        )
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("size"),
        F.length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    path_prefixes = rules.select(
        F.concat_ws("/", reversed_host_key("host"), "path").alias("key"),
        priority.alias("value"),
    )
    path_matches = join_matching_prefixes(probes, path_prefixes).where(
        F.size("matches") > 0
    )

    best_rules = path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("matches", -1)).alias("best")
    )
    return best_rules.select("host", "path", "best.rule", "best.verdict")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
