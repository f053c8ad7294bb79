"""Document fingerprinting by consistent weighted sampling, using only SQL expressions.

Follows Ioffe, *Improved Consistent Sampling, Weighted Minhash and L1 Sketching* (2010). For each
sample, a term of weight ``w`` draws ``r, c ~ Gamma(2, 1)`` and ``beta ~ Uniform(0, 1)`` from its hash,
giving the step ``t = floor(ln(w) / r + beta)`` and the score ``a = c / exp(r * (t - beta + 1))``. The
minimum score determines the sample. Two texts yield the same sample with probability equal to their
weighted Jaccard similarity: the sum of per-term minimum weights over the sum of per-term maximums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.llm.frames import column, text_or_empty
from terrashelf.operators.evaluation import compute_once

NUM_SAMPLES = 48

_HEX_DIGITS_PER_SAMPLE = 8
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A text's minimum ``a`` is exponentially distributed with its total weight as the rate. It exceeds this
# multiple of its mean with probability 2e-9, so terms known to score higher can skip the logarithms.
_TAIL_CUTOFF = 20.0


def compute_fingerprints(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return the ``keep`` columns and a ``fingerprint`` (eight hex digits per sample) for every row.

    Terms are the text's lowercased words, weighted by term frequency. A text without words is treated
    as a single term, and null as the empty string. Identical texts always have identical fingerprints,
    regardless of the other rows. Duplicate rows are preserved.
    """
    passthrough_cols = [name for name in keep if name.lower() != "fingerprint"]
    key_cols = [f"kept_{i}" for i in range(len(passthrough_cols))]
    texts = docs.select(*map(column, passthrough_cols), text_or_empty(text_col)).toDF(
        *key_cols, "text"
    )

    min_scores = (F.min(_sample_score(i)).alias(f"least_{i}") for i in range(samples))
    sampled = (
        _explode_weighted_terms(texts)
        .groupBy(*key_cols, "text_hash", "total")
        .agg(F.sum("weight").alias("seen"), *min_scores)
    )
    # A score depends only on the term and its step, so its hash identifies the sample.
    hashes = (
        F.xxhash64(f"least_{i}").bitwiseAND(16**_HEX_DIGITS_PER_SAMPLE - 1)
        for i in range(samples)
    )
    hex_hashes = (
        F.lpad(F.hex(sample_hash), _HEX_DIGITS_PER_SAMPLE, "0")
        for sample_hash in hashes
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.expr("seen DIV total")))
    fingerprints = sampled.select(
        *key_cols,
        F.lower(F.concat(*hex_hashes)).alias("fingerprint"),
        copy_index.alias("copy"),
    )
    return fingerprints.drop("copy").toDF(*passthrough_cols, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    left_samples, right_samples = (
        F.regexp_extract_all(col, F.lit(f".{{{_HEX_DIGITS_PER_SAMPLE}}}"), 0)
        for col in (left, right)
    )
    matches = F.filter(
        F.zip_with(left_samples, right_samples, lambda a, b: a == b),
        lambda is_match: is_match,
    )
    return F.try_divide(F.array_size(matches), F.length(left) / _HEX_DIGITS_PER_SAMPLE)


def _explode_weighted_terms(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` with its ``weight``, counting within each row to avoid a shuffle."""
    tokenized = compute_once(
        texts, words=F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    terms = F.when(F.size("words") > 0, F.col("words")).otherwise(F.array("text"))
    hashes = F.sort_array(F.transform(terms, lambda term: F.xxhash64(term)))
    hashed = compute_once(tokenized, text_hash=F.xxhash64("text"), hashes=hashes).drop(
        "text", "words"
    )
    run_ends = F.expr(
        "filter(sequence(1, size(hashes)), i -> NOT hashes[i - 1] <=> get(hashes, i))"
    )
    runs_sql = "transform(ends, (e, i) -> struct(hashes[e - 1] AS term, e - coalesce(get(ends, i - 1), 0) AS weight))"
    term_counts = compute_once(
        compute_once(hashed, ends=run_ends),
        total=F.size("hashes"),
        runs=F.expr(runs_sql),
    )
    return term_counts.selectExpr("* EXCEPT (hashes, ends, runs)", "inline(runs)")


def _sample_score(sample_index: int) -> Column:
    """Return a term's score ``a`` for one sample, or infinity if its lower bound exceeds the tail cutoff.

    With uniform ``u`` and ``v``, ``r = -ln(u * v)`` is Gamma(2, 1), and ``beta = -ln(v) / r`` is uniform and
    independent of it. Then ``a = c * u * (u * v)**t``, and the step is 0 whenever ``w * u < 1``.
    """

    def draw_uniform_pair(draw_index: int) -> list[str]:
        hash_sql = f"xxhash64({2 * sample_index + draw_index}L, term)"
        return [
            f"((double({hash_sql} {bit_op}) + 0.5D) * {2.0**-32!r}D)"
            for bit_op in (">>> 32", "& 4294967295")
        ]

    (u, v), exp_minus_c = draw_uniform_pair(0), " * ".join(draw_uniform_pair(1))
    is_first_step = f"weight * {u} < 1D"
    step = f"floor(ln({v} / weight) / ln({u} * {v}))"
    # Lower bound on the score: c >= 1 - exp(-c) and (u * v)**t >= v / w.
    within_cutoff = f"(1D - {exp_minus_c}) * {u} * IF({is_first_step}, 1D, {v} / weight) * total <= {_TAIL_CUTOFF}D"
    score = (
        f"-ln({exp_minus_c}) * {u} * IF({is_first_step}, 1D, pow({u} * {v}, {step}))"
    )
    return F.expr(f"IF({within_cutoff}, float({score}), float('inf'))")
