"""Join helpers for inputs whose left side may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 10 * 2**20

_KEY_HASH = "_key_hash"
_BLOOM_FILTER_WORDS = 2**18


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution (AQE) can always split a hot key.

    Spark only splits a skewed partition if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the most common case, where ``lookup``
    was just aggregated by the join key. Also joining on the key's hash gives the join its own
    shuffles, and lets long keys with common prefixes sort by a number. No join hint is applied:
    ``lookup`` is broadcast only if Spark finds it below the broadcast threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    left = facts.withColumn(_KEY_HASH, key_hash)
    right = lookup.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the size of ``df`` is within ``max_bytes``; otherwise return it unchanged.

    Spark cannot predict that a filter leaves only a few rows, and shuffles the large side of the
    join before it finds out. Measuring runs the plan once more, so ``df`` should be cheap to compute.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def bloom_prefilter(facts: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``facts`` to rows whose key is in ``keys``, plus some false positives, without shuffling them.

    The Bloom filter is bounded at ``_BLOOM_FILTER_WORDS`` 64-bit words, and each key sets three bits
    of one word. The false positive rate grows steadily beyond a few million keys.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        _hash_bit_mask(key_hash, bit_offset) for bit_offset in (0, 6, 12)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _hash_bit_mask(key_hash: Column, bit_offset: int) -> Column:
    bit_index = F.shiftright(key_hash, bit_offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
