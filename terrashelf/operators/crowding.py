"""Detection of skewed keys that have too many rows to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.workspace import checkpointed

_KEY_SLOTS = 2**18


def split_by_key_skew(
    df: DataFrame, key: Sequence[str], max_rows_per_key: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed and skewed rows. A key is skewed if it exceeds ``max_rows_per_key``.

    All rows for a key go to the same output, and the rows themselves are not shuffled.

    Keys are counted by hash, and skewed keys are mapped to ``_KEY_SLOTS`` buckets to bound the broadcast
    size. A key that shares a bucket with a skewed key is also treated as skewed. Counting takes a separate
    pass, so checkpoint ``df`` if it is expensive to compute.
    """
    key_hash = F.hash(*key)
    skewed_hashes = (
        df.groupBy(key_hash.alias("_hash"))
        .count()
        .where(F.col("count") > max_rows_per_key)
    )
    skewed_buckets = F.broadcast(
        checkpointed(
            skewed_hashes.select(
                F.pmod("_hash", F.lit(_KEY_SLOTS)).alias("_slot")
            ).distinct()
        )
    )
    join_condition = F.pmod(key_hash, F.lit(_KEY_SLOTS)) == F.col("_slot")
    return df.join(skewed_buckets, join_condition, "left_anti"), df.join(
        skewed_buckets, join_condition, "left_semi"
    )
