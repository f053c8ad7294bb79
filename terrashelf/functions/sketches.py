"""Mergeable sketches for approximate aggregates that avoid shuffling the underlying rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets give a standard error of 0.8 percent, in at most 16 KB.
_HLL_PRECISION = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a group's distinct values into a HyperLogLog sketch for ``hll_sketch_estimate``.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(value), _HLL_PRECISION)
