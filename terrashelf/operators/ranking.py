"""Top-N and latest-record selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark plans this as a partial group limit before the shuffle (for ``n`` up to 1000): each task
    emits at most ``n`` rows per group, so a skewed group is never shuffled whole to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls count as oldest."""
    return top_n_per_group(
        df, key_cols, [F.desc_nulls_last(name) for name in order_by], 1
    ).drop("place")
