"""Control over where and how often expensive expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter that references
    it, and generated code re-evaluates it for each row of a later explode. Either can parse the same
    document many times. Emitting the columns from a generator (``inline``) prevents both.
    """
    # Computing in a projection first lets the columns share common subexpressions.
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_values", values).selectExpr(
        "* EXCEPT (_values)", "inline(array(_values))"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing.

    A scan that already saturates the cluster is returned unchanged. Call this right after reading:
    with few input files it checks the partition count, which would execute any shuffles in the plan.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # A small Parquet file can also have several splits, but only one of them reads its single row group.
    is_small = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism) if is_small else df
