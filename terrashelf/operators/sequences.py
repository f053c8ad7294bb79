"""Row numbering, batching and running aggregates over groups of any size.

A window function sorts each group in one task. These operators instead split the rows into range
partitions of similar size, process each independently, and carry one summary row per partition and
group across the boundaries. Results do not depend on where the boundaries fall. Sampling them takes
an extra pass over the input's last stage, so checkpoint an input that is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.functions.times import floor_div
from terrashelf.operators.joins import broadcast_if_small
from terrashelf.workspace import checkpointed

# An aggregate that can be reapplied to its own partial results, such as F.sum, F.min or F.max.
AggregateFn = Callable[[str], Column]


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add ``_range`` and ``_position``, which ascend with ``order_by`` within each group.

    The checkpoint materializes both, so that every reader and every retried task sees the same values.
    """
    # Groups only need to be contiguous, and their hashes sort much faster than long keys.
    hashed, sort_keys = (
        (df.withColumn("_group", F.xxhash64(*by)), ["_group", *by, *order_by])
        if by
        else (df, order_by)
    )
    partitioned = (
        hashed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_group")
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpointed(partitioned.withColumns(position_cols))


def _preceding_rows_window(by: Sequence[str], order_by: str) -> Window:
    return (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``row_no`` within each group, ordered by ``order_by``.

    The ``by`` columns must not contain nulls. If ``by`` is empty, all rows form one group.
    """
    partitioned = _range_partition(df, by, order_by)
    partition_stats = partitioned.groupBy(*by, "_range").agg(
        F.count("*").alias("size"), F.min("_position").alias("first")
    )
    preceding_count = F.coalesce(
        F.sum("size").over(_preceding_rows_window(by, "_range")), F.lit(0)
    )
    offsets = partition_stats.select(
        *by, "_range", (preceding_count - F.col("first")).alias("_shift")
    )
    row_no = F.col("_position") + F.col("_shift")
    return partitioned.join(broadcast_if_small(offsets), [*by, "_range"]).select(
        *df.columns, row_no.alias("row_no")
    )


def validate_batch_size(size: int) -> None:
    """Raise ValueError unless ``size`` is a positive integer."""
    if isinstance(size, bool) or not isinstance(size, int) or size < 1:
        raise ValueError(
            f"the batch size must be a whole number of at least 1, not {size!r}"
        )


def assign_batches(
    df: DataFrame, batch_size: int, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows and add ``batch_no`` and ``entry_no``, both 0-based.

    Only the last batch of a group can hold fewer than ``batch_size`` rows.
    """
    validate_batch_size(batch_size)
    row_no = F.col("row_no")
    return add_row_numbers(df, order_by, by).withColumns(
        {"batch_no": floor_div(row_no, batch_size), "entry_no": row_no % batch_size}
    )


def aggregate_preceding_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregations: Mapping[str, AggregateFn],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its aggregate over the group's preceding rows.

    ``order_by`` must be unique within each group. The first row of a group gets null.
    """
    partitioned = _range_partition(df, by, order_by)
    partition_aggs = partitioned.groupBy(*by, "_range").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )

    def build_running_aggs(window: Window) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(window) for name, agg_fn in aggregations.items()
        }

    # Seed each partition with a row that aggregates all earlier partitions. Its null position sorts it first.
    seed_rows = partition_aggs.withColumns(
        build_running_aggs(_preceding_rows_window(by, "_range"))
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            build_running_aggs(_preceding_rows_window([*by, "_range"], "_position"))
        )
        .where(F.col("_position").isNotNull())
        .select(*df.columns)
    )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    as_of_col: str,
    aggregations: Mapping[str, AggregateFn],
) -> DataFrame:
    """For each probe row, aggregate its group's facts up to and including its ``as_of_col`` value.

    Equivalent to a range join plus aggregation, but done in one sorted pass with no probe-fact pairs.
    """
    fact_aggs = facts.groupBy(*by, as_of_col).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        fact_aggs, allowMissingColumns=True
    )
    tiebreak_cols = [name for name in probes.columns if name not in (*by, as_of_col)]
    cumulative = aggregate_preceding_rows(
        timeline, by, [as_of_col, "_is_probe", *tiebreak_cols], aggregations
    )
    return cumulative.where("_is_probe").drop("_is_probe")
