"""Sort-merge range join that matches keys to their prefixes.

In sorted order, the keys that share a prefix form one interval, and any two such intervals are
either nested or disjoint. A single pass with a stack of open intervals therefore finds all matches.
"""

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from terrashelf.llm.frames import get_shuffle_partitions

_SAMPLES_PER_PARTITION = 40
_MAX_SAMPLES = 200_000
_MAX_BOUNDARY_LENGTH = 256
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's ``key`` with ``matches``: the ``value`` of every matching prefix, shortest first.

    ``prefixes`` must have distinct keys and a ``value`` column; no key may be null. Points are range
    partitioned evenly, splitting a key across partitions if needed, and each prefix is replicated to
    every partition its interval overlaps. ``points`` is read several times and should be materialized.
    """
    spark = points.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    key = F.col("key").cast("binary")
    # A salt suffix spreads equal keys across partitions while keeping each point within its prefix intervals.
    salted_key = F.concat(
        key, F.lit(b"\0"), F.hex(F.hash(*points.columns)).cast("binary")
    )
    fraction = min(_SAMPLES_PER_PARTITION * num_partitions, _MAX_SAMPLES) / max(
        points.count(), 1
    )
    sample_df = points.sample(min(fraction, 1.0), seed=0).select(
        F.substring(salted_key, 1, _MAX_BOUNDARY_LENGTH)
    )
    sample = sorted(bytes(row[0]) for row in sample_df.collect())
    boundaries = spark.sparkContext.broadcast(
        [
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        ]
    )

    @F.arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect.bisect(boundaries.value, key_bytes)
                for key_bytes in keys.to_pylist()
            ],
            pa.int32(),
        )

    partition_ids = F.explode(
        F.sequence(
            get_partition_id(key),
            get_partition_id(F.concat(key, F.lit(_MAX_KEY_SENTINEL))),
        )
    )
    replicated_prefixes = prefixes.select(
        "key", "value", partition_ids.alias("range"), F.lit(False).alias("is_point")
    )
    probes = points.withColumns(
        {"range": get_partition_id(salted_key), "is_point": F.lit(True)}
    )
    merged = probes.unionByName(
        replicated_prefixes, allowMissingColumns=True
    ).repartitionById(num_partitions, "range")
    schema = points.drop("key").schema.add(
        "matches", ArrayType(prefixes.schema["value"].dataType)
    )
    return (
        merged.drop("range")
        .sortWithinPartitions("key", "is_point")
        .mapInArrow(_match_sorted_prefixes, schema)
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack, value_stack = [], []
    for batch in batches:
        matches = []
        for key, is_point, value in zip(
            *(batch[name].to_pylist() for name in ("key", "is_point", "value"))
        ):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                prefix_stack.pop()
                value_stack.pop()
            if is_point:
                matches.append(value_stack.copy())
            else:
                prefix_stack.append(key)
                value_stack.append(value)
        points = batch.filter(batch["is_point"]).drop_columns(
            ["key", "is_point", "value"]
        )
        yield points.append_column(
            "matches", pa.array(matches, pa.list_(batch["value"].type))
        )
