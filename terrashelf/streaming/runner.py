"""Helpers for running checkpointed streaming queries."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrashelf.sinks.keyed_table import KeyedTable
from terrashelf.workspace import is_local

_log = logging.getLogger(__name__)

# Each batch adds a commit to its tables. Compacting at this threshold keeps reads cheap.
MAX_LIVE_COMMITS = 100
_MIN_CLUSTER_PARTITIONS = 200

# Without a watermark, state grows without bound, so store it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    target: str,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    *,
    tables: Sequence[KeyedTable] = (),
    every: str | None = None,
) -> None:
    """Run ``process_batch`` on all available data and stop, or keep running with ``every`` as the trigger interval.

    The checkpoint is stored in ``checkpoints/<name>`` under ``target``, so the next run resumes from it.
    ``tables`` lists the output tables; each is compacted when it accumulates too many commits.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        process_batch(batch_df, batch_id)
        _log.info(
            "stream %s stored batch %d in %.1f s",
            name,
            batch_id,
            time.monotonic() - start_time,
        )
        compact_tables_if_needed(tables)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_and_compact)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    with _apply_default_conf(
        spark,
        {
            **_STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark)),
        },
    ):
        query = writer.option(
            "checkpointLocation", f"{target}/checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def compact_tables_if_needed(tables: Sequence[KeyedTable]) -> None:
    """Compact each table that has at least ``MAX_LIVE_COMMITS`` live commits."""
    for table in tables:
        if len(table.live_commits()) >= MAX_LIVE_COMMITS:
            table.compact()


def upsert_aggregates(
    aggregates: DataFrame, target: str, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the groups updated by each batch into the table ``name`` and return its contents."""
    table = KeyedTable(
        aggregates.sparkSession,
        f"{target}/{name}",
        aggregates.schema.toNullable().toDDL(),
        key,
    )
    run_stream(
        aggregates,
        target,
        name,
        lambda batch_df, _: table.upsert(batch_df),
        tables=[table],
    )
    return table.read()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return one partition per core, since AQE cannot repartition state. Clusters get a minimum to allow scale-out."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A stream retains its startup settings."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
