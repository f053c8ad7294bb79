"""Detect upload bursts. A product's catalogs can be safely rebuilt once its burst has ended.

A session window would sort all of a product's uploads in a single task. Instead, uploads are bucketed
into time slots as long as the inactivity gap that ends a burst. Uploads in the same slot always belong
to the same burst, so sessionization needs only one row per slot and is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.products import product_name
from terrashelf.functions.times import MICROS_PER_SECOND, floor_div
from terrashelf.operators.joins import skew_aware_join
from terrashelf.sinks.append_log import AppendLog
from terrashelf.sinks.keyed_table import KeyedTable
from terrashelf.streaming.runner import run_stream
from terrashelf.workspace import checkpointed, run_concurrently

MAX_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND

_SLOT_KEY_COLUMNS = ("product_name", "slot")
_BURST_KEY_COLUMNS = ("product_name", "first_slot")
_SPAN_SCHEMA = "first_at timestamp, last_at timestamp, upload_count bigint"


def track_bursts(
    uploads_df: DataFrame, config: ArchiveConfig, target: str
) -> DataFrame:
    """Maintain the ``upload_bursts`` table. Each batch upserts the bursts that it starts, extends or merges."""
    spark = uploads_df.sparkSession
    slots_table = KeyedTable(
        spark,
        f"{target}/upload_slots",
        f"batch_id bigint, product_name string, slot bigint, {_SPAN_SCHEMA}",
        ["batch_id"],
    )
    key_log = AppendLog(
        spark,
        f"{target}/upload_keys",
        "product_name string, slot bigint, object_key string",
    )
    bursts_table = KeyedTable(
        spark,
        f"{target}/upload_bursts",
        f"product_name string, first_slot bigint, {_SPAN_SCHEMA}, key_count bigint",
        _BURST_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slotted_df = _assign_time_slots(batch_df, config)
        run_concurrently(
            spark,
            lambda: slots_table.upsert(
                slotted_df.groupBy(*_SLOT_KEY_COLUMNS).agg(
                    F.lit(batch_id).alias("batch_id"), *_span_aggregates()
                )
            ),
            lambda: key_log.append(
                slotted_df.select(*_SLOT_KEY_COLUMNS, "object_key").distinct()
            ),
        )
        affected_slots_df = checkpointed(
            _get_affected_burst_slots(slots_table.read(), batch_id)
        )
        min_slot = affected_slots_df.agg(F.min("slot")).first()[0]
        if min_slot is not None:
            bursts_df = _aggregate_bursts(
                affected_slots_df, key_log.read().where(F.col("slot") >= min_slot)
            )
            bursts_table.upsert(
                bursts_df,
                clearing=affected_slots_df.select(
                    "product_name", F.col("slot").alias("first_slot")
                ),
            )

    run_stream(
        uploads_df.select("object_key", "uploaded_at"),
        target,
        "upload_bursts",
        process_batch,
        tables=[slots_table, bursts_table],
    )
    return bursts_table.read().drop("first_slot")


def _assign_time_slots(uploads_df: DataFrame, config: ArchiveConfig) -> DataFrame:
    return uploads_df.select(
        product_name(F.col("object_key"), config.products).alias("product_name"),
        floor_div(F.unix_micros("uploaded_at"), MAX_GAP_MICROS).alias("slot"),
        "object_key",
        F.col("uploaded_at").alias("first_at"),
        F.col("uploaded_at").alias("last_at"),
        F.lit(1).alias("upload_count"),
    ).where(F.col("product_name").isNotNull())


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("upload_count").alias("upload_count"),
    ]


def _get_affected_burst_slots(slots_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the slots of every burst containing an upload from the batch, each with its burst's ``first_slot``."""
    merged_df = slots_df.groupBy(*_SLOT_KEY_COLUMNS).agg(
        *_span_aggregates(), F.bool_or(F.col("batch_id") == batch_id).alias("is_new")
    )
    product_window = Window.partitionBy("product_name").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(product_window)
    )
    return (
        merged_df.withColumn(
            "opens",
            F.when(gap_micros.isNull() | (gap_micros > MAX_GAP_MICROS), F.col("slot")),
        )
        .withColumn("first_slot", F.max("opens").over(product_window))
        .withColumn(
            "is_touched",
            F.bool_or("is_new").over(Window.partitionBy(*_BURST_KEY_COLUMNS)),
        )
        .where("is_touched")
    )


def _aggregate_bursts(slots_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    key_counts_df = (
        skew_aware_join(
            keys_df,
            slots_df.select(*_SLOT_KEY_COLUMNS, "first_slot"),
            _SLOT_KEY_COLUMNS,
            "inner",
        )
        .groupBy(*_BURST_KEY_COLUMNS)
        .agg(F.count_distinct("object_key").alias("key_count"))
    )
    return (
        slots_df.groupBy(*_BURST_KEY_COLUMNS)
        .agg(*_span_aggregates())
        .join(key_counts_df, list(_BURST_KEY_COLUMNS))
    )
