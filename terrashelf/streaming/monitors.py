"""Streaming aggregations over queue deliveries and function invocations.

Each monitor first deduplicates by ID, which is evenly distributed, and then uses partial
aggregation, so a high-volume product or function does not cause a hot partition.

No watermark is set, so late rows are always counted but state grows without bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.products import product_label
from terrashelf.functions.times import millis_between
from terrashelf.plans.items.messages import MAX_RECEIVES, classify_deliveries
from terrashelf.plans.operations.costs import aggregate_daily_costs
from terrashelf.plans.operations.invocations import decode_logs
from terrashelf.streaming.runner import upsert_aggregates


def track_redeliveries(deliveries: DataFrame, target: str) -> DataFrame:
    """Maintain the ``redeliveries`` table: first delivery, wait time and retries per message."""
    wait_ms = millis_between("sent_at", "received_at").alias("wait_ms")
    message_stats = (
        deliveries.drop("body")
        .dropDuplicates(["delivery_id"])
        .groupBy("message_id")
        .agg(
            F.min(F.struct("received_at", "delivery_id", wait_ms)).alias("first"),
            F.count("*").alias("delivery_count"),
            F.max("received_at").alias("last_received_at"),
            F.bool_or(F.col("receive_count") >= MAX_RECEIVES).alias("exhausted"),
        )
        .selectExpr(
            "message_id",
            "first.delivery_id AS first_delivery_id",
            "first.wait_ms",
            "delivery_count",
            "last_received_at",
            "exhausted",
        )
    )
    return upsert_aggregates(message_stats, target, "redeliveries", ["message_id"])


def track_queue_load(
    deliveries: DataFrame, config: ArchiveConfig, target: str
) -> DataFrame:
    """Maintain the ``queue_load`` table: load and delay per product, in 1-hour windows sliding every 15 minutes."""
    product = product_label(F.col("object_key"), config.products).alias("product_name")
    queue_load = (
        classify_deliveries(deliveries.dropDuplicates(["delivery_id"]), config)
        .select("sent_at", "received_at", "receive_count", "outcome", product)
        .groupBy(F.window("received_at", "1 hour", "15 minutes"), "product_name")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(F.col("outcome") == "accepted").alias("accepted_count"),
            F.count_if(F.col("receive_count") > 1).alias("retry_count"),
            F.max(millis_between("sent_at", "received_at")).alias("max_wait_ms"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return upsert_aggregates(
        queue_load, target, "queue_load", ["window_start", "product_name"]
    )


def track_function_costs(logs: DataFrame, target: str) -> DataFrame:
    """Maintain the ``function_costs`` table: invocations, timeouts, billed time and cost per day and function."""
    invocations = decode_logs(logs.dropDuplicates(["invocation_id"]))
    return upsert_aggregates(
        aggregate_daily_costs(invocations),
        target,
        "function_costs",
        ["day", "function_name"],
    )
