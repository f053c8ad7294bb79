"""Staleness alerts for near-real-time map layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.operators.joins import broadcast_if_small, skew_aware_join
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.plans.operations import layers
from terrashelf.sinks.keyed_table import KeyedTable
from terrashelf.streaming.runner import run_stream
from terrashelf.workspace import checkpointed, run_concurrently

_OBSERVATIONS_SCHEMA = "snapshot_id bigint, layer_name string, service_url string, fetched_at timestamp, age_seconds bigint"
_KEY_COLUMNS = ("snapshot_id", "layer_name")


def track_layer_alerts(
    snapshots: DataFrame,
    target: str,
    stale_after_seconds: int = layers.STALE_AFTER_SECONDS,
) -> DataFrame:
    """Maintain the ``layer_alerts`` table, with one row each time a layer becomes stale or recovers.

    For each service and layer in a batch, alerts are recomputed from its earliest snapshot in that batch onward.
    A late snapshot is therefore applied in event-time order and may move or retract alerts for its own
    layers, without affecting others. The last alert before the recomputed range provides the initial state.
    """
    spark = snapshots.sparkSession
    observations = KeyedTable(
        spark, f"{target}/layer_observations", _OBSERVATIONS_SCHEMA, _KEY_COLUMNS
    )
    alerts = KeyedTable(
        spark,
        f"{target}/layer_alerts",
        f"{_OBSERVATIONS_SCHEMA}, event string",
        _KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_observations = checkpointed(
            layers.get_realtime_layer_ages(
                layers.parse_snapshots(repartition_small_scan(batch_df))
            )
        )
        earliest_micros = new_observations.agg(
            F.unix_micros(F.min("fetched_at"))
        ).first()[0]
        if earliest_micros is None:
            return
        affected_series = broadcast_if_small(
            new_observations.groupBy(*layers.SERIES_KEY).agg(
                F.min("fetched_at").alias("reopened_at")
            )
        )
        needs_recompute = F.col("fetched_at") >= F.col("reopened_at")
        # Unlike the per-layer cutoffs, the batch's earliest timestamp can be pushed down to the scan.
        recent_observations = (
            observations.read()
            .where(F.col("fetched_at") >= F.timestamp_micros(F.lit(earliest_micros)))
            .unionByName(new_observations)
        )
        series_alerts, series_observations = (
            skew_aware_join(df, affected_series, layers.SERIES_KEY, "inner")
            for df in (alerts.read(), recent_observations)
        )
        initial_state = get_latest_per_key(
            series_alerts.where(~needs_recompute),
            layers.SERIES_KEY,
            layers.LATEST_SNAPSHOT_ORDER,
        ).drop("event")
        timeline = (
            series_observations.where(needs_recompute)
            .distinct()
            .unionByName(initial_state)
        )
        new_alerts = layers.with_alert(timeline, stale_after_seconds).where(
            needs_recompute & F.col("event").isNotNull()
        )
        run_concurrently(
            spark,
            lambda: observations.upsert(new_observations),
            lambda: alerts.upsert(
                new_alerts, clearing=series_alerts.where(needs_recompute)
            ),
        )

    run_stream(
        snapshots, target, "layer_alerts", process_batch, tables=[observations, alerts]
    )
    return alerts.read()
