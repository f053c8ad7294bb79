"""Queries on the duration and cost of the archive's function invocations."""

from pyspark.sql import DataFrame, SparkSession

from terrashelf.functions.times import parse_time_argument
from terrashelf.jobs.run_costs import publish_run_costs
from terrashelf.plans.operations import costs, invocations, models
from terrashelf.sources.archive import Archive
from terrashelf.streaming.monitors import track_function_costs
from terrashelf.workspace import resolve_target


def _load_invocations(archive: Archive) -> DataFrame:
    return invocations.get_distinct_invocations(archive.spread_table("function_logs"))


def run_cost_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the mean duration and cost per million invocations for each benchmark run and memory size."""
    return publish_run_costs(
        spark,
        Archive(spark, folder).path("function_logs"),
        resolve_target(spark, target),
    )


def memory_size_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Select the cheapest and the fastest memory size for each benchmark run."""
    return costs.select_best_memory_sizes(
        costs.compute_run_costs(_load_invocations(Archive(spark, folder)))
    )


def invocation_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invocation's logged duration, or the reason it is missing, and whether it timed out."""
    return _load_invocations(Archive(spark, folder)).select(
        "invocation_id", "status", "duration_ms", "timed_out"
    )


def invocation_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the number of records each converter invocation received with the number eligible for conversion."""
    archive = Archive(spark, folder)
    deliveries = archive.spread_table("queue_messages")
    logs = archive.spread_table("function_logs")
    return invocations.compute_batch_counts(deliveries, logs, archive.config)


def conversion_cost_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate converter cost by product and month, including the portion caused by redeliveries."""
    archive = Archive(spark, folder)
    return costs.aggregate_cost_by_product(
        archive.spread_table("queue_messages"),
        _load_invocations(archive),
        archive.config,
    )


def duration_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail durations per function and memory size."""
    return invocations.estimate_duration_percentiles(
        Archive(spark, folder).spread_table("function_logs")
    )


def duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the converter's fixed overhead and per-message duration for each memory size."""
    archive = Archive(spark, folder)
    return models.fit_duration_models(
        _load_invocations(archive), archive.table("queue_messages")
    )


def timeout_risk_model(
    spark: SparkSession, folder: str, train_before: str = "2020-07-01T00:00:00Z"
) -> DataFrame:
    """Train on converter invocations before ``train_before`` and predict the timeout risk of later ones."""
    archive = Archive(spark, folder)
    return models.predict_timeout_risk(
        _load_invocations(archive),
        archive.table("queue_messages"),
        parse_time_argument(train_before),
    )


def function_cost_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track daily invocations, timeouts, billed time and cost per function from the log stream."""
    logs = Archive(spark, folder).stream("function_logs")
    return track_function_costs(logs, resolve_target(spark, target))
