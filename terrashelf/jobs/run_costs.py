"""Publish the cost per memory size for each benchmark run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.plans.operations import costs, invocations
from terrashelf.sinks.files import quarantine, write_csv
from terrashelf.sources.locations import read_location
from terrashelf.workspace import checkpointed, run_concurrently

REPORT = "run_costs"


def publish_run_costs(spark: SparkSession, log_location: str, target: str) -> DataFrame:
    """Overwrite ``run_costs`` in ``target`` with one CSV per benchmark run and return the costs.

    Benchmark invocations with no duration in their log are quarantined.
    """
    logs = repartition_small_scan(read_location(spark, "function_logs", log_location))
    run_invocations = checkpointed(
        invocations.get_distinct_invocations(logs.where(F.col("run_id").isNotNull()))
    )
    run_costs = costs.compute_run_costs(run_invocations)
    missing_duration = run_invocations.where(F.col("status") != "ok").select(
        "invocation_id", "run_id", "memory_mb", "status"
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            costs.format_run_costs(run_costs), target, REPORT, partition_by=["run_id"]
        ),
        lambda: quarantine(missing_duration, target, "function_logs"),
    )
    return run_costs
