"""Function invocation metrics: durations parsed from logs and message counts per batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.text import from_base64
from terrashelf.operators.evaluation import compute_once
from terrashelf.plans.items.messages import (
    MALFORMED_OUTCOMES,
    SKIPPED_OUTCOMES,
    classify_deliveries,
)

# Log messages emitted by the function platform.
_TIMEOUT_MESSAGE = "Task timed out"
_REPORT_LINE_PATTERN = r"(?md)^REPORT.*"
# Captures the second token of the first tab-separated field that starts with "Duration".
_DURATION_PATTERN = r"(?s)\A(?>.*?\tDuration)[^ \t]* (\d+(?:\.\d+)?)(?![^ \t])"
# The relative rank error of a duration percentile is at most 1 / accuracy.
_DURATION_ACCURACY = 2000


def decode_logs(logs: DataFrame) -> DataFrame:
    """Replace ``log_result`` with ``status``, ``duration_ms``, ``exact_ms`` and ``timed_out``.

    The status is no_log, bad_log, no_report, no_duration or ok. ``exact_ms`` is the duration as a
    decimal, for billing.
    """
    log = F.col("_log")
    decoded = compute_once(logs, _log=from_base64(F.col("log_result")))
    logs_with_report = compute_once(
        decoded,
        _report=F.regexp_substr(log, F.lit(_REPORT_LINE_PATTERN)),
        _fault=F.when(F.col("log_result").isNull(), "no_log").when(
            log.isNull(), "bad_log"
        ),
        timed_out=log.contains(_TIMEOUT_MESSAGE).eqNullSafe(True),
    )
    logs_with_duration = compute_once(
        logs_with_report, _duration=F.regexp_extract("_report", _DURATION_PATTERN, 1)
    )
    duration = F.col("_duration")
    status = (
        F.when(duration.isNull(), "no_report")
        .when(duration == "", "no_duration")
        .otherwise("ok")
    )
    return logs_with_duration.withColumns(
        {
            "status": F.coalesce("_fault", status),
            "duration_ms": duration.try_cast("double"),
            "exact_ms": duration.try_cast("decimal(38, 18)"),
        }
    ).drop("log_result", "_log", "_report", "_fault", "_duration")


def get_distinct_invocations(logs: DataFrame) -> DataFrame:
    """Decode and deduplicate invocation logs. Decoding first avoids shuffling the log text."""
    return decode_logs(logs).distinct()


def compute_batch_sizes(deliveries: DataFrame) -> DataFrame:
    """Count the distinct deliveries per ``invocation_id`` as ``batch_size``."""
    return deliveries.groupBy("invocation_id").agg(
        F.count_distinct("delivery_id").alias("batch_size")
    )


def compute_batch_counts(
    deliveries: DataFrame, logs: DataFrame, config: ArchiveConfig
) -> DataFrame:
    """Compute each invocation's record counts by outcome and its duration per accepted record."""
    outcome = F.col("outcome")
    counts = (
        classify_deliveries(deliveries, config)
        .select("delivery_id", "invocation_id", outcome)
        .distinct()
        .groupBy("invocation_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(outcome == "accepted").alias("accepted_count"),
            F.count_if(outcome.isin(*SKIPPED_OUTCOMES)).alias("skipped_count"),
            F.count_if(outcome.isin(*MALFORMED_OUTCOMES)).alias("broken_count"),
        )
    )
    counts_with_duration = counts.join(
        get_distinct_invocations(logs).select("invocation_id", "duration_ms"),
        "invocation_id",
        "left",
    )
    return counts_with_duration.withColumn(
        "ms_per_accepted", F.try_divide("duration_ms", "accepted_count")
    )


def has_memory_and_duration() -> Column:
    """Check whether an invocation has both a memory size and a duration."""
    return F.col("memory_mb").isNotNull() & F.col("duration_ms").isNotNull()


def estimate_duration_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 durations per function and memory size."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        get_distinct_invocations(logs)
        .where(has_memory_and_duration())
        .groupBy("function_name", "memory_mb")
        .agg(
            F.count("*").alias("call_count"),
            F.max("duration_ms").alias("max_ms"),
            F.percentile_approx(
                "duration_ms", list(quantiles.values()), _DURATION_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )
