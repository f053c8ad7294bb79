"""Regression models of converter invocations, for tuning batch size and memory."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.plans.items.messages import MESSAGES_PER_BATCH
from terrashelf.plans.operations.invocations import (
    compute_batch_sizes,
    has_memory_and_duration,
)
from terrashelf.workspace import checkpointed

# Minimal L2 regularization to keep the coefficients finite when timeouts are perfectly separable.
_RIDGE_PENALTY = 1e-4


def fit_duration_models(invocations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of duration on batch size for each memory size."""
    samples = invocations.where(has_memory_and_duration() & ~F.col("timed_out")).join(
        compute_batch_sizes(deliveries), "invocation_id"
    )
    batch_sizes_vary = F.min("batch_size") < F.max("batch_size")
    models = samples.groupBy("memory_mb").agg(
        F.count("*").alias("call_count"),
        F.when(batch_sizes_vary, F.regr_intercept("duration_ms", "batch_size")).alias(
            "overhead_ms"
        ),
        F.when(batch_sizes_vary, F.regr_slope("duration_ms", "batch_size")).alias(
            "ms_per_message"
        ),
    )
    return models.withColumn(
        "full_batch_ms",
        F.col("overhead_ms") + MESSAGES_PER_BATCH * F.col("ms_per_message"),
    )


def predict_timeout_risk(
    invocations: DataFrame, deliveries: DataFrame, train_before: datetime
) -> DataFrame:
    """Train a logistic regression on invocations before ``train_before`` and score those at or after it."""
    has_outcome = F.col("memory_mb").isNotNull() & ~F.col("status").isin(
        "no_log", "bad_log"
    )
    samples = checkpointed(
        invocations.where(has_outcome)
        .join(compute_batch_sizes(deliveries), "invocation_id")
        .select(
            "invocation_id",
            "memory_mb",
            "batch_size",
            "timed_out",
            (F.col("invoked_at") < train_before).alias("trains"),
        )
    )
    risk = _fit_timeout_model(samples.where("trains"))
    return samples.where(~F.col("trains")).drop("trains").withColumn("risk", risk)


def _fit_timeout_model(training_samples: DataFrame) -> Column:
    """Fit the model and return the timeout probability as an expression of memory size and batch size.

    Duration increases with batch size and decreases with memory, a relationship that is linear in log space.
    Identical samples are aggregated first, so the optimizer iterates over only a few weighted rows.
    """
    features = [F.log(F.greatest("memory_mb", F.lit(1))), F.log("batch_size")]
    sample_counts = checkpointed(
        training_samples.groupBy("memory_mb", "batch_size", "timed_out").count()
    )
    all_timed_out, any_timed_out = sample_counts.agg(
        F.bool_and("timed_out"), F.bool_or("timed_out")
    ).first()
    if all_timed_out or not any_timed_out:
        return F.lit(1.0 if all_timed_out else 0.0)
    weighted_samples = sample_counts.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("timed_out").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-5
    ).fit(weighted_samples)
    log_odds = sum(
        (
            feature * float(coefficient)
            for feature, coefficient in zip(features, model.coefficients, strict=True)
        ),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
