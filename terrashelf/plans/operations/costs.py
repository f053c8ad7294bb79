"""Function invocation costs. Amounts are summed as integer nanodollars before conversion to double."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.products import product_label
from terrashelf.functions.text import format_two_decimals
from terrashelf.functions.times import month_key, utc_date
from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.items.messages import classify_deliveries
from terrashelf.plans.operations.invocations import compute_batch_sizes

BILLING_STEP_MS = 100
# The price of one billing step in nanodollars, by memory size in MB.
STEP_PRICES = {
    128: 208,
    256: 417,
    512: 834,
    1024: 1667,
    1536: 2501,
    2048: 3334,
    2560: 4168,
    3008: 4897,
}
NANODOLLARS_PER_DOLLAR = 1e9
# Column headers for a benchmark run's CSV report.
RUN_REPORT_HEADERS = (
    "Memory Size",
    "Duration (in ms)",
    "Price Per 1M Invocations (in $)",
)


def _step_price() -> Column:
    prices = ", ".join(
        f"{memory_mb}, {price}L" for memory_mb, price in STEP_PRICES.items()
    )
    return F.expr(f"map({prices})[memory_mb]")


def _billed_steps(total_ms: Column, invocation_count: Column | int = 1) -> Column:
    """Return the mean duration as a number of billing steps, rounded up using exact arithmetic."""
    divisor = F.lit(BILLING_STEP_MS) * invocation_count
    return F.call_function(
        "div", F.ceil(total_ms).try_cast("bigint") + divisor - 1, divisor
    )


def _call_cost() -> Column:
    return _billed_steps(F.col("exact_ms")) * _step_price()


def _sum_dollars(nanodollars: Column) -> Column:
    return F.coalesce(F.sum(nanodollars), F.lit(0)) / NANODOLLARS_PER_DOLLAR


def compute_run_costs(invocations: DataFrame) -> DataFrame:
    """Compute mean duration and price per million invocations by benchmark run and priced memory size."""
    benchmark_invocations = invocations.where(
        F.col("run_id").isNotNull()
        & F.col("memory_mb").isin(*STEP_PRICES)
        & (F.col("status") == "ok")
    )
    totals = benchmark_invocations.groupBy("run_id", "memory_mb").agg(
        F.count("*").alias("call_count"), F.sum("exact_ms").alias("total_ms")
    )
    total_ms = F.col("total_ms")
    count = F.col("call_count")
    return totals.select(
        "run_id",
        "memory_mb",
        F.concat("memory_mb", F.lit("MB")).alias("memory_size"),
        count,
        (total_ms / count).cast("double").alias("mean_ms"),
        (
            _billed_steps(total_ms, count)
            * _step_price()
            / (NANODOLLARS_PER_DOLLAR / 1e6)
        ).alias("price_per_million"),
    )


def format_run_costs(costs: DataFrame) -> DataFrame:
    """Format ``compute_run_costs`` output as report text, partitioned by run and sorted by ascending memory."""
    columns = (
        F.col("memory_size"),
        format_two_decimals(F.col("mean_ms")),
        format_two_decimals(F.col("price_per_million")),
    )
    # Runs have few rows and the work scales with file count, so Spark must not coalesce the partitions.
    num_partitions = costs.sparkSession.sparkContext.defaultParallelism
    sorted_costs = costs.repartition(num_partitions, "run_id").sortWithinPartitions(
        "run_id", "memory_mb"
    )
    return sorted_costs.select(
        "run_id",
        *(
            column.alias(header)
            for column, header in zip(columns, RUN_REPORT_HEADERS, strict=True)
        ),
    )


def select_best_memory_sizes(costs: DataFrame) -> DataFrame:
    """Return each run's cheapest and fastest memory sizes and its number of Pareto-optimal sizes.

    ``compute_run_costs`` yields identical doubles for exactly equal means and prices, so ties are exact.
    """
    price = F.col("price_per_million")
    mean_ms = F.col("mean_ms")
    # Each window partition has at most one row per priced memory size.
    price_window = Window.partitionBy("run_id").orderBy(price)
    is_pareto_optimal = F.min(F.struct(mean_ms, price)).over(price_window) == F.struct(
        mean_ms, price
    )
    return (
        costs.withColumn("is_worthwhile", is_pareto_optimal)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("size_count"),
            F.min(F.struct(price, "memory_mb", mean_ms)).alias("cheapest"),
            F.min(F.struct(mean_ms, "memory_mb", price)).alias("fastest"),
            F.count_if("is_worthwhile").alias("worthwhile_count"),
        )
        .selectExpr(
            "run_id",
            "size_count",
            "cheapest.memory_mb AS cheapest_mb",
            "fastest.memory_mb AS fastest_mb",
            "cheapest.price_per_million AS cheapest_price",
            "fastest.price_per_million AS fastest_price",
            "cheapest.mean_ms AS cheapest_ms",
            "fastest.mean_ms AS fastest_ms",
            "worthwhile_count",
        )
    )


def aggregate_cost_by_product(
    deliveries: DataFrame, invocations: DataFrame, config: ArchiveConfig
) -> DataFrame:
    """Aggregate converter cost by product and month, splitting each invocation's cost evenly across its deliveries."""
    cost_shares = invocations.join(
        compute_batch_sizes(deliveries), "invocation_id"
    ).select("invocation_id", (_call_cost() / F.col("batch_size")).alias("share"))
    product_deliveries = classify_deliveries(deliveries, config).select(
        "delivery_id",
        "invocation_id",
        product_label(F.col("object_key"), config.products).alias("product_name"),
        month_key(utc_date("received_at")).alias("month"),
        (F.col("receive_count") > 1).alias("is_retry"),
    )
    share = F.col("share")
    return (
        skew_aware_join(product_deliveries.distinct(), cost_shares, "invocation_id")
        .groupBy("product_name", "month")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(share.isNull()).alias("unpriced_count"),
            _sum_dollars(share).alias("cost"),
            _sum_dollars(F.when(F.col("is_retry"), share)).alias("retry_cost"),
        )
    )


def aggregate_daily_costs(invocations: DataFrame) -> DataFrame:
    """Aggregate invocations, timeouts, billed time and cost by day and function. Supports streaming input."""
    totals = invocations.groupBy(
        F.window("invoked_at", "1 day").alias("day"), "function_name"
    ).agg(
        F.count("*").alias("call_count"),
        F.count_if("timed_out").alias("timeout_count"),
        F.coalesce(
            F.sum(_billed_steps(F.col("exact_ms")) * BILLING_STEP_MS), F.lit(0)
        ).alias("billed_ms"),
        _sum_dollars(_call_cost()).alias("cost"),
        F.count_if(_call_cost().isNull()).alias("unpriced_count"),
    )
    return totals.withColumn("day", utc_date("day.start"))
