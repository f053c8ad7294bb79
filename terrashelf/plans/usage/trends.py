"""Monthly download trends and forecasts per product.

Window partitions hold one row per month, so their size is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.plans.usage.entries import with_product
from terrashelf.plans.usage.totals import sum_hits_and_bytes

RECENT_MONTHS = 3
# Fraction of the fitted growth that carries over from one month to the next.
TREND_DAMPING = 0.8


def list_closed_months(first_month: str | None, open_month: str | None) -> list[str]:
    """List the months from ``first_month`` (inclusive) to ``open_month`` (exclusive)."""
    if first_month is None or open_month is None:
        return []
    start, end = (
        int(month[:4]) * 12 + int(month[4:]) - 1 for month in (first_month, open_month)
    )
    return [
        f"{month_index // 12:04d}{month_index % 12 + 1:02d}"
        for month_index in range(start, end)
    ]


def compute_product_trend(entries: DataFrame, months: list[str]) -> DataFrame:
    """Compute the month-over-month change, moving average and running total per product and month.

    Months without downloads are zero-filled. ``entries`` should already be filtered to ``months``.
    """
    totals_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("hits", "bytes")))
    )
    monthly = (
        with_product(entries).groupBy("product", "month").agg(*sum_hits_and_bytes())
    )
    products = monthly.groupBy("product").agg(totals_by_month.alias("totals"))
    totals = F.col("totals")[F.col("month")]
    zero_filled = products.withColumn(
        "month", F.explode(F.lit(months).cast("array<string>"))
    ).select(
        "product",
        "month",
        *(F.coalesce(totals[name], F.lit(0)).alias(name) for name in ("hits", "bytes")),
    )
    window = Window.partitionBy("product").orderBy("month")
    return zero_filled.select(
        "*",
        (F.col("hits") - F.lag("hits").over(window)).alias("hits_change"),
        F.avg("hits").over(window.rowsBetween(-2, 0)).alias("hits_mean_3"),
        F.sum("bytes")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("bytes_to_date"),
    )


def forecast_usage(trend: DataFrame, holdout_months: int = 3) -> DataFrame:
    """Forecast the last ``holdout_months`` months of ``compute_product_trend`` from the preceding months.

    The baseline is the mean of the last three training months. The forecast adds a damped linear
    trend, fitted by least squares and scaled by its R-squared, so that a product with erratic
    demand stays near its baseline.
    """
    window = Window.partitionBy("product")
    months_ahead = (
        F.row_number().over(window.orderBy("month"))
        - F.count("*").over(window)
        + holdout_months
    )
    indexed = trend.select("product", "month", "hits", months_ahead.alias("ahead"))

    training_hits = F.when(F.col("ahead") <= 0, F.col("hits"))
    r_squared = F.coalesce(F.regr_r2(training_hits, "ahead").over(window), F.lit(0.0))
    fitted = indexed.select(
        "*",
        F.count(training_hits).over(window).alias("training_months"),
        F.sum(training_hits).over(window).alias("training_total"),
        F.avg(F.when(F.col("ahead") > -RECENT_MONTHS, training_hits))
        .over(window)
        .alias("baseline_hits"),
        (F.regr_slope(training_hits, "ahead").over(window) * r_squared).alias("growth"),
    )
    can_forecast = (F.col("training_months") >= RECENT_MONTHS) & (
        F.col("training_total") > 0
    )
    # The baseline represents the midpoint of its averaging window, so growth accumulates from there.
    forecast = F.col("baseline_hits") + F.col("growth") * _cumulative_damping(
        F.col("ahead") + RECENT_MONTHS // 2
    )
    return fitted.where((F.col("ahead") > 0) & can_forecast).select(
        "product",
        "month",
        F.col("hits").alias("actual_hits"),
        "baseline_hits",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_hits"),
    )


def _cumulative_damping(months: Column) -> Column:
    return (
        TREND_DAMPING * (1 - F.pow(F.lit(TREND_DAMPING), months)) / (1 - TREND_DAMPING)
    )
