"""Fetches of statistics files and the period-based keys they are stored under."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.times import month_key, utc_date, week_key, iso_week_year

HTTP_OK = 200
# File version precedence: latest landing time, then a fetch over a stored file, then the highest fetch ID.
LATEST_FILE_ORDER = ("landed_at", "fetch_id")


def _is_successful() -> Column:
    return (F.col("http_status") == HTTP_OK) & F.col("body").isNotNull()


def _with_period(fetches: DataFrame, calendar_year_weeks: bool = False) -> DataFrame:
    fetch_date = utc_date("fetched_at")
    kind = F.col("period_kind")
    period = F.when(kind == "month", month_key(fetch_date)).otherwise(
        week_key(fetch_date, calendar_year_weeks)
    )
    return fetches.where(kind.isin("week", "month")).withColumn("period", period)


def get_files_to_land(
    fetches: DataFrame, calendar_year_weeks: bool = False
) -> DataFrame:
    """Return one file version per successful fetch, keyed by feed and period."""
    return _with_period(fetches.where(_is_successful()), calendar_year_weeks).select(
        "feed_id",
        F.concat(
            F.lit("stats/"), "period_kind", F.lit("/"), "period", F.lit(".json")
        ).alias("file_key"),
        F.col("fetched_at").alias("landed_at"),
        "fetch_id",
        "body",
        "period_kind",
        "period",
    )


def summarise_fetches(fetches: DataFrame) -> DataFrame:
    """Count fetch attempts and successes per feed and period.

    ``misfiled_count`` counts the weekly fetches that would be assigned to the wrong year by a key
    combining the calendar year with the ISO week.
    """
    fetch_date = utc_date("fetched_at")
    attempts = (
        _with_period(fetches)
        .withColumn("succeeded", _is_successful())
        .drop("body")
        .distinct()
    )
    return attempts.groupBy("feed_id", "period_kind", "period").agg(
        F.count("*").alias("attempt_count"),
        F.count_if("succeeded").alias("success_count"),
        F.max(F.when(F.col("succeeded"), F.col("fetched_at"))).alias("last_success_at"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias(
            "last_status"
        ),
        F.count_if(
            (F.col("period_kind") == "week")
            & (F.year(fetch_date) != iso_week_year(fetch_date))
        ).alias("misfiled_count"),
    )
