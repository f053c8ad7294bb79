"""Spark session setup for the CLI. Library code accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Documents compress well and are expensive to parse, so even a small shuffle should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stream recompiles the same few hundred classes per micro-batch unless they all fit in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "terrashelf",
    master: str | None = None,
    conf_overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
