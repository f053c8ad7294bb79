"""Test helpers for overriding Spark config, injecting write failures and inspecting query plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrashelf.sinks.keyed_table import KeyedTable

# Disable automatic broadcast joins and partition coalescing so small inputs behave like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def inject_write_failure(monkeypatch, path: str) -> None:
    """Make every upsert to the keyed table at ``path`` raise OSError."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.path == path:
            raise OSError("stopped by the test")
        return original_upsert(table, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
