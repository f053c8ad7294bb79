"""Storage for landed statistics files and the download totals derived from them."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from terrashelf.plans.usage.fetches import LATEST_FILE_ORDER
from terrashelf.sinks.keyed_table import KeyedTable

LANDED_STATS = "landed_stats"
PERIOD_COLUMNS = ("period_kind", "period")
FILE_KEY_COLUMNS = (*PERIOD_COLUMNS, "feed_id", "file_key")

_PERIOD_SCHEMA = "period_kind string, period string"
_VERSION_SCHEMA = (
    "feed_id bigint, file_key string, landed_at timestamp, fetch_id bigint"
)
_SUBTOTALS_SCHEMA = "subtotals array<struct<product: string, entry_count: bigint, hits: bigint, bytes: bigint>>"
_TOTALS_SCHEMA = (
    "product string, entry_count bigint, feed_count bigint, hits bigint, bytes bigint"
)


@dataclass(frozen=True)
class StatsStore:
    """The ``landed_stats`` table under ``target``, along with its aggregate tables."""

    spark: SparkSession
    target: str

    @property
    def files(self) -> KeyedTable:
        """The latest version of each feed's files, partitioned by ``period_kind`` and ``period``."""
        schema = f"{_VERSION_SCHEMA}, body string, {_PERIOD_SCHEMA}"
        return KeyedTable(
            self.spark,
            f"{self.target}/{LANDED_STATS}",
            schema,
            FILE_KEY_COLUMNS,
            LATEST_FILE_ORDER,
            partition_by=PERIOD_COLUMNS,
        )

    @property
    def subtotals(self) -> KeyedTable:
        """Per-product subtotals for the latest version of each file."""
        schema = f"{_VERSION_SCHEMA}, {_SUBTOTALS_SCHEMA}, {_PERIOD_SCHEMA}"
        return KeyedTable(
            self.spark,
            f"{self.target}/usage_subtotals",
            schema,
            FILE_KEY_COLUMNS,
            LATEST_FILE_ORDER,
        )

    @property
    def totals(self) -> KeyedTable:
        """Download totals per product, upserted by period."""
        return KeyedTable(
            self.spark,
            f"{self.target}/usage_totals",
            f"{_PERIOD_SCHEMA}, {_TOTALS_SCHEMA}",
            PERIOD_COLUMNS,
        )

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        """All of the store's tables."""
        return self.files, self.subtotals, self.totals
