"""Storage for items and for dead letters from failed conversions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.plans.items.datasets import LATEST_COMBINED_UPLOAD_ORDER
from terrashelf.sinks.keyed_table import KeyedTable

_ITEMS_SCHEMA = """
    item_key string, object_key string, upload_id bigint, uploaded_at timestamp, dataset_id string,
    product_type string, datetime string, west double, south double, east double, north double,
    vertex_count int, outer_mean_lon double, outer_mean_lat double, self_href string, parent_href string,
    asset_count int, last_received_at timestamp, item_json string, problem string, from_partner boolean
"""
_DEAD_LETTERS_SCHEMA = """
    delivery_id bigint, record_no int, message_id bigint, bucket string, object_key string, upload_id bigint,
    reason string, exhausted boolean, received_at timestamp, body string
"""
_BATCHES_SCHEMA = "source string, batch_id bigint, received bigint, converted bigint, skipped bigint, failed bigint"


@dataclass(frozen=True)
class ItemStore:
    """The ``items`` table under ``target``, along with the converters' audit tables."""

    spark: SparkSession
    target: str

    @property
    def items(self) -> KeyedTable:
        """One item per key, taken from the latest upload regardless of which job wrote it or when."""
        version_columns = [*LATEST_COMBINED_UPLOAD_ORDER, "last_received_at"]
        return KeyedTable(
            self.spark,
            f"{self.target}/items",
            _ITEMS_SCHEMA,
            ["item_key"],
            version_columns,
            admits="problem IS NULL",
        )

    @property
    def dead_letters(self) -> KeyedTable:
        """One row per failed delivery record, with the failure reason and original body."""
        return KeyedTable(
            self.spark,
            f"{self.target}/dead_letters",
            _DEAD_LETTERS_SCHEMA,
            ["delivery_id", "record_no"],
        )

    @property
    def batches(self) -> KeyedTable:
        """Counts of received, converted, skipped and failed deliveries per converter batch."""
        return KeyedTable(
            self.spark,
            f"{self.target}/conversion_batches",
            _BATCHES_SCHEMA,
            ["source", "batch_id"],
        )

    @property
    def good_uploads(self) -> KeyedTable:
        """Streamed uploads that produced an item, including superseded versions."""
        schema = "upload_id bigint, item_key string"
        return KeyedTable(
            self.spark, f"{self.target}/item_versions", schema, ["upload_id"]
        )

    @property
    def faulty_uploads(self) -> KeyedTable:
        """Streamed uploads that produced no item, with the failure reason."""
        schema = "upload_id bigint, object_key string, reason string"
        return KeyedTable(
            self.spark, f"{self.target}/quarantine/uploads", schema, ["upload_id"]
        )

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        """All of the store's tables."""
        return (
            self.items,
            self.dead_letters,
            self.batches,
            self.good_uploads,
            self.faulty_uploads,
        )

    def adopt(self, item_keys: DataFrame) -> None:
        """Seed an empty store with the distinct keys of previously published items, without their content."""
        self.items.seed(self._filled_up(item_keys), one_per_key=True)

    def write(self, conversions: DataFrame) -> DataFrame:
        """Upsert the successfully converted items, one per dataset, and read back all conversion results.

        Failed conversions are returned with their ``problem``, so nothing is converted or written twice.
        Conversions not triggered by a message keep the stored item's ``last_received_at``.
        """
        if "last_received_at" not in conversions.columns:
            conversions = self._with_last_message(conversions)
        commit = self.items.upsert(self._filled_up(conversions), one_per_key=True)
        return self.items.log.scan([commit])

    def _filled_up(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.lit(None)
                for name in self.items.log.columns
                if name not in df.columns
            }
        )

    def _with_last_message(self, conversions: DataFrame) -> DataFrame:
        if not self.items.exists():
            return conversions.withColumn("last_received_at", F.lit(None))
        return conversions.join(
            self.items.read().select("object_key", "last_received_at"),
            "object_key",
            "left",
        )
