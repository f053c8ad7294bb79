"""A file-based queue that delivers replayed messages to the converter."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.operators.ranking import top_n_per_group
from terrashelf.sources.filesystem import escape_glob, glob_paths
from terrashelf.sources.schemas import QUEUE_MESSAGES_SCHEMA
from terrashelf.sources.tables import stream_table

INBOX = "inbox"
# Columns that uniquely identify a message within a replay.
MESSAGE_KEY_COLUMNS = ["delivery_id", "object_key"]

_SENT_MESSAGES_SCHEMA = f"{QUEUE_MESSAGES_SCHEMA}, list_id bigint, line_no bigint, object_key string, batch_no bigint, entry_id string"


def delivery_id(replay_id: str) -> Column:
    """Hash ``replay_id`` and ``list_id, line_no, object_key`` into a message ID that is independent of other rows."""
    return F.xxhash64(F.lit(replay_id), "list_id", "line_no", "object_key")


@dataclass(frozen=True)
class Inbox:
    """The ``inbox`` folder under ``target``, with one subfolder of ``queue_messages`` files per replay.

    The stream reads every file present, so a message counts as sent as soon as its file exists, even if
    the write was interrupted before committing all its files.
    """

    spark: SparkSession
    target: str

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of messages from all replays."""
        return stream_table(self.spark, "queue_messages", f"{self.target}/{INBOX}")

    def has_begun(self, replay_id: str) -> bool:
        """Return whether the replay has written any message files."""
        return bool(glob_paths(self.spark, self._folder(replay_id), "*.parquet"))

    def send(self, batches: DataFrame, replay_id: str) -> None:
        """Enqueue numbered rows of ``delivery_id, list_id, line_no, object_key, body``, one invocation per batch."""
        now = F.current_timestamp()
        batches.select(
            "delivery_id",
            F.col("delivery_id").alias("message_id"),
            F.xxhash64(F.lit(replay_id), "list_id", "batch_no").alias("invocation_id"),
            now.alias("sent_at"),
            now.alias("received_at"),
            F.lit(1).alias("receive_count"),
            "body",
            F.col("list_id").cast("bigint"),
            F.col("line_no").cast("bigint"),
            "object_key",
            "batch_no",
            F.col("entry_no").cast("string").alias("entry_id"),
        ).write.mode("append").parquet(self._folder(replay_id))

    def sent(self, replay_id: str) -> DataFrame:
        """Return a replay's deduplicated messages, with their keys, batch numbers and positions."""
        return top_n_per_group(
            self.written(replay_id), MESSAGE_KEY_COLUMNS, [F.col("sent_at")], 1
        ).drop("place")

    def written(self, replay_id: str) -> DataFrame:
        """Read all rows in a replay's files. Duplicates occur only if two attempts ran concurrently."""
        return self.spark.read.schema(_SENT_MESSAGES_SCHEMA).parquet(
            escape_glob(self._folder(replay_id))
        )

    def _folder(self, replay_id: str) -> str:
        return f"{self.target}/{INBOX}/replay-{quote(replay_id, safe='')}"
