"""Replay existing datasets by re-enqueuing them for the converter.

Each replay has an id. Rerunning with the same id sends only the messages not yet sent, which makes
it safe to resume a larger job. Without an id, every call starts a new replay.
"""

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.keys import is_metadata
from terrashelf.functions.times import parse_time_argument
from terrashelf.operators.sequences import assign_batches, validate_batch_size
from terrashelf.plans.inventory import key_lists, objects
from terrashelf.plans.items.messages import MESSAGES_PER_BATCH, message_body
from terrashelf.sinks.inbox import MESSAGE_KEY_COLUMNS, Inbox, delivery_id
from terrashelf.sources.files import create_key_list, read_line_files
from terrashelf.workspace import checkpointed

_log = logging.getLogger(__name__)


class ReplayResult(NamedTuple):
    """The inbox messages for all keys requested in a replay, and their count."""

    messages: DataFrame
    message_count: int


def replay_datasets(
    config: ArchiveConfig,
    inbox: Inbox,
    *,
    keys: Sequence[str] = (),
    inventory: DataFrame | None = None,
    from_date: str | None = None,
    bucket: str | None = None,
    batch_size: int = MESSAGES_PER_BATCH,
    replay_id: str | None = None,
) -> ReplayResult:
    """Enqueue the metadata files in ``keys`` or, if no keys are given, the configured datasets in the inventory.

    ``from_date`` filters the inventory to datasets modified after that date. ``bucket`` sets the
    bucket named in the messages and defaults to the archive's bucket.
    """
    modified_after = None if from_date is None else parse_time_argument(from_date)
    if keys:
        dataset_keys = (
            create_key_list(inbox.spark, keys)
            .where(is_metadata(F.col("line")))
            .selectExpr("line AS object_key")
        )
    elif inventory is not None:
        dataset_keys = objects.get_dataset_keys(inventory, config, modified_after)
    else:
        raise ValueError("give keys or an inventory")
    return replay_keys(
        dataset_keys, bucket or config.bucket, inbox, batch_size, replay_id
    )


def replay_keys(
    keys: DataFrame,
    bucket: str,
    inbox: Inbox,
    batch_size: int = MESSAGES_PER_BATCH,
    replay_id: str | None = None,
) -> ReplayResult:
    """Enqueue one message per distinct ``object_key``, in key order."""
    null_bigint = F.lit(None).cast("bigint")
    df = (
        keys.select("object_key")
        .distinct()
        .withColumns({"list_id": null_bigint, "line_no": null_bigint})
    )
    return _enqueue_messages(
        df, bucket, inbox, batch_size, replay_id, order=["object_key"], by=[]
    )


def replay_url_dumps(
    dumps: DataFrame | str,
    bucket: str,
    inbox: Inbox,
    batch_size: int = MESSAGES_PER_BATCH,
    replay_id: str | None = None,
) -> ReplayResult:
    """Enqueue the bucket's metadata files listed in URL dumps, preserving line order within each dump.

    ``dumps`` is a path to text files with one URL per line, or ``key_lists`` rows.
    """
    lines = (
        read_line_files(inbox.spark, dumps, "urls") if isinstance(dumps, str) else dumps
    )
    df = key_lists.extract_url_dump_keys(lines, bucket)
    return _enqueue_messages(
        df, bucket, inbox, batch_size, replay_id, order=["line_no"], by=["list_id"]
    )


def _enqueue_messages(
    df: DataFrame,
    bucket: str,
    inbox: Inbox,
    batch_size: int,
    replay_id: str | None,
    order: list[str],
    by: list[str],
) -> ReplayResult:
    validate_batch_size(batch_size)
    replay_id = replay_id or uuid.uuid4().hex
    requested = df.withColumn("delivery_id", delivery_id(replay_id))
    unsent = requested
    next_batch_no = 0
    is_resumed = inbox.has_begun(replay_id)
    if is_resumed:
        requested = checkpointed(requested)
        already_sent = inbox.sent(replay_id)
        unsent = checkpointed(
            requested.join(already_sent, MESSAGE_KEY_COLUMNS, "left_anti")
        )
        next_batch_no = already_sent.agg(
            F.coalesce(F.max("batch_no") + 1, F.lit(0))
        ).first()[0]
    if not (is_resumed and unsent.isEmpty()):
        message_columns = {
            "batch_no": F.col("batch_no") + next_batch_no,
            "body": message_body(bucket, F.col("object_key")),
        }
        inbox.send(
            assign_batches(unsent, batch_size, order, by).withColumns(message_columns),
            replay_id,
        )
    sent = (
        inbox.sent(replay_id).join(requested, MESSAGE_KEY_COLUMNS, "left_semi")
        if is_resumed
        else inbox.written(replay_id)
    )
    replay = ReplayResult(sent, sent.count())
    _log.info("replay %s sent %d messages", replay_id, replay.message_count)
    return replay
