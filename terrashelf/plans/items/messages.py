"""The "object created" messages that notify the converter of new files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.json_text import parse_json_element, parse_json_object
from terrashelf.functions.products import skip_reason
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.joins import skew_aware_join
from terrashelf.workspace import checkpointed

# Queue limits: the maximum batch size, and the number of deliveries after which a message is no longer retried.
MESSAGES_PER_BATCH = 10
MAX_RECEIVES = 5
MALFORMED_OUTCOMES = ("bad_json", "no_key")
SKIPPED_OUTCOMES = ("no_records", "not_yaml", "no_product")

_RECORD_SCHEMA = "s3 struct<bucket: struct<name: string>, object: struct<key: string>>"


def message_body(bucket: str, key: Column) -> Column:
    """Build the JSON body of an S3 event notification for one object."""
    s3 = F.struct(
        F.struct(F.lit(bucket).alias("name")).alias("bucket"),
        F.struct(key.alias("key")).alias("object"),
    )
    return F.to_json(F.struct(F.array(F.struct(s3.alias("s3"))).alias("Records")))


def _with_parsed_message(deliveries: DataFrame) -> DataFrame:
    return compute_once(
        deliveries, message=parse_json_object(F.col("body"), "Records array<string>")
    )


def classify_deliveries(
    deliveries: DataFrame, config: ArchiveConfig, all_records: bool = False
) -> DataFrame:
    """Add the ``bucket`` and ``object_key`` of the first record, and the delivery's ``outcome``.

    The outcome is one of ``MALFORMED_OUTCOMES`` or ``SKIPPED_OUTCOMES``, or ``accepted``. With
    ``all_records``, each delivery produces one row per record, identified by ``record_no``.
    """
    record_indices = F.explode(
        F.sequence(F.lit(0), F.greatest(F.array_size("message.Records") - 1, F.lit(0)))
    )
    indexed = _with_parsed_message(deliveries).withColumn(
        "record_no", record_indices if all_records else F.lit(0)
    )
    records = compute_once(
        indexed,
        record=parse_json_element(
            F.get("message.Records", "record_no"), _RECORD_SCHEMA
        ),
    )
    bucket = F.col("record.s3.bucket.name")
    key = F.col("record.s3.object.key")
    has_bucket_and_key = bucket.isNotNull() & key.isNotNull()
    outcome = (
        F.when(F.col("message").isNull(), "bad_json")
        .when(F.coalesce(F.array_size("message.Records"), F.lit(0)) == 0, "no_records")
        .when(~has_bucket_and_key, "no_key")
        .otherwise(F.coalesce(skip_reason(key, config.products), F.lit("accepted")))
    )
    classified = compute_once(
        records,
        bucket=F.when(has_bucket_and_key, bucket),
        object_key=F.when(has_bucket_and_key, key),
        outcome=outcome,
    )
    return classified.drop("message", "record")


def is_archive_dataset(config: ArchiveConfig) -> Column:
    """Check whether a classified delivery was accepted and refers to the archive's own bucket."""
    return (F.col("outcome") == "accepted") & (F.col("bucket") == config.bucket)


def get_notified_datasets(classified: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return ``object_key, last_received_at`` for each dataset in this archive that has a notification."""
    archive_deliveries = classified.where(is_archive_dataset(config))
    return archive_deliveries.groupBy("object_key").agg(
        F.max("received_at").alias("last_received_at")
    )


def with_failure_reason(
    classified: DataFrame, converted: DataFrame, config: ArchiveConfig
) -> DataFrame:
    """Add each delivery's matching ``upload_id`` and, if it failed to produce an item, the ``reason``.

    ``converted`` holds the current uploads of the notified datasets. Skipped deliveries do not count as failures.
    """
    joined = skew_aware_join(
        classified, converted.select("object_key", "upload_id", "problem"), "object_key"
    )
    outcome = F.col("outcome")
    upload_id = F.when(is_archive_dataset(config), F.col("upload_id"))
    reason = (
        F.when(outcome.isin(*MALFORMED_OUTCOMES), outcome)
        .when(outcome != "accepted", None)
        .when(upload_id.isNull(), "no_document")
        .otherwise(F.col("problem"))
    )
    retries_exhausted = F.col("receive_count") >= MAX_RECEIVES
    return joined.withColumns(
        {"reason": reason, "upload_id": upload_id, "exhausted": retries_exhausted}
    ).drop("problem")


def explode_records(deliveries: DataFrame) -> DataFrame:
    """Explode deliveries into records, flagging a record as ``overlooked`` if no first record has its key."""
    exploded = _with_parsed_message(deliveries).select(
        "delivery_id",
        "message_id",
        F.posexplode("message.Records").alias("record_no", "text"),
    )
    records = checkpointed(
        compute_once(exploded, record=parse_json_element("text", _RECORD_SCHEMA))
        .selectExpr(
            "delivery_id",
            "record_no",
            "message_id",
            "record.s3.bucket.name AS bucket",
            "record.s3.object.key AS object_key",
        )
        .distinct()
    )
    # Records after the first are rare, so join only those.
    is_extra = (F.col("record_no") > 0) & F.col("object_key").isNotNull()
    first_record_keys = (
        records.where(F.col("record_no") == 0)
        .select("object_key", F.lit(True).alias("seen"))
        .distinct()
    )
    extra_records = skew_aware_join(
        records.where(is_extra), first_record_keys, "object_key"
    )
    return (
        records.where(~is_extra)
        .withColumn("overlooked", F.lit(False))
        .unionByName(
            extra_records.withColumn("overlooked", F.col("seen").isNull()).drop("seen")
        )
    )
