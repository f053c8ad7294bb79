"""Map service layer freshness, computed from snapshots of capabilities documents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.products import product_name
from terrashelf.functions.text import trim_whitespace
from terrashelf.functions.times import (
    SECONDS_PER_DAY,
    parse_timestamp,
    seconds_between,
    truncate_to_seconds,
)
from terrashelf.functions.xml_layers import parse_layer_tree
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.joins import skew_aware_join
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.operators.sequences import aggregate_as_of, aggregate_preceding_rows
from terrashelf.plans.items.datasets import with_bbox_and_datetime
from terrashelf.workspace import checkpointed

# The title of the layer group containing a service's most recent imagery.
REALTIME_TITLE = "Near Real-Time"
STALE_AFTER_SECONDS = 3 * SECONDS_PER_DAY
LATEST_SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
SERIES_KEY = ("service_url", "layer_name")


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace ``xml_text`` with the parsed ``layers``, which is null for malformed XML."""
    return compute_once(snapshots, layers=parse_layer_tree("xml_text")).drop("xml_text")


def _realtime_group_no() -> Column:
    """Return the ``layer_no`` of a snapshot's first layer with the near-real-time title, or null."""
    groups = F.filter(
        "layers",
        lambda layer: F.exists(
            layer["titles"], lambda title: trim_whitespace(title) == REALTIME_TITLE
        ),
    )
    return F.get(groups, 0)["layer_no"]


def find_invalid_snapshots(
    parsed_snapshots: DataFrame, realtime_only: bool = False
) -> DataFrame:
    """Return invalid snapshots with a reason: ``ill_formed`` or, if ``realtime_only``, ``no_realtime_group``."""
    reason = F.when(F.col("layers").isNull(), "ill_formed")
    if realtime_only:
        reason = reason.when(_realtime_group_no().isNull(), "no_realtime_group")
    return (
        parsed_snapshots.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("layers")
    )


def _explode_named_layers(
    parsed_snapshots: DataFrame, realtime_only: bool = False
) -> DataFrame:
    """Return one row per named nested layer, with its ``layer_name`` and ``dimension``."""
    snapshots = (
        compute_once(parsed_snapshots, group_no=_realtime_group_no())
        if realtime_only
        else parsed_snapshots
    )
    parent_filter = (
        F.col("parent_no") == F.col("group_no")
        if realtime_only
        else F.col("parent_no").isNotNull()
    )
    return (
        snapshots.select("*", F.inline("layers"))
        .where(
            parent_filter & F.exists("names", lambda name: trim_whitespace(name) != "")
        )
        .select(
            "snapshot_id",
            "service_url",
            "fetched_at",
            trim_whitespace(F.get("names", 0)).alias("layer_name"),
            "dimension",
        )
    )


def compute_freshness(
    parsed_snapshots: DataFrame,
    realtime_only: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each nested layer's last listed timestamp (``latest``) and ``age_seconds`` at fetch time or ``as_of``.

    ``realtime_only`` restricts the result to direct children of the near-real-time group.
    """
    latest = parse_timestamp(trim_whitespace(F.substring_index("dimension", ",", -1)))
    layers = compute_once(
        _explode_named_layers(parsed_snapshots, realtime_only), latest=latest
    ).drop("dimension")
    return layers.withColumn(
        "age_seconds",
        seconds_between("latest", "fetched_at" if as_of is None else F.lit(as_of)),
    )


def get_latest_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse and return the latest well-formed snapshot for each service.

    Older snapshots are only parsed for the few services whose latest snapshot is malformed.
    """
    is_valid = F.col("layers").isNotNull()
    latest_snapshots = checkpointed(
        parse_snapshots(
            get_latest_per_key(snapshots, ["service_url"], LATEST_SNAPSHOT_ORDER)
        )
    )
    fallback_candidates = skew_aware_join(
        snapshots,
        latest_snapshots.where(~is_valid).select("service_url"),
        "service_url",
        "left_semi",
    )
    fallback = get_latest_per_key(
        parse_snapshots(fallback_candidates).where(is_valid),
        ["service_url"],
        LATEST_SNAPSHOT_ORDER,
    )
    return latest_snapshots.where(is_valid).unionByName(fallback)


def find_date_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps in each layer's current time dimension that exceed its most common interval.

    A layer's timestamps all come from one document, which bounds the window partition size.
    """
    dimension_values = _explode_named_layers(
        get_latest_valid_snapshots(snapshots)
    ).select(*SERIES_KEY, F.explode(F.split("dimension", ",")).alias("value"))
    timestamps = (
        compute_once(
            dimension_values,
            gap_start=truncate_to_seconds(parse_timestamp(trim_whitespace("value"))),
        )
        .drop("value")
        .dropna()
    )
    layer_window = Window.partitionBy(*SERIES_KEY)
    gap_seconds = F.col("gap_seconds")
    return (
        timestamps.withColumn(
            "gap_end", F.lead("gap_start").over(layer_window.orderBy("gap_start"))
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(gap_seconds > 0)
        .withColumn(
            "usual_seconds", F.mode(gap_seconds, deterministic=True).over(layer_window)
        )
        .where(gap_seconds > F.col("usual_seconds"))
    )


def compute_archive_lag(
    layers: DataFrame, uploads: DataFrame, config: ArchiveConfig
) -> DataFrame:
    """Compute the lag behind the archive, as of fetch time, for each layer whose name matches a product.

    ``layers`` is the output of ``compute_freshness``; ``uploads`` is the output of ``datasets.validated_uploads``.
    """
    product_layers = (
        layers.where(
            F.col("layer_name").isin([product.name for product in config.products])
        )
        .groupBy("snapshot_id", "layer_name", F.col("fetched_at").alias("at"))
        .agg(F.max("latest").alias("latest"))
    )
    valid_uploads = with_bbox_and_datetime(
        uploads.where(F.col("status") == "ok")
    ).select(
        product_name(F.col("object_key"), config.products).alias("layer_name"),
        F.col("uploaded_at").alias("at"),
        F.col("center_at").alias("archive_latest"),
    )
    return aggregate_as_of(
        product_layers, valid_uploads, ["layer_name"], "at", {"archive_latest": F.max}
    ).select(
        "snapshot_id",
        "layer_name",
        "latest",
        "archive_latest",
        seconds_between("latest", "archive_latest").alias("lag_seconds"),
    )


def get_realtime_layer_ages(parsed_snapshots: DataFrame) -> DataFrame:
    """Return each near-real-time layer's age per snapshot, taking the minimum for duplicate layer names."""
    layer_ages = compute_freshness(parsed_snapshots, realtime_only=True).where(
        F.col("age_seconds").isNotNull()
    )
    return layer_ages.groupBy(*SERIES_KEY, *LATEST_SNAPSHOT_ORDER).agg(
        F.min("age_seconds").alias("age_seconds")
    )


def with_alert(
    layer_ages: DataFrame, stale_after_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Add ``event``: ``raised`` when a layer becomes stale, ``cleared`` when it recovers, otherwise null."""
    is_stale = F.col("age_seconds") > stale_after_seconds
    states = layer_ages.withColumn(
        "previous", F.struct(*LATEST_SNAPSHOT_ORDER, is_stale.alias("is_stale"))
    )
    was_stale = F.col("previous.is_stale").eqNullSafe(True)
    event = F.when(is_stale & ~was_stale, "raised").when(
        was_stale & ~is_stale, "cleared"
    )
    states_with_previous = aggregate_preceding_rows(
        states, SERIES_KEY, LATEST_SNAPSHOT_ORDER, {"previous": F.max}
    )
    return states_with_previous.withColumn("event", event).drop("previous")
