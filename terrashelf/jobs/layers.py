"""Report the freshness of map service layers."""

from pyspark.sql import DataFrame

from terrashelf.functions.times import parse_time_argument
from terrashelf.plans.operations import layers
from terrashelf.sinks.files import quarantine
from terrashelf.workspace import checkpointed


def report_freshness(
    snapshots: DataFrame,
    target: str,
    realtime_only: bool = False,
    as_of: str | None = None,
) -> DataFrame:
    """Return each layer's latest timestamp and its age at fetch time, or at ``as_of`` if given.

    Invalid snapshots are quarantined.
    """
    as_of_time = None if as_of is None else parse_time_argument(as_of)
    parsed = checkpointed(layers.parse_snapshots(snapshots))
    quarantine_name = "realtime_snapshots" if realtime_only else "snapshots"
    quarantine(
        layers.find_invalid_snapshots(parsed, realtime_only), target, quarantine_name
    )
    return layers.compute_freshness(parsed, realtime_only, as_of_time)
