"""Load the object store inventory."""

from pyspark.sql import DataFrame, SparkSession

from terrashelf.plans.inventory import objects
from terrashelf.sinks.files import quarantine, write_and_read_back
from terrashelf.sources.inventory import read_inventory
from terrashelf.sources.locations import OBJECT_TABLE
from terrashelf.workspace import checkpointed, run_concurrently


def load_inventory(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Overwrite ``current_objects`` in ``target`` with the latest version of each key from CSV files or a report.

    Versions with invalid timestamps are treated as the oldest and also recorded in the quarantine.
    The files are read and parsed once for both outputs.
    """
    versions = checkpointed(objects.parse_versions(read_inventory(spark, location)))
    table, _ = run_concurrently(
        spark,
        lambda: write_and_read_back(
            objects.build_object_table(versions), target, OBJECT_TABLE
        ),
        lambda: quarantine(
            objects.find_invalid_timestamps(versions), target, "inventory_times"
        ),
    )
    return table
