"""Batch jobs that parse and convert all dataset metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.plans.items import datasets, documents
from terrashelf.sinks.files import quarantine, write_and_read_back
from terrashelf.sinks.item_store import ItemStore
from terrashelf.sources.locations import METADATA_TABLE


def build_metadata_table(uploads: DataFrame, target: str) -> DataFrame:
    """Parse all uploads once into typed columns and overwrite ``dataset_metadata`` in ``target``.

    Other jobs can read this table instead of the raw uploads. Unparsable texts are quarantined with
    their parse error.
    """
    table = write_and_read_back(
        datasets.metadata_table(uploads), target, METADATA_TABLE
    )
    unparsable = table.where(~F.col("parsed")).select(
        "upload_id", "object_key", "parse_error", "unparsed_text"
    )
    quarantine(unparsable, target, "metadata_texts")
    return table


def convert_all(
    uploads: DataFrame,
    config: ArchiveConfig,
    target: str,
    partner_uploads: DataFrame | None = None,
    crs_codes: DataFrame | None = None,
) -> DataFrame:
    """Write an item for each current upload to the item store in ``target`` and return this run's conversions.

    Datasets that fail conversion are quarantined, with the reason in the ``problem`` column.
    """
    converted = documents.convert(
        datasets.get_current_datasets(uploads, partner_uploads), config, crs_codes
    )
    attempts = ItemStore(uploads.sparkSession, target).write(converted)
    quarantine(documents.get_conversion_failures(attempts), target, "datasets")
    return attempts
