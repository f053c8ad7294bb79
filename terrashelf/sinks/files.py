"""Full-refresh outputs: reports, plain tables and quarantine tables.

Each output is a folder of numbered runs, and the latest completed run is the current version. Readers
never see a partial write, a failed run leaves the previous one intact, and nothing is deleted.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terrashelf.sources.files import read_quoted_csv
from terrashelf.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    RUN_PREFIX,
    escape_glob,
    glob_paths,
    move_folder,
    next_folder_suffix,
)

_log = logging.getLogger(__name__)

# RFC 4180 quoting, preserving all whitespace and line breaks within values.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is always read as null. A custom null value preserves "" as an empty string.
_NULL_SENTINEL = "\0null\0"
# Suppress the _SUCCESS marker and, on a mounted file system, the checksum files.
_DATA_FILES_ONLY_OPTIONS = {
    **dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false"),
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_BACKUP_PREFIX = "earlier-"


def write_table(rows: DataFrame, target: str, name: str) -> str:
    """Replace the Parquet table ``name`` under ``target`` and return the new run's path."""
    return _write_run(rows, f"{target}/{name}", "parquet")


def write_and_read_back(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Write ``rows`` with ``write_table`` and return a DataFrame over the written files."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(write_table(rows, target, name))
    )


def quarantine(rows: DataFrame, target: str, name: str) -> None:
    """Write this run's rejected rows to the ``quarantine/<name>`` table under ``target``."""
    write_table(rows, target, f"quarantine/{name}")


def write_csv(
    rows: DataFrame, target: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Replace a CSV dataset in the same way as ``write_table``. Every file includes the header."""
    return _write_run(
        rows, f"{target}/{name}", "csv", partition_by, header=True, **CSV_DIALECT
    )


def publish_csv(rows: DataFrame, target: str, name: str, publish_path: str) -> None:
    """Stage a CSV dataset, then swap it into the fixed ``publish_path`` under ``target``.

    The path contains only CSV part files, so consumers can read it directly. It is unchanged until staging
    completes, and is empty only between two renames. Previous releases are kept under ``name``.
    """
    spark = rows.sparkSession
    history_path = f"{target}/{name}"
    staging_path = f"{history_path}/staged-{uuid.uuid4().hex}"
    rows.write.options(**CSV_DIALECT, **_DATA_FILES_ONLY_OPTIONS).csv(
        staging_path, header=True
    )
    if glob_paths(spark, target, escape_glob(publish_path)):
        move_folder(
            spark,
            f"{target}/{publish_path}",
            f"{history_path}/{_BACKUP_PREFIX}{next_folder_suffix(spark, history_path, _BACKUP_PREFIX)}",
        )
    move_folder(spark, staging_path, f"{target}/{publish_path}")
    _log.info("released %s/%s", target, publish_path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Recursively read the CSV files at ``path``, with all columns as strings."""
    schema = ", ".join(f"`{column}` string" for column in columns)
    options = {"header": True, "nullValue": _NULL_SENTINEL, "recursiveFileLookup": True}
    return read_quoted_csv(spark, escape_glob(path), schema, **options)


def _write_run(
    rows: DataFrame,
    output_path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> str:
    run_path = f"{output_path}/{RUN_PREFIX}{next_folder_suffix(rows.sparkSession, output_path, RUN_PREFIX)}"
    rows.write.partitionBy(*partition_by).save(
        run_path, file_format, **options, **SUCCESS_MARKER_OPTIONS
    )
    _log.info("wrote %s", run_path)
    return run_path
