"""File system helpers built on the Hadoop API, so they work with any path that Spark can read."""

import re
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark creates this file in the output folder as the last step of a successful write.
SUCCESS_MARKER = "_SUCCESS"
# Some clusters disable the success marker. Writers that rely on it re-enable it with this option.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Name prefix of an output's run folders.
RUN_PREFIX = "run-"
# Maximum length in bytes of an object store key and of a single file system path segment.
_LONGEST_KEY, _LONGEST_NAME = 1024, 255


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under ``folder`` that match a glob pattern, in ascending order."""
    filesystem, glob = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob) or ()
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move_folder(spark: SparkSession, folder: str, new_path: str) -> None:
    """Move a folder to ``new_path``, which must not already exist."""
    (filesystem, source), (_, destination) = _get_fs_and_path(
        spark, folder
    ), _get_fs_and_path(spark, new_path)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise OSError(f"could not move {folder} to {new_path}")


def next_folder_suffix(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return a suffix for a new ``<prefix><suffix>`` subfolder that sorts after all others, committed or not."""
    suffixes = [
        path.rpartition(f"/{prefix}")[2]
        for path in glob_paths(spark, folder, f"{prefix}[0-9]*")
    ]
    next_number = (
        max((int(suffix.partition("-")[0]) for suffix in suffixes), default=0) + 1
    )
    return f"{next_number:010d}-{uuid.uuid4().hex[:8]}"


def list_committed_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the suffixes of the ``<prefix><suffix>`` subfolders that have a success marker, oldest first."""
    marker_paths = glob_paths(spark, folder, f"{prefix}[0-9]*/{SUCCESS_MARKER}")
    return [path.split("/")[-2].removeprefix(prefix) for path in marker_paths]


def get_latest_run_path(spark: SparkSession, output_path: str) -> str:
    """Return the folder of the latest committed run of a report, plain table or quarantine."""
    run_suffixes = list_committed_suffixes(spark, output_path, RUN_PREFIX)
    if not run_suffixes:
        raise FileNotFoundError(f"no run has finished writing {output_path}")
    return f"{output_path}/{RUN_PREFIX}{run_suffixes[-1]}"


def to_arrow_location(spark: SparkSession, path: str) -> str:
    """Convert a path to the form that Arrow file systems expect, for tasks that read or write objects by key."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return rest if scheme == "file" else f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def is_storable(key: Column, location: str) -> Column:
    """Check that a key is a safe relative path under ``location`` and is within the length limit."""
    is_safe_path = ~key.rlike(r"(\A|/)\.{0,2}(/|\z)|\x00")
    if location.startswith(("s3:", "gs:")):
        return is_safe_path & (F.octet_length(key) <= _LONGEST_KEY)
    return is_safe_path & F.forall(
        F.split(key, "/"), lambda segment: F.octet_length(segment) <= _LONGEST_NAME
    )
