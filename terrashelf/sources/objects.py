"""List and fetch bucket objects from within Spark tasks, using Arrow file systems."""

import os
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from functools import partial, reduce
from itertools import chain, islice
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.portions import PORTION_ROWS, iter_values, iter_chunks
from terrashelf.sources.filesystem import to_arrow_location, is_storable
from terrashelf.workspace import checkpointed

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Object store requests are I/O-bound, so each task runs several concurrently.
REQUESTS_PER_TASK = 16
CONTENT_TYPE = "Content-Type"

# Queue several requests per thread so that a slow response does not leave the other threads idle.
_PREFETCH_PER_THREAD = 4
# Maximum number of subfolders that a task descends into per level. The rest are deferred to the next pass.
_MAX_SUBFOLDERS_PER_TASK = 1000
_MOUNT_TABLE = "/proc/mounts"
_LOCAL_FS_TYPES = ("ext3", "ext4", "xfs", "btrfs", "zfs", "tmpfs", "overlay")
_OBJECT_STRUCT = pa.struct(
    {
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
        "content_type": pa.string(),
    }
)
_LISTING_SCHEMA = pa.schema({"key": pa.string(), "is_folder": pa.bool_()})


def is_object_store(filesystem: fs.FileSystem) -> bool:
    """Return whether this is an object store. Unlike files, objects appear atomically and store a content type."""
    return filesystem.type_name in ("s3", "gcs", "abfs")


def content_type_sidecar_path(path: str) -> str:
    """Return the path of the hidden sidecar that stores a file's content type. Long names are truncated to fit."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name.encode()[-200:].decode(errors='ignore')}.content-type"


def get_request_concurrency(filesystem: fs.FileSystem, base: str) -> int:
    """Return the number of concurrent requests that a task should make for paths under ``base``.

    Unlike an object store or a network mount, a local disk has little I/O latency to hide. Threads
    would spend several times more CPU on GIL contention than on the requests themselves.
    """
    return (
        1
        if filesystem.type_name == "local" and _get_mount_type(base) in _LOCAL_FS_TYPES
        else REQUESTS_PER_TASK
    )


def create_request_executor(concurrency: int) -> Executor:
    """Create a thread pool with ``concurrency`` workers, or a synchronous executor if ``concurrency`` is 1."""
    return (
        ThreadPoolExecutor(concurrency) if concurrency > 1 else _SynchronousExecutor()
    )


def list_keys(spark: SparkSession, root: str) -> DataFrame:
    """List the ``key`` of every object under ``root``.

    Tasks walk folders recursively. In wide trees, another pass redistributes the remaining folders across all tasks.
    """
    location = to_arrow_location(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(location)
        folders = (
            f"{base}/{key}" for key in iter_values(batch["key"] for batch in batches)
        )
        listing = _walk(filesystem, folders, get_request_concurrency(filesystem, base))
        entries = ((path[len(base) + 1 :], not is_file) for path, is_file in listing)
        for chunk in iter_chunks(entries, lambda entry: len(entry[0])):
            yield pa.record_batch(list(zip(*chunk)), _LISTING_SCHEMA)

    pending_folders_df = spark.sql("SELECT '' AS key")
    listing_dfs = []
    while not pending_folders_df.isEmpty():
        repartitioned_df = pending_folders_df.repartition(
            spark.sparkContext.defaultParallelism, "key"
        )
        listing_dfs.append(
            checkpointed(
                repartitioned_df.mapInArrow(
                    list_folders, "key string, is_folder boolean"
                )
            )
        )
        pending_folders_df = listing_dfs[-1].where("is_folder")
    return reduce(DataFrame.union, listing_dfs).where("NOT is_folder").select("key")


def get_objects(
    df: DataFrame, key: str, root: str, with_type: bool = False
) -> DataFrame:
    """Fetch the object under ``root`` for each row's key, adding its ``modified_at`` and ``content``.

    Rows without a matching object are dropped. ``with_type`` also adds the object's ``content_type``, if any.
    """
    location = to_arrow_location(df.sparkSession, root)

    @F.arrow_udf("modified_at timestamp, content binary, content_type string")
    def fetch_objects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base = fs.FileSystem.from_uri(location)
        fetch_object = partial(_get_object, filesystem, base, with_type)
        objects = _map_with_prefetch(
            fetch_object,
            iter_values(batches),
            get_request_concurrency(filesystem, base),
        )
        for chunk in iter_chunks(
            objects, lambda obj: len(obj["content"]) if obj else 0
        ):
            yield pa.array(chunk, _OBJECT_STRUCT)

    # Repartition across all cores: the cost depends on the number of requests, not the size of the keys.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = df.where(is_storable(F.col(key), location)).repartition(
        num_partitions, key
    )
    objects_df = repartitioned_df.select(
        "*", F.inline(F.array(fetch_objects(key)))
    ).where(F.col("content").isNotNull())
    return objects_df if with_type else objects_df.drop("content_type")


class _SynchronousExecutor(Executor):
    """Executor that runs each submitted function immediately in the calling thread."""

    def submit(self, fn: Callable[..., Any], /, *args: Any, **kwargs: Any) -> Future:
        future = Future()
        future.set_result(fn(*args, **kwargs))
        return future


def _get_mount_type(path: str) -> str | None:
    """Return the file system type of the mount containing a local path, or None if it is unknown."""
    try:
        mounts = Path(_MOUNT_TABLE).read_bytes().splitlines()
    except OSError:
        return None
    fs_types = {
        mount_point.replace(rb"\040", b" "): fs_type.decode()
        for _, mount_point, fs_type, *_ in (line.split(b" ") for line in mounts)
    }
    real_path = Path(path).resolve()
    return next(
        (
            fs_types[folder]
            for folder in map(bytes, (real_path, *real_path.parents))
            if folder in fs_types
        ),
        None,
    )


def _map_with_prefetch(
    fn: Callable[[str], Any], items: Iterable[str], concurrency: int
) -> Iterator[Any]:
    """Yield ``fn(item)`` for each item, in order. Unlike ``Executor.map``, this bounds how much is prefetched."""
    pending_futures = deque()
    with create_request_executor(concurrency) as executor:
        for item in items:
            pending_futures.append(executor.submit(fn, item))
            if len(pending_futures) >= _PREFETCH_PER_THREAD * concurrency:
                yield pending_futures.popleft().result()
        while pending_futures:
            yield pending_futures.popleft().result()


def _walk(
    filesystem: fs.FileSystem, folders: Iterable[str], concurrency: int
) -> Iterator[tuple[str, bool]]:
    """Walk the folders breadth-first, yielding ``(path, is_file)``. Yielded folders still need to be listed."""
    while folders:
        subfolders = []
        for path, is_file in chain.from_iterable(
            _map_with_prefetch(partial(_list_folder, filesystem), folders, concurrency)
        ):
            if is_file or len(subfolders) >= _MAX_SUBFOLDERS_PER_TASK:
                yield path, is_file
            else:
                subfolders.append(path)
        folders = subfolders


def _list_folder(filesystem: fs.FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """List a folder as ``(path, is_file)`` pairs, reading the first chunk eagerly and the rest lazily."""
    entries = _entries(filesystem, folder)
    return chain(list(islice(entries, PORTION_ROWS)), entries)


def _entries(filesystem: fs.FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    # Arrow can only list a whole folder at once, whereas os.scandir reads a local folder lazily.
    if filesystem.type_name != "local":
        entries = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        yield from ((entry.path, entry.is_file) for entry in entries)
    elif filesystem.get_file_info(folder).type != fs.FileType.NotFound:
        with os.scandir(folder) as entries:
            yield from ((entry.path, entry.is_file()) for entry in entries)


def _get_object(
    filesystem: fs.FileSystem, base: str, with_type: bool, key: str
) -> dict | None:
    file_info = filesystem.get_file_info(f"{base}/{key}")
    if not file_info.is_file:
        return None
    with filesystem.open_input_stream(file_info.path, compression=None) as stream:
        content, content_type = stream.read(), stream.metadata().get(CONTENT_TYPE)
    if (
        with_type
        and not is_object_store(filesystem)
        and filesystem.get_file_info(content_type_sidecar_path(file_info.path)).is_file
    ):
        with filesystem.open_input_stream(
            content_type_sidecar_path(file_info.path)
        ) as stream:
            content_type = stream.read()
    # Truncate to milliseconds, as Spark's file sources do, so that all readers report the same modification time.
    return {
        "modified_at": file_info.mtime_ns // 1_000_000 * 1000,
        "content": content,
        "content_type": content_type,
    }
