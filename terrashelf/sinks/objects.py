"""Write each document as an object under its own key, the layout a STAC browser expects.

Spark's writers generate their own file names, so tasks write through PyArrow file systems instead.
"""

import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.portions import iter_rows, iter_chunks
from terrashelf.sources.filesystem import to_arrow_location, is_storable
from terrashelf.sources.objects import (
    CONTENT_TYPE,
    REQUESTS_PER_TASK,
    is_object_store,
    create_request_executor,
    get_request_concurrency,
    content_type_sidecar_path,
)

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPE = "application/json"
OBJECTS_PER_TASK = 20_000

_PUT_RESULT_SCHEMA = pa.schema({"key": pa.string(), "size_bytes": pa.int64()})


def repartition_by_object_count(objects: DataFrame) -> DataFrame:
    """Repartition single-row objects based on their count, since each costs a request. Triggers a count action."""
    parallelism = objects.sparkSession.sparkContext.defaultParallelism
    return objects.repartition(
        max(parallelism, objects.count() // OBJECTS_PER_TASK), "key"
    )


def put_json_objects(parts: DataFrame, root: str) -> DataFrame:
    """Write one object per ``key`` under ``root`` when the returned ``key, size_bytes`` rows are evaluated.

    Each object is the concatenated ``text`` of its rows, which must be contiguous within one partition.
    Rows are streamed one at a time, so an object may be larger than memory. It atomically replaces any
    existing object. Keys that cannot be stored under the root are skipped and get a null size.
    Task retries are idempotent because they rewrite the same bytes.
    """
    location = to_arrow_location(parts.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(location)
        put_object = partial(_put_object, filesystem, base)
        results = put_concurrently(
            iter_rows(batches), put_object, get_request_concurrency(filesystem, base)
        )
        for chunk in iter_chunks(results, lambda result: len(result[0] or "")):
            yield pa.record_batch(list(zip(*chunk)), _PUT_RESULT_SCHEMA)

    flagged_parts = parts.select(
        "key", "text", is_storable(F.col("key"), location).alias("is_storable")
    )
    return flagged_parts.mapInArrow(write_partition, "key string, size_bytes bigint")


def put_concurrently(
    rows: Iterator[dict],
    put_object: Callable[[str, Iterable[str]], int | None],
    max_concurrency: int = REQUESTS_PER_TASK,
) -> Iterator[tuple[str, int | None]]:
    """Yield each key and its ``put_object`` result in input order, running up to ``max_concurrency`` puts at once."""
    in_flight = deque()

    def drain(max_pending: int) -> Iterator[tuple[str, int | None]]:
        while len(in_flight) > max_pending:
            key, future = in_flight.popleft()
            yield key, future and future.result()

    with create_request_executor(max_concurrency) as executor:
        for (key, is_storable), object_rows in groupby(
            rows, itemgetter("key", "is_storable")
        ):
            # If two keys conflict as file and directory on a file system, the earlier one takes precedence.
            has_path_conflict = any(
                key.startswith(f"{pending_key}/") or pending_key.startswith(f"{key}/")
                for pending_key, _ in in_flight
            )
            yield from drain(0 if has_path_conflict else max_concurrency)
            texts = map(itemgetter("text"), object_rows)
            lookahead = list(islice(texts, 2))
            is_streamed = len(lookahead) > 1
            future = (
                executor.submit(
                    put_object,
                    key,
                    chain(lookahead, texts) if is_streamed else lookahead,
                )
                if is_storable
                else None
            )
            in_flight.append((key, future))
            if is_streamed:
                yield from drain(0)
        yield from drain(0)


def _put_object(
    filesystem: fs.FileSystem, base: str, key: str, texts: Iterable[str]
) -> int | None:
    path = f"{base}/{key}"
    if is_object_store(filesystem):
        return _write_texts(filesystem, path, texts)
    # Unlike an object store, a file system cannot use the same path as both a file and a directory.
    parent_dir = path.rpartition("/")[0]
    try:
        filesystem.create_dir(parent_dir)
    except (FileExistsError, NotADirectoryError):
        return None
    if filesystem.get_file_info(path).type == fs.FileType.Directory:
        return None
    for final_path, content in (
        (content_type_sidecar_path(path), [JSON_TYPE]),
        (path, texts),
    ):
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
        size_bytes = _write_texts(filesystem, temp_path, content)
        filesystem.move(temp_path, final_path)
    return size_bytes


def _write_texts(filesystem: fs.FileSystem, path: str, texts: Iterable[str]) -> int:
    with filesystem.open_output_stream(
        path, compression=None, metadata={CONTENT_TYPE: JSON_TYPE}
    ) as stream:
        return sum(stream.write(text.encode()) for text in texts)
