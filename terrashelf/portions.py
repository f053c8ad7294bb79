"""Lazy iteration and chunking helpers that limit memory use in Python tasks.

Spark passes a task batches of up to 10,000 rows. Converted to Python objects, the rows and their
results take many times the batch size, and a worker retains its peak memory allocation. Tasks
therefore convert one value at a time and return results in small chunks.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PORTION_ROWS, PORTION_SIZE = 1000, 2**19


def iter_values(arrays: Iterable[pa.Array]) -> Iterator[Any]:
    """Lazily convert the values of Arrow arrays to Python objects."""
    return (value.as_py() for array in arrays for value in array)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert the rows of Arrow record batches to dicts."""
    for batch in batches:
        column_names = batch.schema.names
        for row in zip(*batch.columns):
            yield {name: value.as_py() for name, value in zip(column_names, row)}


def iter_chunks(values: Iterable[Any], size_fn: Callable[[Any], int]) -> Iterator[list]:
    """Yield values in order, in chunks flushed on reaching ``PORTION_ROWS`` values or ``PORTION_SIZE`` total size."""
    chunk, chunk_size = [], 0
    for value in values:
        chunk.append(value)
        chunk_size += size_fn(value)
        if len(chunk) >= PORTION_ROWS or chunk_size >= PORTION_SIZE:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
