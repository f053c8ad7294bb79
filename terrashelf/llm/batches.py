"""Working on Arrow batches of texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 * 2**20


def iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs ``start, stop`` whose sizes sum to at most ``limit``; a larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield start, stop
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], name: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``limit`` bytes of the named column, or one row."""
    for batch in batches:
        for start, stop in iter_batch_ranges(
            pc.binary_length(batch[name]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)
    # A worker outlives its task, and would hold on to this memory while it is idle.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts if all are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values laid end to end, and their offsets."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def gather_and_concat(
    values: pa.Array, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Look every position up in ``values`` and concatenate what lies between two offsets."""
    data, starts = flatten_to_bytes(values.take(positions))
    return to_binary_array(data, starts[offsets])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers mixed one to one, by the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
