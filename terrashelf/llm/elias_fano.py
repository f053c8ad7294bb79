"""Elias-Fano encoding of sorted integers, following Vigna, *Quasi-Succinct Indices* (2013).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits are stored verbatim. The high part of
value ``i`` is the number of zeros before the ``i``-th set bit of a bit vector. This takes about
``2 + log2(u / n)`` bits per value. The position of every 256th set bit is sampled so that *select*
(finding the ``i``-th set bit) scans only a few bytes.
"""

import struct
from typing import NamedTuple

import numpy as np

_ONES_PER_SAMPLE = 256
_MAGIC = b"EFANO001"
# Magic bytes, value count, low bits per value, and byte length of the high bit vector.
_HEADER = "<8sIII"


class EliasFano(NamedTuple):
    """An encoded, non-empty sequence of fewer than 2**30 non-negative integers in ascending order."""

    size: int
    low_bits: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted array of integers."""
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        bit_positions = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(bit_positions[-1] + 1, bool)
        lows = np.empty((len(values), low_bits), bool)
        highs[bit_positions] = True
        for bit in range(low_bits):
            lows[:, bit] = values >> bit & 1
        packed = (np.packbits(bits, bitorder="little") for bits in (highs, lows))
        return cls(
            len(values),
            low_bits,
            bit_positions[::_ONES_PER_SAMPLE].astype("<u4"),
            *packed,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Return a zero-copy view over the output of ``to_bytes``, without decoding any values."""
        magic, size, low_bits, high_bytes = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("not an Elias-Fano index")
        body = memoryview(data)[struct.calcsize(_HEADER) :]
        samples = np.frombuffer(body, "<u4", -(-size // _ONES_PER_SAMPLE))
        bits = np.frombuffer(body, np.uint8, offset=samples.nbytes)
        return cls(size, low_bits, samples, bits[:high_bytes], bits[high_bytes:])

    def to_bytes(self) -> bytes:
        """Serialize the header, select samples, high bits and low bits, all little-endian."""
        header = struct.pack(_HEADER, _MAGIC, self.size, self.low_bits, len(self.highs))
        return (
            header + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``start`` to ``stop - 1``, scanning from the nearest preceding sample."""
        if not 0 <= start < stop <= self.size:
            raise IndexError(f"places {start} to {stop} of {self.size}")
        start_sample, offset = divmod(start, _ONES_PER_SAMPLE)
        stop_sample = -(-stop // _ONES_PER_SAMPLE)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        bit_positions = (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self.highs, start_bit, stop_bit))[
                offset : offset + stop - start
            ]
        )
        lows = _unpack_bit_range(
            self.lows, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return (bit_positions - np.arange(start, stop)) << self.low_bits | lows @ (
            1 << np.arange(self.low_bits)
        )


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
