"""Word shingle sets as 64-bit hashes, and the minimum overlaps implied by a Jaccard threshold."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from terrashelf.llm.batches import sizes_to_offsets, splitmix64_mix


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_size``
    words produces one shingle, and a text with no words produces none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    word_counts = pc.list_value_length(words).fill_null(0).to_numpy()
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )

    # Zero-pad after each text so that shingles never span two texts and short texts fill a whole shingle.
    pad_offsets = np.repeat(np.arange(len(word_counts)) * shingle_size, word_counts)
    padded = np.zeros(
        len(pad_offsets) + (len(word_counts) + 1) * shingle_size, np.uint64
    )
    padded[np.arange(len(pad_offsets)) + pad_offsets] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for position in range(shingle_size):
        hashes = splitmix64_mix(hashes + padded[position : position - shingle_size])
    for count, (start, _) in zip(
        word_counts.tolist(),
        pairwise(sizes_to_offsets(word_counts + shingle_size).tolist()),
    ):
        shingles = np.sort(
            hashes[start : start + max(count - shingle_size + 1, min(count, 1))].view(
                np.int64
            )
        )
        yield (
            shingles[np.append(True, shingles[1:] != shingles[:-1])]
            if count
            else shingles
        )


def min_overlap(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the minimum number of shingles a set of this size shares with any set that meets ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


def required_overlap(
    size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap at which two sets of these sizes meet the Jaccard ``threshold``."""
    return min_overlap(size + other_sizes, threshold / (1 + threshold))
