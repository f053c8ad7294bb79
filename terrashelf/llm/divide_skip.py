"""T-occurrence search over the posting lists of a single shard.

Follows Li, Lu and Lu, *Efficient Merging and Filtering Algorithms for Approximate String Searches*
(2008). An indexed set matches a query if it occurs in at least T of the query's posting lists.
DivideSkip separates out the L longest lists, merges the rest with a heap while skipping sets that
cannot occur T - L times, and probes the long lists for the remaining candidates by binary search.
"""

import bisect
import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from terrashelf.llm.shingles import required_overlap

# The paper's coefficient in L = T / (mu * log(M) + 1), where M is the length of the longest list.
_MU = 0.0085


class InvertedIndex:
    """Map shingles to the sets containing them. Set IDs ascend by size, so T never decreases during a merge."""

    def __init__(
        self,
        shingle_sets: Sequence[np.ndarray],
        sizes: Sequence[int],
        threshold: Fraction,
    ) -> None:
        """Build the index. ``shingle_sets`` may omit shingles no query contains; ``sizes`` are the full set sizes."""
        self._threshold = threshold
        self._sizes = np.array(sizes)
        self._listed = np.array([len(shingles) for shingles in shingle_sets])
        self._shingles, list_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        # Concatenated posting lists, with each entry encoded as list_id * num_sets + set_id.
        self._entries = np.sort(
            list_ids * len(shingle_sets)
            + np.repeat(np.arange(len(shingle_sets)), self._listed)
        )
        self._members = self._entries % len(shingle_sets)
        self._starts = np.searchsorted(
            self._entries, np.arange(len(self._shingles) + 1) * len(shingle_sets)
        )

    def similar(
        self, shingles: np.ndarray, query_size: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each set in ``candidate_mask`` that has the required overlap with the query.

        The caller may clear more mask entries after each match, and the merge then skips those sets.
        """
        positions = np.searchsorted(self._shingles, shingles).clip(
            max=len(self._shingles) - 1
        )
        list_ids = positions[self._shingles[positions] == shingles]
        required = required_overlap(query_size, self._sizes, self._threshold)
        candidate_mask &= required <= np.minimum(self._listed, len(list_ids))
        if not candidate_mask.any():
            return
        first_id = int(candidate_mask.argmax())
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        num_long_lists = min(
            int(required[first_id] / (_MU * math.log2(lengths.max() + 1) + 1)),
            required[first_id] - 1,
        )
        long_lists, short_lists = np.split(
            list_ids[np.argsort(-lengths)], [num_long_lists]
        )

        heap = self._heap(short_lists, first_id)
        candidate_ids = np.flatnonzero(candidate_mask).data
        postings = self._members.data
        min_short_overlap = (required - num_long_lists).data
        while heap and len(heap) >= min_short_overlap[heap[0][0]]:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_short_overlap[set_id]:
                if (
                    candidate_mask[set_id]
                    and (overlap := len(popped) + self._occurrences(set_id, long_lists))
                    >= required[set_id]
                ):
                    yield set_id, overlap
                    candidate_ids = np.flatnonzero(candidate_mask).data
                target_id = set_id + 1
            else:
                # No set before the next heap top can occur in enough lists.
                while len(popped) < min_short_overlap[set_id] - 1:
                    popped.append(heapq.heappop(heap))
                target_id = heap[0][0]
            next_index = bisect.bisect_left(candidate_ids, target_id)
            if next_index == len(candidate_ids):
                return
            for _, cursor, stop in popped:
                cursor = bisect.bisect_left(
                    postings, candidate_ids[next_index], cursor, stop
                )
                if cursor < stop:
                    heapq.heappush(heap, (postings[cursor], cursor, stop))

    def _heap(self, list_ids: np.ndarray, first_id: int) -> list[tuple[int, int, int]]:
        """Build a min-heap of ``(set_id, cursor, stop)``, one per list with an entry at or after ``first_id``."""
        cursors = np.searchsorted(self._entries, list_ids * len(self._sizes) + first_id)
        stops = self._starts[list_ids + 1]
        cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        heap = list(
            zip(self._members[cursors].tolist(), cursors.tolist(), stops.tolist())
        )
        heapq.heapify(heap)
        return heap

    def _occurrences(self, set_id: int, list_ids: np.ndarray) -> int:
        """Count how many of the given posting lists contain ``set_id``, using binary search."""
        keys = list_ids * len(self._sizes) + set_id
        return np.count_nonzero(
            self._entries.take(np.searchsorted(self._entries, keys), mode="clip")
            == keys
        )
