"""Assign shingle sets to shards and run a task-local similarity search within each shard."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from terrashelf.llm.divide_skip import InvertedIndex

# Fixed overhead per set, measured in shingles. Also bounds the number of sets per shard.
_SET_OVERHEAD = 128
_ROWS_PER_BATCH = 10_000


class ShingleSet(NamedTuple):
    """An indexed shard member or a query-only probe (``is_visitor``). Sets sharing a ``label`` are already connected."""

    shard: int
    is_visitor: bool
    label: int
    size: int
    shared: np.ndarray


# A query set and a boolean mask of the members to compare it with.
_Query = tuple[ShingleSet, np.ndarray]


def cut_into_shards(
    batches: Iterator[pa.RecordBatch], shard_shingles: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``shard`` column that groups a partition's consecutive sets into about ``shard_shingles`` shingles each."""
    first_shard = TaskContext.get().partitionId() << 32
    cumulative_weight = 0
    for batch in batches:
        weights = batch["size"].to_numpy() + _SET_OVERHEAD
        offsets = cumulative_weight + np.cumsum(weights) - weights
        cumulative_weight += weights.sum()
        yield batch.append_column(
            "shard", pa.array(first_shard + offsets // shard_shingles)
        )


def link_shards(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, within: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``src, dst`` edges from each label to the smallest label in its shard-local connected component.

    Each search skips members that are already connected to the query.
    """
    for members, index, queries in _iter_shards(batches, threshold, within):
        union_find = _UnionFind([member.label for member in members])
        for query, candidate_mask in queries:
            candidate_mask &= union_find.apart_from(query.label)
            for member_idx, _ in index.similar(
                query.shared, query.size, candidate_mask
            ):
                union_find.unite(query.label, members[member_idx].label)
                candidate_mask &= union_find.apart_from(query.label)
        yield from _to_record_batches(union_find.links(), ["src", "dst"])


def pair_shards(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield ``src, dst, n_common, n_either`` for every pair of similar sets found in a shard."""
    for members, index, queries in _iter_shards(batches, threshold, within=True):
        pairs = (
            (
                query.label,
                members[member_idx].label,
                overlap,
                query.size + members[member_idx].size - overlap,
            )
            for query, candidate_mask in queries
            for member_idx, overlap in index.similar(
                query.shared, query.size, candidate_mask
            )
        )
        yield from _to_record_batches(pairs, ["src", "dst", "n_common", "n_either"])


def _iter_shards(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, within: bool
) -> Iterator[tuple[list[ShingleSet], InvertedIndex, Iterator[_Query]]]:
    """Yield the members, inverted index and queries for each shard.

    Rows must be grouped by shard with members first; only members are held in memory. Probes are
    compared with all members. If ``within`` is set, members are also compared with each other.
    """
    for _, shingle_sets in groupby(_iter_shingle_sets(batches), attrgetter("shard")):
        sets_by_role = groupby(shingle_sets, attrgetter("is_visitor"))
        members = sorted(
            next(sets_by_role)[1], key=lambda member: (member.size, -len(member.shared))
        )
        index = InvertedIndex(
            [member.shared for member in members],
            [member.size for member in members],
            threshold,
        )
        probe_queries = (
            (probe, np.ones(len(members), bool))
            for _, probes in sets_by_role
            for probe in probes
        )
        yield members, index, chain(
            _iter_member_queries(members) if within else (), probe_queries
        )


def _iter_member_queries(members: list[ShingleSet]) -> Iterator[_Query]:
    """Yield a query for each member against the members yielded before it.

    Members with the highest fraction of shared shingles go first, since most others link to them.
    """
    seen_mask = np.zeros(len(members), bool)
    for member_idx in np.argsort(
        [-len(member.shared) / member.size for member in members], kind="stable"
    ):
        yield members[member_idx], seen_mask.copy()
        seen_mask[member_idx] = True


def _iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[ShingleSet]:
    for batch in batches:
        scalar_cols = (batch[name].to_pylist() for name in ShingleSet._fields[:-1])
        yield from map(
            ShingleSet, *scalar_cols, batch["shared"].to_numpy(zero_copy_only=False)
        )


def _to_record_batches(
    rows: Iterable[tuple[int, ...]], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(values, pa.int64()) for values in zip(*batch_rows)], column_names
        )


class _UnionFind:
    """Union-find over labels that also caches the root of each shard member."""

    def __init__(self, member_labels: list[int]) -> None:
        self._member_roots = np.array(member_labels)
        self._parents: dict[int, int] = {}

    def apart_from(self, label: int) -> np.ndarray:
        return self._member_roots != self._root(label)

    def unite(self, label_a: int, label_b: int) -> None:
        root, child_root = sorted((self._root(label_a), self._root(label_b)))
        self._parents[child_root] = root
        self._member_roots[self._member_roots == child_root] = root

    def links(self) -> list[tuple[int, int]]:
        return [(label, self._root(label)) for label in self._parents]

    def _root(self, label: int) -> int:
        while (parent := self._parents.get(label)) is not None:
            self._parents[label] = self._parents.get(parent, parent)
            label = parent
        return label
