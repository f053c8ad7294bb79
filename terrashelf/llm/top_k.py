"""Exact top-k inner product search over integer vectors, using branch and bound on columnar blocks.

Follows de Vries et al., *Efficient k-NN Search on Vertically Decomposed Data* (2002). Queries and
candidates are hash-partitioned into blocks of bounded size, and a task processes one block of each. It
stores the candidates by dimension, accumulates scores a few dimensions at a time, and prunes
candidates whose remaining norm is too small for them to reach the top k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.llm.frames import column, get_column_type
from terrashelf.operators.ranking import top_n_per_group

BLOCK_COMPONENTS = 2**19

_DIMENSION_BLOCKS = 8
# Relative tolerance that widens each bound enough to absorb floating-point rounding error.
_MARGIN = 1e-9


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` per component. Return null for a null vector or any null or non-finite component."""
    is_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates, or all if there are fewer.

    Vectors contain integers. Ranks start at 1, and ties go to the smaller id. With ``skip_own``,
    candidates with the query's id are excluded. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded, and scores are clamped to the signed 64-bit range. Queries are
    deduplicated, but duplicate candidates are ranked separately. Other columns are ignored.
    ``block_components`` is the approximate number of components per block and does not affect results.
    """
    query_df, candidate_df = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    query_df = query_df.distinct()
    n_query_blocks, n_candidate_blocks = (
        _block_count(df, block_components) for df in (query_df, candidate_df)
    )

    def assign_block_pairs(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        return df.withColumn(
            block_col, F.pmod("row_hash", F.lit(n_blocks)).cast("int")
        ).withColumn(other_col, other_block_ids)

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block.sort_by("id"), k, skip_own)

    block_cols = ["query_block", "candidate_block"]
    left = assign_block_pairs(
        query_df, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    ).groupBy(*block_cols)
    right = assign_block_pairs(
        candidate_df,
        "candidate_block",
        n_candidate_blocks,
        "query_block",
        n_query_blocks,
    ).groupBy(*block_cols)
    schema = f"query_id {get_column_type(queries, id_col)}, row_hash long, vec_id {get_column_type(candidates, id_col)}, score long"
    scored_df = left.cogroup(right).applyInArrow(search_block_pair, schema)
    top_k_df = top_n_per_group(
        scored_df, ["query_id", "row_hash"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class ColumnarBlock:
    """Candidate vectors in columnar layout, with dimensions sorted by descending sum of squares."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._order = np.argsort(-np.square(vectors.astype(float)).sum(axis=0))
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._edges = np.unique(
            np.linspace(0, len(self._order), _DIMENSION_BLOCKS + 1).astype(int)
        )
        self._mass_left = _suffix_norms(self._columns, self._edges)

    def narrow(
        self, query: np.ndarray, indices: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each pruning step, yield the indices and partial scores of candidates that may still be top ``k``."""
        query = query[self._order]
        query_norms = _suffix_norms(query, self._edges)
        scores = np.zeros(len(indices), self._columns.dtype)
        lower_bound = -np.inf
        tolerance = _MARGIN * query_norms[0] * self._mass_left[0].max(initial=0)
        yield indices, scores
        for step, (start, stop) in enumerate(zip(self._edges, self._edges[1:]), 1):
            scores = scores + query[start:stop] @ self._columns[start:stop].take(
                indices, axis=1
            )
            if len(indices) > k:
                # The full scores of the current top k give a lower bound on the k-th best score.
                top_k = np.argpartition(scores, -k)[-k:]
                lower_bound = max(
                    lower_bound,
                    (
                        scores[top_k]
                        + query[stop:] @ self._columns[stop:, indices[top_k]]
                    ).min(),
                )
                # By Cauchy-Schwarz, the remaining dimensions add at most the product of the suffix norms.
                is_viable = (
                    scores
                    + query_norms[step] * self._mass_left[step, indices]
                    + tolerance
                    >= lower_bound
                )
                indices = indices[is_viable]
                scores = scores[is_viable]
            yield indices, scores

    def best(
        self, query: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``indices`` (sorted ascending) and their scores. Ties go to the lower index."""
        *_, (indices, scores) = self.narrow(query, indices, k)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return indices[top_k], scores[top_k]


def _suffix_norms(columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    squares = np.square(columns.astype(float))
    return np.sqrt([squares[offset:].sum(axis=0) for offset in offsets])


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (queries, candidates)
    )
    query_matrix, candidate_matrix = (
        _to_matrix(table["vector"], n_dims) for table in (queries, candidates)
    )
    # Doubles represent integers exactly up to 2**53; beyond that, use Python's arbitrary-precision integers.
    score_bound = (
        n_dims
        * np.abs(query_matrix.astype(float)).max(initial=0)
        * np.abs(candidate_matrix.astype(float)).max(initial=0)
    )
    dtype = float if score_bound < 2**53 else object
    block = ColumnarBlock(candidate_matrix.astype(dtype))
    ids = candidates["id"].to_numpy()
    query_indices = []
    candidate_indices = []
    scores = []
    for query_index, (query, query_id) in enumerate(
        zip(query_matrix.astype(dtype), queries["id"].to_numpy())
    ):
        top_indices, top_scores = block.best(
            query, np.flatnonzero((ids != query_id) | (not skip_own)), k
        )
        query_indices += [query_index] * len(top_indices)
        candidate_indices += top_indices.tolist()
        scores += [min(max(int(score), -(2**63)), 2**63 - 1) for score in top_scores]
    result = (
        queries.select(["id", "row_hash"])
        .take(pa.array(query_indices, pa.int64()))
        .rename_columns({"id": "query_id"})
    )
    result = result.append_column(
        "vec_id", candidates["id"].take(pa.array(candidate_indices, pa.int64()))
    )
    return result.append_column("score", pa.array(scores, pa.int64()))


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = vectors.where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.withColumn("row_hash", F.xxhash64("id", "vector"))


def _block_count(df: DataFrame, block_components: int) -> int:
    n_rows, n_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, min(n_rows, -(-n_rows * max(n_dims or 0, 8) // block_components)))
