"""Approximate nearest neighbour search by collision counting in query-centred windows.

Implements Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (2015), except that the search continues until it finds neighbours within the radius itself
rather than within a multiple of it.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, exists

from martwright.llm.arrays import from_list_array
from martwright.llm.blocks import (
    BLOCK_ROWS,
    filter_finite_vectors,
    merge_top_k,
    search_in_blocks,
)

# Bounds on the factor by which the search radius grows in each iteration.
_LEAST_GROWTH, _MOST_GROWTH = 1.2, 16.0


@dataclass(frozen=True)
class LSHConfig:
    """Configuration for query-aware locality-sensitive hashing.

    ``lines`` is the number of random projections; more projections mean fewer distance
    computations. A vector collides with the query on a projection if their projected values differ
    by at most ``half_width`` times the radius. For any data, a vector within the radius is missed
    with probability at most ``miss_rate``, so the expected recall is at least ``1 - miss_rate``.
    """

    lines: int = 128
    half_width: float = 1.3
    miss_rate: float = 0.02
    seed: int = 0

    def threshold(self) -> int:
        """Return the highest collision threshold that satisfies ``miss_rate`` at the radius."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        binomial_pmf = (
            math.comb(self.lines, count)
            * collision_prob**count
            * (1 - collision_prob) ** (self.lines - count)
            for count in range(self.lines)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: LSHConfig = LSHConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours by Euclidean distance.

    Returns ``(query_id, rank, vec_id, score)``. Both inputs need ``vec_id`` and ``embedding``;
    other columns are ignored. Every vector is indexed and there is no training step. Scores are
    exact double-precision distances, with ties broken by the smaller id. A query never matches the
    vector with its own id, and matches all others if there are at most ``k``. If either input is
    empty, the result is empty.

    Null vectors, zero vectors and vectors with null or non-finite elements are dropped. Shorter
    vectors are zero-padded. Rows with a null id are dropped, and rows are deduplicated by id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        query_matrix, vector_matrix = _to_padded_matrices(query_block, vector_block)
        index = CollisionIndex(vector_matrix, config)
        vec_ids = vector_block["vec_id"].to_numpy()
        query_ids = query_block["vec_id"].to_numpy()
        results = [
            index.search(query, k, vec_ids == query_id)
            for query, query_id in zip(query_matrix, query_ids)
        ]
        rows, distances, _ = zip(*results)
        repeated_query_ids = np.repeat(query_ids, list(map(len, rows)))
        columns = [
            repeated_query_ids,
            vec_ids[np.concatenate(rows)],
            np.concatenate(distances),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_dfs = (
        filter_finite_vectors(df).filter(is_nonzero) for df in (queries, vectors)
    )
    return merge_top_k(
        search_in_blocks(*valid_dfs, search_block, "double", block_rows),
        asc("score"),
        k,
    )


class CollisionIndex:
    """LSH index over one block of vectors, sorted along each random projection."""

    def __init__(self, vectors: np.ndarray, config: LSHConfig):
        self.vectors = vectors
        self.hashing = config
        self.threshold = config.threshold()
        rng = np.random.default_rng(config.seed)
        self.directions = rng.standard_normal((config.lines, vectors.shape[1]))
        projections = self.directions @ vectors.T
        order = np.argsort(projections, axis=1)
        self.rows = order.ravel()
        # Complex numbers sort by real part first, so one binary search covers all projections.
        self.keys = np.empty(projections.shape, complex)
        self.keys.real = np.arange(config.lines)[:, None]
        self.keys.imag = np.take_along_axis(projections, order, axis=1)

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the nearest rows found, their distances and the number of distances computed.

        Uses virtual rehashing: the windows are widened instead of rehashing at a larger radius, and
        only the newly covered ranges of each projection are counted. The search stops once ``k``
        checked rows lie within the radius.
        """
        centres = self.directions @ query
        left = right = self._places(centres, "left")
        collisions = np.zeros(len(self.vectors), np.int64)
        unchecked = ~excluded
        best_rows = np.empty(0, np.int64)
        distances = np.empty(0)
        radius = max(np.abs(query).max() / 1000, np.finfo(float).tiny)
        while unchecked.any():
            half_window = self.hashing.half_width * radius
            new_bounds = self._places(centres - half_window, "left"), self._places(
                centres + half_window, "right"
            )
            collisions += self._count(new_bounds[0], left) + self._count(
                right, new_bounds[1]
            )
            left, right = new_bounds

            candidates = np.flatnonzero((collisions >= self.threshold) & unchecked)
            unchecked[candidates] = False
            best_rows = np.append(best_rows, candidates)
            distances = np.append(
                distances, np.linalg.norm(self.vectors[candidates] - query, axis=1)
            )
            top_k = np.lexsort((best_rows, distances))[:k]
            best_rows = best_rows[top_k]
            distances = distances[top_k]
            kth_distance = distances[-1] if len(best_rows) == k else math.inf
            if kth_distance <= radius:
                break
            # Collisions grow no faster than the radius, so this won't overshoot the next candidate.
            growth = self.threshold / collisions.max(where=unchecked, initial=1)
            radius = min(
                radius * np.clip(growth, _LEAST_GROWTH, _MOST_GROWTH), kth_distance
            )
        return best_rows, distances, np.count_nonzero(~unchecked & ~excluded)

    def _places(self, projections: np.ndarray, side: str) -> np.ndarray:
        search_keys = np.arange(self.hashing.lines).astype(complex)
        search_keys.imag = projections
        return np.searchsorted(self.keys.ravel(), search_keys, side)

    def _count(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        covered_rows = [
            self.rows[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return np.bincount(np.concatenate(covered_rows), minlength=len(self.vectors))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to a matrix, zero-padded to a common width."""
    ragged = [from_list_array(table["embedding"]) for table in tables]
    width = max(lengths.max() for _, lengths in ragged)
    matrices = [np.zeros((len(lengths), width)) for _, lengths in ragged]
    for matrix, (values, lengths) in zip(matrices, ragged):
        matrix[np.arange(width) < lengths[:, None]] = values
    return matrices
