"""Exact top-k inner product search over sparse integer vectors, with term-at-a-time scoring."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, desc, floor, transform, when

from martwright.llm.arrays import (
    from_list_array,
    parent_indices,
    concat_ranges,
    find_runs,
)
from martwright.llm.blocks import (
    BLOCK_ROWS,
    filter_finite_vectors,
    merge_top_k,
    search_in_blocks,
)

# Number of queries scored per posting list scan, small enough for their scores to fit in CPU cache.
_QUERIES_PER_TILE = 16
# Posting lists covering at least this fraction of rows are faster to accumulate as dense arrays.
_LONG_LIST = 1 / 8
_ALL_ROWS = slice(None)
_INT64_MAX = np.iinfo(np.int64).max


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embedding`` to sparse ``(vec_id, terms, weights)`` rows with ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite value are dropped. Weights outside the
    64-bit range are clamped, and the search accepts these only where they are multiplied by zero.
    A zero or empty vector produces a row with no terms. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """
    levels = transform("embedding", lambda x: floor(x * scale))
    dense = filter_finite_vectors(vectors).select("vec_id", levels.alias("levels"))
    terms = transform(
        "levels", lambda level, index: when(level != 0, index.cast("bigint"))
    )
    weights = F.filter("levels", lambda level: level != 0)
    return dense.select(
        "vec_id", array_compact(terms).alias("terms"), weights.alias("weights")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's exact top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs are sparse rows in the format of :func:`quantize`: unique ids, and distinct
    ``terms`` with integer ``weights``. Every candidate except the one with the query's id is
    ranked, even if its score is zero or negative. Ties go to the smaller id. If there are fewer
    than ``k`` candidates, all are returned. If either input is empty, so is the result.

    The job fails if the absolute products of a query's and a candidate's weights sum to
    ``2**63 - 1`` or more, because that score could overflow.

    Every pair is scored, so the cost is O(queries * candidates), but memory per task is bounded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        _check_overflow(query_block, candidate_block)
        score_type = _choose_score_dtype(query_block, candidate_block)
        index = _Postings.of(candidate_block, score_type).with_long_lists_filled()
        vec_ids = candidate_block["vec_id"].to_numpy()
        results = []
        for offset in range(0, query_block.num_rows, _QUERIES_PER_TILE):
            tile = query_block.slice(offset, _QUERIES_PER_TILE)
            query_ids = tile["vec_id"].to_numpy()
            scores = _accumulate_scores(_Postings.of(tile, score_type), index)
            scores[query_ids[:, None] == vec_ids] = _sentinel_score(scores)
            query, row = _top_k_indices(scores, k)
            columns = [
                query_ids[query],
                vec_ids[row],
                scores[query, row].astype(np.int64),
            ]
            results.append(pa.table(columns, ["query_id", "vec_id", "score"]))
        return pa.concat_tables(results).combine_chunks()

    array_columns = [col(name).cast("array<bigint>") for name in ("terms", "weights")]
    inputs = (
        df.select(col("vec_id").cast("bigint"), *array_columns)
        for df in (queries, candidates)
    )
    return merge_top_k(
        search_in_blocks(*inputs, search_block, "bigint", block_rows), desc("score"), k
    )


@dataclass(frozen=True)
class _Postings:
    """Inverted index mapping each term to its row indices and weights."""

    row_count: int
    score_type: type[np.integer]
    by_term: dict[int, tuple[np.ndarray | slice, np.ndarray]]

    @classmethod
    def of(cls, vectors: pa.Table, score_type: type[np.integer]) -> "_Postings":
        (terms, lengths), (weights, _) = from_list_array(
            vectors["terms"]
        ), from_list_array(vectors["weights"])
        order = np.argsort(terms, kind="stable")
        starts, _ = find_runs(terms[order])
        columns = parent_indices(lengths), weights.astype(score_type)
        posting_lists = zip(
            *(np.split(column[order], starts[1:]) for column in columns)
        )
        return cls(
            vectors.num_rows,
            score_type,
            dict(zip(terms[order[starts]].tolist(), posting_lists)),
        )

    def with_long_lists_filled(self) -> "_Postings":
        """Return a copy with long posting lists stored as dense weights, without row indices."""
        dense_lists = {
            term: (_ALL_ROWS, self.filled(term))
            for term, (_, weights) in self.by_term.items()
            if len(weights) >= _LONG_LIST * self.row_count
        }
        return replace(self, by_term=self.by_term | dense_lists)

    def filled(self, term: int) -> np.ndarray:
        """Return the term's weights as a dense array, with zeros for rows without the term."""
        (rows, weights), dense = self.by_term[term], np.zeros(
            self.row_count, self.score_type
        )
        dense[rows] = weights
        return dense


def _choose_score_dtype(queries: pa.Table, candidates: pa.Table) -> type[np.integer]:
    """Return int32 if all partial scores, bounded by the product of the norms, fit; else int64."""
    score_bound = _norms(queries).max() * _norms(candidates).max()
    return np.int32 if score_bound <= np.iinfo(np.int32).max / 2 else np.int64


def _check_overflow(queries: pa.Table, candidates: pa.Table) -> None:
    """Raise if a score could overflow. Only pairs with large enough norms are checked exactly."""
    norms = _norms(candidates)
    vec_ids = candidates["vec_id"].to_numpy()
    query_norms = _norms(queries)
    query_ids = queries["vec_id"].to_numpy()
    # Use half the limit to allow for rounding error in the norms.
    safe_limit = _INT64_MAX / 2
    for query in np.flatnonzero(query_norms * norms.max() > safe_limit):
        query_weights, query_id = _abs_weights_by_term(queries, query), query_ids[query]
        for row in np.flatnonzero(
            (query_norms[query] * norms > safe_limit) & (vec_ids != query_id)
        ):
            candidate_weights = _abs_weights_by_term(candidates, row).items()
            if (
                sum(
                    weight * query_weights.get(term, 0)
                    for term, weight in candidate_weights
                )
                >= _INT64_MAX
            ):
                pair = f"vectors {query_id} and {vec_ids[row]}"
                raise OverflowError(
                    f"the inner product of {pair} could overflow 64 bits"
                )


def _norms(vectors: pa.Table) -> np.ndarray:
    weights, lengths = from_list_array(vectors["weights"])
    return np.sqrt(
        np.bincount(
            parent_indices(lengths), weights.astype(float) ** 2, vectors.num_rows
        )
    )


def _abs_weights_by_term(vectors: pa.Table, row: int) -> dict[int, int]:
    return dict(
        zip(vectors["terms"][row].as_py(), map(abs, vectors["weights"][row].as_py()))
    )


def _accumulate_scores(queries: _Postings, index: _Postings) -> np.ndarray:
    """Compute the query-by-candidate score matrix, accumulating one posting list at a time."""
    scores = np.zeros((queries.row_count, index.row_count), index.score_type)
    products = np.empty(index.row_count, index.score_type)
    for term in queries.by_term.keys() & index.by_term.keys():
        (query_rows, query_weights), (rows, weights) = (
            queries.by_term[term],
            index.by_term[term],
        )
        if rows is _ALL_ROWS:
            for query, query_weight in zip(query_rows.tolist(), query_weights):
                scores[query] += np.multiply(weights, query_weight, out=products)
        else:
            scores[query_rows[:, None], rows] += query_weights[:, None] * weights
    return scores


def _sentinel_score(scores: np.ndarray) -> int:
    return np.iinfo(scores.dtype).min


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's top ``k`` scores, lower row first on ties."""
    kth = max(0, scores.shape[1] - k)
    cutoffs = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth], _sentinel_score(scores) + 1
    )
    query, row = np.nonzero(scores >= cutoffs[:, None])
    order = np.lexsort((row, -scores[query, row], query))
    top_k = order[concat_ranges(0, find_runs(query)[1]) < k]
    return query[top_k], row[top_k]
