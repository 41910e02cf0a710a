"""An inverted index for exact top-k inner product search that prunes most postings.

The upper bounds follow Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(2011), using row blocks shared by all terms. Each row's norm tightens its block's bound.
"""

from collections.abc import Callable, Iterator

import numpy as np

from martwright.llm.arrays import (
    downcast_integers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slice_by_size,
    count_occurrences,
)

# Round scores to this many decimals so that floating-point summation order never breaks a tie.
_DECIMALS = 12
# Scan a long posting list anyway if its term has at least this fraction of the maximum query
# weight, because its bound would prune few rows. Affects performance only.
_HEAVY_FRACTION = 0.25
# Postings per indexing batch. Batching keeps the temporary arrays small.
_STEP_POSTINGS = 2**16
# Maximum fraction of postings with precomputed weights. Affects memory use and speed only.
_PRECOMPUTE_FRACTION = 0.25


def iter_posting_batches(
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    chosen: np.ndarray | None = None,
) -> Iterator[tuple[slice, tuple[np.ndarray, ...]]]:
    """Yield ``(row_slice, postings)`` batches, optionally filtered by the ``chosen`` row mask."""
    lengths = count_occurrences(rows, int(rows.max(initial=0)) + 1)
    offsets = lengths_to_offsets(lengths)
    for row_slice in slice_by_size(lengths, _STEP_POSTINGS):
        batch = slice(offsets[row_slice.start], offsets[row_slice.stop])
        selector = slice(None) if chosen is None else chosen[rows[batch]]
        yield row_slice, (
            rows[batch][selector],
            terms[batch][selector],
            weights[batch][selector],
        )


def _identity_weights(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return weights


class BlockMaxIndex:
    """An index over ``(row, term, weight)`` postings, given in row order with positive weights.

    A term is common if its posting count exceeds both ``max_short_list`` and the number of blocks.
    Common terms store a maximum weight per block and also have a forward index for lookup by row.

    ``weights`` may be raw values, such as counts, that ``weigh(rows, terms, weights)`` converts to
    final weights on read. They are stored in their original compact dtype, and final weights are
    precomputed only for the most frequently read posting lists.

    If a ``chosen`` row mask is given, excluded rows keep their indices but are never returned.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_rows: int = 128,
        max_short_list: int = 512,
        weigh: Callable[
            [np.ndarray, np.ndarray, np.ndarray], np.ndarray
        ] = _identity_weights,
        chosen: np.ndarray | None = None,
    ):
        self.block_rows = block_rows
        self.blocks = int(rows.max(initial=0)) // block_rows + 1
        lengths = np.zeros(term_count, np.int64)
        row_count = self.blocks * block_rows
        for _, (_, batch_terms, _) in iter_posting_batches(
            rows, terms, weights, chosen
        ):
            np.add.at(lengths, batch_terms, 1)
        is_common = lengths > max(max_short_list, self.blocks)
        self.weigh = weigh
        self.common_terms = np.flatnonzero(is_common)
        self.columns = np.where(is_common, np.cumsum(is_common, dtype=np.int32) - 1, -1)
        self.maxima = np.zeros((len(self.common_terms), self.blocks))
        self._place_lists(lengths, is_common)
        self.rows = np.empty(lengths.sum(), rows.dtype)
        self.weights = np.empty(len(self.rows), weights.dtype)
        self.row_weights = np.empty(lengths[is_common].sum(), weights.dtype)
        self.row_columns = np.empty(
            len(self.row_weights), np.min_scalar_type(len(self.maxima))
        )
        self.row_starts = np.zeros(row_count + 1, np.int64)
        self.norms = np.zeros(row_count)

        write_offsets = self.starts.copy()
        for row_slice, postings in iter_posting_batches(rows, terms, weights, chosen):
            self._index_by_term(*postings, write_offsets)
            self._index_by_row(*postings, row_slice)
        # Forward-fill the offsets for the last block's padding rows, which have no postings.
        np.maximum.accumulate(self.row_starts, out=self.row_starts)

    def _place_lists(self, lengths: np.ndarray, is_common: np.ndarray) -> None:
        """Assign list offsets, placing precomputed lists (the longest non-common ones) first."""
        length_counts = np.bincount(lengths[~is_common])
        cumulative_postings = np.cumsum(
            (length_counts * np.arange(len(length_counts)))[::-1]
        )
        is_precomputed = ~is_common & (
            lengths
            >= np.count_nonzero(
                cumulative_postings > _PRECOMPUTE_FRACTION * lengths.sum()
            )
        )
        self.lengths, self.ready_weights = downcast_integers(lengths), np.empty(
            lengths[is_precomputed].sum()
        )
        self.starts = lengths_to_offsets(lengths * ~is_precomputed)[:-1]
        self.starts += len(self.ready_weights)
        self.starts[is_precomputed] = lengths_to_offsets(lengths[is_precomputed])[:-1]

    def _index_by_term(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        write_offsets: np.ndarray,
    ) -> None:
        """Append postings to their terms' lists and advance ``write_offsets`` in place."""
        order = np.argsort(terms)
        starts, counts = find_runs(terms[order])
        unique_terms = terms[order[starts]]
        positions = concat_ranges(write_offsets[unique_terms], counts)
        self.rows[positions], self.weights[positions] = rows[order], weights[order]
        write_offsets[unique_terms] += counts
        is_precomputed = positions < len(self.ready_weights)
        positions = positions[is_precomputed]
        order = order[is_precomputed]
        self.ready_weights[positions] = self.weigh(
            rows[order], terms[order], weights[order]
        )

    def _index_by_row(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, row_slice: slice
    ) -> None:
        """Append the common-term postings of the next ``row_slice`` to the forward index."""
        is_common = self.columns[terms] >= 0
        offset = self.row_starts[row_slice.start]
        rows = rows[is_common].astype(np.int64)
        terms = terms[is_common]
        weights = weights[is_common]
        columns = self.columns[terms]
        positions = slice(offset, offset + len(rows))
        self.row_columns[positions], self.row_weights[positions] = columns, weights
        weights = self.weigh(rows, terms, weights)
        self.row_starts[1:][row_slice] = (
            offset + np.bincount(rows, minlength=row_slice.stop)[row_slice].cumsum()
        )
        self.norms[row_slice] = np.sqrt(
            np.bincount(rows, weights**2, row_slice.stop)[row_slice]
        )
        np.maximum.at(self.maxima, (columns, rows // self.block_rows), weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows matching any term, their scores and the number of blocks read.

        Low-weight common terms are deferred, and all other posting lists are summed into partial
        scores. Candidates are then fully scored in descending order of upper bound, doubling the
        batch size, until none can reach the current ``k``-th score. Ties go to the lower row index.
        """
        columns = self.columns[terms]
        is_deferred = (columns >= 0) & (
            weights < _HEAVY_FRACTION * weights.max(initial=0)
        )
        partial_scores = self._sum_lists(terms[~is_deferred], weights[~is_deferred])
        columns = columns[is_deferred]
        weights = weights[is_deferred]
        deferred_weights = np.zeros(len(self.maxima))
        deferred_weights[columns] = weights

        upper_bounds = self.norms * np.sqrt(weights @ weights)
        bounds_by_block = upper_bounds.reshape(self.blocks, -1)
        np.minimum(
            bounds_by_block,
            (weights @ self.maxima[columns])[:, None],
            out=bounds_by_block,
        )
        upper_bounds += partial_scores
        block_max_scores = np.sort(partial_scores.reshape(self.blocks, -1).max(axis=1))
        threshold = round(block_max_scores[-k], _DECIMALS) if k <= self.blocks else 0
        candidates = np.flatnonzero(upper_bounds > max(0, threshold - 10.0**-_DECIMALS))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2 * k
        visited_blocks = np.zeros(self.blocks, bool)
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            visited_blocks[batch // self.block_rows] = True
            batch_scores = partial_scores[batch] + self._sum_rows(
                batch, deferred_weights
            )
            top_rows = np.concatenate([top_rows, batch[batch_scores > 0]])
            scores = np.concatenate(
                [scores, batch_scores[batch_scores > 0].round(_DECIMALS)]
            )
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            if len(top_rows) == k:
                candidates = candidates[
                    upper_bounds[candidates] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return top_rows, scores, np.count_nonzero(visited_blocks)

    def _sum_lists(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute every row's inner product with the given query terms and weights."""
        starts = self.starts[terms]
        lengths = self.lengths[terms].astype(np.int64)
        is_raw = starts >= len(self.ready_weights)
        computed_weights = self._weigh_lists(terms[is_raw], lengths[is_raw])
        positions = concat_ranges(starts, lengths)
        contributions = (
            computed_weights
            if is_raw.all()
            else self.ready_weights.take(positions, mode="clip")
        )
        contributions[positions >= len(self.ready_weights)] = computed_weights
        contributions *= weights.repeat(lengths)
        return np.bincount(self.rows.take(positions), contributions, len(self.norms))

    def _weigh_lists(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the final weights for the given terms' posting lists."""
        positions = concat_ranges(self.starts[terms], lengths)
        rows = self.rows.take(positions).astype(np.int64)
        return self.weigh(rows, terms.repeat(lengths), self.weights.take(positions))

    def _sum_rows(self, rows: np.ndarray, query_weights: np.ndarray) -> np.ndarray:
        """Compute the given rows' inner products with ``query_weights``, one per common term."""
        lengths = self.row_starts[rows + 1] - self.row_starts[rows]
        positions = concat_ranges(self.row_starts[rows], lengths)
        columns = self.row_columns.take(positions)
        raw_weights = self.row_weights.take(positions)
        final_weights = self.weigh(
            rows.repeat(lengths), self.common_terms.take(columns), raw_weights
        )
        return np.bincount(
            parent_indices(lengths),
            final_weights * query_weights.take(columns),
            len(rows),
        )
