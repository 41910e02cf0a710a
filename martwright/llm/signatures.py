"""Prefix signatures built from token combinations. Any two similar sets share at least one.

This follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are divided
into classes by frequency. A rare token is a signature by itself; frequent tokens are combined into
pairs and the most frequent into triples, which far fewer unrelated sets have in common.

A set that is missing ``d`` of another set's tokens must still share a signature with it. Given
``m`` tokens combined ``k`` at a time, ``m - k + 1`` must be removed to eliminate every combination.
The prefix is extended until the sum of these counts, its coverage, exceeds ``d``. To limit the
number of combinations, tokens are hash-partitioned into groups and combined only within a group,
and larger sets have more groups. Two sets are compared using the grouping of the smaller one.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from martwright.llm.shingles import HASH_BITS, frequency_level

SCHEMA = "signature bigint, doc_id bigint, size bigint, reach bigint, indexed boolean"

# Document frequency thresholds at which tokens are combined into pairs and triples, respectively.
_CLASS_LEVELS = frequency_level(np.array([16, 1024]))
# Minimum ratio of set size to group count. This leaves enough tokens for any threshold >= 1/2.
_TOKENS_PER_GROUP = 8


def compute_signatures(sets: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Compute signatures for ``(doc_id, size, tokens)`` rows of sorted, shared tokens.

    ``reach`` is an upper bound on the overlap of two sets whose first shared signature is this one.
    ``indexed`` marks the shorter prefix that is sufficient to match sets of equal or greater size.
    """
    tokens, lengths = from_list_array(sets["tokens"])
    doc_ids = sets["doc_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(-sizes * numerator // denominator)
    num_groups = _group_counts(sizes)
    min_match_groups = _group_counts(min_overlap)

    signatures, rows, max_overlap = _combine_prefix_tokens(
        tokens, lengths, sizes, min_overlap, num_groups
    )
    indexed = max_overlap * (numerator + denominator) >= 2 * numerator * sizes[rows]
    # Overlap cannot exceed the set size, so this skips sets whose two groupings are the same.
    min_overlap = np.where(num_groups == min_match_groups, sizes + 1, min_overlap)
    extra_signatures = _combine_prefix_tokens(
        tokens, lengths, sizes, min_overlap, min_match_groups
    )
    signatures, rows, max_overlap = map(
        np.concatenate, zip((signatures, rows, max_overlap), extra_signatures)
    )
    indexed = np.pad(indexed, (0, len(rows) - len(indexed)))
    columns = [
        signatures.view(np.int64),
        doc_ids[rows],
        sizes[rows],
        max_overlap,
        indexed,
    ]
    return pa.record_batch(columns, ["signature", "doc_id", "size", "reach", "indexed"])


def _group_counts(sizes: np.ndarray) -> np.ndarray:
    """Return each set's group count: a power of two, or 0 if it is too small to combine tokens."""
    _, exponents = np.frexp(sizes // _TOKENS_PER_GROUP)
    return (1 << exponents.astype(np.int64)) >> 1


def _combine_prefix_tokens(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    min_overlap: np.ndarray,
    num_groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signature, row and overlap bound of each combination in the extended prefixes."""
    # Tokens unique to a set come first in its prefix but cannot match, so they get no signatures.
    # Each group extends the prefix by at most one token for pairs and two for triples.
    max_lengths = np.where(
        min_overlap > sizes, 0, lengths - min_overlap + 1 + 3 * num_groups
    )
    max_lengths = np.clip(max_lengths, 0, lengths)
    tokens, rows = tokens[
        concat_ranges(lengths_to_offsets(lengths)[:-1], max_lengths)
    ], parent_indices(max_lengths)
    arity = 1 + np.searchsorted(_CLASS_LEVELS, tokens >> HASH_BITS, "right") * (
        num_groups[rows] > 0
    )
    group_ids = tokens % np.maximum(num_groups, 1)[rows]

    order = np.lexsort((group_ids, arity, rows))
    rank_in_group = np.empty(len(tokens), np.int64)
    rank_in_group[order] = concat_ranges(
        0, find_runs(rows[order], arity[order], group_ids[order])[1]
    )
    ends_combination = rank_in_group >= arity - 1
    coverage = lengths_to_offsets(ends_combination)
    max_overlap = lengths[rows] - (
        coverage[:-1] - coverage[lengths_to_offsets(max_lengths)[:-1]][rows]
    )
    in_prefix = ends_combination & (max_overlap >= min_overlap[rows])

    # Build each combination backward from its last token, adding earlier tokens of the same group.
    tokens, rows, arity, rank_in_group, max_overlap = (
        column[order]
        for column in (tokens.view(np.uint64), rows, arity, rank_in_group, max_overlap)
    )
    last = first = np.flatnonzero(in_prefix[order])
    hashes, completed = mix64(tokens[last]), []
    for combination_size in range(1, len(_CLASS_LEVELS) + 2):
        is_complete = arity[last] == combination_size
        completed.append((hashes[is_complete], last[is_complete]))
        num_choices = np.where(is_complete, 0, rank_in_group[first])
        first = concat_ranges(first - num_choices, num_choices)
        last = np.repeat(last, num_choices)
        hashes = mix64(np.repeat(hashes, num_choices) + tokens[first])
    hashes, last = map(np.concatenate, zip(*completed))
    return (
        hashes + num_groups[rows[last]].view(np.uint64),
        rows[last],
        max_overlap[last],
    )
