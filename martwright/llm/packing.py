"""Pack documents into training sequences with best-fit decreasing, minimizing document splits.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from martwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from martwright.llm.corpus import select_texts
from martwright.llm.encoding import SharedTokenizer
from martwright.llm.tasks import MEGABYTE, map_chunks, add_library_to_worker_path
from martwright.sources.storage import materialize, materialize_counted


@dataclass(frozen=True)
class PackingResult:
    """Tokenized document pieces and their placements in the packed sequences.

    ``pieces`` has ``(doc_id, piece, start, length, ids)``, one row per contiguous span of a
    document's token ids. ``places`` has ``(doc_id, piece, sequence_id, offset)``. They are kept
    separate so that token ids are shuffled only when :meth:`sequences` is used.
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return ``(sequence_id, ids, doc_ids, lengths)``; the arrays define the attention mask."""
        parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
        placed = self.pieces.join(self.places, ["doc_id", "piece"])
        grouped = placed.groupBy("sequence_id").agg(parts.alias("parts"))
        ids = aggregate(
            "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        sequences = grouped.select("sequence_id", ids, "parts.doc_id", "parts.length")
        return sequences.toDF("sequence_id", "ids", "doc_ids", "lengths")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pool_size: int = 100_000,
) -> PackingResult:
    """Tokenize documents, append ``end_id`` to each and pack into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split; the first piece holds the remainder and the
    rest are full. Packing is global, using a plan built from the histogram of piece lengths. Each
    task looks up about ``pool_size`` pieces in the plan. Only lengths are shuffled.

    Null or empty text encodes to just the end id. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input gives no pieces. Pieces of equal
    length are placed in order of pool (a hash of the id) and then id, so the result is independent
    of the input partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = SharedTokenizer.from_file(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_lengths = tokenizer.encoder().encode(chunk["text"], end_id)
        piece_counts = (doc_lengths + capacity - 1) // capacity
        rows = parent_indices(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        stop = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_index) * capacity
        length = np.minimum(stop, capacity)
        columns = [
            chunk["doc_id"].take(rows),
            piece_index.astype(np.int32),
            stop - length,
            length,
        ]
        names = ["doc_id", "piece", "start", "length", "ids"]
        return pa.record_batch([*columns, to_binary_array(ids, length)], names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    encoded = map_chunks(select_texts(docs), tokenize_and_split, schema, 2 * MEGABYTE)
    pieces, num_pieces = materialize_counted(encoded, "pieces")
    return PackingResult(
        pieces,
        place_pieces(pieces, capacity, max(1, math.ceil(num_pieces / pool_size))),
    )


def place_pieces(pieces: DataFrame, capacity: int, num_pools: int) -> DataFrame:
    """Assign pieces to sequences, returning ``(doc_id, piece, sequence_id, offset)``.

    Each piece's ``length`` must be between 1 and ``capacity``. ``num_pools`` controls parallelism
    and does not affect the piece lengths in any sequence.
    """
    pool = pmod(xxhash64("doc_id", "piece"), lit(num_pools))
    pieces_by_pool = pieces.select(
        "doc_id", "piece", "length", pool.alias("pool")
    ).groupBy("pool")
    counts = materialize(
        pieces.groupBy(pool.alias("pool"), "length").count(), "lengths"
    )
    histogram = sorted(counts.groupBy("length").sum("count").collect(), reverse=True)
    plan = _BestFitPlan(histogram, capacity)
    num_longer = np.zeros(capacity + 1, np.int64)
    lengths, frequencies = np.array(histogram, np.int64).reshape(-1, 2).T
    num_longer[lengths] = lengths_to_offsets(frequencies)[:-1]

    def place_pool(pool_pieces: pa.Table, pool_counts: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        pool_pieces, pool_counts = pool_pieces.sort_by(sort_keys), pool_counts.sort_by(
            sort_keys[:1]
        )
        length, count, running_count = (
            pool_counts[name].to_numpy() for name in ("length", "count", "so_far")
        )
        bins, offsets = plan.places(
            concat_ranges(num_longer[length] + running_count - count, count)
        )
        columns = [pool_pieces["doc_id"], pool_pieces["piece"], bins, offsets]
        return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])

    add_library_to_worker_path(pieces.sparkSession)
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("pool"))
    cogrouped = pieces_by_pool.cogroup(
        counts.withColumn("so_far", running_count).groupBy("pool")
    )
    return cogrouped.applyInArrow(
        place_pool, "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Return ``(bin, offset)`` for each length, using the fullest bin that fits or a new bin."""
    plan = _BestFitPlan(
        [(length, len(list(run))) for length, run in groupby(lengths)], capacity
    )
    return zip(*(column.tolist() for column in plan.places(np.arange(plan.starts[-1]))))


class _BestFitPlan:
    """Best-fit packing plan built from ``(length, count)`` runs, without iterating over pieces.

    The best-fit bin remains the best fit until the length no longer fits, and bins with equal free
    space fill identically. Each move therefore assigns the same number of pieces to every bin in a
    range.
    """

    def __init__(self, runs: Iterable[tuple[int, int]], capacity: int):
        open_bins = OpenBins(capacity)
        num_bins = 0
        moves = []
        for length, count in runs:
            while count:
                best_fit = open_bins.take_tightest(length)
                bins, free_space = best_fit or (
                    range(num_bins, num_bins + count),
                    capacity,
                )
                per_bin = min(free_space // length, count)
                filled_bins = bins[: count // per_bin]
                if not best_fit:
                    num_bins += len(filled_bins)
                elif unused_bins := bins[len(filled_bins) :]:
                    open_bins.add(unused_bins, free_space)
                if free_space > per_bin * length:
                    # Among bins with equal free space, the most recently filled is used first.
                    open_bins.add(filled_bins[::-1], free_space - per_bin * length)
                num_placed = per_bin * len(filled_bins)
                moves.append(
                    (
                        num_placed,
                        filled_bins.start,
                        filled_bins.step,
                        per_bin,
                        capacity - free_space,
                        length,
                    )
                )
                count -= num_placed
        self.moves = np.array(moves, np.int64).reshape(-1, 6)
        self.starts = lengths_to_offsets(self.moves[:, 0])

    def places(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins and offsets of pieces, given their zero-based ranks in packing order."""
        move_index = np.searchsorted(self.starts, ranks, "right") - 1
        _, first_bin, step, per_bin, offset, length = self.moves[move_index].T
        bin_index, index_in_bin = np.divmod(ranks - self.starts[move_index], per_bin)
        return first_bin + bin_index * step, offset + index_in_bin * length


class OpenBins:
    """Ranges of open bins, indexed by free space with a max segment tree.

    The tree has one leaf per free-space value rather than per bin, so each operation takes
    O(log capacity) time regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity - 1).bit_length()
        self.greatest = [0] * (2 * self.leaves)
        self.bins_by_room: list[list[range]] = [[] for _ in range(capacity)]

    def add(self, bins: range, free_space: int) -> None:
        self.bins_by_room[free_space].append(bins)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[range, int] | None:
        """Pop the best-fit bin range and return it with its free space, or None if no bin fits."""
        if self.greatest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node if self.greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self.leaves
        bins = self.bins_by_room[free_space].pop()
        if not self.bins_by_room[free_space]:
            self._set_leaf(free_space, 0)
        return bins, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        while node and self.greatest[node] != value:
            self.greatest[node] = value
            value = max(value, self.greatest[node ^ 1])
            node //= 2
