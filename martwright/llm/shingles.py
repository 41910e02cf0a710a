"""Build each document's word shingle set, keeping only the shingles shared with other documents.

A shingle is identified by a 56-bit hash. Its token is that hash with a document frequency level in
the high bits, so sorting tokens puts the rarest shingles first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline

from martwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    iter_slices,
    slice_by_size,
)
from martwright.llm.tasks import MEGABYTE, map_chunks
from martwright.llm.words import Words
from martwright.sources.storage import materialize

HASH_BITS = 56
# Number of 64-bit words in a set's sketch. Each token flips one bit, so the Hamming distance
# between two sketches is a lower bound on the size of their sets' symmetric difference.
SKETCH_WORDS = 8

_CHUNK_BYTES = 8 * MEGABYTE
# Target number of postings per bucket. Each bucket is counted in memory as a whole.
_BUCKET_POSTINGS = 1_000_000
_POSTING_BUCKET_SCHEMA = "bucket bigint, tokens array<bigint>, holders array<bigint>"
# A shingle is hot if it occurs in at least _HOT_DOCUMENTS documents and accounts for more than
# 1 / _MAX_HOT_SHINGLES of all postings. Only chunks where it occurs in at least _RECURRING
# documents contribute to that count.
_HOT_DOCUMENTS = 1000
_MAX_HOT_SHINGLES = 2**22
_RECURRING = 3
# Each prefix is extended by 1 / _MARGIN of the set size, rounded up. A longer extension costs
# more postings but prunes more of the documents that only quote a passage.
_MARGIN = 16


def frequency_level(documents: np.ndarray | int) -> np.ndarray:
    """Map document frequency to a log scale: four levels per doubling, 0 for a single document."""
    return np.minimum(4 * np.log2(documents), 127).astype(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, plus the set sizes.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts)
    padded_lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    pad_indices = np.repeat(
        lengths_to_offsets(words.lengths)[1:], padded_lengths - words.lengths
    )
    padded = np.insert(
        words.hashes, np.append(pad_indices, np.full(width, len(words.hashes))), 0
    )
    rolling = padded[:-width].copy()
    for shift in range(1, width):
        rolling *= 0x9E3779B97F4A7C15
        rolling += padded[shift : shift - width]
    counts = np.maximum(padded_lengths - width + 1, 0)
    hashes = mix64(
        rolling[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)]
    )
    hashes >>= 64 - HASH_BITS
    _sort_within_lists(hashes, counts)
    offsets = lengths_to_offsets(counts)
    is_first = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    duplicate_counts = np.diff(np.searchsorted(np.flatnonzero(~is_first), offsets))
    return hashes[is_first[:-1]].view(np.int64), counts - duplicate_counts


@dataclass(frozen=True)
class Census:
    """Shingle statistics collected in a first pass over the texts.

    ``documents`` is ``(doc_id, size, fingerprint)``, where identical sets share a fingerprint.
    ``hot`` maps the hashes of hot shingles (at most ``_MAX_HOT_SHINGLES``) to their tokens.
    ``prefixes`` is ``(doc_id, prefix)`` and holds each set's smallest hashes. The prefix length is
    the number of hashes a match at ``threshold`` similarity can be missing, plus a margin.
    """

    texts: DataFrame
    width: int
    documents: DataFrame
    prefixes: DataFrame
    hot: Broadcast

    @classmethod
    def take(cls, texts: DataFrame, width: int, threshold: Fraction) -> "Census":
        numerator, denominator = threshold.as_integer_ratio()

        def profile_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            hashes, sizes = build_shingle_sets(chunk["text"], width)
            offsets = lengths_to_offsets(sizes)
            fingerprints = pa.array(
                xxhash.xxh3_128_digest(hashes[span]) for span in iter_slices(offsets)
            )
            lengths = (
                sizes * (denominator - numerator) // denominator
                + (sizes + _MARGIN - 1) // _MARGIN
            )
            prefixes = to_binary_array(
                hashes[concat_ranges(offsets[:-1], lengths)], lengths
            )
            hashes.sort()
            is_recurring = hashes[_RECURRING - 1 :] == hashes[: 1 - _RECURRING]
            values, excess_counts = np.unique(
                hashes[_RECURRING - 1 :][is_recurring], return_counts=True
            )
            fields = [values, excess_counts + _RECURRING - 1]
            recurring = pa.StructArray.from_arrays(fields, ["hash", "holders"])
            recurring_column = to_list_array(
                recurring, np.pad([len(values)], (0, len(chunk) - 1))
            )
            columns = [chunk["doc_id"], sizes, fingerprints, prefixes, recurring_column]
            names = ["doc_id", "size", "fingerprint", "prefix", "recurring"]
            return pa.record_batch(columns, names)

        schema = """doc_id bigint, size bigint, fingerprint binary, prefix binary,
            recurring array<struct<hash: bigint, holders: bigint>>"""
        profiles = materialize(
            map_chunks(texts, profile_chunk, schema, _CHUNK_BYTES), "census"
        )
        documents = profiles.select("doc_id", "size", "fingerprint")
        total_postings = documents.agg(F.sum("size")).first()[0] or 0
        recurring = profiles.select(inline("recurring")).groupBy("hash").sum("holders")
        min_doc_freq = max(_HOT_DOCUMENTS, total_postings // _MAX_HOT_SHINGLES + 1)
        hot_shingles = (
            recurring.toDF("hash", "holders")
            .where(col("holders") >= min_doc_freq)
            .toArrow()
        )
        hashes, doc_freqs = (column.to_numpy() for column in hot_shingles.columns)
        hot_tokens = pd.Series(frequency_level(doc_freqs) << HASH_BITS | hashes, hashes)
        hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_tokens)
        return cls(
            texts, width, documents, profiles.select("doc_id", "prefix"), hot_broadcast
        )

    def screen(self, wanted: DataFrame) -> DataFrame:
        """Apply a prefix filter to ``wanted``, keeping the documents that could have a match.

        ``wanted`` is ``(doc_id, size, least)``, where ``least`` is the minimum overlap. Two similar
        sets meet both of their minimums, so their first common hashes, as many as the smaller
        margin, fall in both prefixes. The filter therefore has no false negatives.

        Shared postings are shuffled into buckets by document, so each document is aggregated once.
        """
        margin_expr = f"(least + {_MARGIN - 1}) div {_MARGIN}"
        buckets = _bucket_count(wanted, f"size - least + {margin_expr}")
        hot_tokens = self.hot

        def partition_by_shingle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_size(
                    from_binary_array(batch["prefix"])[1], _CHUNK_BYTES
                ):
                    data, sizes = from_binary_array(batch["prefix"][rows])
                    doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), sizes // 8)
                    yield _partition_postings(
                        data.view(np.int64).copy(), doc_ids, hot_tokens.value, buckets
                    )

        def partition_shared_by_document(parcels: pa.Table) -> pa.Table:
            _, doc_ids = _count_and_keep_shared(*_unpack_postings(parcels))
            return pa.table(
                _pack_postings(_hash_to_bucket(doc_ids, buckets), holders=doc_ids)
            )

        def count_shared(parcels: pa.Table) -> pa.Table:
            doc_ids, counts = np.unique(
                from_list_array(parcels["holders"])[0], return_counts=True
            )
            return pa.table({"doc_id": doc_ids, "shared": counts})

        excluded_ids = self.documents.select("doc_id").join(
            wanted, "doc_id", "left_anti"
        )
        prefixes = self.prefixes.join(
            materialize(excluded_ids, "copies"), "doc_id", "left_anti"
        )
        shingle_buckets = prefixes.mapInArrow(
            partition_by_shingle, _POSTING_BUCKET_SCHEMA
        ).groupBy("bucket")
        shared = shingle_buckets.applyInArrow(
            partition_shared_by_document, "bucket bigint, holders array<bigint>"
        )
        shared_counts = shared.groupBy("bucket").applyInArrow(
            count_shared, "doc_id bigint, shared bigint"
        )
        candidates = wanted.join(shared_counts, "doc_id").where(
            f"shared >= {margin_expr}"
        )
        return materialize(candidates.drop("shared"), "screened")

    def shared_sets(self, wanted: DataFrame) -> DataFrame:
        """Return ``(doc_id, size, tokens, sketch)`` with each document's shared shingles, sorted.

        Only documents in ``wanted``, ``(doc_id, size, least)``, are considered, and only those with
        at least ``least`` shared shingles are returned. Postings are bucketed by shingle and
        counted, then the shared ones are bucketed by document. They are shuffled as arrays, one per
        source batch and target bucket.
        """
        width = self.width
        hot_tokens = self.hot
        buckets = _bucket_count(wanted, "size")

        def partition_by_shingle(chunk: pa.RecordBatch) -> pa.RecordBatch:
            hashes, sizes = build_shingle_sets(chunk["text"], width)
            return _partition_postings(
                hashes,
                np.repeat(chunk["doc_id"].to_numpy(), sizes),
                hot_tokens.value,
                buckets,
            )

        def partition_shared_by_document(parcels: pa.Table) -> pa.Table:
            tokens, doc_ids = _count_and_keep_shared(*_unpack_postings(parcels))
            return pa.table(
                _pack_postings(
                    _hash_to_bucket(doc_ids, buckets), tokens=tokens, holders=doc_ids
                )
            )

        @arrow_udf("bigint")
        def assign_bucket(doc_ids: pa.Array) -> pa.Array:
            return pa.array(_hash_to_bucket(doc_ids.to_numpy(), buckets))

        texts = self.texts.join(wanted.select("doc_id"), "doc_id", "left_semi")
        shingle_buckets = map_chunks(
            texts, partition_by_shingle, _POSTING_BUCKET_SCHEMA, _CHUNK_BYTES
        ).groupBy("bucket")
        shared = shingle_buckets.applyInArrow(
            partition_shared_by_document, _POSTING_BUCKET_SCHEMA
        ).groupBy("bucket")
        cogrouped = shared.cogroup(
            wanted.withColumn("bucket", assign_bucket("doc_id")).groupBy("bucket")
        )
        schema = """doc_id bigint, size bigint, tokens array<bigint>,
            sketch struct<tokens: bigint, words: array<bigint>>"""
        return cogrouped.applyInArrow(_assemble_sets, schema)


def _bucket_count(documents: DataFrame, posting_count_expr: str) -> int:
    total = documents.agg(F.sum(expr(posting_count_expr))).first()[0] or 0
    return max(1, math.ceil(total / _BUCKET_POSTINGS))


def _partition_postings(
    tokens: np.ndarray, holders: np.ndarray, hot_tokens: pd.Series, buckets: int
) -> pa.RecordBatch:
    """Bucket postings by shingle. Hot shingles need no counting and are bucketed by document."""
    bucket_ids = tokens % buckets
    lookup_indices = hot_tokens.index.get_indexer(tokens)
    hot_indices = np.flatnonzero(lookup_indices >= 0)
    bucket_ids[hot_indices] = _hash_to_bucket(holders[hot_indices], buckets)
    tokens[hot_indices] = hot_tokens.to_numpy()[lookup_indices[hot_indices]]
    return _pack_postings(bucket_ids, tokens=tokens, holders=holders)


def _hash_to_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(doc_ids.view(np.uint64)) % buckets).view(np.int64)


def _pack_postings(bucket_ids: np.ndarray, **postings: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one row per bucket.

    Bucket ids are downcast because NumPy sorts its narrowest integer types in linear time.
    """
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(bucket_ids[order])
    list_columns = [
        to_list_array(column[order], lengths) for column in postings.values()
    ]
    return pa.record_batch(
        [bucket_ids[order[starts]], *list_columns], ["bucket", *postings]
    )


def _unpack_postings(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return from_list_array(parcels["tokens"])[0], from_list_array(parcels["holders"])[0]


def _count_and_keep_shared(
    tokens: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the postings of shared shingles, with frequency levels set, sorted by document id."""
    order = np.argsort(tokens)
    tokens = tokens[order]
    starts, counts = find_runs(tokens)
    is_hot = tokens[starts] >> HASH_BITS > 0
    shared = np.flatnonzero(is_hot | (counts > 1))
    starts = starts[shared]
    counts = counts[shared]
    is_hot = is_hot[shared]
    tokens = np.repeat(
        np.where(is_hot, 0, frequency_level(counts)) << HASH_BITS | tokens[starts],
        counts,
    )
    holders = holders[order[concat_ranges(starts, counts)]]
    doc_order = np.argsort(holders)
    return tokens[doc_order], holders[doc_order]


def _assemble_sets(parcels: pa.Table, wanted: pa.Table) -> pa.Table:
    tokens, posting_doc_ids = _unpack_postings(parcels)
    order = np.argsort(posting_doc_ids)
    doc_ids = wanted["doc_id"].to_numpy()
    starts, stops = (
        np.searchsorted(posting_doc_ids[order], doc_ids, side)
        for side in ("left", "right")
    )
    meets_min_overlap = stops - starts >= wanted["least"].to_numpy()
    lengths = (stops - starts)[meets_min_overlap]
    tokens = tokens[order[concat_ranges(starts[meets_min_overlap], lengths)]]
    _sort_within_lists(tokens, lengths)
    candidates = (
        wanted.filter(meets_min_overlap).select(["doc_id", "size"]).combine_chunks()
    )
    candidates = candidates.append_column("tokens", to_list_array(tokens, lengths))
    return candidates.append_column("sketch", _build_sketches(tokens, lengths))


def _build_sketches(tokens: np.ndarray, lengths: np.ndarray) -> pa.StructArray:
    words = np.zeros(len(lengths) * SKETCH_WORDS, np.int64)
    word, bit = np.divmod((tokens >> 32) % (64 * SKETCH_WORDS), 64)
    np.bitwise_xor.at(words, parent_indices(lengths) * SKETCH_WORDS + word, 1 << bit)
    fields = [lengths, to_list_array(words, np.full(len(lengths), SKETCH_WORDS))]
    return pa.StructArray.from_arrays(fields, ["tokens", "words"])


def _sort_within_lists(values: np.ndarray, lengths: np.ndarray) -> None:
    for span in iter_slices(lengths_to_offsets(lengths)):
        values[span].sort()
