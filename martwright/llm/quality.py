"""Select documents that resemble a high-quality target set using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
hashed bag-of-n-grams models, one for the target text and one for the raw corpus, give each document
an importance weight. The Gumbel top-k trick then samples by weight without replacement.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnotnull, lit, log

from martwright.llm.arrays import mix64
from martwright.llm.corpus import (
    broadcast_sample,
    select_labels,
    deduplicate_by_id,
    select_texts,
    deterministic_uniform,
)
from martwright.llm.tasks import (
    MEGABYTE,
    iter_chunks,
    map_texts,
    add_library_to_worker_path,
)
from martwright.llm.words import PUNCTUATION_APART, Words
from martwright.operators.sorting import with_sort_position
from martwright.sources.storage import materialize_counted

# Average pseudocount per bucket, used to smooth the target model toward the raw distribution.
_PRIOR_PER_BUCKET = 1.0
# Multiples of this value sum exactly, so a text's weight does not depend on batching.
_RESOLUTION = 2.0**-20


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, buckets: int) -> "ImportanceModel":
        """Fit the raw model on all of ``text`` and the target model on the ``is_target`` rows.

        Each task emits one pair of counts per bucket. With no target text, every ratio is 1.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, buckets), np.int64)
            for chunk in iter_chunks(batches, MEGABYTE):
                is_target = chunk["is_target"].to_numpy(zero_copy_only=False)
                for rows, features in _hash_ngrams(chunk["text"], buckets):
                    counts[0] += np.bincount(features, minlength=buckets)
                    counts[1] += np.bincount(
                        features[is_target[rows]], minlength=buckets
                    )
            seen_buckets = np.flatnonzero(counts[0])
            yield pa.record_batch(
                [seen_buckets, *counts[:, seen_buckets]], ["bucket", "raw", "target"]
            )

        add_library_to_worker_path(texts.sparkSession)
        schema = "bucket bigint, raw bigint, target bigint"
        partial_counts = texts.select("text", "is_target").mapInArrow(
            count_ngrams, schema
        )
        raw, target = np.ones(buckets), np.zeros(buckets)
        for bucket, raw_count, target_count in (
            partial_counts.groupBy("bucket").sum("raw", "target").collect()
        ):
            raw[bucket] += raw_count
            target[bucket] += target_count
        raw /= raw.sum()
        target += _PRIOR_PER_BUCKET * buckets * raw
        return cls(
            np.round(np.log(target / target.sum() / raw) / _RESOLUTION) * _RESOLUTION
        )

    def log_weight(self, text: Column) -> Column:
        """Return the full text's target-to-raw log-likelihood ratio, or 0 if it has no words."""

        def sum_log_ratios(texts: pa.Array) -> pa.Array:
            sums = np.zeros(len(texts))
            for rows, features in _hash_ngrams(texts, len(self.log_ratios)):
                sums += np.bincount(rows, self.log_ratios[features], len(texts))
            return pa.array(sums)

        return map_texts(text, sum_log_ratios, "double")


@dataclass(frozen=True)
class ResamplingResult:
    """A corpus sample. ``cutoff`` is the key and id of the last selected document, if any."""

    model: ImportanceModel
    weights: DataFrame
    seed: int
    cutoff: tuple[float, int] | None

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, log_weight, gumbel_key, selected)`` for every document."""
        key = _gumbel_key(col("log_weight"), self.seed)
        return self.weights.withColumns(
            {"gumbel_key": key, "selected": self._reaches_cutoff(key)}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return selected documents with all columns, recomputing weights to avoid a shuffle."""
        key = _gumbel_key(self.model.log_weight(col("text")), self.seed)
        return deduplicate_by_id(docs).filter(self._reaches_cutoff(key))

    def _reaches_cutoff(self, key: Column) -> Column:
        if self.cutoff is None:
            return lit(False)
        cutoff_key, cutoff_id = self.cutoff
        return (key > cutoff_key) | ((key == cutoff_key) & (col("doc_id") <= cutoff_id))


def resample(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    buckets: int = 10_000,
    max_targets: int = 100_000,
    seed: int = 0,
) -> ResamplingResult:
    """Sample a ``share`` of the documents (rounded up), targeting those labelled ``quality`` 1.

    The target model is fitted on at most ``max_targets`` positive documents, and the raw model on
    the full text of every document. ``share`` defaults to the positive rate among labelled
    documents plus two standard errors, so that sampling error in the labels does not exclude good
    documents. The cutoff is exact and is computed by a distributed sort of the keys.

    With no labels, every document is kept. Null or empty text has a neutral log weight of 0, and
    ties on the key are broken by the smaller id. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input gives an empty sample.
    """
    if share is not None and not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    texts = select_texts(docs)
    labelled = select_labels(texts, labels, "quality")
    with_labels = texts.join(
        broadcast_sample(labelled.filter("label = 1"), max_targets), "doc_id", "left"
    )
    model = ImportanceModel.fit(
        with_labels.withColumn("is_target", isnotnull("label")), buckets
    )
    weighted = texts.select("doc_id", model.log_weight(col("text")).alias("log_weight"))
    weights, num_docs = materialize_counted(weighted, "importance")

    sample_size = math.ceil(
        round(
            num_docs
            * (_positive_rate_upper_bound(labelled) if share is None else share),
            6,
        )
    )
    keys = weights.select(_gumbel_key(col("log_weight"), seed).alias("key"), "doc_id")
    ranked = with_sort_position(keys, [desc("key"), "doc_id"], "rank")
    cutoff_row = ranked.filter(col("rank") == sample_size).first()
    return ResamplingResult(
        model, weights, seed, cutoff_row and (cutoff_row.key, cutoff_row.doc_id)
    )


def _positive_rate_upper_bound(labelled: DataFrame) -> float:
    count, mean = labelled.agg(F.count("*"), avg("label")).first()
    return min(1.0, mean + 2 * math.sqrt(mean * (1 - mean) / count)) if count else 1.0


def _gumbel_key(log_weight: Column, seed: int) -> Column:
    return log_weight - log(
        -log(deterministic_uniform(col("doc_id").cast("bigint"), f"gumbel {seed}"))
    )


def _hash_ngrams(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all unigrams, then of all bigrams.

    A bigram is hashed from the difference of its word hashes. All bigrams that repeat a word thus
    share one bucket, which lets the model detect repetition regardless of the word repeated.
    """
    words = Words.of(texts, PUNCTUATION_APART)
    rows = words.rows()
    same_text = rows[1:] == rows[:-1]
    bigram_hashes = mix64(np.diff(words.hashes)[same_text])
    for row_indices, hashes in (
        (rows, words.hashes),
        (rows[1:][same_text], bigram_hashes),
    ):
        yield row_indices, ((hashes >> 32) * buckets >> 32).view(np.int64)
