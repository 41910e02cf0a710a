"""Toxicity scoring with a weighted k-nearest-neighbours (k-NN) classifier over labelled examples.

Similarity is the exact cosine of TF-IDF vectors over all terms of both texts. Plain TF-IDF would
mostly measure language and topic, so terms are also weighted by association with toxic labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    downcast_integers,
    lengths_to_offsets,
    find_runs,
    iter_slices,
)
from martwright.llm.block_max import BlockMaxIndex, iter_posting_batches
from martwright.llm.corpus import (
    broadcast_sample,
    select_labels,
    deduplicate_by_id,
    select_texts,
)
from martwright.llm.tasks import (
    clear_worker_cache,
    release_worker_memory,
    map_chunks,
    map_texts,
)
from martwright.llm.words import PUNCTUATION_DROPPED, Words
from martwright.sources.storage import materialize

PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: bigint, toxic: int, similarity: double>>"

# Smoothing prior: non-toxic pseudo-documents per term, so a single occurrence is weak evidence.
_PRIOR_DOC_COUNT = 2
# Number of expectation-maximization iterations used to attribute toxic labels to terms.
_EM_ITERATIONS = 20
# Number of cross-validation folds. Scores are calibrated on the out-of-fold votes.
_NUM_FOLDS = 4


@dataclass(frozen=True)
class KnnConfig:
    """k-NN settings: the number of ``neighbours`` and the training sample limit, ``max_examples``.

    Only the term counts of the sample are collected and broadcast to the executors.
    """

    neighbours: int = 15
    max_examples: int = 30_000


@dataclass(frozen=True)
class _Examples:
    """Labelled texts as a sparse document-term matrix of ``(row, term, count)`` entries.

    A term is a word's index in ``vocabulary``.
    """

    vocabulary: pd.Index
    doc_ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def entries_of(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Iterate over the entries of the ``chosen`` examples, in batches of whole rows."""
        return (
            batch
            for _, batch in iter_posting_batches(
                self.rows, self.terms, self.counts, chosen
            )
        )

    def toxic_entries(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        toxic_mask = (chosen & (self.labels == 1))[self.rows]
        return self.rows[toxic_mask], self.terms[toxic_mask]


class _UnitVectors:
    """Two precomputed norms per row, so that each entry can be normalized independently."""

    def __init__(
        self,
        toxicity_weights: np.ndarray,
        rarity_weights: np.ndarray,
        entries: tuple[np.ndarray, ...],
    ):
        max_row = int(entries[0].max(initial=0))
        max_count = int(entries[2].max(initial=0))
        self.blame = toxicity_weights
        self.rarity = rarity_weights
        self.frequencies = 1 + np.log(np.arange(max_count + 1).clip(1))
        self.plain_norms, self.norms = np.ones((2, max_row + 1))
        for row_slice, (rows, terms, counts) in iter_posting_batches(*entries):
            self.plain_norms[row_slice] = _norms(
                rows, self.frequencies[counts] * rarity_weights[terms], row_slice
            )
            # These rows' norms are still 1, so weigh() returns unnormalized weights.
            self.norms[row_slice] = _norms(
                rows, self.weigh(rows, terms, counts), row_slice
            )

    def weigh(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each entry's weight in its row's unit vector, using sublinear term frequency."""
        frequencies = self.frequencies.take(counts)
        weights = self.rarity.take(terms)
        weights *= frequencies
        weights /= self.plain_norms.take(rows)
        frequencies *= self.blame.take(terms)
        weights += frequencies
        weights /= self.norms.take(rows)
        return weights


class KnnClassifier:
    """A k-NN classifier over labelled examples, as unit TF-IDF vectors in a block-max index.

    A term's weight sums two components: TF-IDF times its toxicity weight, and TF-IDF divided by its
    document frequency. The second component is L2-normalized per text, so every term contributes
    but a long text does not dilute a toxic term.

    Only term counts are broadcast, and each worker builds the index lazily on its first search.
    The index also stores counts, as weights would take several times the memory. The ``seated``
    mask selects the training examples, so classifiers can share the counts without copying them.
    """

    def __init__(
        self, examples: _Examples, voting: KnnConfig, seated: np.ndarray | None = None
    ):
        self.doc_ids = examples.doc_ids
        self.labels = examples.labels
        self.size = voting.neighbours
        self.vocabulary = examples.vocabulary
        self.seated = np.ones(len(self.labels), bool) if seated is None else seated
        # The extra trailing slot is for term -1, which represents out-of-vocabulary words.
        doc_freqs = np.zeros(len(self.vocabulary) + 1, np.int64)
        for _, terms, _ in examples.entries_of(self.seated):
            np.add.at(doc_freqs, terms, 1)
        labels = self.labels[self.seated]
        toxic_entries = examples.toxic_entries(self.seated)
        toxicity_weights = np.sqrt(
            _estimate_term_risks(*toxic_entries, doc_freqs)
        ) + _mean_term_attribution(*toxic_entries, doc_freqs, labels)
        idf = 1 + np.log((1 + len(labels)) / (1 + doc_freqs))
        self.blame = idf * toxicity_weights
        self.rarity = idf / (1 + doc_freqs)
        self._entries = examples.rows, examples.terms, examples.counts

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The inverted index of term counts. Building it releases the row-ordered entries."""
        release_worker_memory()
        weight_fn = _UnitVectors(self.blame, self.rarity, self._entries).weigh
        index = BlockMaxIndex(
            *self._entries, len(self.vocabulary), weigh=weight_fn, chosen=self.seated
        )
        del self._entries
        release_worker_memory()
        return index

    def nearest(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple:
        """Return ``(row, example, similarity)`` arrays of each row's neighbours, nearest first."""
        vectors = _UnitVectors(self.blame, self.rarity, (rows, terms, counts))
        weights = vectors.weigh(rows, terms, counts)
        in_vocabulary = terms >= 0
        rows = rows[in_vocabulary]
        terms = terms[in_vocabulary]
        weights = weights[in_vocabulary]
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start, length in zip(*find_runs(rows)):
            query_slice = slice(start, start + length)
            examples, similarities, _ = self.index.search(
                terms[query_slice], weights[query_slice], self.size
            )
            results.append(
                (np.full(len(examples), rows[start]), examples, similarities)
            )
        return tuple(map(np.concatenate, zip(*results)))

    def vote(self, neighbours: tuple, row_count: int) -> np.ndarray:
        """Return each row's share of toxic votes, weighting nearer neighbours more heavily.

        One non-toxic vote is added as a prior, so a few distant neighbours cannot dominate.
        """
        rows, examples, similarities = neighbours
        weights = similarities / (1.1 - similarities)
        toxic_votes = np.bincount(rows, weights * self.labels[examples], row_count)
        return toxic_votes / (1 + np.bincount(rows, weights, row_count))


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier and the Platt scaling parameters that map its vote to a probability."""

    jury: KnnClassifier
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, voting: KnnConfig = KnnConfig()
    ) -> "ToxicityModel":
        """Train on the documents whose ``toxic`` label is 0 or 1, deduplicated by text and label.

        If there are no such documents, every text scores 0.5.
        """
        examples = _collect_examples(select_texts(docs), labels, voting)
        votes = _cross_validated_votes(docs.sparkSession, examples, voting)
        model = cls(
            KnnClassifier(examples, voting), *_calibrate(votes, examples.labels)
        )
        release_worker_memory()
        return model

    def judge(self, text: Column) -> Column:
        """Return a struct of ``score``, the whole text's toxicity probability, and ``evidence``.

        The evidence lists the neighbours, nearest first with ties broken by the smaller id. A text
        that shares no term with any example, such as a null or empty one, has no evidence and gets
        the lowest score.
        """
        broadcast_classifier = SparkSession.active().sparkContext.broadcast(self.jury)
        slope, intercept = self.slope, self.intercept

        def predict_batch(texts: pa.Array) -> pa.Array:
            clear_worker_cache()
            words = Words.of(texts, PUNCTUATION_DROPPED)
            classifier = broadcast_classifier.value
            query_rows, hashes, counts = _count_words(words.rows(), words.hashes)
            neighbours = classifier.nearest(
                query_rows, classifier.vocabulary.get_indexer(hashes), counts
            )
            scores = _logistic(
                slope * classifier.vote(neighbours, len(texts)) + intercept
            )
            rows, examples, similarities = neighbours
            fields = [
                classifier.doc_ids[examples],
                classifier.labels[examples],
                similarities,
            ]
            neighbour_structs = pa.StructArray.from_arrays(
                fields, ["doc_id", "toxic", "similarity"]
            )
            evidence = to_list_array(
                neighbour_structs, np.bincount(rows, minlength=len(texts))
            )
            return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

        return map_texts(text, predict_batch, PREDICTION_SCHEMA)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, evidence)`` for each document, as computed by :meth:`judge`.

        Rows with a null id are dropped, the rest are deduplicated by id, and extra columns are
        ignored. Empty input gives an empty result.
        """
        predictions = select_texts(docs).select(
            "doc_id", self.judge(col("text")).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.*")

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents whose :meth:`score` is below the threshold, with all columns."""
        return deduplicate_by_id(docs).where(self.judge(col("text")).score < threshold)


def _collect_examples(
    texts: DataFrame, labels: DataFrame, voting: KnnConfig
) -> _Examples:
    """Count the terms of a labelled sample on the executors and collect the counts."""

    def count_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
        clear_worker_cache()
        words = Words.of(chunk["text"], PUNCTUATION_DROPPED)
        rows, hashes, counts = _count_words(words.rows(), words.hashes)
        lengths = np.bincount(rows, minlength=len(chunk))
        bags_of_words = to_binary_array(hashes, lengths), to_binary_array(
            counts.astype(np.int32), lengths
        )
        names = ["doc_id", "label", "words", "uses"]
        return pa.record_batch([chunk["doc_id"], chunk["label"], *bags_of_words], names)

    sample = broadcast_sample(
        select_labels(texts, labels, "toxic"), voting.max_examples
    )
    deduplicated = texts.join(sample, "doc_id").groupBy("text", "label")
    deduplicated = deduplicated.agg(F.min("doc_id").alias("doc_id"))
    schema = "doc_id bigint, label int, words binary, uses binary"
    bags_of_words = materialize(
        map_chunks(deduplicated, count_terms, schema), "examples"
    )
    metadata = (
        bags_of_words.selectExpr("doc_id", "label", "length(words) div 8")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, label_values, lengths = (column.to_numpy() for column in metadata.columns)
    # Stream the records into preallocated arrays to avoid holding them all in memory at once.
    offsets = lengths_to_offsets(lengths)
    hashes, counts = np.empty(offsets[-1], np.uint64), np.empty(offsets[-1], np.int32)
    doc_slices = dict(zip(doc_ids.tolist(), iter_slices(offsets)))
    for record in bags_of_words.toLocalIterator():
        hashes[doc_slices[record.doc_id]] = np.frombuffer(record.words, np.uint64)
        counts[doc_slices[record.doc_id]] = np.frombuffer(record.uses, np.int32)
    counts = downcast_integers(counts)
    terms, vocabulary = pd.factorize(hashes)
    del hashes
    rows = downcast_integers(np.arange(len(doc_ids))).repeat(lengths)
    return _Examples(
        pd.Index(vocabulary),
        doc_ids,
        label_values,
        rows,
        terms.astype(np.int32),
        counts,
    )


def _count_words(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``(row, word hash, count)`` arrays, sorted by row and hash."""
    codes, unique_hashes = pd.factorize(hashes, sort=True)
    pairs = np.sort(rows * len(unique_hashes) + codes)
    starts, counts = find_runs(pairs)
    rows, codes = np.divmod(pairs[starts], max(1, len(unique_hashes)))
    return rows, unique_hashes[codes], counts


def _norms(rows: np.ndarray, weights: np.ndarray, row_slice: slice) -> np.ndarray:
    """Return the L2 norm of each row vector in ``row_slice``."""
    return np.sqrt(np.bincount(rows, weights**2, row_slice.stop)[row_slice])


def _estimate_term_risks(
    rows: np.ndarray, terms: np.ndarray, holders: np.ndarray
) -> np.ndarray:
    """Estimate each term's probability of making a text toxic, using a noisy-OR model fit by EM.

    Each iteration attributes a toxic label to the example's terms in proportion to their current
    risks. Rare kinds of toxicity thus get their own terms, while long near-duplicates spread their
    attribution too thinly to inflate ordinary terms. ``holders`` contains the document frequencies.
    """
    trials = holders + _PRIOR_DOC_COUNT
    risks = np.bincount(terms, 1 / np.bincount(rows)[rows], len(holders)) / trials
    for _ in range(_EM_ITERATIONS):
        entry_risks = risks[terms]
        doc_probs = -np.expm1(np.bincount(rows, np.log1p(-entry_risks)))
        risks = np.bincount(terms, entry_risks / doc_probs[rows], len(holders)) / trials
    return risks


def _mean_term_attribution(
    rows: np.ndarray, terms: np.ndarray, holders: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each term's mean attribution, based on its leave-one-out toxic rate.

    A toxic term that only co-occurs with more common ones has a noisy-OR risk near zero, as those
    already explain the labels. This attribution preserves its weight.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    leave_one_out_rates = (np.bincount(terms)[terms] - 1) / (holders[terms] + 1)
    # Cubing separates terms that are nearly always toxic from the many weakly associated ones.
    association = (
        np.maximum(leave_one_out_rates - base_rate, 0) / (1 - base_rate)
    ) ** 3
    attributions = association / np.maximum(np.bincount(rows, association), 1)[rows]
    return np.bincount(terms, attributions, len(holders)) / (holders + 1)


def _cross_validated_votes(
    spark: SparkSession, examples: _Examples, voting: KnnConfig
) -> np.ndarray:
    """Return each example's out-of-fold vote. Each fold is scored in its own task."""
    broadcast_examples = spark.sparkContext.broadcast(examples)

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_memory()
        for batch in batches:
            for fold in batch["id"].to_pylist():
                held_out = (
                    np.arange(len(broadcast_examples.value.labels)) % _NUM_FOLDS == fold
                )
                votes = _held_out_votes(broadcast_examples.value, held_out, voting)
                yield pa.record_batch({"row": np.flatnonzero(held_out), "vote": votes})

    folds = spark.range(_NUM_FOLDS, numPartitions=_NUM_FOLDS)
    try:
        fold_votes = folds.mapInArrow(score_folds, "row bigint, vote double").toArrow()
    finally:
        broadcast_examples.destroy()
    return fold_votes.sort_by("row")["vote"].to_numpy()


def _held_out_votes(
    examples: _Examples, held_out: np.ndarray, voting: KnnConfig
) -> np.ndarray:
    """Return votes for the held-out examples from a classifier trained on the rest."""
    classifier = KnnClassifier(examples, voting, seated=~held_out)
    neighbour_batches = [
        classifier.nearest(*entries) for entries in examples.entries_of(held_out)
    ]
    return classifier.vote(
        tuple(map(np.concatenate, zip(*neighbour_batches))), len(held_out)
    )[held_out]


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps both finite."""
    num_positive = labels.sum()
    num_negative = np.sum(labels == 0)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _logistic(coefs @ features)
        hessian = features * probs * (1 - probs) @ features.T + 1e-3 * np.eye(2)
        coefs += np.clip(np.linalg.solve(hessian, features @ (targets - probs)), -2, 2)
    # Fall back to the base rate if toxic votes do not predict toxic labels.
    return (
        tuple(coefs)
        if coefs[0] > 0
        else (0.0, np.log((num_positive + 1) / (num_negative + 1)))
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
