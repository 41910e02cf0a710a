"""Score whole documents with a recurrent language model trained on the corpus.

A text is tokenized into words, with ASCII letters lowercased, followed by an end-of-text token. The
most frequent words each have their own symbol and are grouped into classes by frequency. All other
words are bucketed into suffix classes by their last two bytes; the network predicts the class, and
the word's corpus count determines its probability within it. Words are identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    pmod,
    posexplode,
    xxhash64,
)

from martwright.llm.arrays import to_list_array, lengths_to_offsets, find_runs, mix64
from martwright.llm.corpus import select_texts
from martwright.llm.gru import END, Layout, Network, Trainer
from martwright.llm.tasks import MEGABYTE, iter_chunks, map_chunks
from martwright.llm.words import Words
from martwright.sources.storage import materialize

# Number of suffix classes. A word's key stores its class in the lowest bits.
_ENDINGS = 32
_CLASS_OF_ENDING = (mix64(np.arange(2**16, dtype=np.uint64)) % _ENDINGS).astype(
    np.uint8
)

_CHUNK_BYTES = 16 * MEGABYTE
# The batch size targets this many updates per chunk, capped so that a batch fits in the CPU cache.
_UPDATES_PER_CHUNK = 150
_MAX_LANES = 400


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    The network has ``hidden`` units and models the top ``words`` words in ``classes`` classes.
    The training data is split into ``syncs`` shards. For each shard in turn, every task trains a
    replica on its partition and the weights are averaged, so training makes one pass over the data.
    Backpropagation is truncated to ``window`` tokens. Words with a relative frequency above
    ``1 / max_shared_words`` (at most ``max_shared_words`` words) are broadcast; the rest are joined.
    """

    hidden: int = 16
    words: int = 1024
    classes: int = 16
    syncs: int = 4
    window: int = 16
    learning_rate: float = 0.02
    max_shared_words: int = 2**22
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Keys and counts of frequent words, in descending frequency, plus totals over all words.

    The network's symbols are ``END``, the top ``head`` words, and the suffix classes.
    ``symbol_counts`` holds their counts with add-one smoothing per word, plus one per suffix class
    for unseen words.
    """

    keys: pd.Index
    counts: np.ndarray
    head: int
    symbol_counts: np.ndarray

    def encode(
        self, keys: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vocabulary indices (-1 if absent) and the symbols, with ``END`` after each text."""
        indices = self.keys.get_indexer(keys)
        in_head = (indices >= 0) & (indices < self.head)
        symbols = 1 + np.where(
            in_head, indices, self.head + (keys & _ENDINGS - 1)
        ).astype(np.int32)
        return indices, np.insert(symbols, lengths_to_offsets(lengths)[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary, materialized word counts and corpus statistics."""

    layout: Layout
    weights: np.ndarray
    lexicon: Broadcast
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Count words and train on every token in ``docs``. Empty input produces a uniform model.

        The weights depend slightly on how the input is partitioned; the counts do not.
        """
        texts = select_texts(docs)
        word_counts = materialize(_count_words(texts), "word-counts")
        n_docs = texts.count()
        by_suffix = word_counts.groupBy(pmod("key", lit(_ENDINGS)))
        suffix_tokens, suffix_words = np.zeros((2, _ENDINGS), np.int64)
        for suffix_class, *totals in by_suffix.agg(F.sum("uses"), count("*")).collect():
            suffix_tokens[suffix_class], suffix_words[suffix_class] = totals
        n_tokens = int(suffix_tokens.sum()) + n_docs
        n_distinct = int(suffix_words.sum()) + (n_docs > 0)

        frequent = word_counts.where(
            col("uses") > n_tokens // config.max_shared_words
        ).toArrow()
        frequent = frequent.sort_by([("uses", "descending"), ("key", "ascending")])
        keys = frequent["key"].to_numpy()
        counts = frequent["uses"].to_numpy()
        head_size = min(config.words, len(keys))
        head_totals = np.bincount(
            keys[:head_size] % _ENDINGS, counts[:head_size] + 1, _ENDINGS
        )
        symbol_counts = 1 + np.concatenate(
            [[n_docs], counts[:head_size], suffix_tokens + suffix_words - head_totals]
        )
        vocab = Vocabulary(pd.Index(keys), counts, head_size, symbol_counts)
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocab)

        layout = Layout(config.hidden, _class_bounds(symbol_counts, config.classes))
        weights = Network.from_counts(layout, symbol_counts, config.seed).weights
        shard = pmod(xxhash64("doc_id", lit(config.seed)), lit(config.syncs))
        for shard_id in range(config.syncs):
            learning_rate = config.learning_rate * (1 - shard_id / config.syncs)
            shard_texts = texts.where(shard == shard_id)
            weights = _train(
                shard_texts,
                layout,
                weights,
                broadcast_vocab,
                learning_rate,
                config.window,
            )
        return cls(
            layout, weights, broadcast_vocab, word_counts, n_docs, n_tokens, n_distinct
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each document.

        ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is the
        same under a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in
        training. A null or empty text consists of only the end-of-text token. Rows with a null id
        are dropped, rows are deduplicated by id, other columns are ignored, and empty input
        produces an empty result.
        """
        partial_scores = materialize(self._read(select_texts(docs)), "scores")
        rare = partial_scores.select("doc_id", explode("rare").alias("key")).join(
            self.word_counts, "key"
        )
        rare = rare.groupBy("doc_id").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("uses") + 1)).alias("rare_logs"),
        )
        rare_known, rare_logs = (
            coalesce(name, lit(0)) for name in ("rare_known", "rare_logs")
        )
        score = col("score") + rare_logs
        return partial_scores.join(rare, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + rare_known).alias("n_known"),
            (col("base_score") + rare_logs).alias("base_score"),
            score.alias("score"),
            F.pow(lit(10), -score / col("n_tokens")).alias("perplexity"),
        )

    def _read(self, texts: DataFrame) -> DataFrame:
        """Score each text, treating ``rare`` words (not in the broadcast vocabulary) as unseen."""
        layout = self.layout
        weights = self.weights
        broadcast_vocab = self.lexicon
        n_docs = self.documents
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)

        def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            vocab, (keys, lengths) = broadcast_vocab.value, _compute_word_keys(
                chunk["text"]
            )
            indices, symbols = vocab.encode(keys, lengths)
            ends = lengths_to_offsets(lengths)[1:]
            starts = lengths_to_offsets(lengths + 1)[:-1]
            log_counts = np.log10(np.append(vocab.counts, 0) + 1)[indices]
            log_counts = np.insert(log_counts, ends, math.log10(n_docs + 1))
            log_count_sums = np.add.reduceat(log_counts, starts)
            # P(word | symbol) is 1 for words that have their own symbol.
            emission_scores = log_count_sums - np.add.reduceat(
                np.log10(vocab.symbol_counts)[symbols], starts
            )
            log_likelihoods = Network(layout, weights).log_likelihoods(
                symbols, lengths + 1
            )
            rare_positions = np.flatnonzero(indices < 0)
            rare_counts = np.diff(np.searchsorted(rare_positions, ends), prepend=0)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths + 1,
                "n_known": lengths - rare_counts + (n_docs > 0),
                "base_score": log_count_sums - (lengths + 1) * log_total,
                "score": log_likelihoods / math.log(10) + emission_scores,
                "rare": to_list_array(keys[rare_positions], rare_counts),
            }
            return pa.record_batch(columns)

        schema = """doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,
            rare array<bigint>"""
        return map_chunks(texts, score_chunk, schema, _CHUNK_BYTES)


def _compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every word and the number of words in each text."""
    words = Words.of(texts)
    return (
        words.hashes.view(np.int64) & -_ENDINGS | _CLASS_OF_ENDING[words.endings],
        words.lengths,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys, _ = _compute_word_keys(chunk["text"])
        keys.sort()
        starts, counts = find_runs(keys)
        return pa.record_batch({"key": keys[starts], "uses": counts})

    partial_counts = map_chunks(
        texts.select("text"), count_chunk, "key bigint, uses bigint", _CHUNK_BYTES
    )
    return partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))


def _class_bounds(symbol_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Return bounds for word classes of about equal total sqrt(count), then the suffix classes."""
    sqrt_counts = np.sqrt(symbol_counts[:-_ENDINGS])
    starts, _ = find_runs(
        ((np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * n_classes).astype(
            np.int64
        )
    )
    return np.append(starts, len(sqrt_counts) + np.arange(_ENDINGS + 1))


def _train(
    texts: DataFrame,
    layout: Layout,
    weights: np.ndarray,
    broadcast_vocab: Broadcast,
    learning_rate: float,
    window: int,
) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network(layout, weights.copy()), learning_rate, window)
        n_tokens = 0
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            _, symbols = broadcast_vocab.value.encode(
                *_compute_word_keys(chunk["text"])
            )
            batch_size = min(
                math.ceil(len(symbols) / (window * _UPDATES_PER_CHUNK)), _MAX_LANES
            )
            trainer.learn(symbols, batch_size)
            n_tokens += len(symbols)
        if n_tokens:
            trained_weights = to_list_array(
                trainer.network.weights, np.array([len(weights)])
            )
            yield pa.record_batch({"tokens": [n_tokens], "weights": trained_weights})

    replicas = texts.select("text").mapInArrow(
        train_partition, "tokens bigint, weights array<float>"
    )
    exploded = replicas.select("tokens", posexplode("weights").alias("place", "weight"))
    weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        exploded.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        averaged["weight"].to_numpy().astype(np.float32)
        if averaged.num_rows
        else weights
    )
