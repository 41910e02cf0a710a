"""Tests for block-max search against a full scan and toxicity scores against held-out labels."""

import math
import random
import re
import tracemalloc
import weakref

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import Broadcast
from pyspark.sql.functions import col, lit, lower, regexp_count
from tokenizers import Tokenizer, models

from martwright.llm import block_max, toxicity
from martwright.llm.block_max import BlockMaxIndex
from martwright.llm.encoding import SharedTokenizer
from martwright.llm.queries import toxicity_scores
from martwright.llm.tasks import get_or_build_cached
from martwright.llm.toxicity import (
    KnnClassifier,
    ToxicityModel,
    KnnConfig,
    _Examples,
    _held_out_votes,
)
from martwright.llm.words import Words
from martwright.sources.tables import ParquetFolder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    labels,
    generate_zipf_words,
)


@pytest.mark.parametrize("k, levels", [(1, 1000), (10, 1000), (10, 2), (5000, 3)])
def test_block_max_search_matches_full_scan(k, levels):
    rng = np.random.default_rng(k)
    matrix = (
        rng.integers(1, levels + 1, (2000, 60)) * (rng.random((2000, 60)) < 0.03) / 8
    )
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(rows, terms, matrix[rows, terms], 60, block_rows=16)
    total_blocks_read = 0
    for _ in range(30):
        query_terms = rng.choice(60, 3, replace=False)
        weights = rng.integers(1, 4, 3) / 4
        top_rows, scores, blocks_read = index.search(query_terms, weights, k)
        exact = matrix[:, query_terms] @ weights
        expected = np.argsort(-exact, kind="stable")[: min(k, np.count_nonzero(exact))]
        assert (
            top_rows.tolist() == expected.tolist()
            and scores.tolist() == exact[expected].tolist()
        )
        total_blocks_read += blocks_read
    assert k > 10 or total_blocks_read < 0.5 * 30 * index.blocks


@pytest.mark.parametrize("k, short_list", [(1, 0), (15, 0), (15, 200), (5000, 0)])
def test_deferring_common_terms_does_not_change_results(k, short_list):
    rng = np.random.default_rng(k)
    term_probs = 0.9 / np.arange(1, 301) ** 0.8
    matrix = rng.integers(1, 4, (1040, 300)) * (rng.random((1040, 300)) < term_probs)
    queries, matrix = np.split(matrix * np.ceil(term_probs**-0.5) / 64, [40])
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(rows, terms, matrix[rows, terms], 300, 32, short_list)
    for query in queries:
        top_rows, scores, _ = index.search(np.flatnonzero(query), query[query > 0], k)
        exact = matrix @ query
        expected = np.argsort(-exact, kind="stable")[: min(k, np.count_nonzero(exact))]
        assert (
            top_rows.tolist() == expected.tolist()
            and scores.tolist() == exact[expected].tolist()
        )


def test_evidence_contains_exact_cosine_similarities(spark):
    # The insults are made up for the test.
    texts = [
        "grok grok zib",
        "Grok! nice",
        "zib, day",
        "nice day",
        "a day",
        "a nice",
        "GROK a day",
    ]
    texts += ["grok a day unheard unheard", "unheard"]
    docs = documents(spark, enumerate(texts))
    model = ToxicityModel.fit(
        docs, labels(spark, "toxic", enumerate([1, 1, 1, 0, 0, 0]))
    )
    words = ["grok", "zib", "nice", "day", "a", "unheard"]
    classifier = model.jury
    terms = classifier.vocabulary.get_indexer(Words.of(pa.array(words)).hashes)
    toxicity_weights = classifier.blame[terms]
    doc_freqs = np.array([2, 2, 3, 3, 2, 0])
    assert min(toxicity_weights[:2]) > 10 * max(toxicity_weights[2:])

    counts = [
        [re.findall(r"\w+", text.lower()).count(word) for word in words]
        for text in texts
    ]
    term_freqs = np.array(
        [[1 + math.log(count) if count else 0 for count in row] for row in counts]
    )
    tfidf = term_freqs * (1 + np.log(7 / (1 + doc_freqs))) / (1 + doc_freqs)
    vectors = term_freqs * toxicity_weights + tfidf / np.linalg.norm(
        tfidf, axis=1, keepdims=True
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scored = index_by_doc_id(model.score(docs))
    for doc_id, cosines in enumerate((vectors @ vectors[:6].T).round(12)):
        nearest = np.argsort(-cosines, kind="stable")[: np.count_nonzero(cosines)]
        expected = [(n, int(n < 3), pytest.approx(cosines[n])) for n in nearest]
        assert [tuple(neighbour) for neighbour in scored[doc_id].evidence] == expected


def test_index_built_in_batches_contains_all_postings(monkeypatch):
    monkeypatch.setattr(block_max, "_STEP_POSTINGS", 7)
    matrix = np.random.default_rng(0).integers(0, 3, (40, 9)) / 2
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(rows, terms, matrix[rows, terms], 9)
    for term, weights in enumerate(matrix.T):
        top_rows, scores, _ = index.search(np.array([term]), np.ones(1), 40)
        assert dict(zip(top_rows, scores)) == {
            row: weights[row] for row in np.flatnonzero(weights)
        }


def make_ensemble(examples: int, words: int) -> KnnClassifier:
    rows, terms = np.divmod(np.arange(examples * words, dtype=np.int32), words)
    doc_ids = np.arange(examples)
    counts = np.ones(len(rows), np.uint8)
    metadata = pd.RangeIndex(words), doc_ids, (doc_ids % 50 == 0).astype(int)
    return KnnClassifier(_Examples(*metadata, rows, terms, counts), KnnConfig())


def test_index_build_peak_memory_is_close_to_index_size():
    classifier = make_ensemble(examples=6000, words=500)
    tracemalloc.start()
    try:
        assert len(classifier.index.weights) == 3_000_000
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.2 * retained_bytes


def test_tokenizer_is_cached_across_tasks_until_evicted_by_index(spark):
    tokenizer_json = Tokenizer(models.BPE({"a": 0}, [])).to_str()
    tokenizer = SharedTokenizer(spark.sparkContext.broadcast(tokenizer_json))
    encoder_ref = weakref.ref(tokenizer.encoder())
    assert tokenizer.encoder() is encoder_ref()
    assert len(make_ensemble(examples=4, words=3).index.weights) == 12
    assert encoder_ref() is None
    assert tokenizer.encoder().encode(pa.array(["aa"]), end_id=7)[0].tolist() == [
        0,
        0,
        7,
    ]


def make_examples(term_counts: np.ndarray, is_toxic: np.ndarray) -> _Examples:
    rows, terms = np.nonzero(term_counts)
    postings = (
        rows.astype(np.uint16),
        terms.astype(np.int32),
        term_counts[rows, terms].astype(np.uint8),
    )
    return _Examples(
        pd.RangeIndex(term_counts.shape[1]),
        np.arange(len(term_counts)),
        is_toxic * 1,
        *postings,
    )


def test_index_uses_less_memory_than_float64_weights():
    index = make_ensemble(examples=1000, words=500).index
    index_bytes = sum(
        attr.nbytes for attr in vars(index).values() if isinstance(attr, np.ndarray)
    )
    assert index_bytes < 8 * (len(index.weights) + len(index.row_weights))


def test_weights_of_hot_posting_lists_are_not_recomputed():
    has_term = np.arange(100)[:, None] < np.array([10] * 40 + [100])
    weighted_terms = []
    rows, terms = np.nonzero(has_term)

    def compute_weights(rows, terms, counts):
        weighted_terms.extend(terms.tolist())
        return counts * (rows + 1) / 128

    index = BlockMaxIndex(
        rows, terms, np.ones(len(rows), np.uint8), 41, weigh=compute_weights
    )
    weighted_terms.clear()
    top_rows, scores, _ = index.search(np.array([3, 40]), np.array([16.0, 1.0]), 6)
    assert top_rows.tolist() == [9, 8, 7, 6, 5, 99] and set(weighted_terms) == {3}
    assert (128 * scores).tolist() == [170, 153, 136, 119, 102, 100]


def test_scoring_a_fold_does_not_copy_examples():
    rng = np.random.default_rng(0)
    doc_ids = np.arange(2000)
    examples = make_examples(
        rng.random((2000, 10_000), np.float32) < 0.1, doc_ids % 49 == 0
    )
    tracemalloc.start()
    try:
        assert len(_held_out_votes(examples, doc_ids % 40 == 0, KnnConfig())) == 50
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * (
        examples.rows.nbytes + examples.terms.nbytes + examples.counts.nbytes
    )


def test_held_out_examples_do_not_leak_into_training(monkeypatch):
    monkeypatch.setattr(block_max, "_STEP_POSTINGS", 100)
    rng = np.random.default_rng(0)
    doc_ids = np.arange(1100)
    counts = rng.integers(1, 256, (1100, 200)) * (
        rng.random((1100, 200)) < 3 / np.arange(3, 203)
    )
    is_toxic = counts[:, 30] > 0
    held_out = (doc_ids % 4 == 0) | (doc_ids > 1000)
    votes = _held_out_votes(make_examples(counts, is_toxic), held_out, KnnConfig())
    classifier = KnnClassifier(
        make_examples(counts[~held_out], is_toxic[~held_out]), KnnConfig()
    )
    fold = make_examples(counts[held_out], is_toxic[held_out])
    expected = classifier.vote(
        classifier.nearest(fold.rows, fold.terms, fold.counts), len(fold.labels)
    )
    assert votes.tolist() == expected.tolist() and votes.max() > 0.5


def test_cache_from_earlier_jobs_is_cleared_before_loading_classifier(
    spark, monkeypatch
):
    classifier = make_ensemble(examples=4, words=3)
    cached_ref = weakref.ref(get_or_build_cached(set, "earlier"))
    cached_at_load = []

    def load_classifier(_):
        cached_at_load.append(cached_ref())
        return classifier

    monkeypatch.setattr(Broadcast, "value", property(load_classifier))
    monkeypatch.setattr(
        toxicity, "map_texts", lambda _, score_fn, __: score_fn(pa.array(["a day"]))
    )
    assert len(ToxicityModel(classifier, 1.0, 0.0).judge(col("text"))) == 1
    assert cached_at_load == [None]


def test_indexes_are_built_only_on_workers(spark, monkeypatch):
    # The insult is made up for the test.
    docs = documents(
        spark, [(n, f"{'grok' if n % 2 else 'nice'} day{n}") for n in range(40)]
    )
    # Workers re-import the library, so this patch only affects the driver.
    monkeypatch.setattr(
        BlockMaxIndex, "__init__", lambda *_: pytest.fail("built outside a task")
    )
    model = ToxicityModel.fit(
        docs, labels(spark, "toxic", [(n, n % 2) for n in range(40)])
    )
    assert index_by_doc_id(model.keep(docs, 0.7)).keys() == set(range(0, 40, 2))


def test_detects_insult_seen_only_with_two_stronger_insults(spark):
    # The insults are made up for the test.
    rng = random.Random(0)
    insults = ["grok zib"] * 10 + ["grok zib vop"] * 20 + [""] * 170
    texts = [
        " ".join([*generate_zipf_words(rng, 30), insult])
        for insult in [*insults, "vop vop", ""]
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = labels(
        spark, "toxic", enumerate(int(bool(insult)) for insult in insults)
    )
    scored = index_by_doc_id(ToxicityModel.fit(docs, labels_df).score(docs))
    assert len(scored[200].evidence) == len(scored[201].evidence) == 15
    assert all("vop" in texts[neighbour.doc_id] for neighbour in scored[200].evidence)
    assert scored[200].score > 0.7 and scored[201].score < 0.1


def test_detects_rare_insults_in_sample_data(spark, sample_dir):
    docs = ParquetFolder(spark, sample_dir)["documents"]
    insult_count = regexp_count(
        lower("text"), lit(r"\b(disgusting|pathetic|moron|stupid)\b")
    )
    toxic_df = toxicity_scores(spark, sample_dir).join(
        docs.where(insult_count >= 3), "doc_id"
    )
    assert {row.predicted for row in toxic_df.collect()} == {1}


def test_near_duplicates_of_long_toxic_text_do_not_dilute_rare_insults(spark):
    # The insults are made up for the test.
    rng = random.Random(0)
    insults = ["grok zib"] * 30 + ["vop"] * 8 + [""] * 300
    texts = [" ".join([*generate_zipf_words(rng, 30), insult]) for insult in insults]
    long_text = " ".join(f"long{i}" for i in range(12_000))
    texts += [f"{long_text} grok copy{i}" for i in range(20)]
    labels_df = labels(
        spark, "toxic", enumerate([int(bool(insult)) for insult in insults] + [1] * 20)
    )
    queries = {-1: "vop", -2: "long1 long2 long3"}
    queries = [
        (doc_id, " ".join([*generate_zipf_words(rng, 30), suffix]))
        for doc_id, suffix in queries.items()
    ]
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    scored = index_by_doc_id(model.score(documents(spark, queries)))
    assert scored[-1].score > 0.7 and scored[-2].score < 0.1


def test_held_out_scores_are_calibrated_with_capped_training_sample(spark):
    rng, texts, true_labels = random.Random(0), {}, {}
    for doc_id in range(3000):
        words, has_insults = (
            generate_zipf_words(rng, rng.randint(20, 200)),
            doc_id % 5 == 0,
        )
        # The insults are made up for the test; 10% of the texts containing them are labelled clean.
        texts[doc_id] = " ".join(
            words + [f"insult{rng.randrange(12)}" for _ in range(3 * has_insults)]
        )
        true_labels[doc_id] = int(has_insults and rng.random() < 0.9)
    texts[3000], true_labels[3000] = (
        " ".join([*generate_zipf_words(rng, 50_000), "insult1 insult2"]),
        1,
    )
    docs = documents(spark, texts.items())
    labels_df = labels(spark, "toxic", true_labels.items())
    model = ToxicityModel.fit(
        docs, labels_df.where("doc_id < 2000"), KnnConfig(max_examples=1500)
    )
    scored = index_by_doc_id(model.score(docs.where("doc_id >= 2000")))
    assert len(model.jury.labels) == 1500 and scored[3000].score > 0.7
    assert 0.85 < np.mean([row.score for n, row in scored.items() if n % 5 == 0]) < 0.95
    assert np.mean([row.score for n, row in scored.items() if n % 5]) < 0.02
    assert (
        np.mean([(row.score >= 0.7) == (n % 5 == 0) for n, row in scored.items()])
        > 0.97
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = ParquetFolder(spark, sample_dir)["labels"]
    scored = toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    held_out = {row.doc_id: row for row in scored if row.held_out}
    assert np.mean([row.predicted for row in held_out.values() if row.toxic]) >= 0.75
    assert (
        np.mean([row.predicted for row in held_out.values() if not row.toxic]) <= 0.02
    )
    assert not any(
        neighbour.doc_id in held_out for row in scored for neighbour in row.evidence
    )


@pytest.mark.parametrize(
    "given, score",
    [
        ([], 1 / 2),
        ([(1, 0), (8, 0), (5, None), (None, 1)], 1 / 4),
        ([(4, 1), (4, 1), (99, 0)], 2 / 3),
    ],
    ids=["no labels", "only clean", "only toxic"],
)
def test_edge_case_documents_fall_back_to_class_prior_without_signal(
    spark, odd_docs, given, score
):
    model = ToxicityModel.fit(odd_docs, labels(spark, "toxic", given))
    scored = {
        doc_id: row.score
        for doc_id, row in index_by_doc_id(model.score(odd_docs)).items()
    }
    assert scored == pytest.approx(dict.fromkeys(EDGE_CASE_TEXTS, score))
    filtered_df = model.keep(odd_docs, threshold=0.7)
    assert (
        filtered_df.columns == odd_docs.columns
        and index_by_doc_id(filtered_df).keys() == EDGE_CASE_TEXTS.keys()
    )


def test_empty_table_returns_no_scores(spark, no_docs):
    model = ToxicityModel.fit(no_docs, labels(spark, "toxic", [(1, 1)]))
    assert model.score(no_docs).collect() == []
