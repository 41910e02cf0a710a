"""Test importance weights against reference n-gram counts, and resampling against held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from martwright.llm.quality import ImportanceModel, resample
from martwright.sources.tables import ParquetFolder
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, labels


def test_weight_is_target_to_raw_ngram_likelihood_ratio(spark):
    def extract_ngrams(text: str) -> list:
        words = text.lower().replace("!", " !").split()
        return [
            *words,
            *("doubled" if a == b else (a, b) for a, b in zip(words, words[1:])),
        ]

    rows = [("a b c", True), ("A b", True), ("c c c!", False), ("b b a", False)]
    num_buckets = 2**16
    raw_counts = Counter(
        ngram for text, _ in rows for ngram in extract_ngrams(text) * 5000
    )
    target_counts = Counter(
        ngram
        for text, is_target in rows
        if is_target
        for ngram in extract_ngrams(text) * 5000
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    texts_df = spark.createDataFrame(rows, "text string, is_target boolean")
    model = ImportanceModel.fit(
        texts_df.withColumn("copy", explode(lit([0] * 5000))), num_buckets
    )
    actual = dict(texts_df.select("text", model.log_weight(col("text"))).collect())
    assert actual == pytest.approx(
        {t: sum(map(log_ratio, extract_ngrams(t))) for t, _ in rows}, abs=1e-4
    )


def test_small_sample_draws_documents_in_proportion_to_weight(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'even', 'odd') AS text"
    )
    target_df = docs.where("doc_id < 6000 AND (doc_id % 2 = 0 OR doc_id % 6 = 1)")
    sample = resample(
        docs, target_df.withColumn("quality", lit(1)), share=0.01, buckets=64
    )
    counts = Counter(row.text for row in sample.keep(docs).collect())
    assert counts.total() == 2000 and counts["even"] / counts["odd"] == pytest.approx(
        3, rel=0.15
    )


def test_keeps_high_quality_and_drops_most_low_quality_held_out_documents(
    spark, sample_dir
):
    tables = ParquetFolder(spark, sample_dir)
    docs = tables["documents"]
    labels_df = tables["labels"]
    sample = resample(docs, labels_df.where("doc_id % 3 != 0"))
    decisions = (
        sample.decisions()
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id", "left")
        .toPandas()
    )
    selection_rates = decisions.groupby("quality").selected.mean()
    assert selection_rates[1] >= 0.98 and selection_rates[0] <= 0.4
    assert (
        decisions[decisions.selected].gumbel_key.min()
        > decisions[~decisions.selected].gumbel_key.max()
    )
    assert index_by_doc_id(sample.keep(docs.repartition(3))).keys() == set(
        decisions[decisions.selected].doc_id
    )


@pytest.mark.parametrize(
    "share, size", [(None, len(EDGE_CASE_TEXTS)), (0.3, 4), (0, 0)]
)
def test_handles_edge_case_tables(spark, odd_docs, share, size):
    labels_df = labels(
        spark, "quality", [(4, 1), (4, 1), (4, 0), (5, None), (None, 0), (99, 0)]
    )
    sample = resample(odd_docs, labels_df, share)
    decisions = index_by_doc_id(sample.decisions())
    selected_df = sample.keep(odd_docs)
    assert decisions.keys() == EDGE_CASE_TEXTS.keys() and decisions[1].log_weight == 0
    assert np.isfinite([row.gumbel_key for row in decisions.values()]).all()
    selected_ids = {doc_id for doc_id, row in decisions.items() if row.selected}
    assert (
        selected_df.columns == odd_docs.columns
        and index_by_doc_id(selected_df).keys() == selected_ids
    )
    assert len(selected_ids) == size


def test_handles_empty_label_and_document_tables(spark, odd_docs, no_docs):
    empty_labels_df = labels(spark, "quality", [])
    assert {
        (r.log_weight, r.selected)
        for r in resample(odd_docs, empty_labels_df).decisions().collect()
    } == {(0, True)}
    assert resample(no_docs, empty_labels_df).keep(no_docs).collect() == []
