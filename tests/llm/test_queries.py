"""Test the corpus queries against reference SQL, as far as SQL can express their results."""

import zlib

import pyarrow.parquet as pq

from martwright.llm import queries
from martwright.plans.catalog import expected_sql
from tests.llm.support import index_by_doc_id
from tests.support.compare import assert_matches_sql


def test_near_duplicate_groups(spark, sample_dir):
    query = queries.near_duplicate_groups
    assert_matches_sql(query(spark, sample_dir), expected_sql(query), sample_dir)


def test_highest_inner_products(spark, sample_dir):
    query = queries.highest_inner_products
    assert_matches_sql(query(spark, sample_dir), expected_sql(query), sample_dir)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scored = queries.language_model_scores(spark, sample_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 7 == 2 for n in scored.doc_id
    ]
    assert set(scored.train_tokens) == {scored[~scored.held_out].n_tokens.sum()}
    held_out = scored[scored.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_shard_assignments_cover_every_document(spark, sample_dir):
    assignments = index_by_doc_id(queries.shard_assignments(spark, sample_dir))
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        row = assignments.pop(doc["doc_id"])
        text = doc["text"].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "key",
        )
        assert row.shard in range(16) and row.grown_shard in (row.shard, 16)
    assert not assignments
