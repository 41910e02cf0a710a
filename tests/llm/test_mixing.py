"""Test raking against hand-computed fits, and the samples drawn with the resulting rates."""

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm.mixing import (
    TargetMarginal,
    MixConfig,
    sample_mix,
    mix_documents,
    rake_sampling_rates,
    vocabulary_topic,
)
from martwright.llm.queries import source_mix, training_mix_config
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, reference_words
from tests.support.plans import physical_plan, recording_writes, run_and_capture_writes

ATTRIBUTES = ("source", "lang", "topic")
PYTHON_PLAN_MARKERS = ("Python", "Pandas", "Arrow")


def compute_sampling_rates(
    spark, token_counts: dict[tuple, int], config: MixConfig
) -> dict[tuple, float]:
    fields = ", ".join(f"{name}: string" for name in config.margins)
    cells_df = spark.createDataFrame(
        list(token_counts.items()), f"cell struct<{fields}>, tokens bigint"
    )
    return {
        tuple(row.cell): row.rate
        for row in rake_sampling_rates(cells_df, config).collect()
    }


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    token_counts = {("a", "x"): 400, ("a", "y"): 200, ("b", "x"): 100, ("b", "y"): 200}
    uniform = TargetMarginal(lit(None), exponent=0)
    rates = compute_sampling_rates(
        spark,
        token_counts,
        MixConfig({"source": uniform, "lang": uniform}, 1 / 3, tolerance=1e-4),
    )
    # The only table with marginals of 150 and an odds ratio of 4 is 100, 50, 50, 100.
    sampled_tokens = [rates[cell] * count for cell, count in token_counts.items()]
    assert sampled_tokens == pytest.approx([100, 50, 50, 100], rel=1e-3)


@pytest.mark.parametrize(
    "margin, max_rate, expected",
    [
        (
            {"shares": {"a": 0.5, "absent": 0.2}, "exponent": 0.5},
            9,
            [1 / 4, 3 / 8, 1.5],
        ),
        ({"shares": {"a": 0.5}, "exponent": 0.5}, 1, [1 / 4, 3 / 8, 1]),
        ({"shares": {"a": 0.0}}, 1, [0, 300 / 340, 300 / 340]),
    ],
    ids=["tempered", "short of tokens", "excluded"],
)
def test_sampling_rates_for_single_marginal(spark, margin, max_rate, expected):
    token_counts = {("a",): 600, ("b",): 320, (None,): 20}
    config = MixConfig(
        {"source": TargetMarginal(lit(None), **margin)}, 300 / 940, max_rate
    )
    rates = compute_sampling_rates(spark, token_counts, config)
    assert [rates[cell] for cell in token_counts] == pytest.approx(expected)


@pytest.mark.usefixtures("without_broadcast")
def test_sample_meets_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id doc_id", "'a b' text", "if(id % 10 = 0, 'r', 'h') s"
    )
    config = MixConfig(
        {"source": TargetMarginal(col("s"), {"r": 0.5})}, budget=0.5, max_rate=3
    )
    mixed_rows = mix_documents(docs, config).collect()
    assert sum(row.s == "r" for row in mixed_rows) == pytest.approx(7500, rel=0.02)
    assert sum(row.s == "h" for row in mixed_rows) == pytest.approx(7500, rel=0.04)
    assert sorted(mix_documents(docs.repartition(5), config).collect()) == sorted(
        mixed_rows
    )


def test_training_mix_matches_three_marginals_without_python_udfs(spark, sample_dir):
    with recording_writes():
        result_df, written_dfs = run_and_capture_writes(
            lambda: source_mix(spark, sample_dir)
        )
    assert not any(
        marker in physical_plan(df)
        for df in [result_df, *written_dfs]
        for marker in PYTHON_PLAN_MARKERS
    )
    mix_pdf = result_df.toPandas().assign(
        mixed=lambda pdf: pdf.n_tokens * pdf.probability
    )
    assert mix_pdf.mixed.sum() == pytest.approx(mix_pdf.n_tokens.sum() / 2, rel=0.01)
    shares = {
        name: mix_pdf.groupby(name).mixed.sum() / mix_pdf.mixed.sum()
        for name in ATTRIBUTES
    }
    sqrt_counts = mix_pdf.groupby("source").n_tokens.sum() ** 0.5
    assert shares["source"].tolist() == pytest.approx(
        (sqrt_counts / sqrt_counts.sum()).tolist(), rel=0.01
    )
    assert shares["topic"].tolist() == pytest.approx([1 / 8] * 8, rel=0.01)
    assert shares["lang"]["en"] == pytest.approx(0.5, rel=0.01)


def test_texts_with_same_long_words_share_topic(spark):
    texts = ["a lantern and harbour", "harbour of the lantern", "no long one", None]
    topics = (vocabulary_topic(lit(text)) for text in texts)
    first, second, *others = spark.range(1).select(*topics).first()
    assert first == second and others == [0, 0]


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs):
    config = MixConfig(
        {"lang": TargetMarginal(col("lang")), "source": TargetMarginal(col("source"))},
        budget=1,
    )
    sampled = index_by_doc_id(sample_mix(odd_docs, config))
    expected = {
        doc_id: len(reference_words(text)) + 1
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id: row.n_tokens for doc_id, row in sampled.items()} == expected
    assert tuple(sampled[1].cell) == (None, "web")
    mixed_df = mix_documents(odd_docs, config)
    assert (
        mixed_df.columns == odd_docs.columns
        and index_by_doc_id(mixed_df).keys() == EDGE_CASE_TEXTS.keys()
    )
    assert mix_documents(no_docs, training_mix_config()).collect() == []


def test_rejects_shares_summing_above_one(spark):
    with pytest.raises(ValueError, match="Shares"):
        TargetMarginal(col("lang"), {"en": 0.7, "de": 0.4})
