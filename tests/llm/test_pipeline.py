"""Test the pipeline on a synthetic corpus with known defects, and on edge-case and empty tables."""

import random
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from martwright.sources.storage import exists, materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    labels,
    reference_token_ids,
    generate_zipf_words,
    tokenizer_path,
)
from tests.support.plans import (
    recording_writes,
    run_and_capture_writes,
    find_unscalable_operators,
)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [
        generate_zipf_words(rng, rng.randint(80, 300), 300) for _ in range(400)
    ]
    # The toxic words and low-quality text are synthetic test data.
    toxic_words = ["zib", "grok", "fen"]
    docs_by_category = {
        "clean": clean_docs,
        "toxicity": [
            generate_zipf_words(rng, 90, 300) + rng.sample(toxic_words, 2)
            for _ in range(60)
        ],
        "quality": [
            [f"{word}$$$" for word in generate_zipf_words(rng, 90, 300)]
            for _ in range(120)
        ],
        "near_duplicates": [
            words + rng.choice([[], ["w1"]]) for words in clean_docs[:40]
        ],
    }
    categories = [
        category
        for category, word_lists in docs_by_category.items()
        for _ in word_lists
    ]
    texts = [
        " ".join(words)
        for word_lists in docs_by_category.values()
        for words in word_lists
    ]
    rows = [
        (n, text, rng.choice(["en", "de"]), f"s{n % 3}") for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string"
    )
    doc_labels = [
        (n, int(category != "quality"), int(category == "toxicity"))
        for n, category in enumerate(categories)
    ]
    doc_labels = spark.createDataFrame(
        doc_labels[::2], "doc_id bigint, quality int, toxic int"
    )
    doc_labels.write.parquet(str(tmp_path / "labels.parquet"))

    remaining_ids, dropped, columns = set(range(len(texts))), {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        with recording_writes():
            result_df, written_dfs = run_and_capture_writes(
                partial(stage, spark, docs, str(tmp_path))
            )
        assert [
            operator
            for df in [*written_dfs, result_df]
            for operator in find_unscalable_operators(df)
        ] == []
        docs = materialize(result_df, name)
        if name != "packing":
            assert docs.columns == columns
            output_ids = set(index_by_doc_id(docs))
            dropped[name], remaining_ids = [
                categories[doc_id] for doc_id in remaining_ids - output_ids
            ], output_ids

    assert dropped["toxicity"] == ["toxicity"] * 60
    assert set(dropped["quality"]) == {"quality"} and len(dropped["quality"]) >= 90
    assert dropped["near_duplicates"] == ["near_duplicates"] * 40
    assert len(dropped["mixing"]) == pytest.approx(len(remaining_ids), rel=0.4)
    sequences = docs.collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == sorted(
        remaining_ids
    )
    encoded = reference_token_ids(
        tokenizer_path("byte_bpe_50k"), (texts[doc_id] for doc_id in remaining_ids), 0
    )
    assert sum(len(row.ids) for row in sequences) == 4 * sum(map(len, encoded))


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_case_and_empty_tables(spark, tmp_path, request, table):
    request.getfixturevalue(table).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = labels(spark, "toxic", [(4, 0), (5, None)]).selectExpr(
        "*", "1 - toxic AS quality"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    assert packed_ids <= EDGE_CASE_TEXTS.keys() and bool(packed_ids) == (
        table == "odd_docs"
    )


class RecordingFilterStage:
    """A stage that drops doc IDs divisible by `divisor` and records its calls and scratch files."""

    def __init__(self, divisor: int):
        self.divisor = divisor
        self.is_broken = False
        self.calls = 0
        self.scratch = []

    def __call__(self, spark, docs, sf_dir):
        self.calls += 1
        filtered_df = materialize(
            docs.filter(col("doc_id") % self.divisor != 0), "kept"
        )
        self.scratch += filtered_df.inputFiles()
        return (
            filtered_df.filter(assert_true(col("doc_id") < 0).isNull())
            if self.is_broken
            else filtered_df
        )


@pytest.fixture
def sieves(monkeypatch):
    stages = {"twos": RecordingFilterStage(2), "threes": RecordingFilterStage(3)}
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
    return list(stages.values())


def write_numbered_documents(spark, directory, count: int) -> str:
    spark.range(count).toDF("doc_id").write.parquet(
        str(directory / "documents.parquet")
    )
    return str(directory)


def test_rerun_resumes_after_failed_write(spark, tmp_path, sieves):
    input_dir = write_numbered_documents(spark, tmp_path / "tables", 12)
    output_dir = str(tmp_path / "output")
    sieves[1].is_broken = True
    with pytest.raises(PySparkException):
        corpus_pipeline.write_stages(spark, input_dir, output_dir)
    sieves[1].is_broken = False
    stage_dirs = corpus_pipeline.write_stages(spark, input_dir, output_dir)
    assert sorted(index_by_doc_id(spark.read.parquet(stage_dirs["threes"]))) == [
        1,
        5,
        7,
        11,
    ]
    assert corpus_pipeline.write_stages(spark, input_dir, output_dir) == stage_dirs
    assert [stage.calls for stage in sieves] == [1, 2]
    scratch_files = [file for stage in sieves for file in stage.scratch]
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)


@pytest.mark.usefixtures("sieves")
def test_cli_does_not_reuse_outputs_from_different_inputs(spark, tmp_path, capsys):
    for name, count in {"small": 6, "large": 12}.items():
        input_dir = write_numbered_documents(spark, tmp_path / name, count)
        corpus_pipeline.main([input_dir, str(tmp_path / "output")])
    printed = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert printed == [["twos", "3"], ["threes", "2"], ["twos", "6"], ["threes", "4"]]
