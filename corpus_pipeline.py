"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory, from
which the first two stages read ``labels``. All stages except the last preserve the input schema.

Every stage treats null text as empty, drops rows with a null id, deduplicates by id, and returns an
empty result for empty input.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``, or submit it with the same arguments.
"""

import argparse
from posixpath import join

import xxhash
from pyspark.sql import DataFrame, SparkSession

from martwright.llm.jaccard import find_near_duplicates
from martwright.llm.mixing import mix_documents
from martwright.llm.quality import resample
from martwright.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_training_documents,
    training_mix_config,
)
from martwright.llm.toxicity import ToxicityModel
from martwright.session import build_session
from martwright.sources import storage
from martwright.sources.tables import ParquetFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    labels = ParquetFolder(spark, sf_dir)["labels"]
    return ToxicityModel.fit(docs, labels).keep(docs, TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample toward documents labelled high quality, deriving the sample size from the labels."""
    return resample(docs, ParquetFolder(spark, sf_dir)["labels"]).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return find_near_duplicates(docs, width=5, threshold=0.8).keep(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return mix_documents(docs, training_mix_config())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into ``(sequence_id, ids, doc_ids, lengths)`` rows."""
    return pack_training_documents(docs).sequences()


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *_, final_path = write_stages(
        spark, sf_dir, storage.scratch_folder(spark, "pipeline")
    ).values()
    return spark.read.parquet(final_path)


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result under ``output`` and return the paths keyed by stage name.

    Calling again with the same arguments resumes an interrupted run. Each output directory is
    prefixed with a hash of its input path, so it is reused only if it was committed and has the
    same input path. In-place changes to the input tables are not detected: use a new ``output``.

    A stage's intermediate files are removed as soon as its result is written.
    """
    docs = ParquetFolder(spark, sf_dir)["documents"]
    input_path = storage.qualify_path(spark, sf_dir)
    stage_paths = {}
    for name, stage in STAGES:
        parent = storage.qualify_path(spark, join(output, name))
        prefix = xxhash.xxh3_64_hexdigest(input_path.encode())
        stage_path = _find_committed_attempt(spark, parent, prefix)
        if stage_path is None:
            stage_path = storage.OwnedFolders(spark).new(parent, prefix)
            with storage.clearing_scratch(spark):
                storage.write_folder(stage(spark, docs, sf_dir), stage_path)
        stage_paths[name] = input_path = stage_path
        docs = spark.read.parquet(stage_path)
    return stage_paths


def _find_committed_attempt(
    spark: SparkSession, parent: str, prefix: str
) -> str | None:
    names = (
        name
        for name in storage.list_subfolders(spark, parent)
        if name.startswith(prefix)
    )
    attempt_paths = (join(parent, name) for name in names)
    return next(
        (path for path in attempt_paths if storage.is_committed(spark, path)), None
    )


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where each stage's result is kept")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    for name, path in write_stages(spark, args.tables, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
