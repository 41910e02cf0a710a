"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality, toxic)`` and
``embeddings(vec_id, embedding)``. Tokenizer files are loaded from the folder in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from martwright.llm.corpus import select_texts
from martwright.llm.jaccard import find_near_duplicates
from martwright.llm.language_model import LanguageModel
from martwright.llm.mixing import (
    TargetMarginal,
    MixConfig,
    sample_mix,
    vocabulary_topic,
)
from martwright.llm.neighbours import nearest_neighbours
from martwright.llm.packing import PackingResult, pack_documents
from martwright.llm.quality import resample
from martwright.llm.sharding import assign_shards, build_shard_tree, shard_for_key
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.top_k import quantize, top_inner_products
from martwright.llm.toxicity import ToxicityModel
from martwright.sources.storage import scratch_folder
from martwright.sources.tables import ParquetFolder

TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 16


def training_mix_config() -> MixConfig:
    """Configure a 50% token budget: uniform topics, 50% English and large sources downweighted."""
    marginals = {
        "topic": TargetMarginal(vocabulary_topic(col("text")), exponent=0),
        "lang": TargetMarginal(col("lang"), shares={"en": 0.5}, exponent=0.5),
        "source": TargetMarginal(col("source"), exponent=0.5),
    }
    return MixConfig(marginals, budget=0.5)


def pack_training_documents(docs: DataFrame) -> PackingResult:
    """Tokenize documents with byte-level BPE (end id 0) and pack them into 2048-token sequences."""
    return pack_documents(
        docs, _tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for the training mix."""
    mix = sample_mix(ParquetFolder(spark, sf_dir)["documents"], training_mix_config())
    probability = col("rate").alias("probability")
    selected = (col("copies") > 0).alias("selected")
    attributes = "cell.source", "cell.lang", "cell.topic"
    return mix.select("doc_id", *attributes, "n_tokens", probability, selected)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability under a recurrent model trained on 6 of 7 folds."""
    docs = ParquetFolder(spark, sf_dir)["documents"]
    held_out = _fold_id(7) == 2
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.8 on five-word shingles."""
    members = find_near_duplicates(ParquetFolder(spark, sf_dir)["documents"]).members
    return members.select("doc_id", "n_shingles", "component_id", "original_id")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    packing = pack_training_documents(ParquetFolder(spark, sf_dir)["documents"])
    pieces = packing.pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pieces.join(packing.places, ["doc_id", "piece"])


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's assignment with 16 shards, and with a 17th added in a third region."""
    text = col("text").cast("binary")
    digests = select_texts(ParquetFolder(spark, sf_dir)["documents"]).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(digests, build_shard_tree(NUM_SHARDS)).select(
        "row.*",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), build_shard_tree(NUM_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting high-quality text."""
    tables = ParquetFolder(spark, sf_dir)
    return resample(tables["documents"], tables["labels"]).decisions()


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of each vector whose id is divisible by 100."""
    vectors = ParquetFolder(spark, sf_dir)["embeddings"]
    return nearest_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence, training on 2/3 of the labels."""
    tables = ParquetFolder(spark, sf_dir)
    held_out = _fold_id(3) == 1
    docs = tables["documents"]
    scores = ToxicityModel.fit(docs, tables["labels"].filter(~held_out)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 quantized inner products for each vector whose id is divisible by 50."""
    quantized = quantize(ParquetFolder(spark, sf_dir)["embeddings"], scale=256)
    return top_inner_products(quantized.filter(col("vec_id") % 50 == 0), quantized, k=5)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's start, length and checksum."""
    docs = ParquetFolder(spark, sf_dir)["documents"]
    folder = scratch_folder(spark, "tokens")
    write_token_files(docs, folder, _tokenizer_path("word_bpe_49k.json"), end_id=2)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
