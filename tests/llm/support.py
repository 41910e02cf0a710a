"""Test documents and vectors, and Python reference implementations of shared operator logic."""

import os
import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when
from tokenizers import Tokenizer

# Synthetic test data: the expected text of each edge-case document below, keyed by document ID.
EDGE_CASE_TEXTS = {
    -(2**63): "One two",
    -1: "one\ttwo ",
    1: "",
    2: "",
    3: " \t\r\n\v\f ",
    4: "the same six words once more",
    5: "The same six words once more",
    6: "second of two rows with one id",
    7: "É é a   b\x00 \x1c 😀 <|endoftext|> it's 1,000.5\n\n  end ",
    8: " ".join(f"w{i % 7919}" for i in range(30_000)),
    9: "x" * 5000,
    2**63 - 1: "the same six words once more",
}

# Column names that the operators generate, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = """row kept copies cell rate tokens n_tokens topic label score size shard lane slot
    count piece start length ids group key quality toxic is_target log_weight component_id a.b"""


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents from ``EDGE_CASE_TEXTS`` with nulls, duplicates and conflicting columns."""
    rows = [
        *(EDGE_CASE_TEXTS | {1: None}).items(),
        (4, EDGE_CASE_TEXTS[4]),
        (6, "first"),
        (None, "no id"),
    ]
    docs = documents(spark, rows).withColumns(
        {
            "lang": when(col("doc_id") > 3, "en"),
            "source": when(col("doc_id") < 6, "web"),
        }
    )
    conflicting_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES.split(), create_map(lit("not"), lit("ours"))
    )
    return docs.withColumns(conflicting_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def labels(spark: SparkSession, column: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), f"doc_id bigint, {column} int").coalesce(2)


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def generate_zipf_words(
    rng: random.Random, length: int, vocab_size: int = 2000
) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def reference_token_ids(
    path: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
