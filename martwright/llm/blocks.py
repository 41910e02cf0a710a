"""Blockwise vector search: each task compares bounded blocks of queries and candidates."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from martwright.llm.corpus import deduplicate_by_id
from martwright.llm.tasks import add_library_to_worker_path

BLOCK_ROWS = 16_384


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` in double precision for vectors with only finite elements.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest vector.
    """
    vectors = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_id(vectors, "vec_id", by="embedding").filter(is_finite)


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of blocks and return ``(query_id, vec_id, score)`` rows.

    Both sides are hash-partitioned by ``vec_id`` into blocks of about ``block_rows`` rows, so
    identical vectors do not cause skew and neither side is broadcast or collected. ``search_fn``
    receives one non-empty block from each side, with the candidates sorted by id.
    """
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ):
        group_keys = ["query_block", "candidate_block"]
        replicated_df = df.select("*", query_block, candidate_block).toDF(
            *df.columns, *group_keys
        )
        return replicated_df.groupBy(*group_keys)

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return pa.table({})
        return search_fn(query_table, candidate_table.sort_by("vec_id"))

    add_library_to_worker_path(queries.sparkSession)
    query_groups = group_by_block_pair(
        queries,
        hash_to_block(num_query_blocks),
        explode_block_ids(num_candidate_blocks),
    )
    candidate_groups = group_by_block_pair(
        candidates,
        explode_block_ids(num_query_blocks),
        hash_to_block(num_candidate_blocks),
    )
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, schema
    )


def merge_top_k(matches: DataFrame, sort_order: Column, k: int) -> DataFrame:
    """Return the top ``k`` matches per query as ``(query_id, rank, vec_id, score)``.

    Ties go to the smaller id. Spark limits each task to ``k`` rows per query before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(sort_order, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
