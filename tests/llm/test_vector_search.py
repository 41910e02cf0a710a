"""Tests comparing inner-product and nearest-neighbour search with brute-force results."""

import math
import random
import time
import timeit
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from martwright.llm.arrays import to_list_array
from martwright.llm.neighbours import CollisionIndex, LSHConfig, nearest_neighbours
from martwright.llm.queries import nearest_embeddings
from martwright.llm.top_k import quantize, top_inner_products
from tests.llm.support import vectors
from tests.support.compare import assert_rows
from tests.support.plans import find_unscalable_operators


@pytest.fixture(scope="module")
def odd_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, -0.0]), (2, []), (3, [-0.001])]
    rows += [
        (4, [1.0, 0.0]),
        (5, [1.0, 3.0, 4.0]),
        (5, [0.5]),
        (6, [2.0**100]),
        (None, [1.0]),
    ]
    rows += enumerate(invalid_vectors, 7)
    conflicting_cols = dict.fromkeys(
        ["score", "rank", "query_id", "terms", "query_block"], lit("theirs")
    )
    return vectors(spark, rows).withColumns(conflicting_cols)


def brute_force_knn(
    points: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    distances = [
        (math.dist(points[query_id], point), row) for row, point in enumerate(points)
    ]
    return [(row, distance) for distance, row in sorted(distances) if row != query_id][
        :k
    ]


def recall(results: list, points: np.ndarray, query_ids: range, k: int) -> float:
    assert len(results) == k * len(query_ids)
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-12
        )
    expected = {
        (query, row)
        for query in query_ids
        for row, _ in brute_force_knn(points, query, k)
    }
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def make_sparse_table(points: np.ndarray) -> pa.Table:
    nonzero = np.nonzero(points)
    lengths = np.count_nonzero(points, axis=1)
    columns = {
        "terms": to_list_array(nonzero[1], lengths),
        "weights": to_list_array(points[nonzero], lengths),
    }
    return pa.table({"vec_id": np.arange(len(points)), **columns})


def cpu_seconds(func) -> float:
    return min(timeit.repeat(func, timer=time.thread_time, repeat=3, number=1))


@pytest.mark.parametrize("k, block_rows", [(1, 1000), (5, 17), (200, 40)])
def test_top_inner_products_match_brute_force_with_ties(spark, k, block_rows):
    rng = random.Random(k)
    terms = [-(2**62), 0, 1, 2, 3, 10**12]
    rows = {
        vec_id: {
            term: rng.randint(-2, 2) for term in rng.sample(terms, rng.randint(0, 4))
        }
        for vec_id in range(-20, 70)
    }
    expected = []
    for query_id in range(-20, 20):
        scores = [
            (
                -sum(
                    weight * rows[query_id].get(term, 0) for term, weight in row.items()
                ),
                vec_id,
            )
            for vec_id, row in rows.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]

    records = [(vec_id, list(row), list(row.values())) for vec_id, row in rows.items()]
    sparse_df = spark.createDataFrame(
        records, "vec_id int, terms array<bigint>, weights array<int>"
    )
    result_df = top_inner_products(
        sparse_df.filter("vec_id < 20"), sparse_df, k, block_rows
    )
    assert_rows(result_df, expected)
    assert find_unscalable_operators(result_df) == []


@pytest.mark.parametrize("greatest", [3, 2**13, 2**15, 2**28])
def test_common_and_rare_terms_sum_exactly_within_and_beyond_int32(spark, greatest):
    rng = np.random.default_rng(greatest)
    points = rng.integers(-greatest, greatest, (200, 12), endpoint=True)
    points *= rng.random(points.shape) < np.geomspace(1, 0.02, 12)
    points[:3] = [[greatest], [greatest], [-greatest]]
    expected = []
    for query_id, scores in enumerate((points[:20] @ points.T).tolist()):
        ranked = sorted(
            (-score, row) for row, score in enumerate(scores) if row != query_id
        )
        expected += [
            (query_id, rank, row, -neg_score)
            for rank, (neg_score, row) in enumerate(ranked, 1)
        ]
    df = spark.createDataFrame(make_sparse_table(points))
    assert_rows(top_inner_products(df.filter("vec_id < 20"), df, 200), expected)


def test_common_term_scoring_is_much_faster_than_scatter_add(spark):
    points = np.random.default_rng(0).integers(-64, 64, (8192, 64))
    block = make_sparse_table(points)
    df = spark.createDataFrame(make_sparse_table(points[:1]))
    with patch("martwright.llm.top_k.search_in_blocks") as mock_search_in_blocks:
        top_inner_products(df, df, 5)
    search = mock_search_in_blocks.call_args.args[2]

    def scatter_add() -> None:
        row_indices = np.arange(len(points))
        posting_lists = points.T.copy()
        for query in points[:256]:
            scores = np.zeros(len(points), np.int64)
            for query_weight, weights in zip(query, posting_lists):
                scores[row_indices] += query_weight * weights

    assert (
        cpu_seconds(lambda: search(block.slice(0, 256), block))
        < cpu_seconds(scatter_add) / 2
    )


def test_top_inner_products_on_edge_case_and_empty_tables(odd_vectors):
    df = quantize(odd_vectors)
    with pytest.raises(PythonException, match="vectors 0 and 6 could overflow"):
        top_inner_products(df.filter("vec_id = 0"), df, 9).collect()
    df = df.filter("vec_id != 6")
    result_df = top_inner_products(df.filter("vec_id = 0"), df, 9).drop("query_id")
    assert_rows(
        result_df, [(1, 4, 65536), (2, 5, 65536), (3, 1, 0), (4, 2, 0), (5, 3, -256)]
    )
    assert_rows(top_inner_products(df, quantize(odd_vectors.limit(0)), 9), [])
    assert_rows(top_inner_products(*[df.filter("vec_id = 0")] * 2, 9), [])


def test_large_norm_vectors_are_included_unless_scores_overflow(spark):
    points = [[1.0, 1.0], [2.0**46], [0.0, -(2.0**40)], [0.0, 0.0, 1e308]]
    df = quantize(vectors(spark, enumerate(points)))
    result_df = top_inner_products(df.filter("vec_id < 2"), df, 3)
    expected = [(0, 1, 1, 2**62), (0, 2, 3, 0), (0, 3, 2, -(2**56))]
    assert_rows(result_df, [*expected, (1, 1, 0, 2**62), (1, 2, 2, 0), (1, 3, 3, 0)])


def test_nearest_neighbours_on_edge_case_and_empty_tables(odd_vectors):
    queries_df = odd_vectors.filter("vec_id IN (0, 1, 7)")
    result_df = nearest_neighbours(queries_df, odd_vectors, 9)
    assert_rows(
        result_df,
        [(0, 1, 4, 0.0), (0, 2, 3, 1.001), (0, 3, 5, 5.0), (0, 4, 6, 2.0**100)],
    )
    assert_rows(nearest_neighbours(odd_vectors.limit(0), odd_vectors.limit(0), 9), [])
    assert_rows(nearest_neighbours(queries_df, queries_df, 9), [])


def test_recall_across_blocks_with_one_third_duplicate_vectors(spark):
    points = np.random.default_rng(0).normal(size=(1500, 32)) * 1e6
    points[::3] = points[0]
    df = vectors(spark, enumerate(points.tolist()))
    results = nearest_neighbours(
        df.filter("vec_id < 60"), df, 10, block_rows=400
    ).collect()
    assert recall(results, points, range(60), 10) >= 0.95
    duplicates = sorted((row.rank, row.vec_id) for row in results if row.query_id == 0)
    assert duplicates == [(rank, 3 * rank) for rank in range(1, 11)]


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    results = nearest_embeddings(spark, sample_dir).collect()
    assert recall(results, points, range(0, len(points), 100), 10) >= 0.9


@pytest.mark.parametrize("clusters, most_checked", [(10_000, 0.35), (200, 0.02)])
def test_lsh_checks_only_frequently_colliding_vectors(clusters, most_checked):
    rng = np.random.default_rng(1)
    points = np.resize(rng.normal(size=(clusters, 48)), (10_000, 48))
    points += rng.normal(scale=0.1, size=points.shape)
    index = CollisionIndex(points, LSHConfig())
    hits = 0
    num_checked = 0
    for query_id in range(20):
        rows, _, count = index.search(
            points[query_id], 10, np.arange(len(points)) == query_id
        )
        expected = np.argsort(np.linalg.norm(points - points[query_id], axis=1))[1:11]
        hits = hits + len(set(rows) & set(expected))
        num_checked = num_checked + count
    assert hits >= 0.95 * 200 and num_checked <= most_checked * 20 * len(points)
