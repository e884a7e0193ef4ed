"""Test pivot-based top-k search against brute force."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from riskloom.llm.jobs import search_embeddings
from riskloom.llm.jobs_sql import BEST_MATCHES_SQL
from riskloom.llm.pivot_search import PivotBlock, PivotIndex, quantize
from tests.support import INF, NAN, assert_same_table, collect_sorted

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_search_is_exact_with_ties_duplicates_and_mixed_norms_and_dimensions(
    frame, like_a_cluster
):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (600, 4)) * rng.choice([1, 1, 9], (600, 1))).tolist()
    rows = [
        *enumerate(
            vectors
            + [[20, 20, 0, 1]] * 300
            + [[], [5], [1, 1, 1, 1, 99], [2**30, 1, 0, -(2**30)]]
        )
    ]
    rows += [rows[7], (8, [27, 27, 27, 27])]
    queries = rows[::25] + rows[-6:]
    index = PivotIndex.build(
        frame(rows, VECTOR_SCHEMA).withColumn("distances", lit("x")),
        pivots=6,
        sample_rows=100,
    )
    result_df = index.search(
        frame(queries, VECTOR_SCHEMA), 5, block_rows=400, block_queries=16
    )
    assert collect_sorted(result_df) == sorted(brute_force_top_k(queries, rows, 5))


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 300, (20, 16))
    vectors = (np.tile(centroids, (200, 1)) + rng.normal(0, 10, (4000, 16))).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2).astype(np.float32)
    block = PivotBlock(
        pa.table(
            {
                "vec_id": np.arange(4000),
                "vector": list(vectors),
                "distances": list(distances),
            }
        )
    )
    _, scores = block.best(vectors[0], distances[0], 10, skip=None)
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]
    assert block.scored <= 400


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(frame):
    invalid_vectors = [None, [None, 1.0], [NAN, 1.0], [INF, 1.0], [-INF, 1.0]]
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 2),
    ]
    vectors_df = frame(rows, "vec_id long, x array<float>").withColumn(
        "vector", quantize(col("x"), 1024)
    )
    assert collect_sorted(PivotIndex.build(vectors_df).search(vectors_df, 10)) == [
        (0, 1, 1, 511 * 1024),
        (1, 1, 0, 511 * 1024),
    ]


def assert_exact_at_any_size(vectors_df, rows, k):
    result_df = PivotIndex.build(vectors_df).search(vectors_df, k, block_rows=100)
    expected = [
        (*match, score if -(2**63) <= score < 2**63 else None)
        for *match, score in brute_force_top_k(rows, rows, k)
    ]
    assert collect_sorted(result_df) == expected


def test_large_finite_vectors_are_valid_queries_and_candidates(frame, like_a_cluster):
    large_vectors = [
        [1e7, 1.0],
        [1e30, 1.0],
        [1e30, 2.0],
        [-1e30, 1.0],
        [3e38, -3e38],
        [2.2e6, 0.0],
        [0.0, -1e7],
    ]
    float_vectors = np.float32(
        [*large_vectors, *np.random.default_rng(2).normal(0, 0.2, (200, 2))]
    ).tolist()
    vectors_df = frame(
        enumerate(float_vectors), "vec_id long, x array<float>"
    ).withColumn("vector", quantize(col("x"), 1024))
    assert_exact_at_any_size(
        vectors_df,
        [*enumerate([math.floor(1024 * x) for x in row] for row in float_vectors)],
        5,
    )


def test_only_int64_overflow_nulls_scores_and_ranks_are_preserved(frame):
    int64_max = 2**63 - 1
    rows = [
        *enumerate(
            [
                [1, 1],
                [int64_max, 0],
                [int64_max, 1],
                [int64_max, 2],
                [-int64_max, -3],
                [-int64_max, -2],
                [-int64_max, -1],
                [int64_max, -int64_max],
                [],
            ]
        )
    ]
    assert_exact_at_any_size(frame(rows, VECTOR_SCHEMA), rows, 10)


def test_empty_index_returns_no_results(frame):
    assert (
        PivotIndex.build(frame([], VECTOR_SCHEMA))
        .search(frame([(1, [1])], VECTOR_SCHEMA), 3)
        .count()
        == 0
    )


def test_job_matches_reference_sql(spark, data_dir, database):
    assert_same_table(
        search_embeddings(spark, data_dir).toArrow(),
        database.sql(BEST_MATCHES_SQL).to_arrow_table(),
    )
