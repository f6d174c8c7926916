"""Tests that k-d tree search prunes candidates and still matches brute-force top-k results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tripmill.llm import queries
from tripmill.llm.kd_tree import HIGHEST, LOWEST, KdTree, TopKCandidates
from tripmill.llm.vector_search import quantize, top_k_by_inner_product


def brute_force_top_k(query_rows, corpus_rows, k):
    def drop_nulls(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    for query_id, query in drop_nulls(query_rows):
        scored = sorted(
            (
                -max(LOWEST, min(HIGHEST, sum(a * b for a, b in zip(query, vector)))),
                vec_id,
            )
            for vec_id, vector in drop_nulls(corpus_rows)
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def assert_matches_brute_force(spark, query_rows, corpus_rows, k, **options):
    dfs = (
        spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn(
            "score", F.lit("")
        )
        for rows in (query_rows, corpus_rows)
    )
    actual = top_k_by_inner_product(*(df.repartition(2) for df in dfs), k, **options)
    assert sorted(map(tuple, actual.collect())) == sorted(
        brute_force_top_k(query_rows, corpus_rows, k)
    )


@pytest.mark.parametrize("dimensions, spread", [(2, 2), (3, 1000), (40, 128)])
def test_search_across_shards_and_blocks_matches_brute_force(spark, dimensions, spread):
    rng = random.Random(dimensions)
    vectors = [
        [rng.randint(-spread, spread) for _ in range(dimensions)] for _ in range(600)
    ]
    rows = [(vec_id, vectors[vec_id if vec_id % 3 else 0]) for vec_id in range(600)]
    assert_matches_brute_force(
        spark, rows[::10], rows, 5, shard_rows=70, block_rows=16, leaf_size=4
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [9, 9]),
        (2, None),
        (3, [None, 1]),
        (None, [5, 5]),
    ]
    rows += [
        (4, []),
        (5, [1, 1, 7]),
        (6, [2**31 + 1, 1]),
        (7, [2**31 + 1, 0]),
        (8, [LOWEST, 3]),
    ]
    rows += [(HIGHEST, [HIGHEST, HIGHEST])]
    assert_matches_brute_force(spark, rows, rows, 20)
    assert_matches_brute_force(spark, rows, [], 2)


def test_known_kth_score_improves_bounding_box_pruning():
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    tree = KdTree.build(np.arange(len(points)), points, leaf_size=16)
    baseline = TopKCandidates(np.full(20, LOWEST), 5)
    dummy_ids = np.full(20, -1)
    n_scored = tree.search(dummy_ids, points[:20], baseline)
    bounded = TopKCandidates(baseline.scores[:, -1], 5)
    assert (
        tree.search(dummy_ids, points[:20], bounded) < n_scored < 0.1 * 20 * len(points)
    )
    assert np.array_equal(bounded.ids, baseline.ids)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [1.0, float("-inf")], [None], None]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    actual = df.select(quantize("embedding", 256)).collect()
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]


def test_query_matches_reference_sql(spark, medium_tables):
    result = queries.nearest_embeddings(spark, medium_tables)
    assert_matches_sql(result, queries.NEAREST_EMBEDDINGS_SQL, medium_tables)
