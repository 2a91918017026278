"""Test exact top-k search against brute force, and pruning by ball trees and shared score thresholds."""

from math import inf, nan
from unittest import mock

import numpy as np

from cuadra.llm.ball_tree import NO_ID, TopKSearch
from cuadra.llm.top_k import top_k_by_inner_product
from tests.llm import brute_force
from tests.support import to_multiset, create_df


def test_matches_brute_force_with_multiple_shards_blocks_rounds_and_ties(spark):
    values = np.random.default_rng(0).integers(-3, 4, (3000, 6))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    df = create_df(spark, "vec_id long, embedding array<int>", list(vectors.items()))
    result_df = top_k_by_inner_product(
        df, df.filter("vec_id % 50 = 0"), 7, shard_values=1800, block_queries=25
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.top_k(vectors, range(0, 3000, 50), 7)
    )


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [nan, 1.0]),
        (7, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.25, 8.0]),
        (3, []),
    ]
    df = create_df(
        spark, "vec_id long, embedding array<float>", invalid_rows + valid_rows
    ).selectExpr("*", "1 AS score", "2 AS shard")
    result_df = top_k_by_inner_product(
        df, df.filter("vec_id NOT IN (2, 3)"), skip_own=False
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 1, 5.0), (1, 2, 2, 0.5), (1, 3, 3, 0.0)]
    )


def search_with_leaf_count(points, min_score):
    search = TopKSearch(points[:1], None, np.array([min_score]), 5)
    with mock.patch.object(search, "_offer", wraps=search._offer) as offer_spy:
        search.run(points, np.arange(len(points)))
    return search, offer_spy.call_count


def test_clustered_points_and_score_threshold_prune_tree():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(32, 8)).repeat(512, axis=0) + rng.normal(
        0, 0.02, (32 * 512, 8)
    )
    search, leaves_visited = search_with_leaf_count(points, -inf)
    assert search.ids[0].tolist() == np.argsort(-points @ points[0])[:5].tolist()
    assert leaves_visited <= 16
    search, leaves_visited = search_with_leaf_count(points, 1000.0)
    assert leaves_visited == 0 and (search.ids == NO_ID).all()


def test_integer_scores_stay_exact_beyond_float_precision_and_saturate_on_overflow():
    search = TopKSearch(np.array([[2**30, 1]]), None, np.array([-NO_ID]), 3)
    search.run(np.array([[2**30, 1], [2**30, 2], [2**40, 0]]), np.arange(3))
    assert search.scores.tolist() == [[2**63 - 1, 2**60 + 2, 2**60 + 1]]
