"""Tests for top-k search against a brute-force reference implementation."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quaybook.llm.ball_tree import NO_ID, TopKSearch
from quaybook.llm.search import top_k_by_inner_product
from tests.llm.made_up import table
from tests.support.compare import assert_same_rows


def make_vectors_df(spark, rows, element_type="bigint"):
    rows = table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    return rows.withColumns(
        dict.fromkeys(["shard", "block", "score", "rank", "floor"], lit("x"))
    )


def reference_top_k_search(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("shard_vectors, block_queries", [(10_000, 1_000), (90, 20)])
def test_results_and_tie_breaking_are_independent_of_sharding(
    spark, shard_vectors, block_queries
):
    points = np.random.default_rng(0).integers(-3, 4, (900, 4))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -50))
    queries = make_vectors_df(spark, rows[::20])
    result_df = top_k_by_inner_product(
        make_vectors_df(spark, rows), queries, 7, shard_vectors, block_queries
    )
    assert_same_rows(result_df, reference_top_k_search(rows, rows[::20], 7))


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    valid_rows = [
        (1, [1.5, 2.0]),
        (2, [-1.0]),
        (3, []),
        (4, [0.0, 0.0, 9.0]),
        (5, [1.5, 2.0]),
    ]
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf")], [1e200]]
    rows = [
        *valid_rows,
        valid_rows[0],
        (5, [1.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 6),
    ]
    vectors_df = make_vectors_df(spark, rows, "double")
    assert_same_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 20, 2),
        reference_top_k_search(valid_rows, valid_rows, 20),
    )


def test_large_integer_scores_are_exact(spark):
    rows = [(n, [2**30 + n % 3, 2**30, n]) for n in range(12)]
    vectors_df = make_vectors_df(spark, rows)
    assert_same_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 3, 5),
        reference_top_k_search(rows, rows, 3),
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for candidates, queries in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_by_inner_product(candidates, queries, 3).collect() == []


def test_ball_tree_prunes_and_shared_lower_bound_improves_pruning():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 6))[rng.integers(40, size=8_000)]
    points += 0.05 * rng.normal(size=points.shape)
    queries = rng.normal(size=(30, 6))
    ids = np.arange(len(points))
    scores = queries @ points.T

    def run_search(lower_bounds):
        search = TopKSearch(
            queries, np.full(30, -1), lower_bounds, np.full(30, NO_ID), 5
        )
        search.run(points, ids, leaf_points=32)
        return search

    unbounded = run_search(np.full(30, -np.inf))
    bounded = run_search(scores.max(axis=1) + 0.5)
    assert (unbounded.ids == np.argsort(-scores, axis=1)[:, :5]).all()
    assert bounded.scored < unbounded.scored < scores.size / 4
