import math
import operator

import numpy as np
import pytest

from mailscope.llm.search import (
    TILE_CANDIDATES,
    TILE_QUERIES,
    _build_tiles,
    quantise,
    top_inner_products,
)
from mailscope.llm.voronoi import SphereProjection
from mailscope.session import temporary_settings
from tests.llm.support import make_documents_df
from tests.support.compare import assert_rows
from tests.support.frames import evaluate_column_function

SMALL_TILES_CONF = {TILE_QUERIES.key: "12", TILE_CANDIDATES.key: "100"}


def make_vectors_df(spark, rows):
    return make_documents_df(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force(queries, rows, k):
    for query_id, query in queries:
        negated_scores = [
            (-sum(map(operator.mul, query, vector)), n)
            for n, vector in rows
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            yield query_id, rank, vec_id, (
                -negated_score if -(2**63) <= -negated_score < 2**63 else None
            )


def clusters(rng):
    centres = rng.standard_normal((12, 16))
    points = centres[rng.integers(12, size=600)] + 0.02 * rng.standard_normal((600, 16))
    return 1000 * points / np.linalg.norm(points, axis=1, keepdims=True)


def uneven_lengths(rng):
    return rng.standard_normal((600, 3)) * rng.lognormal(3, 1, (600, 1))


def a_third_copies(rng):
    return np.where(np.arange(600)[:, None] % 3 == 0, 2, rng.integers(-2, 3, (600, 4)))


@pytest.mark.parametrize("make", [clusters, uneven_lengths, a_third_copies])
def test_results_match_brute_force(spark, make):
    rows = list(enumerate(make(np.random.default_rng(5)).astype(int).tolist()))
    with temporary_settings(spark, SMALL_TILES_CONF):
        result_df = top_inner_products(
            make_vectors_df(spark, rows[::5]), make_vectors_df(spark, rows), 10
        )
    assert_rows(result_df, brute_force(rows[::5], rows, 10))


def test_candidates_are_replicated_only_to_nearby_groups(spark):
    vectors_df = make_vectors_df(
        spark, enumerate(clusters(np.random.default_rng(6)).astype(int).tolist())
    )
    with temporary_settings(spark, {TILE_QUERIES.key: "60"}):
        queries_df, candidates_df = _build_tiles(
            vectors_df, vectors_df, SphereProjection(16, 1000.0), 600, 5
        )
    assert (
        candidates_df.count()
        < 0.4 * 600 * queries_df.select("group", "part").distinct().count()
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [0, 0]), (2, []), (3, [1]), (-6, [-1, 2])]
    valid_rows += [(4, [2**31, 1, 1]), (5, [2**31 - 1, 3]), (9, [2**62])]
    invalid_rows = [(7, None), (8, [1, None]), (None, [1, 1]), (3, [1]), (3, [5])]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 10),
        brute_force(valid_rows, valid_rows, 10),
    )


@pytest.mark.parametrize("k", [3, 20])
def test_large_magnitude_embeddings_are_ranked_exactly(spark, k):
    embeddings = [
        [1.0, 0.5],
        [-0.25, 1.0],
        [0.0, -1.0],
        [1.0, 1.0],
        [4e6, 0.0],
        [-5e6, 1.0],
        [3e6, 3e6],
    ]
    embeddings += [
        [2.0**100, -(2.0**100)],
        [2.0**101, 1.0],
        [2.0**101, 2.0],
        [-(2.0**120), 0.0],
    ]
    embeddings_df = make_documents_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    rows = [
        (n, [math.floor(1024 * value) for value in embedding])
        for n, embedding in enumerate(embeddings)
    ]
    with temporary_settings(spark, SMALL_TILES_CONF):
        result_df = top_inner_products(vectors_df, vectors_df, k)
    assert sorted(map(tuple, result_df.collect())) == list(brute_force(rows, rows, k))


def test_empty_and_single_row_inputs_return_no_matches(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 3).collect() == []


def test_quantise(spark):
    values = [[0.5, -0.0001], [math.nan, math.inf, -math.inf, None], None]
    actual = evaluate_column_function(
        spark, lambda value: quantise(value, 1024), values, "array<float>"
    )
    assert actual == [[512, -1], [None] * 4, None]
