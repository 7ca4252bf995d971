"""Test the k-nearest-neighbour block join against brute-force pairwise distances."""

import math

import numpy as np
import pytest

from rollbook.llm.neighbours import nearest_neighbours
from rollbook.session import create_local_df
from tests.support.compare import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    def get_top_k(query_id: int) -> list[tuple[float, int]]:
        candidate_ids = [
            n
            for n, vector in vectors.items()
            if n != query_id and len(vector) == len(vectors[query_id])
        ]
        return sorted(
            (math.dist(vectors[query_id], vectors[n]), n) for n in candidate_ids
        )[:k]

    return [
        (q, rank, n, d)
        for q in query_ids
        for rank, (d, n) in enumerate(get_top_k(q), start=1)
    ]


@pytest.mark.parametrize("block_values", [1 << 20, 1500])
def test_neighbours_match_brute_force_search(spark, block_values):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(9000, 24)) * rng.choice([1e-3, 1, 1, 1e3], (9000, 1))
    # Include exact duplicates and points close enough to quantise to the same values.
    points[::3] = points[0]
    points[100:400] = points[100] * (1 + 1e-5 * rng.normal(size=(300, 24)))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = create_local_df(spark, vectors.items(), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, block_values=block_values
    )
    assert_rows_equal(
        neighbours_df, find_nearest_neighbours(vectors, list(range(0, 9000, 100)), 10)
    )


def test_ignores_invalid_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [4.0, 4.0],
        3: [1.0, 0.0],
        4: [1.0],
        5: [2.0, 2.0, 2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (2, [3.0, 9.0]),
    ]
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS rank", "'x' AS dimension"
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df),
        find_nearest_neighbours(valid_vectors, list(valid_vectors), 10),
    )
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
