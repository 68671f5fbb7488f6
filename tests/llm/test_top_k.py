"""Tests for top-k inner product search, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns, write_tables
from tillmart.errors import TillmartError
from tillmart.llm import top_k
from tillmart.llm.queries import nearest_vectors
from tillmart.llm.top_k import top_k_products
from tillmart.sources.literals import create_small_dataframe


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, vector array<long>")
    )


def make_example_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(2000, 6))
    if kind == "lengths":
        return noise * rng.lognormal(2, 1.5, (2000, 1))
    if kind == "directions":
        return 1000 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    if kind == "ties":
        return np.where(np.arange(2000)[:, None] % 3, noise, 2)
    return 3e8 + noise


@pytest.mark.parametrize("kind", ["lengths", "directions", "ties", "beyond_doubles"])
def test_top_k_matches_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(top_k, "SHELF_COMPONENTS", 1500)
    matrix = make_example_vectors(kind).astype(np.int64)
    expected = []
    for query_id in range(0, 2000, 5):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    assert (
        sorted(
            map(
                tuple,
                top_k_products(
                    vectors_df.where("vec_id % 5 = 0"), vectors_df
                ).collect(),
            )
        )
        == expected
    )


def test_handles_edge_case_embeddings(spark, tmp_path):
    embeddings = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (50, []),
        (1, [-0.5, 0.0, 9.0]),
        (2, [0.5]),
        (100, None),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (150, [-math.inf, 1.0]),
        (None, [5.0, 5.0]),
    ]
    assert sorted(
        map(
            tuple,
            nearest_vectors(
                spark, write_tables(tmp_path, embeddings=embeddings)
            ).collect(),
        )
    ) == [
        (0, 1, 2, 32768),
        (0, 2, 50, 0),
        (0, 3, 1, -32768),
        (50, 1, 0, 0),
        (50, 2, 1, 0),
        (50, 3, 2, 0),
    ]


def test_rejects_inner_products_that_overflow_int64(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(TillmartError, match="64 bits"):
        top_k_products(vectors_df, vectors_df)
