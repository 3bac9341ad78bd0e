from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshot.llm.lattice import (
    LatticeSettings,
    e8_neighbours,
    find_near_duplicate_vectors,
    nearest_e8,
)
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows

COLUMNS = "vec_id bigint, embedding array<float>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(normalized.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_embeddings_df(spark, vectors: np.ndarray):
    return create_local_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], COLUMNS
    ).repartition(3)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    neighbours = e8_neighbours()
    assert (
        len(np.unique(neighbours, axis=0)) == 240
        and (np.square(neighbours).sum(axis=1) == 2).all()
    )
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        np.ptp(decoded % 1, axis=1) == 0
    ).all()
    assert ((points - decoded) @ neighbours.T <= 1).all()


@pytest.mark.parametrize("dimensions", [64, 300])
def test_high_recall_at_threshold_with_no_false_positives(spark, dimensions):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((1000, dimensions))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:700], 0.9301, rng),
            make_vectors_at_cosine(base[700:], 0.9299, rng),
        ]
    )
    duplicates_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors)
    ).filter("NOT kept")
    duplicate_rows = collect_sorted_rows(
        duplicates_df, "vec_id", "component_id", "n_links"
    )
    assert set(duplicate_rows) <= {(1000 + i, i, 1) for i in range(700)}
    assert len(duplicate_rows) >= 0.93 * 700


def test_dense_cells_are_tiled_without_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(
        np.tile(rng.standard_normal(64), (150, 1)), 0.995, rng
    )
    vectors = np.vstack(
        [cluster, cluster[:20], cluster[:5], rng.standard_normal((50, 64))]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), LatticeSettings(tile_size=40)
    )
    assert collect_sorted_rows(result_df) == [
        (i, 174, 0, i == 0) if i < 175 else (i, 0, i, True) for i in range(225)
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    valid = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [
        (valid, None),
        (valid, None),
        (valid, 2),
        ([*valid, 0.0], 1),
    ]
    rows = [(i, *row) for i, row in enumerate(rows)] + [
        (50, valid, 1),
        (50, valid, 1),
        (None, [1e30, 2e30, 3e30], 1),
    ]
    result_df = find_near_duplicate_vectors(
        create_local_df(spark, rows, COLUMNS).withColumns(
            {"node": F.lit(1), "kept": F.lit(1)}
        )
    )
    assert collect_sorted_rows(result_df) == [
        (None, 2, 50, False),
        *((i, 0, i, True) for i in range(16)),
        *[(50, 2, 50, True)] * 2,
    ]


def test_empty_input_returns_no_links(spark):
    assert find_near_duplicate_vectors(create_local_df(spark, [], COLUMNS)).count() == 0
