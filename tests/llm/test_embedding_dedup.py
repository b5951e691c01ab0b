import math
from collections import Counter

import numpy as np
import pytest

from bandwatch.llm import embedding_dedup
from bandwatch.llm.embedding_dedup import (
    CrossPolytope,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )


def make_single_label_df(spark, vectors: np.ndarray):
    return make_vectors_df(
        spark, ((i, vector, 0) for i, vector in enumerate(vectors.tolist()))
    )


def generate_pairs_with_cosine(
    cosine: float, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    bases = np.linalg.qr(np.random.default_rng(seed).standard_normal((count, 64, 2)))[0]
    return (
        bases[..., 0],
        cosine * bases[..., 0] + math.sqrt(1 - cosine**2) * bases[..., 1],
    )


def test_hadamard_transform_is_orthogonal_up_to_scale():
    matrix = hadamard_transform(np.eye(16))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 16 * np.eye(16)).all()


@pytest.mark.parametrize("count", [100, 10**9])
def test_planned_lsh_tables_meet_target_recall_at_any_scale(count):
    lsh = CrossPolytope.planned(count, 64, 0.93, 0.99)
    left_keys, right_keys = map(lsh.keys, generate_pairs_with_cosine(0.93, 400, seed=5))
    assert (left_keys[..., :1] == right_keys).any(axis=(1, 2)).mean() >= 0.97


def test_links_pairs_just_above_threshold_but_not_below(spark):
    vectors = np.concatenate(
        [
            *generate_pairs_with_cosine(0.9301, 400, seed=1),
            *generate_pairs_with_cosine(0.9299, 400, seed=2),
        ]
    )
    result_df = find_near_duplicate_vectors(make_single_label_df(spark, vectors))
    n_links = [row.n_links for row in sorted(result_df.collect())]
    assert (
        np.mean(n_links[:800]) >= 0.97 and max(n_links) == 1 and not any(n_links[800:])
    )


@pytest.mark.parametrize("block_vectors", [512, 16])
def test_dense_clusters_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(block_vectors)
    vectors = rng.standard_normal((3, 48))[rng.integers(3, size=300)]
    vectors += rng.standard_normal(vectors.shape) * rng.choice(
        [0, 0.1, 0.3, 0.5], (300, 1)
    )
    labels = rng.integers(2, size=300)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        range(300), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_vectors_df(
        spark, zip(range(300), vectors.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, recall=0.999999, block_vectors=block_vectors
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(300)
    ]
    assert sorted(result_df.collect()) == expected


def test_large_near_duplicate_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    captured_tiles = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[0]

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    vectors = 1 + 0.1 * np.random.default_rng(0).standard_normal((3_000, 64))
    result_df = find_near_duplicate_vectors(make_single_label_df(spark, vectors))
    assert sorted(result_df.collect()) == [(i, 2_999, 0, i == 0) for i in range(3_000)]
    assert captured_tiles[0].isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (1, [1.0, 0.0], 1),
            (1, [1.0, 0.0], 1),
            (2, [1e300, 1e290], 1),
            (3, [1.0, 0.0], 2),
        ],
        *[(4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)],
        (None, [1.0, 0.0], 1),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(make_vectors_df(spark, rows))
    ).collect()
    singletons = [(i, 0, i, True) for i in (*range(10, 22), 3, 4, 5, 6, None)]
    assert Counter(result) == Counter(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), *singletons]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
