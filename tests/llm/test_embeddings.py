"""Tests for collision-counting LSH against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from abasto.llm import embeddings
from abasto.llm.embeddings import LshConfig, find_near_duplicate_vectors
from tests.llm.corpus import (
    brute_force_connected_components,
    with_duplicate_and_null_ids,
)
from tests.support import frame, collect_sorted_tuples


def make_embeddings_df(spark, vectors):
    vector_lists = [list(vector) if vector is not None else None for vector in vectors]
    return frame(
        spark, enumerate(vector_lists), "vec_id bigint, embedding array<double>"
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_pairs_with_similarity(
    cosine: float, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    base = normalize_rows(rng.standard_normal((count, 48)))
    noise = rng.standard_normal((count, 48))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_collision_count_equals_projections_within_radius():
    config = LshConfig()
    queries, candidates = map(config.sketches, make_pairs_with_similarity(0.95, 300, 0))
    distances = np.abs(queries[:40, None].astype(int) - candidates[None])
    assert (
        config.collisions(queries[:40], candidates)
        == (distances <= config.reach).sum(axis=2)
    ).all()


def test_collision_threshold_has_high_recall_and_few_false_positives():
    config = LshConfig()
    sketches = map(config.sketches, make_pairs_with_similarity(0.95, 2000, 1))
    is_candidate = config.collisions(*sketches) >= config.least_collisions
    assert is_candidate.diagonal().mean() > 0.985
    assert np.triu(is_candidate, 1).mean() < 0.001


def test_high_recall_at_similarity_threshold_and_no_matches_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_similarity(0.950001, 1500, 2),
            *make_pairs_with_similarity(0.949999, 500, 3),
        ]
    )
    link_counts = np.array(
        collect_sorted_tuples(
            find_near_duplicate_vectors(make_embeddings_df(spark, vectors)),
            "vec_id",
            "n_links",
        )
    )
    assert link_counts[:3000, 1].max() == 1
    assert link_counts[:3000, 1].mean() >= 0.98
    assert not link_counts[3000:, 1].any()


@pytest.mark.parametrize("bucket_rows", [256, 4])
def test_clusters_chains_and_duplicates_match_brute_force(spark, bucket_rows):
    rng = np.random.default_rng(4)
    centroid = rng.standard_normal(24)
    angles = np.radians(np.arange(0, 180, 12))
    vectors = np.vstack(
        [
            centroid
            + rng.standard_normal((150, 24)) * rng.uniform(0.02, 0.35, (150, 1)),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)]
            )[::-1],
            rng.standard_normal((60, 24)),
            np.tile(centroid, (20, 1)),
        ]
    )
    config = LshConfig(recall=1 - 1e-7, bucket_rows=bucket_rows)
    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, vectors), config)
    expected = brute_force_connected_components(
        dict(enumerate(normalize_rows(vectors))), lambda a, b: a @ b >= 0.95
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    row_counts = []
    original_fn = embeddings.tile_findings
    monkeypatch.setattr(
        embeddings,
        "tile_findings",
        lambda *args: row_counts.append(args[1].count()) or original_fn(*args),
    )
    vectors = 1 + 0.01 * np.random.default_rng(5).standard_normal((400, 16))
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), LshConfig(bucket_rows=4)
    )
    assert set(collect_sorted_tuples(result_df, "component_id", "n_links")) == {
        (0, 399)
    }
    assert row_counts == [0]


def test_zero_and_invalid_vectors_have_no_matches(spark, as_if_large):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [3.0, 4.0],
        [3e300, 4e300],
        [3e-300, 4e-300],
        [3.0, 4.0, 0.0],
        [-3.0, -4.0],
    ]
    result_df = find_near_duplicate_vectors(
        with_duplicate_and_null_ids(make_embeddings_df(spark, valid + invalid))
    )
    expected_matches = [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)]
    assert collect_sorted_tuples(result_df) == expected_matches + [
        (n, 0, n, True) for n in range(3, 17)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
