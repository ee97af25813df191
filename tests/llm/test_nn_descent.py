"""Tests for near-duplicate vector detection, checked against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from refinery.llm import neighbourhoods, nn_descent, queries
from refinery.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_by_key
from tests.support.rows import create_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_deduplicate(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.95, np.arange(len(vectors))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = new_labels
    return {
        n: (adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(vectors))
    }


def collect_dedup_results(result):
    return collect_by_key(result.vectors, "vec_id", "n_links", "component_id", "kept")


def sample_cluster(rng, centre, count, stddev):
    return centre / np.linalg.norm(centre) + rng.normal(0, stddev, (count, len(centre)))


def test_pairs_clusters_and_exact_duplicates_match_brute_force(as_if_large):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 32))
    clusters = [sample_cluster(rng, centre, 2, 0.035) for centre in base_vectors[:40]]
    clusters += [
        sample_cluster(rng, base_vectors[40], 30, 0.03),
        sample_cluster(rng, base_vectors[41], 300, 0.03),
    ]
    clusters += [np.tile(clusters[-1][0], (150, 1)), 3 * base_vectors[42:45]]
    vectors = rng.permutation(np.vstack([base_vectors, *clusters])).astype(np.float32)
    result = find_near_duplicate_vectors(
        create_dataframe(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert collect_dedup_results(result) == brute_force_deduplicate(vectors)
    assert result.recall == 1


def make_two_clusters_with_one_link(cluster_size):
    """Build two clusters 18.6 degrees apart, bridged by one pair within the 18.2-degree threshold."""
    rng = np.random.default_rng(2)
    angles = np.radians([0, 18.6, 0.25, 18.35])
    directions = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)]
    )
    clusters = [
        sample_cluster(rng, centre, cluster_size, 1e-4) for centre in directions[:2]
    ]
    return np.vstack([*clusters, directions[2:]]).astype(np.float32)


def test_single_link_merges_two_large_clusters():
    vectors = make_two_clusters_with_one_link(1500)
    result = find_near_duplicate_vectors(
        create_dataframe(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert result.vectors.where("kept").count() == 1
    assert collect_dedup_results(result) == brute_force_deduplicate(vectors)
    assert result.recall == 1


def test_query_counts_all_links_to_dense_cluster_and_reports_recall(spark, tmp_path):
    rng, axes = np.random.default_rng(4), np.eye(32)
    cluster = sample_cluster(rng, axes[0], 2000, 0.002)
    unit_vectors = cluster / np.linalg.norm(cluster, axis=1, keepdims=True)
    border_points = []
    for axis in axes[1:]:
        candidates = (
            math.cos(angle) * axes[0] + math.sin(angle) * axis
            for angle in np.arange(0.31, 0.34, 1e-4)
        )
        border_points.append(
            next(
                vector
                for vector in candidates
                if np.sum(unit_vectors @ vector >= 0.95) <= 10
            )
        )
    vectors = np.vstack([cluster, border_points]).astype(np.float32)
    create_dataframe(VECTORS_SCHEMA, enumerate(vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.embedding_dedup(spark, str(tmp_path))
    assert collect_by_key(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_deduplicate(vectors)
    assert set(collect_by_key(result_df, "vec_id", "audited_recall").values()) == {1.0}


def test_recall_audit_detects_missing_links_in_dense_cluster(monkeypatch):
    original_fn = nn_descent._crowd_links
    monkeypatch.setattr(
        nn_descent, "_crowd_links", lambda *args: original_fn(*args).where("node < 50")
    )
    vectors = sample_cluster(np.random.default_rng(3), np.ones(16), 100, 0.001).astype(
        np.float32
    )
    df = create_dataframe(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    with pytest.warns(UserWarning, match="of the audited links"):
        assert (
            find_near_duplicate_vectors(
                df, descent=NNDescentConfig(max_seedings=1)
            ).recall
            == 0.5
        )


def test_descent_improves_poor_seeding_and_audit_estimates_recall(monkeypatch):
    monkeypatch.setattr(neighbourhoods, "WINDOW_ROWS", 2)
    monkeypatch.setattr(NNDescentConfig, "orderings", lambda *_: 2)
    rng = np.random.default_rng(1)
    pairs = [
        sample_cluster(rng, centre, 2, 0.025) for centre in rng.normal(size=(600, 64))
    ]
    vectors = np.vstack([sample_cluster(rng, np.ones(64), 24, 0.005), *pairs]).astype(
        np.float32
    )
    df = create_dataframe(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    with pytest.warns(UserWarning, match="of the audited links"):
        result = find_near_duplicate_vectors(
            df, descent=NNDescentConfig(max_seedings=1, min_gain=0.03)
        )

    link_counts = {
        vec_id: row[0] for vec_id, row in collect_dedup_results(result).items()
    }
    # Seeding yields at most 10 candidates per vector, and neighbour lists hold 8 until resized.
    assert min(link_counts[vec_id] for vec_id in range(24)) > 20
    true_link_count = sum(row[0] for row in brute_force_deduplicate(vectors).values())
    assert result.recall == pytest.approx(
        sum(link_counts.values()) / true_link_count, abs=0.02
    )


def test_handles_edge_case_rows():
    invalid_vectors = [
        None,
        [],
        *[[0.0, 0.0]] * 2,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, None),
        (11, [3e38, 1e37]),
        (12, [0.0, 1.0]),
    ]
    df = create_dataframe(
        VECTORS_SCHEMA, [*enumerate(invalid_vectors), *rows, (None, [1.0, 0.0])]
    )
    singletons = {
        vec_id: (0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 12)
    }
    result = find_near_duplicate_vectors(with_conflicting_columns(df))
    assert collect_dedup_results(result) == singletons | {
        10: (1, 10, True),
        11: (1, 10, False),
    }


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_vectors(
        create_dataframe(VECTORS_SCHEMA, [])
    ).vectors.isEmpty()
