"""Tests for exact top-k vector search, checked against brute-force scoring."""

from __future__ import annotations

import math
from unittest.mock import Mock

import duckdb
import numpy as np
import pytest

from refinery.llm import queries
from refinery.llm.search import (
    SHARD_BYTES,
    Euclidean,
    InnerProduct,
    KdNode,
    Shard,
    rows_per_shard,
    top_k,
)
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_multiset
from tests.support.rows import create_dataframe


def test_sample_search_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.sql(queries.INNER_PRODUCT_SEARCH_SQL).to_arrow_table()
    assert_same_rows(queries.inner_product_search(spark, str(sample_dir)), expected)


@pytest.mark.parametrize(
    ("metric", "scale"), [(InnerProduct, 1), (Euclidean, 1), (InnerProduct, 10**8 + 1)]
)
def test_top_k_is_exact_across_shards_with_ties(metric, scale):
    vectors = np.random.default_rng(0).integers(-3, 4, size=(900, 4)) * scale
    vectors[::3] = vectors[0]
    expected = {}
    for query_id in range(0, len(vectors), 2):
        distances = np.sum((vectors - vectors[query_id]) ** 2, axis=1)
        scores = (
            -distances if metric is Euclidean else vectors @ vectors[query_id]
        ).tolist()
        neighbours = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:7]
        expected |= {
            (query_id, rank, vec_id, -score): 1
            for rank, (score, vec_id) in enumerate(neighbours, 1)
        }
    df = create_dataframe(
        "vec_id long, embedding array<long>", enumerate(vectors.tolist())
    )
    assert (
        collect_multiset(
            top_k(df, df.where("vec_id % 2 = 0"), 7, metric, shard_rows=300)
        )
        == expected
    )


def test_bounding_boxes_and_min_score_prune_most_leaves():
    points = np.random.default_rng(1).normal(size=(4096, 3))
    shard = Shard(np.arange(len(points)), points, KdNode.build(points, leaf_rows=16))

    def count_scored_leaves(query, min_score):
        metric = Mock(wraps=Euclidean)
        shard.search(
            np.array([-1]), np.array([query]), np.array([min_score]), 5, metric
        )
        return metric.scores.call_count

    assert 0 < count_scored_leaves([0.0, 0.0, 0.0], -math.inf) < 12
    assert count_scored_leaves([9.0, 9.0, 9.0], -1.0) == 0


def test_shard_size_scales_with_table_size_within_memory_limit():
    small, medium, huge = (
        rows_per_shard(num_rows, 64, cores=8) for num_rows in (10**4, 300_000, 10**9)
    )
    assert small < medium == 300_000 / 8 < huge
    for dimension in (1, 64, 4096):
        assert 8 * dimension * rows_per_shard(10**12, dimension, cores=8) <= SHARD_BYTES


def test_handles_edge_case_rows():
    invalid_vectors = [None, [], [1.0, None], [math.nan, 1.0], [1.0, -math.inf], [1.0]]
    valid_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [0.0, 0.0]),
        (12, [-0.5, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    df = with_conflicting_columns(
        create_dataframe("vec_id long, embedding array<double>", rows)
    )
    result_df = top_k(df, df.where("vec_id <= 10"))
    assert collect_multiset(result_df) == {(10, 1, 11, 0.0): 1, (10, 2, 12, -0.5): 1}
    assert top_k(df.limit(0), df).isEmpty()
