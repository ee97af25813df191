"""Exact top-k vector search with one KD-tree per shard.

Each node stores a tight bounding box and splits at the median of its widest dimension. Traversal
is best-first, pruning nodes that cannot beat a query's current kth result. Each query searches one
shard first. Its kth score there is the initial threshold for all other shards, which enables
pruning from the root and keeps lower-scoring results out of the shuffle. Queries are shuffled in
blocks and never broadcast, so there is no limit on their number.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from refinery.llm.vectors import to_matrix, select_valid_vectors, most_common_dimension
from refinery.scratch import store_as_table

# Per-task memory limit for vectors stored as doubles. Queries get a separate budget of this size.
SHARD_BYTES = 32 * 1024 * 1024
LEAF_ROWS = 128

# Shards are not shrunk below this size just to increase parallelism.
_SMALL_SHARD_ROWS = 16_384
_QUERY_BATCH_SIZE = 256


class InnerProduct:
    """Inner product similarity metric."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def best_in_box(
        queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.maximum(queries * low, queries * high).sum(axis=1)


class Euclidean:
    """Negative squared Euclidean distance, so the nearest point scores highest."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.stack([-np.square(points - query).sum(axis=1) for query in queries])

    @staticmethod
    def best_in_box(
        queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return -np.square(queries - queries.clip(low, high)).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


@dataclass(frozen=True)
class KdNode:
    """KD-tree node with row indices, their bounding box, and two children unless it is a leaf."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    halves: tuple[KdNode, ...]

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None
    ) -> KdNode:
        """Build a tree over the given row indices, or all rows by default."""
        rows = np.arange(len(points)) if rows is None else rows
        node_points = points[rows]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(rows) <= leaf_rows:
            return cls(rows, low, high, ())
        median = len(rows) // 2
        halves = np.split(
            rows[np.argpartition(node_points[:, np.argmax(high - low)], median)],
            [median],
        )
        return cls(
            rows,
            low,
            high,
            tuple(cls.build(points, leaf_rows, half) for half in halves),
        )

    def leaves(self) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf."""
        if not self.halves:
            yield self.rows
        for child in self.halves:
            yield from child.leaves()


@dataclass(frozen=True)
class Shard:
    """A partition of the vectors, with their ids and KD-tree index."""

    ids: np.ndarray
    points: np.ndarray
    root: KdNode

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        metric: Metric,
    ) -> pa.Table:
        """Search a batch of queries in a single tree traversal, pruning nodes per query.

        Returns each query's top k points scoring at least its threshold, excluding self-matches.
        """
        sentinel = _min_score(queries.dtype)
        best_scores = np.full((len(queries), k), sentinel)
        best_ids, thresholds = np.zeros((len(queries), k), np.int64), thresholds.copy()
        frontier, tiebreaker = [], count()

        def enqueue(node: KdNode, active: np.ndarray) -> None:
            bounds = metric.best_in_box(queries[active], node.low, node.high)
            if bounds.dtype.kind == "f":
                # Allow for rounding error: bounds and scores are summed in different orders.
                bounds += 1e-9 * np.abs(bounds)
            if (can_improve := bounds >= thresholds[active]).any():
                entry = (node, active[can_improve], bounds[can_improve])
                heapq.heappush(
                    frontier, (-bounds[can_improve].max(), next(tiebreaker), *entry)
                )

        enqueue(self.root, np.arange(len(queries)))
        while frontier:
            _, _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= thresholds[active]]
            for child in node.halves:
                enqueue(child, active)
            if node.halves or not len(active):
                continue
            ids = self.ids[node.rows]
            scores = metric.scores(queries[active], self.points[node.rows])
            scores[
                (scores < thresholds[active, None]) | (ids == query_ids[active, None])
            ] = sentinel
            has_candidates = (scores > sentinel).any(axis=1)
            active = active[has_candidates]
            candidate_scores = np.hstack([best_scores[active], scores[has_candidates]])
            candidate_ids = np.hstack(
                [best_ids[active], np.tile(ids, (len(active), 1))]
            )
            top_indices = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            best_scores[active] = np.take_along_axis(
                candidate_scores, top_indices, axis=1
            )
            best_ids[active] = np.take_along_axis(candidate_ids, top_indices, axis=1)
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])

        is_match = best_scores > sentinel
        match_query_ids = np.repeat(query_ids, is_match.sum(axis=1))
        return pa.table(
            {
                "query_id": match_query_ids,
                "vec_id": best_ids[is_match],
                "score": best_scores[is_match],
            }
        )


def rows_per_shard(num_vectors: int, dimension: int, cores: int) -> int:
    """Return a shard size that targets one shard per core and fits within ``SHARD_BYTES``.

    Every query is sent to every shard, so fewer shards mean less shuffled data.
    """
    target_rows = max(_SMALL_SHARD_ROWS, math.ceil(num_vectors / cores))
    return max(1, min(target_rows, SHARD_BYTES // (8 * (dimension + 1))))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: Metric = InnerProduct,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Self-matches are
    excluded and ties are broken by lowest id. If there are fewer than ``k`` candidates, all are
    returned. Scores are exact longs if both inputs have integer components, and doubles otherwise.

    Rows with a null id are dropped, as are vectors that are null, contain a null or non-finite
    component, or do not match the candidates' most common dimension. Rows are deduplicated by id,
    keeping the vector that sorts first.

    Args:
        shard_rows: Number of vectors, and of queries, per task. Defaults to ``rows_per_shard``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    points = select_valid_vectors(vectors)
    valid_queries = select_valid_vectors(queries)
    dimension = most_common_dimension(points)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shard_rows = shard_rows or rows_per_shard(points.row_count, dimension, cores)
    matches_dimension = F.size("embedding") == dimension
    is_integral = all(
        isinstance(side.rows.schema["embedding"].dataType.elementType, IntegralType)
        for side in (points, valid_queries)
    )
    score_type = "long" if is_integral else "double"
    num_shards = max(1, math.ceil(points.row_count / shard_rows))
    shard_id = F.pmod(F.xxhash64("node"), F.lit(num_shards))
    sharded_points = points.rows.where(matches_dimension).withColumn("shard", shard_id)
    sharded_queries = valid_queries.rows.where(matches_dimension).withColumn(
        "shard", shard_id
    )

    def search_shards(routed_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = max(1, math.ceil(queries_per_shard / shard_rows))
        all_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long"))
        )
        block_id = F.pmod(F.xxhash64("node", "shard"), F.lit(num_blocks))
        point_groups = sharded_points.withColumn("block", all_block_ids).groupBy(
            "shard", "block"
        )
        query_groups = routed_queries.withColumn("block", block_id).groupBy(
            "shard", "block"
        )
        return point_groups.cogroup(query_groups).applyInArrow(
            lambda point_table, query_table: _search_tile(
                point_table, query_table, k, metric, is_integral
            ),
            f"query_id long, vec_id long, score {score_type}",
        )

    initial_queries = sharded_queries.withColumn("floor", F.lit(None).cast(score_type))
    matches = search_shards(initial_queries, valid_queries.row_count / num_shards)
    if num_shards > 1:
        matches = store_as_table(matches).rows
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        thresholds = matches.groupBy(F.col("query_id").alias("node")).agg(kth_score)
        fanout_df = sharded_queries.join(thresholds, "node", "left").withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(num_shards - 1)))
        )
        fanout_df = fanout_df.withColumn(
            "shard", (F.col("shard") + F.col("step")) % num_shards
        )
        matches = matches.unionByName(search_shards(fanout_df, valid_queries.row_count))

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_tile(
    point_table: pa.Table,
    query_table: pa.Table,
    k: int,
    metric: Metric,
    is_integral: bool,
) -> pa.Table:
    score_type = pa.int64() if is_integral else pa.float64()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not point_table.num_rows or not query_table.num_rows:
        return schema.empty_table()
    points, queries = to_matrix(point_table["embedding"]), to_matrix(
        query_table["embedding"]
    )
    dtype = (
        _select_exact_dtype(points, queries) if is_integral else np.dtype(np.float64)
    )
    points, queries = points.astype(dtype), queries.astype(dtype)
    thresholds = (
        query_table["floor"]
        .cast(pa.from_numpy_dtype(dtype))
        .fill_null(_min_score(dtype))
        .to_numpy()
    )

    shard = Shard(
        point_table["node"].to_numpy(), points, KdNode.build(points, LEAF_ROWS)
    )
    query_ids = query_table["node"].to_numpy()
    # Batch nearby queries together, since they tend to visit the same nodes.
    results = (
        shard.search(query_ids[rows], queries[rows], thresholds[rows], k, metric)
        for rows in KdNode.build(queries, _QUERY_BATCH_SIZE).leaves()
    )
    return pa.concat_tables(results).cast(schema)


def _select_exact_dtype(points: np.ndarray, queries: np.ndarray) -> np.dtype:
    """Return float64 (much faster to multiply) if it represents all scores exactly, else int64."""
    abs_bound = sum(
        np.abs(side.astype(np.float64)).max(axis=0) for side in (points, queries)
    )
    if abs_bound @ abs_bound >= 2.0**63:
        raise OverflowError("The scores of these vectors may not fit into 64 bits")
    return np.dtype(np.float64 if abs_bound @ abs_bound < 2.0**53 else np.int64)


def _min_score(dtype: np.dtype) -> float | int:
    return -np.inf if dtype.kind == "f" else -np.iinfo(dtype).max
