"""Find near-duplicate embeddings by NN-descent (Dong et al., 2011).

A link is an edge whose cosine similarity is at or above the threshold.

1. Deduplicate identical vectors, then sort by random hyperplane hashes to initialise each vector's
   neighbour list.
2. In each iteration, compare every vector's neighbours pairwise (the local join) and keep the top
   candidates. A list saturated with links doubles in capacity. Iterate while new links are found.
3. Vectors that saturate a list at maximum capacity belong to a dense cluster. Every link with an
   endpoint in a dense cluster is counted exactly and merges components, even if it is in no list.
4. Estimate recall by comparing a sample against all vectors. If it is too low, seed another descent
   with new hyperplanes.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from refinery.llm.batches import apply_in_slices, arrays_to_list_array
from refinery.llm.frames import TILE_KEY, assign_tiles
from refinery.llm.neighbourhoods import (
    COUNT_SCHEMA,
    CANDIDATE_SCHEMA,
    PROBE_SCHEMA,
    WINDOW_ROWS,
    CosineComparator,
)
from refinery.llm.vectors import (
    to_unit_vectors,
    select_valid_vectors,
    most_common_dimension,
)
from refinery.operators.graph import connected_components, relabel
from refinery.operators.joins import lookup_join
from refinery.scratch import MaterializedFrame, release, store_as_table

TILE_ROWS = 1024

_CODE_BITS = 48
_AUDIT_BATCH_SIZE = 1024
_TILE_COLUMNS = ("group", "component", "node", "copies", "embedding")


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Args:
        neighbours: Initial neighbour list capacity, which can grow to ``max_neighbours``.
        min_gain: Stop iterating when the fraction of new links is at most this value.
        audit_size: Sample size for the recall audit, applied separately to vectors inside and
            outside dense clusters.
        max_seedings: Maximum number of descents. Warns if recall is still below the target.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    min_gain: float = 1e-4
    target_recall: float = 0.99
    audit_size: int = 2048
    max_seedings: int = 4
    seed: int = 0

    def orderings(self, num_vectors: int, threshold: float) -> int:
        """Return the number of orderings needed to find nearly all links, even isolated pairs."""
        prefix_bits = math.log2(max(2.0, num_vectors / WINDOW_ROWS))
        collision_prob = min(0.9, (1 - math.acos(threshold) / math.pi) ** prefix_bits)
        return math.ceil(
            math.log(max(1e-3, 1 - self.target_recall) / 10)
            / math.log1p(-collision_prob)
        )


@dataclass(frozen=True)
class NearDuplicates:
    """The verdict on each vector, and the share of the audited links that had been found."""

    vectors: DataFrame
    recall: float


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    descent: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicates:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    ``NearDuplicates.vectors`` has one row per ``vec_id`` with ``n_links`` (the number of links to
    other vectors), ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether the vector has that id).

    Vectors never match if they are null or zero, contain a null or non-finite element, or differ
    from the most common dimension. Duplicate ids are reduced to their smallest finite vector. Rows
    with a null id, and all other columns, are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    valid_vectors = select_valid_vectors(embeddings)
    dimension = most_common_dimension(valid_vectors)
    hashed_df = valid_vectors.rows.where(
        (F.size("embedding") == dimension) & F.exists("embedding", lambda x: x != 0)
    ).withColumn(
        "digest", F.array(*(F.xxhash64(F.lit(salt), "embedding") for salt in range(2)))
    )
    points = valid_vectors.derive(
        hashed_df.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
        )
    )
    results, recall = _NeighbourGraph(points, dimension, threshold, descent).build()

    results = results.select("digest", "copies", "n_links", "component")
    digests_df = hashed_df.select("node", "digest")
    linked_df = lookup_join(digests_df, results, ["digest"], key_counts="copies")
    all_nodes_df = (
        embeddings.select(F.col("vec_id").cast("long").alias("node"))
        .dropna()
        .distinct()
    )
    component_id = F.coalesce("component", "node")
    vectors_df = all_nodes_df.join(linked_df, "node", "left").select(
        F.col("node").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("node")).alias("kept"),
    )
    return NearDuplicates(vectors_df, recall)


class _NeighbourGraph:
    """Neighbour lists for the distinct ``points``, materialized after every iteration.

    Each row is one list entry: ``node``, ``neighbour``, ``cosine``, ``found_in`` (the iteration
    that added it) and ``last`` (whether it is the final entry of a full list).
    """

    def __init__(
        self,
        points: MaterializedFrame,
        dimension: int,
        threshold: float,
        descent: NNDescentConfig,
    ) -> None:
        self._points = points
        self._dimension = dimension
        self._descent = descent
        self._comparer = CosineComparator(threshold, descent.max_neighbours)
        self._is_link = F.col("cosine") >= threshold
        self._passes = 0
        self._lists: MaterializedFrame | None = None
        self._seedings: list[MaterializedFrame] = []

    def build(self) -> tuple[MaterializedFrame, float]:
        """Rerun NN-descent until ``target_recall`` or ``max_seedings``; return results and recall."""
        for attempt in count(1):
            self._seed(attempt)
            while (
                self._absorb(self._neighbours_of_neighbours()) > self._descent.min_gain
            ):
                pass
            results = self._verdicts()
            if (recall := self._audit(results)) >= self._descent.target_recall:
                break
            if attempt >= self._descent.max_seedings:
                warnings.warn(
                    f"Found only {recall:.1%} of the audited links", stacklevel=3
                )
                break
            release(results)
        release(self._points, self._lists, *self._seedings)
        return results, recall

    def _verdicts(self) -> MaterializedFrame:
        """Return points that have duplicates, with ``n_links``, ``component`` and ``found`` count."""
        edges_df = self._lists.rows.where(self._is_link).select("node", "neighbour")
        all_edges_df = edges_df
        for candidates in self._seedings:
            all_edges_df = all_edges_df.union(
                candidates.rows.where("cosine IS NULL").select("node", "neighbour")
            )
        labels = connected_components(all_edges_df.toDF("a", "b"), self._lists)
        unlabelled_df = self._points.rows.withColumn("component", F.col("node"))
        saturated_df = self._saturated().withColumn("crowded", F.lit(True))
        labelled_points = self._points.derive(
            relabel(unlabelled_df, "component", labels)
            .join(saturated_df, "node", "left")
            .fillna({"crowded": False})
        )
        points_df = labelled_points.rows

        # Count a link for both endpoints if either lists it. Dense clusters are counted separately.
        symmetric_df = edges_df.union(edges_df.select("neighbour", "node")).join(
            saturated_df, "node", "anti"
        )
        weights_df = points_df.where("NOT crowded").selectExpr(
            "node AS neighbour", "copies AS links"
        )
        symmetric_df = symmetric_df.join(weights_df, "neighbour").distinct()
        links_df = symmetric_df.selectExpr("node", "links", "1L AS found")
        to_release = [labels, labelled_points]
        if not points_df.where("crowded").isEmpty():
            counts = _crowd_links(labelled_points, self._comparer)
            links_df = links_df.union(counts.rows.select(*links_df.columns))
            component_edges_df = counts.rows.selectExpr("component AS a", "group AS b")
            merged_labels = connected_components(component_edges_df, counts)
            points_df = relabel(points_df, "component", merged_labels)
            to_release += [counts, merged_labels]

        totals_df = links_df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("links", "found"))
        )
        results = self._points.derive(
            points_df.join(totals_df, "node", "left")
            .withColumn("n_links", F.expr("nvl(links, 0) + copies - 1"))
            .select("node", "digest", "copies", "component", "n_links", "found")
            .where("n_links > 0")
        )
        release(*to_release)
        return results

    def _seed(self, attempt: int) -> None:
        """Seed the neighbour lists with nearby points from several random hyperplane orderings."""
        num_orderings = self._descent.orderings(
            self._points.row_count, self._comparer.threshold
        )
        seed = (self._descent.seed, attempt)
        shape = (self._dimension, _CODE_BITS)

        def compute_hash_codes(embeddings: pa.Array) -> pa.Array:
            rng = np.random.default_rng(seed)
            vectors = to_unit_vectors(embeddings)
            sign_bits = (
                vectors @ rng.standard_normal(shape) > 0 for _ in range(num_orderings)
            )
            bit_weights = 1 << np.arange(_CODE_BITS)
            return arrays_to_list_array(
                np.column_stack([bits @ bit_weights for bits in sign_bits])
            )

        hash_codes = apply_in_slices(
            compute_hash_codes, F.col("embedding"), "array<long>"
        )
        hashed_points = store_as_table(
            self._points.rows.withColumn("codes", hash_codes)
        )
        sort_keys = ("ordering", "code", F.xxhash64("node", "ordering"))
        exploded_df = hashed_points.rows.select(
            "node", "embedding", F.posexplode("codes").alias(*sort_keys[:2])
        )
        sorted_df = exploded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        candidates = hashed_points.derive(
            sorted_df.mapInArrow(self._comparer.along_runs, CANDIDATE_SCHEMA)
        )
        self._seedings.append(candidates)
        release(hashed_points)
        self._absorb(candidates.rows.where("cosine IS NOT NULL"))

    def _neighbours_of_neighbours(self) -> DataFrame:
        """Generate candidates from a sample of each pivot's forward and reverse neighbours.

        The sample size is twice the length of the pivot's list. Saturated points are excluded
        because all of their links are counted separately.
        """
        entries_df = self._lists.rows.withColumn(
            "fresh", F.col("found_in") == self._passes
        )
        symmetric_df = entries_df.selectExpr(
            "node AS pivot", "neighbour AS node", "fresh", "1 AS own"
        )
        symmetric_df = symmetric_df.union(
            entries_df.selectExpr("neighbour", "node", "fresh", "0")
        )
        deduplicated_df = symmetric_df.groupBy("pivot", "node").agg(
            F.max("fresh").alias("fresh"), F.max("own").alias("own")
        )
        pivot_window = Window.partitionBy("pivot")
        sample_window = pivot_window.orderBy(
            F.asc_nulls_first("crowded"),
            F.desc("fresh"),
            F.xxhash64("pivot", "node", F.lit(self._passes)),
        )
        list_length = F.greatest(
            F.sum("own").over(pivot_window), F.lit(self._descent.neighbours)
        )
        sampled_df = (
            deduplicated_df.join(
                self._saturated().withColumn("crowded", F.lit(True)), "node", "left"
            )
            .withColumns(
                {"draw": F.row_number().over(sample_window), "length": list_length}
            )
            .where("crowded IS NULL AND draw <= 2 * length")
        )
        min_cosines_df = entries_df.where("last").selectExpr("node", "cosine AS floor")
        members_df = self._points.rows.join(min_cosines_df, "node", "left").fillna(
            {"floor": -2.0}
        )
        neighbourhoods_df = (
            sampled_df.join(members_df, "node")
            .groupBy("pivot")
            .agg(
                F.collect_list(F.struct("node", "fresh", "floor", "embedding")).alias(
                    "members"
                )
            )
            .where(F.exists("members", lambda member: member.fresh))
        )
        return neighbourhoods_df.mapInArrow(
            self._comparer.around_pivots, CANDIDATE_SCHEMA
        )

    def _absorb(self, candidates_df: DataFrame) -> float:
        """Merge candidates into the lists; return the fraction of new links outside dense clusters."""
        self._passes += 1
        entries_df = candidates_df.withColumn("found_in", F.lit(self._passes))
        if self._lists:
            entries_df = entries_df.unionByName(self._lists.rows.drop("last"))
        min_length = self._descent.neighbours
        max_length = self._descent.max_neighbours
        node_window = Window.partitionBy("node")
        doublings = F.ceil(
            F.log2(F.greatest((F.col("links") + 1) / min_length, F.lit(1)))
        )
        ranked_df = (
            entries_df.groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"), F.min("found_in").alias("found_in"))
            .withColumn(
                "rank",
                F.row_number().over(node_window.orderBy(F.desc("cosine"), "neighbour")),
            )
            .where(F.col("rank") <= max_length)
            .withColumn("links", F.count_if(self._is_link).over(node_window))
            .withColumn(
                "length",
                F.least(min_length * F.pow(F.lit(2), doublings), F.lit(max_length)),
            )
            .where("rank <= length")
        )
        is_unsaturated_link = self._is_link & (F.col("links") < max_length)
        metrics = Observation()
        observed_df = ranked_df.observe(
            metrics,
            F.count_if(is_unsaturated_link).alias("links"),
            F.count_if(is_unsaturated_link & (F.col("found_in") == self._passes)).alias(
                "new"
            ),
        )
        lists_df = observed_df.withColumn("last", F.expr("rank = length")).drop(
            "rank", "links", "length"
        )
        previous_lists, self._lists = self._lists, self._points.derive(lists_df)
        if previous_lists:
            release(previous_lists)
        return metrics.get["new"] / max(1, metrics.get["links"])

    def _audit(self, results: MaterializedFrame) -> float:
        """Estimate link recall by brute-force comparison of a sample against all points.

        Saturated and unsaturated points are sampled separately, and the lower recall is returned.
        Otherwise the many links in a dense cluster would mask missed links elsewhere.
        """
        points_df = self._points.rows.join(
            results.rows.select("node", "found"), "node", "left"
        )
        saturated_df, unsaturated_df = (
            points_df.join(self._saturated(), "node", join_type)
            .orderBy(F.xxhash64("node", F.lit(self._passes)))
            .limit(self._descent.audit_size)
            .selectExpr(
                "node",
                "embedding",
                "nvl(found, 0) AS found",
                f"{is_saturated} AS crowded",
            )
            for join_type, is_saturated in (("semi", True), ("anti", False))
        )
        sample = saturated_df.union(unsaturated_df).toArrow()
        if not sample.num_rows:
            return 1.0
        query_nodes = sample["node"].to_numpy()
        query_vectors = to_unit_vectors(sample["embedding"])
        match_counts = sample["found"].to_numpy()
        is_saturated = sample["crowded"].to_numpy()
        threshold = self._comparer.threshold

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                    chunk = batch.slice(start, _AUDIT_BATCH_SIZE)
                    is_similar = (
                        to_unit_vectors(chunk["embedding"]) @ query_vectors.T
                        >= threshold
                    )
                    not_self = chunk["node"].to_numpy()[:, None] != query_nodes
                    link_counts = np.count_nonzero(is_similar & not_self, axis=0)
                    yield pa.record_batch(
                        {
                            "inside": [link_counts[is_saturated].sum()],
                            "outside": [link_counts[~is_saturated].sum()],
                        }
                    )

        all_points_df = self._points.rows.select("node", "embedding")
        totals_df = (
            all_points_df.mapInArrow(count_links, "inside long, outside long")
            .groupBy()
            .sum()
        )
        return min(
            match_counts[mask].sum().item() / true_links if true_links else 1.0
            for mask, true_links in zip(
                (is_saturated, ~is_saturated), totals_df.first(), strict=True
            )
        )

    def _saturated(self) -> DataFrame:
        return self._lists.rows.where(F.col("last") & self._is_link).select("node")


def _crowd_links(
    points: MaterializedFrame, comparer: CosineComparator
) -> MaterializedFrame:
    """Compute partial link counts by ``node``, ``component`` and target dense cluster (``group``).

    A dense cluster consists of the saturated points of one component. Its core points are all
    linked to each other by the triangle inequality, so only its border (non-core) points and probes
    from outside are compared against it, in tiles.
    """
    members_df = points.rows.where("crowded").withColumn("group", F.col("component"))
    centroids = points.derive(_compute_centroids(members_df))
    norm_product = F.sqrt(_dot("embedding", "embedding")) * F.sqrt(
        _dot("centre", "centre")
    )
    cosine = F.try_divide(_dot("embedding", "centre"), norm_product)
    # Core points lie within half the threshold angle of the centroid.
    min_core_cosine = math.cos(math.acos(comparer.threshold) / 2) + 1e-9
    scored_members = points.derive(
        lookup_join(members_df, centroids, ["group"])
        .withColumn("cosine", F.coalesce(F.nanvl(cosine, F.lit(-1.0)), F.lit(-1.0)))
        .withColumn("core", F.col("cosine") > min_core_cosine)
        .select(*_TILE_COLUMNS, "cosine", "core")
    )
    bounds_df = scored_members.rows.groupBy("group").agg(F.min("cosine").alias("rim"))
    balls = centroids.derive(centroids.rows.join(bounds_df, "group"))
    probes = _assign_probe_groups(points, balls, comparer)

    core_df = scored_members.rows.where("core")
    core_sizes = points.derive(
        core_df.groupBy("group").agg(
            F.sum("copies").alias("total"), F.count("*").alias("size")
        )
    )
    core_counts_df = lookup_join(core_df, core_sizes, ["group"]).selectExpr(
        "group", "component", "node", "total - copies AS links", "size - 1 AS found"
    )
    border_df = scored_members.rows.where("NOT core").selectExpr(
        *_TILE_COLUMNS, "false AS visiting"
    )
    queries_df = border_df.union(
        probes.rows.selectExpr(*_TILE_COLUMNS, "true AS visiting")
    )
    tile_counts_df = _compare_in_tiles(
        queries_df, scored_members.rows, comparer.count_links, COUNT_SCHEMA, points
    )
    counts = store_as_table(core_counts_df.union(tile_counts_df))
    release(centroids, scored_members, balls, probes, core_sizes)
    return counts


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each ``group``'s mean as ``centre``, using an arbitrary direction if it is zero."""
    mean_vector = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    centroid_expr = (
        "if(exists(mean, x -> x != 0), mean, transform(mean, x -> 1D)) AS centre"
    )
    return (
        members.select("group", F.posexplode("embedding"))
        .groupBy("group", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("group")
        .agg(mean_vector.alias("mean"))
        .selectExpr("group", centroid_expr)
    )


def _assign_probe_groups(
    points: MaterializedFrame, balls: MaterializedFrame, comparer: CosineComparator
) -> MaterializedFrame:
    """Return one row per point and external dense cluster (``group``) that it could link to.

    For any two clusters, only one probes the other, so no pair is compared twice.
    """
    all_points_df = points.rows.selectExpr("0 AS group", "node", "embedding")
    clusters_df = balls.rows.selectExpr("0 AS group", "group AS node", "centre", "rim")
    assignments_df = _compare_in_tiles(
        all_points_df, clusters_df, comparer.within_reach, PROBE_SCHEMA, points
    )
    probes_df = assignments_df.join(points.rows, "node").where(
        "NOT crowded OR component > group"
    )
    return points.derive(probes_df.select(*_TILE_COLUMNS))


def _compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    source: MaterializedFrame,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each left/right ``node`` pair in a ``group`` once."""
    left, right = assign_tiles(left, right, F.lit(1), TILE_ROWS, source)
    # Spark cannot cogroup two views of the same table unless one side's columns are re-aliased.
    tiles = (
        left.toDF(*left.columns).groupBy(*TILE_KEY).cogroup(right.groupBy(*TILE_KEY))
    )
    return tiles.applyInArrow(lambda a, b: compare(a, b), output_schema)


def _dot(one: str, other: str) -> Column:
    products = F.zip_with(one, other, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
