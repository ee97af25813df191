"""Cluster chapters into compact regions with k-means, using Euclidean distance in degrees."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from refinery.chapters import KEY
from refinery.scratch import materialize

# Bounding box of plausible coordinates for California, Oregon and Washington.
LONGITUDE_RANGE = (-125, -114)
LATITUDE_RANGE = (32, 50)

_AXES = ("longitude", "latitude")
# At this resolution, the bounding box has about 20,000 cells.
_CELLS_PER_DEGREE = 10
# Centroids have converged once an update would cut the squared error by less than this fraction.
_TOLERANCE = 0.005

Point = tuple[float, float]


def assign_regions(
    silver: DataFrame, num_regions: int = 12, seed: int = 0
) -> DataFrame:
    """Assign each chapter in the bounding box the ``region_no`` and centroid of its nearest region.

    Centroids are first fitted on a density grid, whose size is bounded regardless of the number of
    chapters. They are then refined on all points until convergence, usually in one iteration.
    The result does not depend on row order or partitioning.
    """
    in_bounds = F.col("longitude").between(*LONGITUDE_RANGE) & F.col(
        "latitude"
    ).between(*LATITUDE_RANGE)
    points = materialize(silver.where(in_bounds).select(KEY, *_AXES)).rows
    centroids = _refine_centroids(
        points, _fit_grid_centroids(points, num_regions, seed), num_regions
    )
    return _with_nearest_centroid(points, centroids).drop("cost")


def _fit_grid_centroids(points: DataFrame, num_regions: int, seed: int) -> list[Point]:
    cell_keys = (F.floor(F.col(axis) * _CELLS_PER_DEGREE) for axis in _AXES)
    cells = points.groupBy(*cell_keys).agg(
        *map(_mean, _AXES), F.count("*").alias("points")
    )
    # A single sorted partition makes the seeded k-means initialisation deterministic.
    grid = materialize(
        cells.select(*_AXES, "points").repartition(1).sortWithinPartitions(*_AXES)
    )
    if grid.row_count <= num_regions:
        return [(cell.longitude, cell.latitude) for cell in grid.rows.collect()]
    vectors = VectorAssembler(inputCols=list(_AXES), outputCol="features").transform(
        grid.rows
    )
    kmeans = KMeans(
        k=num_regions, weightCol="points", seed=seed, tol=0.5 / _CELLS_PER_DEGREE
    )
    return sorted(
        tuple(centroid.tolist()) for centroid in kmeans.fit(vectors).clusterCenters()
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_regions: int
) -> list[Point]:
    """Run Lloyd's algorithm, reseeding missing clusters with the farthest points.

    Each iteration lowers the cost, so centroids can only repeat once rounding alone moves them.
    """
    seen = [[]]
    while centroids not in seen:
        seen.append(centroids)
        clusters = _summarise_regions(points, centroids)
        active_centroids = [centroids[cluster.region_no] for cluster in clusters]
        means = [(cluster.longitude, cluster.latitude) for cluster in clusters]
        outliers = sorted(
            (c.farthest for c in clusters if c.farthest.cost > 0), reverse=True
        )
        reseeded = [
            (point.longitude, point.latitude)
            for point in outliers[: num_regions - len(clusters)]
        ]
        cost_reduction = sum(
            cluster.points * math.dist(centroid, mean) ** 2
            for cluster, centroid, mean in zip(
                clusters, active_centroids, means, strict=True
            )
        )
        if not reseeded and cost_reduction <= _TOLERANCE * sum(
            cluster.cost for cluster in clusters
        ):
            return active_centroids
        centroids = sorted({*means, *reseeded})
    return centroids


def _summarise_regions(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Return the mean, point count, cost and farthest point of each non-empty cluster."""
    summaries = (
        _with_nearest_centroid(points, centroids)
        .groupBy("region_no")
        .agg(
            *map(_mean, _AXES),
            F.count("*").alias("points"),
            F.sum("cost").alias("cost"),
            F.max(F.struct("cost", *_AXES)).alias("farthest"),
        )
    )
    return sorted(summaries.collect())


def _with_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the nearest centroid's ``region_no`` and coordinates, and the squared distance as ``cost``."""
    candidates_sql = ", ".join(
        f"struct(pow(longitude - {x!r}D, 2) + pow(latitude - {y!r}D, 2), {n}, {x!r}D, {y!r}D)"
        for n, (x, y) in enumerate(centroids)
    )
    fields = "cost: double, region_no: int, centre_longitude: double, centre_latitude: double"
    nearest = F.array_min(
        F.expr(f"array({candidates_sql})").cast(f"array<struct<{fields}>>")
    )
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def _mean(axis: str) -> Column:
    """Compute the mean in decimal arithmetic, so it does not depend on summation order."""
    mean = F.avg(F.col(axis).cast("decimal(18, 12)")).cast("double")
    return F.when(F.min(axis) == F.max(axis), F.min(axis)).otherwise(mean).alias(axis)
