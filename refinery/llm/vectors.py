"""Embedding validation and conversion to NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.scratch import MaterializedFrame, store_as_table


def is_finite(embedding: str = "embedding") -> Column:
    """Return whether a vector is non-null, non-empty and contains only finite values."""
    all_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce((F.size(embedding) > 0) & all_finite, F.lit(False))


def select_valid_vectors(vectors: DataFrame) -> MaterializedFrame:
    """Deduplicate by ``vec_id`` (renamed to ``node``), keeping the minimum finite ``embedding``.

    Null ids and ids with no finite embedding are dropped.
    """
    valid = vectors.select("vec_id", "embedding").where(
        is_finite() & F.col("vec_id").isNotNull()
    )
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("node"))
    return store_as_table(by_id.agg(F.min("embedding").alias("embedding")))


def most_common_dimension(vectors: MaterializedFrame) -> int:
    """Return the most common vector dimension (the largest on a tie), or 1 for empty input."""
    dimension_counts = vectors.rows.groupBy(F.size("embedding").alias("length")).count()
    return (
        dimension_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 1
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like ``to_matrix``, but L2-normalise each row in double precision. Vectors must be non-zero."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
