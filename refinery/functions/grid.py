"""A 3D grid index that provides join keys for spatial proximity joins.

Cells are identified by a hash. A collision only adds candidate pairs and never drops a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.geo import cartesian_m

AXES = ("x", "y", "z")


def with_cartesian(points: DataFrame) -> DataFrame:
    """Add the grid's Cartesian ``AXES`` columns, computed from ``longitude`` and ``latitude``."""
    return points.withColumns(cartesian_m(F.col("longitude"), F.col("latitude")))


def grid_cell(cell_size_m: float) -> Column:
    """Return the id of the grid cell containing the point, for the given cell edge length."""
    return F.xxhash64(*(F.floor(F.col(axis) / cell_size_m) for axis in AXES))


def explode_nearby_cells(
    points: DataFrame, radius_m: float, cell_size_m: float
) -> DataFrame:
    """Explode each point into one row per ``cell`` within ``radius_m`` of it along every axis."""
    for axis in AXES:
        bounds = (
            F.floor((F.col(axis) + offset) / cell_size_m)
            for offset in (-radius_m, radius_m)
        )
        points = points.withColumn(f"_{axis}", F.explode(F.sequence(*bounds)))
    return points.withColumn("cell", F.xxhash64("_x", "_y", "_z")).drop(
        "_x", "_y", "_z"
    )
