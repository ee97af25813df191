"""Exact nearest-neighbour search that stays efficient on densely clustered points.

Points have a unique ``id``, a ``longitude`` and a ``latitude``. Distances are great-circle
distances in whole metres.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from refinery.functions.geo import haversine_distance_m
from refinery.functions.grid import (
    AXES,
    explode_nearby_cells,
    grid_cell,
    with_cartesian,
)
from refinery.operators.joins import lookup_join
from refinery.scratch import MaterializedFrame, materialize

# Each search iteration divides the cell size by this factor.
_GRID_REFINEMENT_FACTOR = 16
# Below this cell size, in metres, a cell is split into its distinct points.
_MIN_CELL_SIZE_M = 1e-3
# Absorbs floating-point error so that a lower bound never exceeds the true distance.
_DISTANCE_TOLERANCE_M = 1e-6


def find_nearest_within_radius(
    queries: DataFrame,
    donors: DataFrame,
    group_by: Sequence[str],
    radius_m: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find the nearest donor within the radius and in the same group for each query point.

    Ties go to the lowest donor id. The result has the query point's ``id``, ``distance_m``,
    ``donor_id`` and the donor's ``carry`` columns. Unmatched query points are omitted.

    To avoid comparing a query point with every nearby donor, it is compared with per-cell
    summaries: the bounding box of the cell's donors and the donor with the lowest id. Only cells
    that could contain a better match are expanded in the next iteration, on a finer grid.
    """
    donors = with_cartesian(donors).withColumn(
        "donor", F.struct(F.col("id").alias("donor_id"), *carry)
    )
    search_radius_m = radius_m + 1
    cell_size = 2.0 * search_radius_m
    active_queries = explode_nearby_cells(
        with_cartesian(queries), search_radius_m, cell_size
    ).select(
        "id", "longitude", "latitude", *AXES, *group_by, F.col("cell").alias("parent")
    )
    results: list[DataFrame] = []
    while True:
        cells = _summarise_child_cells(donors, cell_size, group_by)
        if results:
            cells = cells.join(
                active_queries.select("parent").distinct(), "parent", "semi"
            )
        observation = Observation()
        candidates = _update_nearest_candidates(
            active_queries, materialize(cells), group_by, radius_m
        )
        candidates = candidates.observe(
            observation, F.count_if(F.size("open") > 0).alias("searching")
        )
        result = materialize(candidates)
        results.append(result.rows)
        if not observation.get["searching"]:
            break
        unresolved = result.where(F.size("open") > 0).spread("id")
        active_queries = unresolved.withColumn("parent", F.explode("open")).drop("open")
        cell_size /= _GRID_REFINEMENT_FACTOR

    resolved = functools.reduce(DataFrame.unionByName, results).where(
        F.size("open") == 0
    )
    matched = resolved.where(F.col("best.distance_m") <= radius_m)
    return matched.select("id", "best.distance_m", "best.donor.*")


def _summarise_child_cells(
    donors: DataFrame, cell_size: float, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate donors per cell of the next finer grid, with its ``parent`` at ``cell_size``."""
    point = F.struct("longitude", "latitude")
    is_finest_level = cell_size / _GRID_REFINEMENT_FACTOR < _MIN_CELL_SIZE_M
    point_keys = ["longitude", "latitude"] if is_finest_level else []
    cells = donors.withColumns(
        {
            "parent": grid_cell(cell_size),
            "cell": grid_cell(cell_size / _GRID_REFINEMENT_FACTOR),
        }
    )
    summaries = cells.groupBy("cell", "parent", *group_by, *point_keys).agg(
        F.min(F.struct("donor", "longitude", "latitude")).alias("first"),
        (F.min(point) != F.max(point)).alias("divisible"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    return summaries.drop(*point_keys)


def _update_nearest_candidates(
    active_queries: DataFrame,
    cells: MaterializedFrame,
    group_by: Sequence[str],
    radius_m: int,
) -> DataFrame:
    """Return each query point's ``best`` donor so far and the ``open`` cells left to search."""
    distance = haversine_distance_m(
        F.col("longitude"),
        F.col("latitude"),
        F.col("first.longitude"),
        F.col("first.latitude"),
    )

    def build_match(distance_m: Column) -> Column:
        return F.struct(distance_m.alias("distance_m"), "first.donor")

    best = (
        F.least(build_match(distance), "best")
        if "best" in active_queries.columns
        else build_match(distance)
    )
    candidate_cell = F.when(
        F.col("divisible"),
        F.struct(build_match(F.col("at_least")).alias("hope"), "cell"),
    )
    candidates = (
        lookup_join(active_queries, cells, [*group_by, "parent"])
        .withColumn("at_least", _distance_to_bounding_box())
        .groupBy("id", "longitude", "latitude", *AXES, *group_by)
        .agg(
            F.min(best).alias("best"), F.collect_list(candidate_cell).alias("prospects")
        )
    )

    def can_improve_match(cell: Column) -> Column:
        return (cell["hope"] < F.col("best")) & (cell["hope"]["distance_m"] <= radius_m)

    open_cells = F.array_distinct(F.filter("prospects", can_improve_match)["cell"])
    return candidates.withColumn("open", open_cells).drop("prospects")


def _distance_to_bounding_box() -> Column:
    """Return the distance in whole metres to a cell's bounding box, a lower bound for its donors."""
    squared_distance = F.lit(0.0)
    for axis in AXES:
        coord = F.col(axis)
        low = F.col(f"low_{axis}")
        high = F.col(f"high_{axis}")
        squared_distance += F.pow(F.greatest(low - coord, coord - high, F.lit(0.0)), 2)
    return F.floor(F.sqrt(squared_distance) - _DISTANCE_TOLERANCE_M + 0.5).cast("int")
