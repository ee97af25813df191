"""Column expressions for points given as longitude and latitude in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth's mean radius, and the equatorial radius used by Web Mercator.
EARTH_RADIUS_M = 6_371_000
MERCATOR_RADIUS_M = 6_378_137


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check that longitude is in [-180, 180] and latitude in [-90, 90]. False for null or NaN."""
    return F.coalesce(
        longitude.between(-180, 180) & latitude.between(-90, 90), F.lit(False)
    )


def is_non_placeholder_latitude(latitude: Column) -> Column:
    """Check that latitude is not 0, 90 or -90, which services use for unknown locations."""
    return ~latitude.isin(0.0, 90.0, -90.0)


def haversine_distance_m(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance between two points, rounded to the nearest metre."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    distance_m = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.floor(distance_m + 0.5).cast("int")


def cartesian_m(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres.

    A grid over these coordinates needs no special handling for the poles or the antimeridian, and
    the Euclidean distance between two points never exceeds their great-circle distance.
    """
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    axis_distance_m = EARTH_RADIUS_M * F.cos(lat_rad)
    return {
        "x": axis_distance_m * F.cos(lon_rad),
        "y": axis_distance_m * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def from_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert Web Mercator coordinates in metres to longitude and latitude."""
    return F.degrees(x / MERCATOR_RADIUS_M), F.degrees(
        F.atan(F.sinh(y / MERCATOR_RADIUS_M))
    )


def is_inside_polygon(
    longitude: Column,
    latitude: Column,
    vertices: Sequence[Sequence[float | None] | None] | None,
) -> Column:
    """Check whether a planar polygon contains the point, using ray casting (even-odd rule).

    Always false if the polygon has fewer than three vertices, or any null or non-finite vertex.
    """
    if not vertices or len(vertices) < 3 or not all(map(_is_finite_point, vertices)):
        return F.lit(False)
    xs, ys = zip(*vertices)
    edges = F.expr(
        "array({})".format(
            ", ".join(
                f"struct({x1!r}D AS x1, {y1!r}D AS y1, {x2!r}D AS x2, {y2!r}D AS y2)"
                for (x1, y1), (x2, y2) in zip(vertices, [*vertices[1:], vertices[0]])
            )
        )
    )

    def intersects_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        spans_lat = (y1 > latitude) != (y2 > latitude)
        return spans_lat & (
            longitude < x1 + F.try_divide((x2 - x1) * (latitude - y1), y2 - y1)
        )

    in_bbox = longitude.between(min(xs), max(xs)) & latitude.between(min(ys), max(ys))
    return F.when(in_bbox, F.size(F.filter(edges, intersects_ray)) % 2 == 1).otherwise(
        False
    )


def _is_finite_point(corner: Sequence[float | None] | None) -> bool:
    return corner is not None and all(
        coord is not None and math.isfinite(coord) for coord in corner
    )
