"""Repair and validate chapter locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, INVALID_COORDINATES, KEY, MISSING_CITY
from refinery.functions.geo import (
    from_mercator,
    is_inside_polygon,
    is_non_placeholder_latitude,
    is_valid_coordinate,
)
from refinery.functions.text import is_missing
from refinery.operators.joins import lookup_join
from refinery.operators.nearest import find_nearest_within_radius
from refinery.operators.quality import has_reason
from refinery.operators.small import collect_small
from refinery.plans.refine import flatten, flag_rejected_rows
from refinery.scratch import materialize
from refinery.spec import ProductSpec

# Values in this range are too large to be degrees but fall within Web Mercator bounds.
_MERCATOR_RANGE_M = (1_000, 20_037_508)


def repair_points(tagged_df: DataFrame) -> DataFrame:
    """Infer the likely location of each chapter rejected for invalid coordinates.

    ``repair_kind`` is ``SWAPPED`` for swapped axes, ``MERCATOR`` for Web Mercator metres, or
    ``NONE``. A repaired chapter that has an id is ``releasable``.
    """
    x, y = F.col("longitude"), F.col("latitude")
    is_swapped = is_valid_coordinate(y, x)
    is_mercator = F.abs(x).between(*_MERCATOR_RANGE_M) & F.abs(y).between(
        *_MERCATOR_RANGE_M
    )
    longitude, latitude = from_mercator(x, y)
    repair_kind = (
        F.when(is_swapped, "SWAPPED").when(is_mercator, "MERCATOR").otherwise("NONE")
    )
    return tagged_df.where(has_reason("dq_fail", INVALID_COORDINATES)).select(
        KEY,
        repair_kind.alias("repair_kind"),
        F.when(is_swapped, y).when(is_mercator, longitude).alias("longitude"),
        F.when(is_swapped, x).when(is_mercator, latitude).alias("latitude"),
        ((repair_kind != "NONE") & ~is_missing(KEY)).alias("releasable"),
    )


def check_state_boundaries(
    bronze_df: DataFrame, settings_df: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Compare each valid row's reported state with the state that contains its coordinates.

    A row with a known state is a ``MATCH`` or ``MISPLACED``. Other rows are ``RECOVERABLE`` if
    located in an in-scope state, and otherwise ``OUT_OF_SCOPE``. Where boundaries overlap, the lowest
    state code is used. Boundaries are inlined in the point-in-polygon expression to avoid a join.
    """
    boundaries = collect_small(settings_df.select("state_code", "outline"), "states")
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    state_match_exprs = (
        F.when(is_inside_polygon(longitude, latitude, polygon), state_code)
        for state_code, polygon in sorted(
            boundaries, key=lambda state: state.state_code
        )
    )
    counts_df = (
        flag_rejected_rows(bronze_df, KEY, spec=spec)
        .where("NOT rejected")
        .groupBy(
            KEY,
            F.col("state_code").alias("stated_code"),
            F.coalesce(*state_match_exprs, F.lit(None).cast("string")).alias(
                "located_code"
            ),
        )
        .agg(F.count("*").alias("row_count"))
    )
    stated_code = F.col("stated_code")
    located_code = F.col("located_code")
    finding = (
        F.when(stated_code == located_code, "MATCH")
        .when(stated_code.isNotNull(), "MISPLACED")
        .when(located_code.isin(*spec.scope), "RECOVERABLE")
        .otherwise("OUT_OF_SCOPE")
    )
    return counts_df.withColumn("finding", finding)


def suggest_aliases(bronze_df: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Suggest a state code for each upper-cased ``spelling`` that the spec does not map.

    Each chapter that used the spelling votes for the state code in its other rows, if unambiguous.
    A code needs ``votes`` from a majority of all chapters that used the spelling. This prevents an
    out-of-scope state from getting an alias because a few chapters reported it by mistake.
    """
    records_df = flatten(bronze_df, KEY, "state", spec=spec).where(
        ~is_missing(KEY) & ~is_missing("state")
    )
    spelling_counts_df = materialize(
        records_df.groupBy(
            KEY, F.upper("state").alias("spelling"), "state_code"
        ).count()
    ).rows
    state_code = F.col("state_code")
    chapter_states_df = spelling_counts_df.groupBy(KEY).agg(
        F.when(F.min(state_code) == F.max(state_code), F.min(state_code)).alias("home")
    )
    vote_counts_df = (
        lookup_join(
            spelling_counts_df.where(state_code.isNull()),
            materialize(chapter_states_df),
            [KEY],
        )
        .groupBy("spelling", "home")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("chapters"))
        .withColumn("votes", F.nvl2("home", "chapters", F.lit(0)))
    )
    has_majority = F.max("votes") > F.sum("chapters") / 2
    return vote_counts_df.groupBy("spelling").agg(
        F.sum("rows").alias("row_count"),
        F.sum("chapters").alias("chapter_count"),
        F.max("votes").alias("votes"),
        F.when(has_majority, F.max_by("home", "votes")).alias("suggested_code"),
    )


def suggest_cities(silver_df: DataFrame, radius_m: int = 5_000) -> DataFrame:
    """Suggest missing cities from the nearest chapter in the same state with a known city.

    The suggestion is null if there is no such chapter within ``radius_m``, or if the chapter
    missing a city has placeholder coordinates.
    """
    is_city_missing = has_reason("dq_warnings", MISSING_CITY).alias("lacks_city")
    location_columns = ("city", "state_code", "longitude", "latitude")
    chapters_df = materialize(
        silver_df.select(F.col(KEY).alias("id"), *location_columns, is_city_missing)
    ).rows
    missing_city_df = chapters_df.where("lacks_city")
    known_city_df = chapters_df.where("NOT lacks_city")
    has_coordinates = is_non_placeholder_latitude(F.col("latitude"))
    nearest_df = find_nearest_within_radius(
        missing_city_df.where(has_coordinates),
        known_city_df.where(has_coordinates),
        ["state_code"],
        radius_m,
        carry=["city"],
    )
    return (
        missing_city_df.select("id")
        .join(nearest_df, "id", "left")
        .select(
            F.col("id").alias(KEY),
            "donor_id",
            F.col("city").alias("suggested_city"),
            "distance_m",
        )
    )
