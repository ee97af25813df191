"""Consolidate duplicate chapters with different ids into master records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import KEY, TRACKED_COLUMNS, UNKNOWN_CITY
from refinery.curation.identity import DUPLICATE_RADIUS_M, select_named_points
from refinery.operators.graph import connected_components, relabel
from refinery.operators.joins import lookup_join
from refinery.operators.namesakes import find_similar_neighbours
from refinery.plans.refine import version
from refinery.scratch import MaterializedFrame, materialize


@dataclass(frozen=True)
class MasterRecords:
    """Master ``records``, one per ``master_id``, and a ``crosswalk`` mapping each id to its master."""

    records: MaterializedFrame
    crosswalk: DataFrame


def build_master_records(
    silver_df: DataFrame, gold_df: DataFrame, radius_m: int = DUPLICATE_RADIUS_M
) -> MasterRecords:
    """Build one master record per connected component of probable duplicates.

    ``master_id`` is the component's lowest id present in ``gold_df``, which keeps published keys
    stable, falling back to its lowest id overall. Values come from the component's latest row,
    except for the city, which comes from the latest row with a known city.
    """
    chapters_df = materialize(
        silver_df.select(KEY, *TRACKED_COLUMNS, version().alias("version"))
    ).rows
    components = connected_components(
        _build_duplicate_edges(select_named_points(chapters_df), radius_m)
    )
    clustered_df = relabel(
        chapters_df.withColumn("group", F.col(KEY)), "group", components
    )

    has_known_city = ~F.upper("city").isin("", UNKNOWN_CITY)
    consolidated_records = materialize(
        clustered_df.join(
            gold_df.select(KEY, F.col(KEY).alias("published_id")), KEY, "left"
        )
        .groupBy("group")
        .agg(
            F.coalesce(F.min("published_id"), F.min(KEY)).alias("master_id"),
            F.count("*").alias("group_size"),
            F.max_by(F.struct(*TRACKED_COLUMNS), "version").alias("values"),
            F.max_by("city", F.when(has_known_city, F.col("version"))).alias(
                "known_city"
            ),
        )
        .withColumn("values", F.col("values").withField("city", F.col("known_city")))
        .select("group", "master_id", "group_size", "values.*")
    )
    master_id_lookup = consolidated_records.select("group", "master_id", "group_size")
    crosswalk_df = lookup_join(
        clustered_df, master_id_lookup, ["group"], key_counts="group_size"
    )
    master_records = consolidated_records.select(
        "master_id", "group_size", *TRACKED_COLUMNS
    )
    return MasterRecords(master_records, crosswalk_df.select(KEY, "master_id"))


def _build_duplicate_edges(points_df: DataFrame, radius_m: int) -> DataFrame:
    """Build an edge list with the same connected components as the full set of duplicate pairs.

    Chapters with identical names and coordinates link to their lowest id, and only that
    representative is used for fuzzy matching.
    """
    match_columns = ["name", "longitude", "latitude"]
    distinct_points = materialize(
        points_df.groupBy(*match_columns).agg(
            F.min("id").alias("b"), F.count("*").alias("count")
        )
    )
    exact_matches_df = lookup_join(
        points_df,
        distinct_points.where(F.col("count") > 1),
        match_columns,
        key_counts="count",
    )
    fuzzy_matches_df = find_similar_neighbours(
        distinct_points.rows.withColumnRenamed("b", "id"), radius_m
    )
    return exact_matches_df.selectExpr("id AS a", "b").union(
        fuzzy_matches_df.select("id_a", "id_b")
    )
