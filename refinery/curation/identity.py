"""Entity resolution: find ids that refer to the same chapter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.functions.geo import is_non_placeholder_latitude
from refinery.functions.text import normalize_name, is_missing
from refinery.operators.graph import connected_components, resolve_chain_roots
from refinery.operators.joins import lookup_join
from refinery.operators.namesakes import find_similar_neighbours
from refinery.operators.versions import get_latest_per_key
from refinery.plans.refine import flatten
from refinery.scratch import materialize
from refinery.spec import ProductSpec

DUPLICATE_RADIUS_M = 100


def select_named_points(silver_df: DataFrame) -> DataFrame:
    """Select chapters with a name and non-placeholder coordinates, normalizing names for matching."""
    return silver_df.where(
        ~is_missing("chapter_name") & is_non_placeholder_latitude(F.col("latitude"))
    ).select(
        F.col(KEY).alias("id"),
        normalize_name(F.col("chapter_name")).alias("name"),
        "longitude",
        "latitude",
    )


def find_probable_duplicates(
    silver_df: DataFrame, radius_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Return all chapter pairs within ``radius_m`` whose names have an edit distance of at most two.

    Case and surrounding spaces are ignored. Chapters with a missing name or placeholder coordinates
    are excluded.
    """
    pairs_df = find_similar_neighbours(select_named_points(silver_df), radius_m)
    return pairs_df.withColumnsRenamed({"id_a": "chapter_id_a", "id_b": "chapter_id_b"})


def cluster_ids_by_source_object(
    bronze_df: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Cluster ids that are linked, directly or transitively, by having shared a source object.

    Returns one row per id with its ``cluster_id`` (the cluster's lowest id) and ``cluster_size``.
    Edges link each id to its source object's lowest id instead of connecting every pair.
    """
    source_object_key = ["source_url", "source_object_id"]
    records_df = flatten(bronze_df, KEY, "source_object_id", spec=spec).where(
        ~is_missing(KEY)
    )
    id_mappings_df = materialize(
        records_df.select(*source_object_key, KEY).distinct()
    ).rows
    shared_objects_df = (
        id_mappings_df.where(F.col("source_object_id").isNotNull())
        .groupBy(*source_object_key)
        .agg(F.min(KEY).alias("b"), F.count("*").alias("ids"))
        .where("ids > 1")
    )
    edges_df = lookup_join(
        id_mappings_df, materialize(shared_objects_df), source_object_key
    )
    members_df = connected_components(
        edges_df.select(F.col(KEY).alias("a"), "b")
    ).rows.selectExpr(f"node AS {KEY}", "component AS cluster_id")

    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_df = id_mappings_df.select(KEY).distinct().join(members_df, KEY, "left")
    clustered_df = clustered_df.withColumn("cluster_id", F.coalesce("cluster_id", KEY))
    with_sizes_df = lookup_join(
        clustered_df,
        materialize(cluster_sizes_df),
        ["cluster_id"],
        "left",
        count_keys_in=members_df,
    )
    return with_sizes_df.fillna(1, ["cluster_size"]).select(
        KEY, "cluster_id", "cluster_size"
    )


def resolve_merged_ids(gold_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Resolve each published chapter to its ``final_id`` by following the registry's merge chains.

    ``outcome`` is ``SELF`` if it never merged, ``MERGED`` if it did, ``UNKNOWN`` if the registry
    has no entry for the final id, and ``LOOP`` if the chain contains a cycle. Only the most recently
    edited registry row for each id is used.
    """
    records_df = registry_df.select(
        "attrs.chapter_id", "edited_at", "object_id", "attrs.merged_into"
    )
    latest_entries = get_latest_per_key(
        records_df.where(F.col(KEY).isNotNull()), [KEY], ["edited_at", "object_id"]
    )
    latest_entries = materialize(latest_entries.select(KEY, "merged_into"))
    edges_df = latest_entries.rows.where(~is_missing("merged_into"))
    chain_roots_df = resolve_chain_roots(
        edges_df.selectExpr(f"{KEY} AS node", "merged_into AS target")
    ).rows

    is_merged = F.col("node").isNotNull()
    resolved_df = (
        gold_df.select(KEY)
        .join(chain_roots_df, F.col(KEY) == F.col("node"), "left")
        .select(
            KEY,
            F.when(is_merged, F.col("final")).otherwise(F.col(KEY)).alias("final_id"),
            F.when(is_merged, F.col("hops")).otherwise(0).cast("int").alias("hops"),
        )
    )
    # Chapters in a cycle have no final id, so join on their own id to avoid null-key skew.
    known_ids = latest_entries.select(
        F.col(KEY).alias("looked_up"), F.lit(True).alias("known")
    )
    keyed_df = resolved_df.withColumn("looked_up", F.coalesce("final_id", KEY))
    outcome = (
        F.when(F.col("final_id").isNull(), "LOOP")
        .when(F.col("known").isNull(), "UNKNOWN")
        .when(F.col("hops") == 0, "SELF")
        .otherwise("MERGED")
    )
    return lookup_join(keyed_df, known_ids, ["looked_up"], "left").select(
        KEY, outcome.alias("outcome"), "final_id", "hops"
    )
