"""Repair, enrich and link chapters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from refinery.chapters import KEY, TRACKED_COLUMNS
from refinery.curation import identity, masters, places, recovery, values
from refinery.operators.joins import lookup_join
from refinery.plans.refine import get_current_chapters, refine, get_valid_chapters
from refinery.plans.silver import write_silver
from refinery.queries.trial import (
    LOAD,
    empty_product,
    read_bronze,
    read_gold,
    read_stored_chapters,
)
from refinery.sources.datasets import read_dataset
from refinery.sources.lakehouse import GOLD
from refinery.sources.tables import write_snapshot


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual corrections, write silver and quarantine, and read both back."""
    corrections = read_dataset(spark, data_dir, "chapter_corrections")
    chapters = refine(read_bronze(spark, data_dir), LOAD)
    product = empty_product(spark)
    write_silver(values.overlay_corrections(chapters, corrections), product)
    quality_columns = ("status_before", "dq_fail", "dq_warnings", "dq_status")
    return read_stored_chapters(product).select(
        KEY, *TRACKED_COLUMNS, *quality_columns, "correction_count"
    )


def promote_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract additional typed attributes from the raw payloads of valid chapters."""
    chapters = get_valid_chapters(read_bronze(spark, data_dir)).select(
        KEY, "raw_payload"
    )
    return values.with_extra_attributes(chapters).drop("raw_payload")


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected coordinates that have swapped axes or are in Mercator metres."""
    return places.repair_points(get_current_chapters(read_bronze(spark, data_dir)))


def locate_in_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points outside their declared state, and dropped rows located in an in-scope state."""
    settings = read_dataset(spark, data_dir, "state_settings")
    return places.check_state_boundaries(read_bronze(spark, data_dir), settings)


def suggest_state_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a state for each unrecognized spelling, based on other versions of its chapters."""
    return places.suggest_aliases(read_bronze(spark, data_dir))


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cities from the nearest chapter within 5 km."""
    return places.suggest_cities(get_valid_chapters(read_bronze(spark, data_dir)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate chapters: different ids, within 100 m, and near-identical names."""
    return identity.find_probable_duplicates(
        get_valid_chapters(read_bronze(spark, data_dir))
    )


def master_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crosswalk and one master record per duplicate group, and read both back."""
    silver = get_valid_chapters(read_bronze(spark, data_dir))
    product = empty_product(spark)
    master_data = masters.build_master_records(silver, read_gold(spark, data_dir))
    master_table = product.table(GOLD, "master")
    crosswalk_table = product.table(GOLD, "crosswalk")
    write_snapshot(master_data.records.rows, master_table)
    write_snapshot(master_data.crosswalk, crosswalk_table)
    records = replace(master_data.records, rows=master_table.read())
    joined_df = lookup_join(
        crosswalk_table.read(), records, ["master_id"], key_counts="group_size"
    )
    return joined_df.select(KEY, *master_table.read().columns)


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing chapter ids from other records of the same source object."""
    registry = read_dataset(spark, data_dir, "chapter_registry")
    return recovery.recover_ids(read_bronze(spark, data_dir), registry)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that share source objects to detect unstable keys."""
    return identity.cluster_ids_by_source_object(read_bronze(spark, data_dir))


def resolve_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each published chapter to the final successor in its merge chain."""
    registry = read_dataset(spark, data_dir, "chapter_registry")
    return identity.resolve_merged_ids(read_gold(spark, data_dir), registry)
