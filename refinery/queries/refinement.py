"""Queries that transform bronze into silver and quarantine, step by step and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.history.chapters import VERSION_COLUMNS
from refinery.monitoring.raw_log import count_state_spellings
from refinery.operators import reports
from refinery.plans import refine
from refinery.plans.incremental import load_increment, diff_silver
from refinery.plans.settings import (
    check_state_volumes,
    with_rule_table,
    with_state_settings,
)
from refinery.plans.silver import QualityReport, rebuild_silver
from refinery.queries.trial import (
    CUTOFF,
    LOAD,
    OBJECT_NAME,
    create_product_on_log,
    read_bronze,
    read_stored_chapters,
)
from refinery.scratch import materialize
from refinery.sources.datasets import read_dataset

_LINEAGE_COLUMNS = ("source_url", "run_id", "ingest_date")
_DQ_COLUMNS = ("dq_fail", "dq_warnings", "dq_status")


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each bronze payload into typed columns. Malformed payloads produce nulls."""
    return refine.flatten(read_bronze(spark, data_dir)).select(
        *_LINEAGE_COLUMNS, *CHAPTERS.fields
    )


def normalise_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw state spelling, with its normalised code if the state is in scope."""
    return count_state_spellings(read_bronze(spark, data_dir))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chapter's latest in-scope version, with its row count before deduplication."""
    version_count = F.count("*").alias("version_count")
    latest_df = refine.latest_versions(read_bronze(spark, data_dir), version_count)
    return latest_df.select(
        *CHAPTERS.fields, "state_code", *_LINEAGE_COLUMNS, "version_count"
    )


def quality_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each bronze row with its failures, warnings and status using the built-in rules."""
    tagged_df = refine.add_quality_tags(refine.flatten(read_bronze(spark, data_dir)))
    return tagged_df.select("run_id", KEY, "source_object_id", *_DQ_COLUMNS)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the quality report and return a load's input, reject, warning and pass counts."""
    tagged_df = refine.get_current_chapters(read_bronze(spark, data_dir))
    metrics_df = materialize(tagged_df.agg(*QualityReport.metrics())).rows
    QualityReport(**metrics_df.first().asDict()).log(OBJECT_NAME)
    return metrics_df.drop("volumes")


def status_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chapters by quality status, in ascending status order."""
    return reports.count_by_status(
        refine.get_current_chapters(read_bronze(spark, data_dir))
    )


def state_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the valid chapter count per state. Only California requires a non-zero count."""
    tagged_df = refine.get_current_chapters(read_bronze(spark, data_dir))
    return reports.check_volumes(
        tagged_df, "state_code", CHAPTERS.scope, CHAPTERS.required_states
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and quarantine from the full bronze log and return the silver table."""
    product = create_product_on_log(spark, data_dir)
    rebuild_silver(product, LOAD)
    return product.silver.read()


def bronze_to_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and quarantine from the full bronze log and return the quarantine table."""
    product = create_product_on_log(spark, data_dir)
    rebuild_silver(product, LOAD)
    return product.quarantine.read()


def incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in two increments split at March 2026 and return the second load's changes."""
    product = create_product_on_log(spark, data_dir)
    load_increment(product, LOAD, before=CUTOFF)
    before_df = product.silver.read()
    load_increment(product, LOAD)
    return diff_silver(before_df, product.silver.read()).select(
        KEY, "change_kind", *VERSION_COLUMNS
    )


def refine_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver for the states in the settings table and return their counts and verdicts."""
    settings_df = read_dataset(spark, data_dir, "state_settings")
    product = create_product_on_log(spark, data_dir)
    rebuild_silver(product, LOAD, with_state_settings(settings_df))
    return check_state_volumes(read_stored_chapters(product), settings_df)


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chapter's quality tags using the rules table instead of the built-in rules."""
    spec = with_rule_table(read_dataset(spark, data_dir, "quality_rules"))
    return refine.get_current_chapters(read_bronze(spark, data_dir), spec).select(
        KEY, *_DQ_COLUMNS
    )
