"""Historical queries on chapters and services, reconstructed from the bronze log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from refinery.history import chapters, membership, runs
from refinery.queries.trial import empty_product, read_bronze
from refinery.sources.lakehouse import GOLD
from refinery.sources.tables import write_snapshot

MONTH_STARTS = [datetime(2026, month, 1, tzinfo=UTC) for month in (2, 3, 4)]


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver snapshots as of the start of February, March and April 2026."""
    return chapters.snapshots_as_of(read_bronze(spark, data_dir), MONTH_STARTS)


def chapter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every chapter version with its validity period and return the history table."""
    history_table = empty_product(spark).table(GOLD, "history")
    write_snapshot(
        chapters.build_version_history(read_bronze(spark, data_dir)), history_table
    )
    return history_table.read()


def last_valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chapter's latest valid version, even if a newer version was rejected."""
    return chapters.get_latest_valid_versions(read_bronze(spark, data_dir))


def quarantine_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods chapters spend in quarantine before being fixed at the source."""
    return chapters.find_rejection_periods(read_bronze(spark, data_dir))


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each service's full snapshots into a feed of added, changed and removed chapters."""
    return runs.build_change_feed(read_bronze(spark, data_dir))


def presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous listing periods per service and chapter, to show closures and gaps."""
    return runs.find_listing_periods(read_bronze(spark, data_dir))


def weekly_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return weekly chapter and member totals per state, with their changes."""
    weekly_table = empty_product(spark).table(GOLD, "weekly_membership")
    write_snapshot(membership.weekly_totals(read_bronze(spark, data_dir)), weekly_table)
    return weekly_table.read()
