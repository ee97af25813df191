"""Monitoring reports for the source services, the bronze log and the data product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.chapters import KEY
from refinery.monitoring import drift, estimates, product, raw_log, services, staleness
from refinery.operators.merge import upsert
from refinery.operators.ranking import stratified_sample
from refinery.plans.gold import project_to_gold
from refinery.plans.refine import get_current_chapters, get_valid_chapters
from refinery.queries.trial import LOAD, empty_product, read_bronze, read_gold
from refinery.scratch import materialize
from refinery.sources.datasets import read_dataset
from refinery.sources.lakehouse import GOLD
from refinery.sources.tables import write_snapshot


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's reject rate with that of the service's previous run."""
    return services.score_runs(read_bronze(spark, data_dir))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's volume per state for missing required states and sudden drops."""
    return services.check_run_volumes(read_bronze(spark, data_dir))


def service_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report services that are stale, never sent data, or send data without being configured."""
    configured_df = read_dataset(spark, data_dir, "feature_services")
    return services.check_freshness(read_bronze(spark, data_dir), configured_df)


def repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that duplicate an earlier run, distinguishing rollbacks from unchanged data."""
    return staleness.find_duplicate_snapshots(read_bronze(spark, data_dir))


def reverted_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chapters whose latest edit was reverted by a later run with older content."""
    return staleness.find_reverted_edits(read_bronze(spark, data_dir))


def row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by day and outcome, including rows dropped without being quarantined."""
    return raw_log.count_daily_row_outcomes(read_bronze(spark, data_dir))


def keyless_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-scope bronze rows that have no chapter id."""
    return raw_log.find_rows_without_id(read_bronze(spark, data_dir)).select(
        "source_url",
        "run_id",
        "ingest_date",
        KEY,
        "source_object_id",
        "chapter_name",
        "state_code",
        "dq_fail",
        "dq_warnings",
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within a run, distinguishing harmless duplicates from conflicts."""
    return raw_log.find_duplicate_keys(read_bronze(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types the services send, and when each appeared."""
    return drift.profile_payload_fields(read_bronze(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding and placeholders in each text field across all of bronze."""
    return raw_log.profile_text_fields(read_bronze(spark, data_dir))


def reason_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current failures and warnings by reason and state, with totals."""
    return product.count_reasons_by_state(
        get_current_chapters(read_bronze(spark, data_dir))
    )


def chapter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chapters gold would hold after publishing, by city and state, with subtotals."""
    columns = [KEY, "city", "state_code", "dq_status"]
    updates_df = project_to_gold(
        get_valid_chapters(read_bronze(spark, data_dir)), LOAD.at, columns
    )
    gold_df = upsert(
        read_gold(spark, data_dir).select(*columns), materialize(updates_df).rows, [KEY]
    )
    return product.count_chapters_by_location(gold_df)


def reconcile_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against the registry to find missing, extra and outdated chapters."""
    registry_df = read_dataset(spark, data_dir, "chapter_registry")
    return product.reconcile(
        get_valid_chapters(read_bronze(spark, data_dir)), registry_df
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% sample of chapters per state and status for manual review."""
    strata = ["state_code", "dq_status"]
    chapters_df = get_current_chapters(read_bronze(spark, data_dir)).select(
        KEY, "run_id", *strata
    )
    return stratified_sample(chapters_df, strata, KEY, one_in=20, seed=42)


def approx_distinct_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per state and week, then estimate distinct chapter counts from them."""
    sketch_table = empty_product(spark).table(GOLD, "weekly_sketches")
    write_snapshot(
        estimates.weekly_sketches(read_bronze(spark, data_dir)), sketch_table
    )
    return estimates.estimate_distinct_chapters(sketch_table.read())


def approx_coordinate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinate quantiles per state, for setting bounds tighter than the global range."""
    return estimates.estimate_coordinate_quantiles(read_bronze(spark, data_dir))


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter default ids that would cause many chapters to be deduplicated into one."""
    return estimates.find_heavy_hitter_ids(read_bronze(spark, data_dir))
