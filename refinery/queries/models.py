"""Queries that run models trained on the bronze log and manual review labels."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from refinery.models.anomalies import flag_unusual_runs
from refinery.models.matcher import score_pairs
from refinery.models.regions import assign_regions
from refinery.models.risk import predict_reject_risk
from refinery.plans.refine import get_valid_chapters
from refinery.queries.trial import CUTOFF, read_bronze
from refinery.sources.datasets import read_dataset

RISK_CUTOFF = datetime(2026, 3, 16, tzinfo=UTC)


def chapter_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chapters into twelve compact regions, a finer grouping than states."""
    return assign_regions(get_valid_chapters(read_bronze(spark, data_dir)))


def quarantine_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each chapter's probability of a reject in the two weeks after 16 March 2026."""
    return predict_reject_risk(read_bronze(spark, data_dir), RISK_CUTOFF)


def duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new or undecided pairs as duplicates, training on reviews from before March 2026."""
    reviews_df = read_dataset(spark, data_dir, "duplicate_reviews")
    return score_pairs(
        get_valid_chapters(read_bronze(spark, data_dir)), reviews_df, CUTOFF
    )


def unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run for anomalies against its service's baseline volume, churn and quality mix."""
    return flag_unusual_runs(read_bronze(spark, data_dir))
