"""Predict which chapters are likely to have a version rejected soon."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.functions.calendar import MICROS_PER_DAY, floor_div
from refinery.functions.text import is_missing
from refinery.models.logistic import fit_logistic
from refinery.operators.small import collect_distinct_weeks
from refinery.plans.refine import RANKING_FIELDS, in_scope, flag_rejected_rows, version
from refinery.scratch import materialize
from refinery.spec import ProductSpec

HORIZON_WEEKS = 2
_RECENT_WEEKS = 3
_FEATURES = (
    "was_quarantined",
    "reject_share",
    "recent_share",
    "ever_rejected",
    "rows_per_week",
)


def predict_reject_risk(
    bronze: DataFrame, cutoff: datetime, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Predict each previously seen chapter's ``risk`` of a reject in the two weeks after the cutoff.

    The model is trained on every earlier weekly cutoff whose label was known by ``cutoff``, so no
    future data leaks in. For evaluation, ``was_quarantined`` is the chapter's status at the cutoff
    and ``later_quarantined`` is the actual outcome, or null if it had no rows in the horizon.
    """
    elapsed = F.unix_micros("ingest_date") - F.unix_micros(F.lit(cutoff))
    week = floor_div(elapsed, 7 * MICROS_PER_DAY)
    observed_weeks = collect_distinct_weeks(bronze, week)
    labelled_cutoffs = {
        week_no - lead for week_no in observed_weeks for lead in range(HORIZON_WEEKS)
    }
    train_cutoffs = sorted(
        week_no for week_no in labelled_cutoffs if week_no <= -HORIZON_WEEKS
    )
    weekly_stats = _aggregate_chapter_weeks(bronze.withColumn("week", week), spec)
    examples = materialize(_build_examples(weekly_stats, [0, *train_cutoffs])).rows
    train_examples = examples.where("cutoff < 0 AND later_quarantined IS NOT NULL")
    model = fit_logistic(train_examples, _FEATURES, "later_quarantined")
    return examples.where("cutoff = 0").select(
        KEY, "was_quarantined", "later_quarantined", model.probability().alias("risk")
    )


def _aggregate_chapter_weeks(bronze: DataFrame, spec: ProductSpec) -> DataFrame:
    """Count rows and rejects per chapter and ``week``, with weeks numbered relative to the cutoff."""
    flagged = flag_rejected_rows(
        bronze.where(F.col("week") < HORIZON_WEEKS), *RANKING_FIELDS, spec=spec
    )
    return (
        flagged.where(in_scope(spec) & ~is_missing(KEY))
        .groupBy(KEY, "week")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("rejected").alias("rejects"),
            F.max_by("rejected", version()).alias("ends_rejected"),
        )
    )


def _build_examples(weekly_stats: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Build one row per chapter and ``cutoff`` week: features from before it, the label from after."""
    offset = F.col("week") - F.col("cutoff")
    before_cutoff = offset < 0
    is_recent = offset.between(-_RECENT_WEEKS, -1)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    def reject_rate(condition: Column) -> Column:
        return F.zeroifnull(sum_if("rejects", condition) / sum_if("rows", condition))

    return (
        weekly_stats.repartition(KEY)
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy(KEY, "cutoff")
        .agg(
            F.max_by("ends_rejected", F.when(before_cutoff, F.col("week"))).alias(
                "was_quarantined"
            ),
            reject_rate(before_cutoff).alias("reject_share"),
            reject_rate(is_recent).alias("recent_share"),
            (sum_if("rejects", before_cutoff) > 0).alias("ever_rejected"),
            F.log(F.avg(F.when(before_cutoff, F.col("rows")))).alias("rows_per_week"),
            (sum_if("rejects", offset.between(0, HORIZON_WEEKS - 1)) > 0).alias(
                "later_quarantined"
            ),
        )
        .where(F.col("was_quarantined").isNotNull())
    )
