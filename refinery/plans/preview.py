"""Preview the merge into gold as a dry run, without writing anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import (
    CHAPTERS,
    GOLD_COLUMNS,
    KEY,
    SANITIZED_COORDINATE_RATIO_COLUMN,
    COORDINATE_RATIO_COLUMN,
)
from refinery.operators.quality import QUARANTINED, has_status
from refinery.plans.gold import project_to_gold
from refinery.plans.refine import (
    RANKING_FIELDS,
    flatten,
    flatten_remaining_fields,
    in_scope,
    add_quality_tags,
    version,
)
from refinery.spec import ProductSpec

_COMPARED_COLUMNS = [name for name in GOLD_COLUMNS if name not in (KEY, "lastloaddate")]
_QUOTIENT_TOLERANCE = 1e-9


def preview_merge(
    bronze: DataFrame, gold: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Return the ``merge_action`` for each chapter that is in gold or would be inserted.

    The action is ``INSERT``, ``UPDATE`` (with ``changed_columns``), ``RESTAMP`` (only the load
    timestamp changes) or ``KEEP``. A kept row becomes stale, and ``keep_reason`` gives the cause:
    the chapter is ``QUARANTINED``, has always been ``OUT_OF_SCOPE``, or is ``NOT_IN_LOG``.
    """
    target_df = gold.select(KEY, F.struct(*_COMPARED_COLUMNS).alias("old"))
    joined_df = _get_merge_candidates(bronze, spec).join(target_df, KEY, "full")
    changed_columns = F.concat_ws(",", *map(_name_if_changed, _COMPARED_COLUMNS))
    is_passing = F.col("standing").eqNullSafe("PASSING")
    is_published = F.col("old").isNotNull()
    action = (
        F.when(~is_passing, "KEEP")
        .when(~is_published, "INSERT")
        .when(changed_columns != "", "UPDATE")
        .otherwise("RESTAMP")
    )
    return (
        joined_df.where(is_passing | is_published)
        .withColumn("merge_action", action)
        .select(
            KEY,
            "merge_action",
            F.when(F.col("merge_action") == "UPDATE", changed_columns).alias(
                "changed_columns"
            ),
            F.when(~is_passing, F.coalesce("standing", F.lit("NOT_IN_LOG"))).alias(
                "keep_reason"
            ),
        )
    )


def _get_merge_candidates(bronze: DataFrame, spec: ProductSpec) -> DataFrame:
    """Return each id in bronze with its status (``standing``) and values to publish (``new``)."""
    # Keep ids that were never in scope, with a null version, so that a single scan is enough.
    latest_df = (
        flatten(bronze, *RANKING_FIELDS, spec=spec)
        .groupBy(KEY)
        .agg(F.max(F.when(in_scope(spec), version())).alias("newest"))
        .select(KEY, "newest.raw_payload")
    )
    status = (
        F.when(F.col("raw_payload").isNull(), "OUT_OF_SCOPE")
        .when(has_status(QUARANTINED), QUARANTINED)
        .otherwise("PASSING")
    )
    tagged_df = add_quality_tags(
        flatten_remaining_fields(latest_df, spec), spec
    ).withColumn("standing", status)
    source_df = project_to_gold(
        tagged_df, F.lit(None), [KEY, "standing", *_COMPARED_COLUMNS]
    )
    return source_df.select(KEY, "standing", F.struct(*_COMPARED_COLUMNS).alias("new"))


def _name_if_changed(name: str) -> Column:
    new, old = F.col("new")[name], F.col("old")[name]
    if name != COORDINATE_RATIO_COLUMN:
        return F.when(~new.eqNullSafe(old), name)
    within_tolerance = F.coalesce(F.abs(new - old) <= _QUOTIENT_TOLERANCE, F.lit(False))
    return F.when(
        ~(within_tolerance | new.eqNullSafe(old)), SANITIZED_COORDINATE_RATIO_COLUMN
    )
