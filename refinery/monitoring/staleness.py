"""Detect stale data that is ingested as if it were new.

The latest run takes precedence, so a cached or late-arriving run reverts more recent edits. Quality
rules cannot detect this because each individual row is valid.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, RUN_KEY
from refinery.functions.text import is_missing, parse_epoch_millis
from refinery.history.runs import service_timeline
from refinery.plans.refine import RANKING_FIELDS, newest, flatten_in_scope
from refinery.scratch import materialize
from refinery.spec import ProductSpec

_EDIT_DATE = "attributes.EditDate"


def find_duplicate_snapshots(bronze: DataFrame) -> DataFrame:
    """Find runs whose payloads are identical to those of an earlier run of the same service.

    ``same_as_run_id`` is the most recent matching run. ``repeat_kind`` is ``UNCHANGED`` if that is
    the previous run, and ``ROLLBACK`` if the service delivered different content in between.

    Runs are compared by the sum of their payload hashes, so no payload is parsed or shuffled.
    """
    runs = materialize(
        bronze.groupBy(*RUN_KEY).agg(
            F.min("ingest_date").alias("run_at"),
            F.count("*").alias("row_count"),
            F.sum(F.xxhash64("raw_payload").cast("decimal(28, 0)")).alias("content"),
        )
    )
    timeline = service_timeline(runs)
    content_timeline = replace(timeline, keys=[*timeline.keys, "row_count", "content"])

    def get_previous_match(window: WindowSpec) -> dict[str, Column]:
        return {
            f"same_as_{name}": F.lag(name).over(window) for name in ("run_id", "run_no")
        }

    with_matches = content_timeline.look_around(
        timeline.count_so_far(runs.rows, "run_no"), get_previous_match
    )
    repeat_kind = F.when(F.expr("run_no = same_as_run_no + 1"), "UNCHANGED").otherwise(
        "ROLLBACK"
    )
    return with_matches.where(F.col("same_as_run_id").isNotNull()).select(
        *RUN_KEY,
        "run_at",
        "row_count",
        "same_as_run_id",
        repeat_kind.alias("repeat_kind"),
    )


def find_reverted_edits(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Find chapters whose latest version has an older edit time than another version in the log.

    Only versions of the same source object are compared, because objects that share an id have
    unrelated edit times. ``last_edit_run_id`` is the last run that contained the most recent edit.
    """
    spec_with_edit_date = replace(spec, fields={**spec.fields, "edited_at": _EDIT_DATE})
    versions = (
        flatten_in_scope(bronze, *RANKING_FIELDS, "edited_at", spec=spec_with_edit_date)
        .where(~is_missing(KEY))
        .withColumn("edited_at", parse_epoch_millis(F.col("edited_at")))
    )
    last_edit = F.max(F.struct("edited_at", "ingest_date", "run_id")).alias("last_edit")
    latest_per_object = newest(
        versions, [KEY, "source_object_id", "source_url"], ["edited_at"], last_edit
    )
    latest_per_chapter = newest(latest_per_object, [KEY], ["edited_at", "last_edit"])
    return latest_per_chapter.where("edited_at < last_edit.edited_at").select(
        KEY,
        *RUN_KEY,
        "edited_at",
        F.col("last_edit.edited_at").alias("last_edited_at"),
        F.col("last_edit.run_id").alias("last_edit_run_id"),
    )
