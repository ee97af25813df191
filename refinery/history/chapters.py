"""Version history and point-in-time snapshots of chapters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, TRACKED_COLUMNS
from refinery.functions.calendar import MICROS_PER_HOUR, floor_div
from refinery.functions.text import is_missing
from refinery.operators.joins import lookup_join
from refinery.operators.quality import QUARANTINED, has_status, filter_passing_rows
from refinery.operators.timeline import Timeline
from refinery.plans.refine import (
    RANKING_FIELDS,
    in_scope,
    latest_versions,
    newest,
    flatten_in_scope,
    flag_rejected_rows,
    add_quality_tags,
    version,
)
from refinery.scratch import materialize
from refinery.spec import ProductSpec

# Output columns that describe a chapter version.
VERSION_COLUMNS = (*TRACKED_COLUMNS, "run_id", "ingest_date", "dq_status")


def build_version_history(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Build an SCD Type 2 table of all chapter versions and their validity periods.

    A version starts whenever a tracked value differs from the previous observation, and is valid
    until the next version starts. Rejected observations are included.
    """
    versions = _group_consecutive_observations(
        flatten_in_scope(bronze, spec=spec),
        TRACKED_COLUMNS,
        _build_observation_timeline(bronze),
    )
    return versions.select(
        KEY,
        F.col("streak_no").cast("int").alias("version_no"),
        "values.*",
        F.col("started_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
        "sighting_count",
    )


def find_rejection_periods(
    bronze: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Find each chapter's periods of consecutive rejected observations and their time to repair."""
    flagged = flag_rejected_rows(bronze, *RANKING_FIELDS, spec=spec).where(
        in_scope(spec)
    )
    periods = _group_consecutive_observations(
        flagged, ["rejected"], _build_observation_timeline(bronze)
    ).where("values.rejected")
    duration_micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return periods.select(
        KEY,
        "started_at",
        "sighting_count",
        F.col("ended_at").alias("repaired_at"),
        floor_div(duration_micros, MICROS_PER_HOUR).alias("hours_to_repair"),
    )


def _build_observation_timeline(bronze: DataFrame) -> Timeline:
    """Build a per-chapter timeline, sized by the number of distinct ingest timestamps.

    A chapter has at most one observation per timestamp, and the count avoids reading payloads.
    """
    return Timeline(
        [KEY], ["ingest_date"], bronze.select("ingest_date").distinct().count()
    )


def _group_consecutive_observations(
    df: DataFrame, columns: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Group each chapter's consecutive observations with equal ``columns`` (gaps and islands).

    An observation is a chapter's latest row for one ``ingest_date``. Each group has its shared
    ``values`` and an ``ended_at``, the timestamp of the first observation after the group.
    """
    values = F.struct(*columns)

    def build_boundary_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "starts": ~values.eqNullSafe(F.lag(values).over(window)),
            "next_seen": F.lead("ingest_date").over(window),
        }

    observations = newest(df.where(~is_missing(KEY)), [KEY, "ingest_date"], columns)
    flagged = timeline.look_around(
        observations.select(KEY, "ingest_date", *columns), build_boundary_columns
    )
    return (
        timeline.count_so_far(flagged, "streak_no", F.col("starts"))
        .groupBy(KEY, "streak_no")
        .agg(
            F.min_by(values, "ingest_date").alias("values"),
            F.min("ingest_date").alias("started_at"),
            F.max_by("next_seen", "ingest_date").alias("ended_at"),
            F.count("*").alias("sighting_count"),
        )
    )


def snapshots_as_of(
    bronze: DataFrame, cutoffs: Sequence[datetime], spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Rebuild silver as of just before each cutoff, labelled ``as_of``, in one scan of bronze.

    Rows are deduplicated within the period between cutoffs in which they were ingested. Each
    period's latest version is then forward-filled until the chapter's next period with data.
    """
    cutoffs = sorted(set(cutoffs))
    ingest_date = F.col("ingest_date")
    period = F.coalesce(
        *(F.when(ingest_date < cutoff, i) for i, cutoff in enumerate(cutoffs))
    )
    with_period = bronze.where(ingest_date < cutoffs[-1]).withColumn("period", period)
    latest = add_quality_tags(
        latest_versions(with_period, by=["period"], spec=spec), spec
    )
    # Window partitions are small: each chapter now has at most one row per cutoff.
    window = Window.partitionBy(KEY).orderBy("period")
    next_period = F.lead("period", default=len(cutoffs)).over(window)
    valid = filter_passing_rows(latest.withColumn("next_period", next_period))
    covered_cutoffs = F.slice(
        F.array(*map(F.lit, cutoffs)),
        F.col("period") + 1,
        F.col("next_period") - F.col("period"),
    )
    return valid.select(
        F.explode(covered_cutoffs).alias("as_of"), KEY, *VERSION_COLUMNS
    )


def get_latest_valid_versions(
    bronze: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Return each chapter's latest version that passes the quality checks.

    ``newer_rejects`` counts the rejected rows that supersede it.
    """
    is_rejected = has_status(QUARANTINED)
    tagged = add_quality_tags(flatten_in_scope(bronze, spec=spec), spec).withColumn(
        "version", version()
    )
    # In one pass, reduce each chapter to its latest valid version and its distinct rejected ones.
    aggregated = materialize(
        tagged.groupBy(KEY, F.when(is_rejected, F.col("version")).alias("reject")).agg(
            F.max(F.when(~is_rejected, F.struct("version", *VERSION_COLUMNS))).alias(
                "valid"
            ),
            F.count("*").alias("copies"),
        )
    )
    valid = aggregated.where(F.col("reject").isNull())
    rejects = aggregated.rows.where(F.col("reject").isNotNull()).select(
        KEY, "reject", "copies"
    )
    newer_reject_counts = (
        lookup_join(rejects, valid.select(KEY, "valid.version"), [KEY])
        .where("reject > version")
        .groupBy(KEY)
        .agg(F.sum("copies").alias("newer_rejects"))
    )
    latest_valid = valid.rows.select(
        KEY, *(f"valid.{name}" for name in VERSION_COLUMNS)
    )
    return latest_valid.join(newer_reject_counts, KEY, "left").fillna(
        0, ["newer_rejects"]
    )
