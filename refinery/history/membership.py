"""Weekly chapter and member counts per state, with a breakdown of week-over-week changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, RUN_KEY
from refinery.curation.values import with_extra_attributes
from refinery.functions.calendar import week_start_day_number
from refinery.history.runs import RunOrder
from refinery.operators.joins import lookup_join
from refinery.operators.quality import filter_passing_rows
from refinery.operators.small import collect_distinct_weeks, create_small_dataframe
from refinery.plans.refine import (
    RANKING_FIELDS,
    flatten_remaining_fields,
    newest,
    flatten_in_scope,
    add_quality_tags,
)
from refinery.spec import ProductSpec


def weekly_totals(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Compute end-of-week chapter and member counts per state for each UTC week with data.

    Each weekly snapshot uses only the latest run of each service at that time, so delisted chapters
    are excluded. The week-over-week change in ``member_count`` is ``members_gained`` (added
    chapters) plus ``member_change`` (retained chapters) minus ``members_lost`` (removed chapters).
    """
    weeks = collect_distinct_weeks(bronze, week_start_day_number("ingest_date"))
    # Avoid a self-join: emit each row as this week's current value and next week's previous value.
    stack_expr = "stack(2, week_no, members, NULL, week_no + 1, NULL, members)"
    chapters = (
        _build_weekly_snapshots(bronze, weeks, spec)
        .selectExpr("state_code", KEY, f"{stack_expr} AS (week_no, now, was)")
        .groupBy("week_no", "state_code", KEY)
        .agg(F.max("now").alias("now"), F.max("was").alias("was"))
    )
    current, previous = F.col("now"), F.col("was")
    gained = F.when(previous.isNull(), current)
    lost = F.when(current.isNull(), previous)
    metrics = {
        "chapter_count": F.count(current),
        "member_count": F.sum(current),
        "chapters_gained": F.count(gained),
        "members_gained": F.sum(gained),
        "chapters_lost": F.count(lost),
        "members_lost": F.sum(lost),
        "member_change": F.sum(current - previous),
    }
    totals = chapters.groupBy("week_no", "state_code").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    spine_rows = (
        (week_no, monday, state)
        for week_no, monday in enumerate(weeks)
        for state in spec.scope
    )
    spine = create_small_dataframe(
        bronze.sparkSession, spine_rows, "week_no int, monday int, state_code string"
    )
    return (
        spine.join(totals, ["week_no", "state_code"], "left")
        .select(
            F.date_from_unix_date("monday").alias("week_start"), "state_code", *metrics
        )
        .fillna(0)
    )


def _build_weekly_snapshots(
    bronze: DataFrame, weeks: list[int], spec: ProductSpec
) -> DataFrame:
    """Return the chapters that pass quality checks in each ``week_no``, with their ``members``."""

    def get_week_no(timestamp_col: str) -> Column:
        week_starts = F.lit(weeks).cast("array<int>")
        return (
            F.array_position(week_starts, week_start_day_number(timestamp_col)).cast(
                "int"
            )
            - 1
        )

    first_week = get_week_no("run_at")
    last_week = F.coalesce(get_week_no("next_run_at"), F.lit(len(weeks))) - 1
    current_runs = RunOrder.of(bronze).runs.where(first_week <= last_week)
    current_runs = current_runs.select(
        *RUN_KEY, first_week.alias("first"), last_week.alias("last")
    )
    flattened = flatten_in_scope(
        lookup_join(bronze, current_runs, RUN_KEY), *RANKING_FIELDS, spec=spec
    )
    weekly_rows = flattened.withColumn(
        "week_no", F.explode(F.sequence("first", "last"))
    )
    latest = add_quality_tags(
        flatten_remaining_fields(newest(weekly_rows, [KEY, "week_no"], ()), spec), spec
    )
    return with_extra_attributes(filter_passing_rows(latest)).fillna(0, ["members"])
