"""Order each service's runs and detect changes between consecutive runs.

A run is identified by ``source_url`` and ``run_id``. Its timestamp is its earliest ``ingest_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, RUN_KEY, TRACKED_COLUMNS
from refinery.functions.text import is_missing
from refinery.operators.joins import lookup_join
from refinery.operators.timeline import Timeline
from refinery.plans.refine import flatten, newest, flatten_in_scope
from refinery.scratch import MaterializedFrame, materialize
from refinery.spec import ProductSpec


def service_timeline(runs: MaterializedFrame, *extra_partition_cols: str) -> Timeline:
    """Build a per-service timeline of runs. ``runs`` has one row per run, with its ``run_at``."""
    return Timeline.measured(
        runs, ["source_url", *extra_partition_cols], ["run_at", "run_id"]
    )


@dataclass(frozen=True)
class RunOrder:
    """The chronological order of each service's runs in the bronze log.

    Attributes:
        runs: One row per run, with ``run_at``, ``run_no``, ``next_run_id`` and ``next_run_at``.
        of_service: Timeline for DataFrames with one row per run.
        of_chapter: Timeline for DataFrames with one row per chapter and run.
    """

    runs: MaterializedFrame
    of_service: Timeline
    of_chapter: Timeline

    @classmethod
    def of(cls, bronze: DataFrame) -> RunOrder:
        """Order all runs regardless of their content, without reading payloads."""
        runs = materialize(
            bronze.groupBy(*RUN_KEY).agg(F.min("ingest_date").alias("run_at"))
        )
        timeline = service_timeline(runs)

        def build_next_run_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                f"next_{name}": F.lead(name).over(window)
                for name in ("run_id", "run_at")
            }

        ordered_runs = timeline.count_so_far(
            timeline.look_around(runs.rows, build_next_run_columns), "run_no"
        )
        chapter_timeline = Timeline([KEY, "source_url"], ["run_no"], timeline.longest)
        return cls(materialize(ordered_runs), timeline, chapter_timeline)

    def add_to(self, df: DataFrame, bronze: DataFrame) -> DataFrame:
        """Join the columns of ``runs`` onto ``df``, which must be derived from ``bronze``."""
        return lookup_join(df, self.runs, RUN_KEY, count_keys_in=bronze)


def listed_in_adjacent_run(offset: int, window: WindowSpec) -> Column:
    """Check whether the chapter is also listed in the service's previous (-1) or next (1) run."""
    return F.lead("run_no", offset).over(window).eqNullSafe(F.col("run_no") + offset)


def build_change_feed(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Return the chapters each run ``ADDED``, ``CHANGED`` or ``REMOVED`` since the previous run.

    Removed chapters keep their last known values. To avoid joining snapshots, each row is compared
    with its adjacent rows in a window and emits its own removal event.
    """
    values = F.struct(*TRACKED_COLUMNS)

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        is_new = ~listed_in_adjacent_run(-1, window)
        is_changed = ~values.eqNullSafe(F.lag(values).over(window))
        is_removed_next_run = F.col(
            "next_run_id"
        ).isNotNull() & ~listed_in_adjacent_run(1, window)
        return {
            "arrival": F.when(is_new, "ADDED").when(is_changed, "CHANGED"),
            "departure": F.when(is_removed_next_run, "REMOVED"),
        }

    run_order = RunOrder.of(bronze)
    keyed_rows = flatten_in_scope(bronze, spec=spec).where(~is_missing(KEY))
    snapshots = run_order.add_to(
        newest(keyed_rows, [KEY, *RUN_KEY], TRACKED_COLUMNS), bronze
    )
    events = F.stack(F.lit(2), "run_id", "arrival", "next_run_id", "departure")
    return (
        run_order.of_chapter.look_around(snapshots, build_change_columns)
        .select(
            "source_url", KEY, *TRACKED_COLUMNS, events.alias("run_id", "change_kind")
        )
        .where(F.col("change_kind").isNotNull())
        .select(*RUN_KEY, KEY, "change_kind", *TRACKED_COLUMNS)
    )


def find_listing_periods(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Find the periods of consecutive runs in which a service lists a chapter.

    Includes chapters from all states, whether or not they pass quality checks. ``ended_at`` is the
    timestamp of the first run without the chapter, or null if it is still listed.
    """
    run_order = RunOrder.of(bronze)
    keyed_rows = flatten(bronze, KEY, spec=spec).where(~is_missing(KEY))
    flagged = run_order.of_chapter.look_around(
        run_order.add_to(keyed_rows.select(*RUN_KEY, KEY).distinct(), bronze),
        lambda window: {"starts": ~listed_in_adjacent_run(-1, window)},
    )
    return (
        run_order.of_chapter.count_so_far(flagged, "spell_no", F.col("starts"))
        .groupBy(KEY, "source_url", "spell_no")
        .agg(
            F.min_by("run_id", "run_no").alias("first_run_id"),
            F.max_by("run_id", "run_no").alias("last_run_id"),
            F.count("*").alias("run_count"),
            F.max_by("next_run_at", "run_no").alias("ended_at"),
        )
        .select(
            "source_url",
            KEY,
            F.col("spell_no").cast("int"),
            "first_run_id",
            "last_run_id",
            "run_count",
            "ended_at",
        )
    )
