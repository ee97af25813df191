"""Data quality, volume and freshness checks for each service and its runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, RUN_KEY
from refinery.functions.calendar import MICROS_PER_DAY
from refinery.history.runs import service_timeline
from refinery.operators.quality import QUARANTINED, WARNING, has_status
from refinery.plans.refine import (
    flatten,
    in_scope,
    flag_rejected_rows,
    add_quality_tags,
    version,
)
from refinery.scratch import materialize
from refinery.spec import ProductSpec

# Number of preceding runs averaged to form a run's volume baseline.
BASELINE_RUNS = 4


def score_runs(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Refine each run independently and return its reject rate alongside the previous run's."""
    is_in_scope = in_scope(spec)
    # Out-of-scope rows form one group with a null version, so every run still gets an output row.
    chapters = (
        add_quality_tags(flatten(bronze, spec=spec), spec)
        .groupBy(F.when(is_in_scope, F.col(KEY)), *RUN_KEY)
        .agg(
            F.min("ingest_date").alias("first_landed"),
            F.count("*").alias("rows"),
            F.max_by("dq_status", F.when(is_in_scope, version())).alias("dq_status"),
        )
    )
    runs = chapters.groupBy(*RUN_KEY).agg(
        F.min("first_landed").alias("run_at"),
        F.sum("rows").alias("rows_landed"),
        F.count("dq_status").alias("rows_in"),
        F.count_if(has_status(QUARANTINED)).alias("rows_quarantined"),
        F.count_if(has_status(WARNING)).alias("rows_warned"),
    )
    scored_runs = materialize(
        runs.withColumn("reject_rate", F.try_divide("rows_quarantined", "rows_in"))
    )
    return service_timeline(scored_runs).look_around(
        scored_runs.rows,
        lambda window: {"previous_rate": F.lag("reject_rate").over(window)},
    )


def check_run_volumes(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Compare each run's count of passing chapters per state with the service's earlier runs.

    ``verdict`` is ``FIRST`` if there are no earlier runs, ``MISSING`` if a required state that
    previously had chapters now has none, ``DROP`` if the count is below half the ``baseline``, and
    ``OK`` otherwise.
    """
    count = F.col("chapter_count")
    baseline = F.col("baseline")

    def compute_baseline(window: WindowSpec) -> dict[str, Column]:
        return {"baseline": F.avg(count).over(window.rowsBetween(-BASELINE_RUNS, -1))}

    volumes = materialize(_run_volumes(bronze, spec))
    timeline = service_timeline(volumes, "state_code")
    with_history = timeline.look_around(
        volumes.rows, compute_baseline, reach=BASELINE_RUNS
    )
    with_history = timeline.count_so_far(with_history, "runs_with_rows", count > 0)
    is_state_missing = (count == 0) & (F.col("runs_with_rows") > 0)
    verdict = (
        F.when(baseline.isNull(), "FIRST")
        .when(
            F.col("state_code").isin(*spec.required_states) & is_state_missing,
            "MISSING",
        )
        .when(count < baseline / 2, "DROP")
        .otherwise("OK")
    )
    return with_history.select(
        *RUN_KEY, "state_code", count, baseline, verdict.alias("verdict")
    )


def _run_volumes(bronze: DataFrame, spec: ProductSpec) -> DataFrame:
    """Return ``run_at`` and ``chapter_count`` per run and in-scope state, including zero counts."""
    # Excluded rows are grouped under null keys, so every run still gets its output rows.
    is_counted = in_scope(spec) & ~F.col("rejected")
    chapter_keys = (
        F.when(is_counted, F.col(name)).alias(name) for name in ("state_code", KEY)
    )
    chapters = (
        flag_rejected_rows(bronze, KEY, spec=spec)
        .groupBy(*RUN_KEY, *chapter_keys)
        .agg(F.min("ingest_date").alias("first_landed"))
    )
    state_counts = (F.count_if(F.col("state_code") == code) for code in spec.scope)
    volumes = F.map_from_arrays(F.lit(list(spec.scope)), F.array(*state_counts))
    return (
        chapters.groupBy(*RUN_KEY)
        .agg(F.min("first_landed").alias("run_at"), volumes.alias("volumes"))
        .select(
            *RUN_KEY,
            "run_at",
            F.explode("volumes").alias("state_code", "chapter_count"),
        )
    )


def check_freshness(bronze: DataFrame, services: DataFrame) -> DataFrame:
    """Check each service's data freshness without reading any payloads.

    ``verdict`` is ``UNLISTED``, ``NEVER``, ``UNSCHEDULED``, ``STALE`` or ``FRESH``. A service is
    stale if it lags more than two polling intervals behind the log's latest ``ingest_date``, which
    is used as the current time.
    """
    ingest_stats = bronze.groupBy("source_url").agg(
        F.count_distinct("run_id").alias("run_count"),
        F.max("ingest_date").alias("last_ingest"),
    )
    listed_services = services.select(
        "source_url", "poll_days", F.lit(True).alias("listed")
    )
    now = bronze.agg(F.max("ingest_date")).scalar()
    lag_micros = F.unix_micros(now) - F.unix_micros("last_ingest")
    verdict = (
        F.when(F.col("listed").isNull(), "UNLISTED")
        .when(F.col("last_ingest").isNull(), "NEVER")
        .when(F.coalesce("poll_days", F.lit(0)) < 1, "UNSCHEDULED")
        .when(lag_micros > F.col("poll_days") * (2.0 * MICROS_PER_DAY), "STALE")
        .otherwise("FRESH")
    )
    return ingest_stats.join(listed_services, "source_url", "full").select(
        "source_url",
        F.coalesce("run_count", F.lit(0)).alias("run_count"),
        "last_ingest",
        verdict.alias("verdict"),
    )
