"""Detect anomalous runs by comparing each with its service's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, RUN_KEY
from refinery.history.runs import RunOrder, listed_in_adjacent_run
from refinery.operators.quality import QUARANTINED, WARNING, has_status
from refinery.plans.refine import flatten, in_scope, add_quality_tags
from refinery.spec import ProductSpec

# The number of previous runs in the baseline, and the minimum needed to score a run.
HISTORY_RUNS = 8
MIN_HISTORY_RUNS = 3

_RATES = ("churn", "reject_rate", "warning_rate", "dropped_rate")
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Noise floors that apply however stable a service has been: relative for volume, absolute for rates.
_VOLUME_NOISE = 0.05
_RATE_NOISE = 0.01


def flag_unusual_runs(
    bronze: DataFrame,
    threshold: float = 4.0,
    spec: ProductSpec = CHAPTERS,
    history_runs: int = HISTORY_RUNS,
) -> DataFrame:
    """Score each run by its deviation from its service's previous ``history_runs`` runs.

    Five metrics are compared: ``rows_landed``; ``churn``, the fraction of chapters present in only
    one of this run and the previous one; and the rates of rows that are rejected, have warnings, or
    are dropped as unreadable or out of scope. The volume check is two-sided; the others flag only
    increases.

    The baseline is the median of the previous runs, so one bad run does not skew later scores. The
    spread is their median absolute deviation, floored at the expected noise for the run's size, so
    a small service is not flagged for one row. Later runs are never used, so a verdict is final
    once the run is ingested.

    ``score`` is the largest deviation in units of that spread, and ``reasons`` lists the metrics
    that reach the threshold. ``verdict`` is ``UNUSUAL``, ``NORMAL`` or, until there is enough
    history, ``LEARNING``.
    """
    metrics = ("rows_landed", *_RATES)

    def collect_history(window: WindowSpec) -> dict[str, Column]:
        history_window = window.rowsBetween(-history_runs, -1)
        return {
            f"past_{name}": F.collect_list(name).over(history_window)
            for name in metrics
        }

    order = RunOrder.of(bronze)
    runs = _run_measures(bronze, order, spec)
    runs = order.of_service.look_around(runs, collect_history, reach=history_runs)
    runs = runs.withColumns(
        {f"usual_{name}": _median(F.col(f"past_{name}")) for name in metrics}
    )
    runs = runs.withColumns(
        {f"score_{name}": _rate_anomaly_score(name) for name in metrics}
    )

    has_baseline = F.size("past_rows_landed") >= MIN_HISTORY_RUNS
    score = F.greatest(*(f"score_{name}" for name in metrics))
    reasons = (
        F.when(has_baseline & (F.col(f"score_{name}") >= threshold), name)
        for name in metrics
    )
    verdict = (
        F.when(~has_baseline, "LEARNING")
        .when(score >= threshold, "UNUSUAL")
        .otherwise("NORMAL")
    )
    return runs.select(
        *RUN_KEY,
        "run_at",
        *metrics,
        F.col("usual_rows_landed").alias("usual_rows"),
        F.when(has_baseline, score).alias("score"),
        F.concat_ws(",", *reasons).alias("reasons"),
        verdict.alias("verdict"),
    )


def _run_measures(bronze: DataFrame, order: RunOrder, spec: ProductSpec) -> DataFrame:
    """Return one row per run, with its ``run_at`` and the five metrics."""
    is_in_scope = in_scope(spec)
    chapters = (
        add_quality_tags(flatten(bronze, spec=spec), spec)
        .groupBy(*RUN_KEY, F.nullif(KEY, F.lit("")).alias(KEY))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_in_scope & has_status(QUARANTINED)).alias("reject"),
            F.count_if(is_in_scope & has_status(WARNING)).alias("warning"),
            F.count_if(~is_in_scope).alias("dropped"),
        )
    )
    with_retention = order.of_chapter.look_around(
        order.add_to(chapters, bronze),
        lambda window: {
            "stayed": F.col(KEY).isNotNull() & listed_in_adjacent_run(-1, window)
        },
    )
    runs = with_retention.groupBy(*RUN_KEY, "run_at").agg(
        F.sum("rows").alias("rows_landed"),
        F.count(KEY).alias("chapters"),
        F.count_if("stayed").alias("stayed"),
        *(
            (F.sum(outcome) / F.sum("rows")).alias(f"{outcome}_rate")
            for outcome in ("reject", "warning", "dropped")
        ),
    )

    def compute_churn(window: WindowSpec) -> dict[str, Column]:
        union_size = (
            F.col("chapters") + F.lag("chapters").over(window) - F.col("stayed")
        )
        return {"churn": 1 - F.try_divide(F.col("stayed"), union_size)}

    return order.of_service.look_around(runs, compute_churn)


def _rate_anomaly_score(metric: str) -> Column:
    baseline = F.col(f"usual_{metric}")
    row_count = F.col("rows_landed")
    deviations = F.transform(f"past_{metric}", lambda value: F.abs(value - baseline))
    spread = _MAD_TO_SIGMA * _median(deviations)
    if metric == "rows_landed":
        return F.abs(row_count - baseline) / F.greatest(
            spread, _VOLUME_NOISE * baseline, F.lit(1.0)
        )
    smoothed_rate = (baseline * row_count + 1) / (row_count + 2)
    sampling_noise = F.sqrt(smoothed_rate * (1 - smoothed_rate) / row_count)
    return (F.col(metric) - baseline) / F.greatest(
        spread, sampling_noise, F.lit(_RATE_NOISE)
    )


def _median(values: Column) -> Column:
    """Return the median of a short array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    middle = ((size - 1) / 2).cast("int"), (size / 2).cast("int")
    return (F.get(sorted_values, middle[0]) + F.get(sorted_values, middle[1])) / 2
