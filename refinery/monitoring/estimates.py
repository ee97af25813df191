"""Approximate statistics over the full log, using mergeable sketches to avoid shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.functions.calendar import utc_week
from refinery.functions.text import is_missing
from refinery.monitoring.product import ALL
from refinery.plans.refine import flatten, flatten_in_scope
from refinery.spec import ProductSpec

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# With this many counters, the error in an id's count is at most about 0.02% of all rows.
_ID_COUNTERS = 10_000
# A single task merges each group's sketches, so the sketch count must not grow with the data.
_MAX_SCAN_TASKS = 10_000
_SKETCH_MERGE_TASKS = 100


def weekly_sketches(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of chapter ids per state and UTC week."""
    rows = flatten_in_scope(bronze.coalesce(_MAX_SCAN_TASKS), KEY, "state", spec=spec)
    return (
        rows.where(~is_missing(KEY))
        .groupBy("state_code", utc_week("ingest_date").alias("ingest_week"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(KEY, _HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_chapters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct chapters per state and week, with totals that count each chapter once.

    Total rows have the state ``ALL``, a null week, or both.
    """
    totals = sketches.cube("state_code", "ingest_week").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_chapters"),
    )
    return totals.fillna(ALL, ["state_code"])


def estimate_coordinate_quantiles(
    bronze: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    spec: ProductSpec = CHAPTERS,
) -> DataFrame:
    """Estimate percentiles of each state's finite longitudes and latitudes, including rejected rows."""
    axes = ["longitude", "latitude"]
    rows = flatten_in_scope(bronze.coalesce(_MAX_SCAN_TASKS), "state", *axes, spec=spec)
    values = rows.unpivot("state_code", axes, "axis", "value").where(
        F.abs("value") < math.inf
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        values.groupBy("state_code", "axis")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("pct", "estimate"))
        .select("state_code", "axis", "pct", "value_count", "estimate")
    )


def find_heavy_hitter_ids(
    bronze: DataFrame, min_share: float = 0.0015, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Return the ids estimated to account for at least ``min_share`` of rows with a non-null id.

    The default reports every id above 0.2% and none below 0.1%. Per-partition sketches are merged
    in two stages, so no single task receives them all.
    """

    def top_k_expr(step: str, column: str) -> Column:
        return F.expr(f"approx_top_k_{step}({column}, {_ID_COUNTERS})")

    ids = flatten(bronze.coalesce(_MAX_SCAN_TASKS), KEY, spec=spec).where(
        F.col(KEY).isNotNull()
    )
    merged = (
        ids.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(F.count("*").alias("rows"), top_k_expr("accumulate", KEY).alias("sketch"))
        # Spark fails when combining zero sketches. Group by a constant so empty input yields no group.
        .groupBy(F.lit(ALL))
        .agg(
            F.sum("rows").alias("total_rows"),
            top_k_expr("combine", "sketch").alias("sketch"),
        )
    )
    id_counts = F.inline(top_k_expr("estimate", "sketch")).alias(KEY, "approx_rows")
    is_heavy_hitter = F.col("approx_rows") >= min_share * F.col("total_rows")
    return merged.select(id_counts, "total_rows").where(is_heavy_hitter)
