"""Row count metrics and volume checks for a load.

Metrics are defined once, as aggregate expressions, so a job can either compute them directly or
observe them during a write at no extra cost.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.quality import OK, QUARANTINED, WARNING, has_status


def summary_metrics() -> list[Column]:
    """Return aggregates that count tagged rows, in total and by status."""
    return [
        F.count("*").alias("rows_in"),
        F.count_if(has_status(QUARANTINED)).alias("rows_quarantined"),
        F.count_if(has_status(WARNING)).alias("rows_warned"),
        F.count_if(has_status(OK)).alias("rows_ok"),
        F.count_if(~has_status(QUARANTINED)).alias("rows_passing"),
    ]


def group_volumes(
    key: str, groups: Sequence[str], required_groups: Sequence[str]
) -> Column:
    """Return an aggregate that yields an array of each group's passing row count and verdict.

    Empty groups are included, and fail the check only if they are in ``required_groups``.
    """

    def build_volume_check(group: str) -> Column:
        count = F.count_if((F.col(key) == group) & ~has_status(QUARANTINED))
        if group in required_groups:
            if_present = F.lit("OK")
            if_empty = f"FAIL — {group} missing when historically present"
        else:
            if_present = F.format_string("OK (%s rows)", count)
            if_empty = "OK (zero is acceptable)"
        verdict = F.when(count > 0, if_present).otherwise(if_empty)
        return F.struct(
            F.lit(group).alias(key), count.alias("row_count"), verdict.alias("verdict")
        )

    return F.array(*map(build_volume_check, groups)).cast(
        f"array<struct<{key}: string, row_count: bigint, verdict: string>>"
    )


def quality_summary(tagged_df: DataFrame) -> DataFrame:
    """Return ``summary_metrics`` as a single row. All counts are 0 for empty input."""
    return tagged_df.agg(*summary_metrics())


def check_volumes(
    tagged_df: DataFrame,
    key: str,
    groups: Sequence[str],
    required_groups: Sequence[str],
) -> DataFrame:
    """Return ``group_volumes`` as one row per group. A failed check does not raise."""
    return tagged_df.agg(
        group_volumes(key, groups, required_groups).alias("all")
    ).select(F.inline("all"))


def count_by_status(tagged_df: DataFrame) -> DataFrame:
    """Count the rows for each status present, in ascending status order."""
    return (
        tagged_df.groupBy("dq_status")
        .agg(F.count("*").alias("row_count"))
        .orderBy("dq_status")
    )


def count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each named DataFrame in a single job."""
    counts = (
        df.agg(F.lit(name).alias("layer"), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )
    return functools.reduce(DataFrame.unionByName, counts)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` with a 1-based ``row_no``."""
    if not order_by:
        return df.limit(n)
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("row_no"), "*")
