"""Rank and sample within groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.joins import lookup_join
from refinery.scratch import materialize

# Rows are bucketed by the top 16 bits of their 64-bit hash.
_BUCKET_SHIFT = 48


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows from each stratum, rounding up.

    Selects the rows with the lowest hash of ``seed`` and ``key``, so the sample is independent of
    input order. ``key`` must be unique and the strata must not be null. Adds the ``stratum_size``
    and ``sample_size`` columns.

    To avoid sorting a whole stratum, cumulative counts per hash bucket identify the cutoff bucket,
    and rows are only ranked within a bucket.
    """
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), key))
    hashed = materialize(
        hashed.withColumn("_bucket", F.shiftright("_draw", _BUCKET_SHIFT))
    ).rows

    stratum_window = Window.partitionBy(*strata)
    cumulative_count = F.sum("count").over(stratum_window.orderBy("_bucket"))
    cutoff_buckets = (
        hashed.groupBy(*strata, "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "sample_size", F.expr(f"(stratum_size + {one_in - 1}) div {one_in}")
        )
        .withColumn("_places", F.col("sample_size") - cumulative_count + F.col("count"))
        .where("_places BETWEEN 1 AND count")
        .select(
            *strata,
            "stratum_size",
            "sample_size",
            "_places",
            F.col("_bucket").alias("_last"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_draw", key)
    )
    return (
        lookup_join(hashed, materialize(cutoff_buckets), strata)
        .where("_bucket <= _last")
        .withColumn("_place", rank_in_bucket)
        .where("_bucket < _last OR _place <= _places")
        .select(*df.columns, "stratum_size", "sample_size")
    )


def rank_by_count(
    df: DataFrame, group_by: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a greater ``count_col``.

    Only distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct values,
    regardless of group size. ``df`` is read twice.
    """
    window = Window.partitionBy(*group_by).orderBy(F.desc(count_col))
    rank = (F.sum("_tied").over(window) - F.col("_tied") + 1).cast("int")
    tie_counts = df.groupBy(*group_by, count_col).agg(F.count("*").alias("_tied"))
    ranks = tie_counts.select(*group_by, count_col, rank.alias(rank_col))
    return lookup_join(df, materialize(ranks), [*group_by, count_col])
