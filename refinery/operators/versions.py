"""Deduplicate rows by key."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import quoted


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
    keep_missing_keys: bool = False,
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls rank lowest), plus ``aggregates``.

    The remaining columns break ties, so the result never depends on input order. All columns are
    shuffled, so select only the required ones first. Rows are sorted by ``keys``, which is fastest
    with the highest-cardinality key first.

    Uses an aggregate rather than a window. Partial aggregation reduces each task's rows to one per
    key before the shuffle, so skewed keys cost no more than others. It also works on streaming
    DataFrames.

    Null and empty-string keys are treated as regular keys. With ``keep_missing_keys``, rows with
    such keys bypass deduplication instead, and their ``aggregates`` are null.
    """
    if keep_missing_keys:
        has_missing_key = functools.reduce(
            operator.or_,
            (F.coalesce(F.col(key).cast("string"), F.lit("")) == "" for key in keys),
        )
        deduplicated = get_latest_per_key(
            df.where(~has_missing_key), keys, order_by, *aggregates
        )
        return deduplicated.unionByName(
            df.where(has_missing_key), allowMissingColumns=True
        )

    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest_record = F.max(F.struct(*map(quoted, sort_cols))).alias("_winner")
    latest_df = df.groupBy(*keys).agg(latest_record, *aggregates)
    return latest_df.select("*", "_winner.*").drop("_winner")
