"""Skew-tolerant window functions over each key's ordered rows.

A plain window sorts all rows of a key in one task, so it is used only when the largest key is known
to be small enough. Otherwise, a key's rows are split into chunks that are processed by separate
tasks, with identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from refinery.operators.joins import lookup_join
from refinery.scratch import MaterializedFrame, materialize

# Maximum number of rows per key for a plain window.
MAX_WINDOW_ROWS = 250_000


@dataclass(frozen=True)
class Timeline:
    """The partitioning and ordering for skew-tolerant window functions.

    Attributes:
        keys: The partition columns. Null is treated as a regular key.
        order: The columns that order a key's rows, without ties.
        longest: An upper bound on the number of rows per key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    longest: int

    @classmethod
    def measured(
        cls, materialized: MaterializedFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Build a timeline, counting rows per key only if one could exceed ``MAX_WINDOW_ROWS``."""
        max_rows_per_key = materialized.row_count
        if max_rows_per_key > MAX_WINDOW_ROWS:
            max_rows_per_key = (
                materialized.rows.groupBy(*keys).count().agg(F.max("count")).first()[0]
                or 0
            )
        return cls(keys, order, max_rows_per_key)

    def count_so_far(
        self, rows: DataFrame, name: str, condition: Column | bool = True
    ) -> DataFrame:
        """Add ``name``: the inclusive running count, per key, of rows that match ``condition``."""
        match_count = F.count_if(F.lit(condition))
        if self.longest <= MAX_WINDOW_ROWS:
            return rows.withColumn(name, match_count.over(self._so_far()))

        # Only a partition's first key can start in an earlier one, so each has at most one offset.
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        group_cols = {"_range": F.spark_partition_id(), "_key": F.struct(*self.keys)}
        materialized_df = materialize(partitioned.withColumns(group_cols)).rows
        cumulative_count = F.sum("_own").over(
            Window.partitionBy("_key").orderBy("_range")
        )
        offsets = (
            materialized_df.groupBy(*group_cols)
            .agg(match_count.alias("_own"))
            .select(*group_cols, (cumulative_count - F.col("_own")).alias("_carry"))
            .where("_carry > 0")
        )
        running_count = F.coalesce("_carry", F.lit(0)) + match_count.over(
            self._so_far("_range")
        )
        with_offsets = lookup_join(
            materialized_df, materialize(offsets), list(group_cols), "left"
        )
        return with_offsets.select(*rows.columns, running_count.alias(name))

    def look_around(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        reach: int = 1,
    ) -> DataFrame:
        """Add window columns from ``build_columns``, which may lag or lead up to ``reach`` rows."""
        if self.longest <= MAX_WINDOW_ROWS:
            return rows.withColumns(dict(build_columns(self._window())))

        def get_chunk_id(offset: int) -> Column:
            return F.call_function(
                "div", F.col("_place") + offset, F.lit(MAX_WINDOW_ROWS)
            )

        # Rows near a chunk boundary are replicated to the adjacent chunk as window context only.
        return (
            self.count_so_far(rows, "_place")
            .withColumn(
                "_stretch",
                F.explode(F.sequence(get_chunk_id(-reach), get_chunk_id(reach))),
            )
            .withColumns(dict(build_columns(self._window("_stretch"))))
            .where(F.col("_stretch") == get_chunk_id(0))
            .drop("_place", "_stretch")
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _so_far(self, *extra_keys: str) -> WindowSpec:
        return self._window(*extra_keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
