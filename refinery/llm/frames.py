"""DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.joins import lookup_join
from refinery.scratch import MaterializedFrame, store_as_table

TILE_KEY = ("group", "left_block", "right_block")


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``packed``. The ``result_cols`` replace columns of the same name or are appended."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_prefix_sum(
    df: DataFrame, key: str, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight_col`` within each key.

    A plain window would sort all rows for a key in one task. Instead, rows are range-partitioned
    evenly across key boundaries, each partition is summed independently, and only the partition
    totals are combined. The key must not be null, and ``order_by`` must leave no ties.
    """
    partitioned = store_as_table(
        df.repartitionByRange(key, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals_df = partitioned.rows.groupBy(key, "_range").agg(
        F.sum(weight_col).alias(weight_col)
    )
    offsets_df = totals_df.select(
        key,
        "_range",
        _exclusive_prefix_sum(weight_col, [key], ["_range"]).alias("_start"),
    )
    local_sums_df = partitioned.rows.withColumn(
        "before", _exclusive_prefix_sum(weight_col, [key, "_range"], order_by)
    )
    joined_df = lookup_join(
        local_sums_df,
        partitioned.derive(offsets_df),
        [key, "_range"],
        count_keys_in=partitioned.rows,
    )
    return joined_df.withColumn("before", F.col("before") + F.col("_start")).drop(
        "_range", "_start"
    )


def assign_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    weight: Column,
    block_weight: int,
    source: MaterializedFrame,
) -> tuple[DataFrame, DataFrame]:
    """Tile two subsets of ``source`` so each left/right ``node`` pair in a ``group`` shares a tile.

    Each side of a group is hashed into blocks of about ``block_weight``, and every block is
    replicated once per block on the other side. This bounds tile size regardless of group size.
    """

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("group").agg(
            F.ceil(F.sum(weight) / block_weight).alias(output_col)
        )

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        joined_df = lookup_join(df, block_counts, ["group"])
        joined_df = joined_df.withColumn(
            block_col, F.pmod(F.xxhash64("node"), block_col)
        )
        return joined_df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )

    block_cols = TILE_KEY[1:]
    block_counts = source.derive(
        count_blocks(left_df, block_cols[0]).join(
            count_blocks(right_df, block_cols[1]), "group"
        )
    )
    return assign_blocks(left_df, *block_cols), assign_blocks(
        right_df, *reversed(block_cols)
    )


def _exclusive_prefix_sum(
    weight_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(window) - F.col(weight_col)
