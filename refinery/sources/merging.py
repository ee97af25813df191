"""Merge rows into a target table by key.

An unsharded table is rewritten in full as a new snapshot. A **sharded** table is partitioned by a
hash of its key, and a merge overwrites only the changed shards in place, which suits frequent,
small streaming merges. A user-owned table in a transactional format uses that format's native
MERGE.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from refinery.functions.text import quoted
from refinery.operators.merge import (
    require_unique_keys,
    upsert,
    semi_join_on_keys,
    anti_join_on_keys,
)
from refinery.sources.tables import (
    SHARD_PREFIX,
    Table,
    add_columns,
    apply_staged,
    declare_table,
    insert,
    get_shard_column,
    write_snapshot,
)

# Target shard size. A table is resharded once its shards exceed twice this size.
ROWS_PER_SHARD = 50_000
# Table formats with native MERGE support.
TRANSACTIONAL_FORMATS = ("delta", "hudi", "iceberg")


def declare_sharded_table(
    table: Table, schema: StructType, keys: Sequence[str], shards: int | None = None
) -> None:
    """Create a sharded table if it does not exist, starting with one shard per core by default.

    Missing columns are added to an existing table. Its shards are preserved; if it is unsharded,
    it is sharded now, unless it is user-owned.
    """
    shards = shards or table.spark.sparkContext.defaultParallelism
    if table.user_owned:
        declare_table(table, schema)
    else:
        shard_col = f"{SHARD_PREFIX}{shards}"
        declare_table(
            table, StructType(list(schema)).add(shard_col, IntegerType()), shard_col
        )
        if get_shard_column(table.spark.table(table.name)) is None:
            _reshard(
                table,
                keys,
                max(shards, math.ceil(table.read().count() / ROWS_PER_SHARD)),
            )
    add_columns(table, schema)


def merge_rows(
    rows: DataFrame,
    table: Table,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
    *,
    known_unique: bool = False,
    stamps: Sequence[str] = (),
) -> int | None:
    """Upsert ``rows`` into a table, matching columns by name, and delete the keys in ``deletes``.

    Input with duplicate keys is rejected before anything is written; ``known_unique`` skips this
    check. The merge is idempotent. The keys of ``rows`` are read more than once, so cache the
    DataFrame if it is expensive to compute.

    Args:
        stamps: Audit columns ignored when detecting which shards need to be rewritten.

    Returns:
        The table's new row count if the merge wrote a new snapshot, otherwise None.
    """
    if not known_unique:
        require_unique_keys(rows, keys)
    if table.user_owned:
        apply_staged(table)
        if table.entry().get("provider") in TRANSACTIONAL_FORMATS:
            _merge_in_transaction(rows, table, keys, deletes)
            return None
    target_df = table.spark.table(table.name)
    shard_col = get_shard_column(target_df)
    if shard_col is None:
        row_count = write_snapshot(
            upsert(target_df, rows, keys, deletes).to(target_df.schema), table
        )
        return None if table.user_owned else row_count

    shards = int(shard_col.removeprefix(SHARD_PREFIX))
    shard_no = _shard_no(keys, shards)
    changed_keys_df = _find_changed_keys(target_df, rows.drop(*stamps), keys, deletes)
    if affected_shards := changed_keys_df.agg(F.collect_set(shard_no)).first()[0]:
        affected_df = target_df.where(F.col(shard_col).isin(affected_shards))
        merged_df = upsert(
            affected_df, rows.withColumn(shard_col, shard_no), keys, deletes
        )
        rows_written = _overwrite_shards(
            merged_df.to(target_df.schema), table, shard_col, affected_shards
        )
        if (avg_shard_rows := rows_written / len(affected_shards)) > 2 * ROWS_PER_SHARD:
            _reshard(table, keys, math.ceil(shards * avg_shard_rows / ROWS_PER_SHARD))
    return None


def _shard_no(keys: Sequence[str], shards: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("int")


def _reshard(table: Table, keys: Sequence[str], shards: int) -> None:
    shard_col = f"{SHARD_PREFIX}{shards}"
    sharded_df = table.read().withColumn(shard_col, _shard_no(keys, shards))
    write_snapshot(sharded_df.hint("rebalance", shard_col), table, shard_col)


def _find_changed_keys(
    target_df: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None,
) -> DataFrame:
    """Return the keys of new or changed rows, plus the delete keys that exist in the target."""
    if not target_df.inputFiles():
        return rows.select(*keys)
    columns = [F.col(quoted(name)) for name in rows.columns]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).alias("_content")
    new_df = rows.select(*keys, row_hash)
    old_df = target_df.select(*keys, row_hash)
    changed_df = anti_join_on_keys(new_df, old_df, new_df.columns)
    if deletes is not None:
        changed_df = changed_df.union(semi_join_on_keys(old_df, deletes, keys))
    return changed_df.select(*keys)


def _overwrite_shards(
    rows: DataFrame, table: Table, shard_col: str, shards: Sequence[int]
) -> int:
    observation = Observation()
    metrics = (F.collect_set(shard_col).alias("shards"), F.count("*").alias("rows"))
    insert(
        rows.hint("rebalance", shard_col).observe(observation, *metrics),
        table,
        replace_partitions=True,
    )
    # Dynamic overwrite only replaces partitions that receive rows, so clear the others explicitly.
    null_values = ", ".join("NULL" for name in rows.columns if name != shard_col)
    for empty_shard in set(shards) - set(observation.get["shards"]):
        table.spark.sql(
            f"INSERT OVERWRITE {table.name} PARTITION ({shard_col} = {empty_shard}) "
            f"SELECT {null_values} WHERE false"
        )
    return observation.get["rows"]


def _merge_in_transaction(
    rows: DataFrame, table: Table, keys: Sequence[str], deletes: DataFrame | None
) -> None:
    changes_df = rows.withColumn("_delete", F.lit(False))
    if deletes is not None:
        tombstones_df = deletes.select(*keys, F.lit(True).alias("_delete")).distinct()
        changes_df = anti_join_on_keys(changes_df, tombstones_df, keys).unionByName(
            tombstones_df, allowMissingColumns=True
        )
    values = {quoted(name): F.col(f"change.{quoted(name)}") for name in rows.columns}
    key_conditions = (
        F.col(f"{table.name}.{quoted(key)}").eqNullSafe(values[quoted(key)])
        for key in keys
    )
    merge = changes_df.alias("change").mergeInto(
        table.name, functools.reduce(operator.and_, key_conditions)
    )
    merge = merge.whenMatched(F.col("_delete")).delete().whenMatched().update(values)
    merge.whenNotMatched(~F.col("_delete")).insert(values).merge()
