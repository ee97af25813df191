"""Upsert and null-safe join helpers for merging DataFrames by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import quoted


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in the source make a merge ambiguous."""


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if two rows share a key."""
    duplicates = df.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    example = duplicates.select(*keys).first()
    if example is not None:
        raise DuplicateKeyError(
            f"More than one source row has the key {example.asDict()}"
        )


def anti_join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, using null-safe equality."""
    return _null_safe_join(left, right.select(*keys), keys, "anti")


def semi_join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, using null-safe equality."""
    return _null_safe_join(left, right.select(*keys), keys, "semi")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Update matched target rows from the source, insert new keys and keep unmatched target rows.

    Source keys must be unique; see ``require_unique_keys``. Keys in ``deletes`` are removed from
    the result, whichever side they come from. Target-only columns keep their values and are null
    for inserted rows. If there are no such columns, only the source's key columns are joined.
    """
    source_columns = {name.lower() for name in source.columns}
    if target_only_columns := [
        quoted(name) for name in target.columns if name.lower() not in source_columns
    ]:
        updates = _null_safe_join(
            source, target.select(*keys, *target_only_columns), keys, "left"
        )
    else:
        updates = source
    merged = anti_join_on_keys(target, source, keys).unionByName(updates)
    return merged if deletes is None else anti_join_on_keys(merged, deletes, keys)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
