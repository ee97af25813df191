"""Helpers for quoting, parsing and normalizing strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^ *([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity) *\z"


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier so that slashes, dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_missing(column: str) -> Column:
    """Check whether a string column is null or empty. Whitespace-only values are not missing."""
    return F.coalesce(F.col(column) == "", F.lit(True))


def map_lookup(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small mapping, returning null if the key is absent."""
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col.cast("map<string, string>"), text)


def to_double(text: Column) -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity``; return null for anything else.

    A plain cast would also accept Java literals such as ``12d`` and ``0x1p3``.
    """
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_unsigned_integer(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` digits with no sign or spaces; return null for anything else."""
    return F.when(text.rlike(rf"^\d{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse up to 13 digits as a timestamp in epoch milliseconds; return null for anything else."""
    return F.timestamp_millis(to_unsigned_integer(text, 13))


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(F.trim(name))
