"""Move small, bounded datasets such as settings and reports between the driver and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refinery.functions.calendar import from_micros

MAX_SETTINGS_ROWS = 2_000

# The number of weeks in 10,000 years, the full range of a timestamp.
_MAX_WEEKS = 522_000


def collect_small(
    df: DataFrame, description: str, at_most: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect a DataFrame to the driver, raising instead of truncating above ``at_most`` rows."""
    rows = df.limit(at_most + 1).collect()
    if len(rows) > at_most:
        raise ValueError(f"Expected at most {at_most} {description}")
    return rows


def collect_distinct_weeks(df: DataFrame, week: Column) -> list[int]:
    """Return the distinct week numbers in ascending order."""
    rows = collect_small(df.select(week).distinct(), "weeks", _MAX_WEEKS)
    return sorted(number for (number,) in rows)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_min_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the minimum of a timestamp column in UTC, or None if it has no values.

    Collecting the timestamp directly would return a naive datetime in the driver's time zone.
    """
    micros = df.agg(F.unix_micros(F.min(timestamp_col))).first()[0]
    return None if micros is None else from_micros(micros)
