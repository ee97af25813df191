"""Compare Spark results with DuckDB results computed from the same input files."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refinery.queries import get_registered_queries
from refinery.queries.definitions import get_sql_definition

# Ingestion preserves a feature's JSON value but not its whitespace.
_JSON_COLUMNS_BY_QUERY = {"ingest_to_bronze": ["raw_payload"]}


def run_query(name: str, data_dir: Path) -> DataFrame:
    """Run a registered query by name."""
    return get_registered_queries()[name](SparkSession.active(), str(data_dir))


def assert_matches_sql_definition(
    actual_df: DataFrame, name: str, data_dir: Path
) -> None:
    """Assert that the DataFrame matches the result of the named query's SQL definition."""
    assert_same_rows(
        actual_df,
        run_sql(get_sql_definition(name), data_dir),
        _JSON_COLUMNS_BY_QUERY.get(name, ()),
    )


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each input table registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table, json_columns: Collection[str] = ()
) -> None:
    """Assert that columns, types and rows match, including duplicates and ignoring row order.

    Doubles are compared to 12 significant digits. Columns in ``json_columns`` are compared as parsed JSON.
    """
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _rows(actual, json_columns)
    expected_rows = _rows(expected, json_columns)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {sorted(unexpected, key=repr)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=repr)[:3]}"
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return _rows(df.select(*columns or ["*"]).toArrow(), ())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    records = [
        tuple(row.values()) for row in df.select(key, *columns).toArrow().to_pylist()
    ]
    values_by_key = {
        record[0]: record[1] if len(columns) == 1 else record[1:] for record in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _rows(table: pa.Table, json_columns: Collection[str]) -> Counter:
    columns = [
        map(
            _normalize_json if name in json_columns else _to_comparable,
            table[name].to_pylist(),
        )
        for name in table.column_names
    ]
    return Counter(zip(*columns))


def _normalize_json(text: str | None) -> str | None:
    def parse_number(literal: str) -> float:
        return float(literal) or 0.0

    if not text:
        return text
    return json.dumps(
        json.loads(text, parse_int=parse_number, parse_float=parse_number),
        sort_keys=True,
    )


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
