"""Parse raw JSON into typed, normalised columns and add audit metadata, without a shuffle."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import map_lookup, quoted, to_double

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}

# Randomised so that input JSON cannot collide with or spoof this field name.
_WRAPPER_KEY = f"f{secrets.token_hex(6)}"


def parse_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into a ``schema`` struct named ``output_col``.

    The struct is null unless the input is exactly one JSON object. A field of the wrong type
    becomes null without affecting the other fields.

    ``from_json`` alone returns partial results after a syntax error and ignores trailing text. The
    input is therefore wrapped in an envelope that only parses to the end for well-formed JSON, and
    is followed by a sentinel that input closing the envelope early cannot spoof. Only corrupt
    records are parsed a second time, to distinguish syntax errors from type mismatches.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":['),
        F.col(json_col),
        F.lit(f',{{"{_WRAPPER_KEY}":true}}],"closed":true}}'),
    )
    element_schema = f"{schema.strip().removesuffix('>')}, {_WRAPPER_KEY}: boolean>"
    parsed = F.from_json(
        wrapped_json,
        f"{_WRAPPER_KEY} array<{element_schema}>, closed boolean, problem string",
        STRICT_JSON_OPTIONS,
    )

    def extract_document(envelope: Column) -> Column:
        reparsed = F.from_json(
            envelope["problem"], "closed boolean", STRICT_JSON_OPTIONS
        )
        is_closed = F.when(envelope["problem"].isNull(), envelope["closed"]).otherwise(
            reparsed["closed"]
        )
        return F.when(
            is_closed & F.get(envelope[_WRAPPER_KEY], 1)[_WRAPPER_KEY],
            F.get(envelope[_WRAPPER_KEY], 0),
        )

    return df.withColumn(output_col, evaluate_once(parsed, extract_document))


def evaluate_once(
    expr: Column, transform: Callable[[Column], Column] | None = None
) -> Column:
    """Evaluate an expensive ``withColumn`` expression once, applying ``transform`` if given.

    The optimizer would inline a plain expression into every downstream filter and re-evaluate it
    each time. It does not inline the output of a generator.
    """
    singleton = F.array(expr)
    return F.explode(F.transform(singleton, transform) if transform else singleton)


def flatten_json(
    df: DataFrame,
    json_col: str,
    fields: Mapping[str, str],
    is_valid_col: str | None = None,
) -> DataFrame:
    """Add one string column per entry of ``fields`` (name to dotted path), from a single parse.

    Missing fields, JSON nulls and malformed JSON all yield null. ``is_valid_col`` names an optional
    extra column that indicates whether the input was a JSON object.
    """
    paths = {name: path.split(".") for name, path in fields.items()}
    columns = {
        name: F.col(".".join(map(quoted, ["_document", *path])))
        for name, path in paths.items()
    }
    if is_valid_col:
        columns[is_valid_col] = F.col("_document").isNotNull()
    parsed = parse_object(
        df, json_col, _build_string_schema(list(paths.values())), "_document"
    )
    return parsed.withColumns(columns).drop("_document")


def _build_string_schema(paths: Sequence[Sequence[str]]) -> str:
    """Build a nested DDL schema with a string leaf field for each path."""
    if not any(paths):
        return "string"
    children = {
        path[0]: [other[1:] for other in paths if other[0] == path[0]] for path in paths
    }
    field_ddls = (
        f"{quoted(name)}: {_build_string_schema(subpaths)}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Invalid values become null instead of raising."""
    return df.withColumns(
        {
            name: (
                to_double(F.col(name))
                if dtype == "double"
                else F.col(name).try_cast(dtype)
            )
            for name, dtype in types.items()
        }
    )


def normalize_codes(
    df: DataFrame, input_col: str, output_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Add ``output_col``: the code for the upper-cased, untrimmed ``input_col``, null if unmapped."""
    return df.withColumn(output_col, map_lookup(F.upper(input_col), aliases))


def filter_scope(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``column`` exactly matches one of ``values``. Nulls are dropped."""
    return df.where(F.col(column).isin(*values))


def add_ingest_metadata(
    df: DataFrame,
    source_url: Column | str,
    run_id: Column | str,
    ingested_at: Column | datetime,
) -> DataFrame:
    """Add the source URL, run id and ingest timestamp. Each may be a literal or a column."""
    return df.withColumns(
        {
            "source_url": F.lit(source_url),
            "run_id": F.lit(run_id),
            "ingest_date": F.lit(ingested_at),
        }
    )


def add_load_metadata(df: DataFrame, run_id: str, loaded_at: datetime) -> DataFrame:
    """Add the load's timestamp and run id, preserving the ``run_id`` that fetched the rows."""
    return df.withColumns(
        {"lastloaddate": F.lit(loaded_at), "ingest_run_id": F.lit(run_id)}
    )
