"""Lazy batch and streaming transformations that turn raw rows into validated chapters.

The order of the steps matters. The scope filter runs before deduplication, so a chapter that moves
out of scope retains its last in-scope version. Quality rules run after deduplication, so a chapter
whose latest version is rejected does not fall back to an earlier valid one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import BRONZE_COLUMNS, CHAPTERS, KEY
from refinery.functions.text import to_unsigned_integer
from refinery.operators.quality import (
    Severity,
    any_violated,
    apply_rules,
    filter_passing_rows,
)
from refinery.operators.shape import (
    cast_columns,
    filter_scope,
    flatten_json,
    normalize_codes,
    add_load_metadata,
)
from refinery.operators.versions import get_latest_per_key
from refinery.spec import Load, ProductSpec

# A chapter's latest version is the row that sorts highest on these columns. The last three break
# ties within a run, so the result is deterministic regardless of read order.
VERSION_ORDER = ("ingest_date", "run_id", "object_no", "raw_payload", "source_url")
# Payload fields that determine a row's scope, key and position in that order.
RANKING_FIELDS = (KEY, "state", "source_object_id")


def flatten(
    bronze: DataFrame,
    *fields: str,
    spec: ProductSpec = CHAPTERS,
    readable: str | None = None,
) -> DataFrame:
    """Extract the given payload fields (all by default) into typed columns.

    Extracting ``state`` also adds ``state_code``, which is null for aliases not in the spec.
    """
    paths = {name: spec.fields[name] for name in fields or spec.fields}
    df = flatten_json(bronze, "raw_payload", paths, readable)
    df = cast_columns(
        df, {name: dtype for name, dtype in spec.types.items() if name in paths}
    )
    return (
        normalize_codes(df, "state", "state_code", spec.aliases)
        if "state" in paths
        else df
    )


def flatten_remaining_fields(df: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Extract the payload fields that are not already columns."""
    return flatten(
        df, *(name for name in spec.fields if name not in df.columns), spec=spec
    )


def in_scope(spec: ProductSpec = CHAPTERS) -> Column:
    """Return a non-null predicate for whether a flattened row's state is in the product's scope."""
    return F.coalesce(F.col("state_code").isin(*spec.scope), F.lit(False))


def flatten_in_scope(
    bronze: DataFrame, *fields: str, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Flatten the rows and keep those in scope. If given, ``fields`` must include ``state``."""
    return filter_scope(flatten(bronze, *fields, spec=spec), "state_code", spec.scope)


def add_quality_tags(df: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Apply the spec's quality rules, adding ``dq_fail``, ``dq_warnings`` and ``dq_status``."""
    return apply_rules(df, spec.rules())


def flag_rejected_rows(
    bronze: DataFrame, *fields: str, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Flatten the given fields and add a ``rejected`` flag for rows that would be quarantined.

    This is cheaper than ``add_quality_tags``, because warning-only fields are not extracted.
    """
    fail_rules = [rule for rule in spec.rules() if rule.severity == Severity.FAIL]
    required_fields = {*fields, "state"}.union(
        *(rule.reads or spec.fields for rule in fail_rules)
    )
    df = flatten(
        bronze, *(name for name in spec.fields if name in required_fields), spec=spec
    )
    return df.withColumn("rejected", any_violated(fail_rules, Severity.FAIL))


def version() -> Column:
    """Return a struct of a flattened row's bronze columns that sorts by ``VERSION_ORDER``."""
    return F.struct(
        *(_object_no() if name == "object_no" else name for name in VERSION_ORDER)
    )


def newest(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest flattened row per key with bronze columns, ``columns`` and ``aggregates``."""
    selected_columns = dict.fromkeys([*keys, *BRONZE_COLUMNS, *columns])
    order_by = [name for name in VERSION_ORDER if name not in keys]
    latest_df = get_latest_per_key(
        df.select(*selected_columns, _object_no()), keys, order_by, *aggregates
    )
    return latest_df.drop("object_no")


def latest_versions(
    bronze: DataFrame,
    *aggregates: Column,
    by: Sequence[str] = (),
    spec: ProductSpec = CHAPTERS,
    excluded: Column | None = None,
) -> DataFrame:
    """Return the latest in-scope row per chapter id, flattened, in one scan and one shuffle.

    Null and the empty string are two distinct ids. ``by`` adds columns to the deduplication key.
    Deduplication drops most rows of a long history, so only the latest ones are fully parsed.

    Rows matching ``excluded`` are nulled out except for their id, so they rank below all others.
    The ``has_excluded`` column then flags chapters with such rows. If all of a chapter's rows are
    excluded, its ``raw_payload`` is null, which never otherwise happens for an in-scope row.
    """
    candidates = flatten_in_scope(bronze, *RANKING_FIELDS, spec=spec)
    if excluded is not None:
        ranking_columns = (*BRONZE_COLUMNS, "source_object_id")
        masked_columns = {
            name: F.when(excluded, None).otherwise(F.col(name))
            for name in ranking_columns
        }
        candidates = candidates.withColumns(masked_columns)
        aggregates = (
            *aggregates,
            F.bool_or(F.isnull("raw_payload")).alias("has_excluded"),
        )
    return flatten_remaining_fields(
        newest(candidates, [KEY, *by], (), *aggregates), spec
    )


def get_current_chapters(
    bronze: DataFrame, spec: ProductSpec = CHAPTERS, *, excluded: Column | None = None
) -> DataFrame:
    """Return ``latest_versions`` with quality tags, including rejected rows."""
    return add_quality_tags(latest_versions(bronze, spec=spec, excluded=excluded), spec)


def get_valid_chapters(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Return the current chapters that pass validation and belong in silver."""
    return filter_passing_rows(get_current_chapters(bronze, spec))


def refine(
    bronze: DataFrame,
    load: Load,
    spec: ProductSpec = CHAPTERS,
    *,
    excluded: Column | None = None,
) -> DataFrame:
    """Return all silver and quarantine rows: ``get_current_chapters`` with load metadata."""
    return add_load_metadata(
        get_current_chapters(bronze, spec, excluded=excluded), load.run_id, load.at
    )


def _object_no() -> Column:
    return to_unsigned_integer(F.col("source_object_id"), 18).alias("object_no")
