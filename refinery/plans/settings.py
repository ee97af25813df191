"""Override a product's built-in scope and quality rules from settings tables.

Both tables are small, so they are collected and converted to column expressions. The data is then
validated inline by generated code, without a join.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS
from refinery.functions.text import is_missing
from refinery.operators.quality import (
    OK,
    QUARANTINED,
    WARNING,
    Rule,
    Severity,
    has_status,
)
from refinery.operators.small import collect_small
from refinery.spec import ProductSpec


def with_state_settings(
    settings: DataFrame, spec: ProductSpec = CHAPTERS
) -> ProductSpec:
    """Return the spec with the states, aliases and volume expectations from ``state_settings``.

    Ambiguous aliases that map to more than one state are dropped.
    """
    aliases = F.concat(F.array("state_code"), F.coalesce("aliases", F.array()))
    upper_aliases = F.transform(F.array_compact(aliases), lambda alias: F.upper(alias))
    states = collect_small(
        settings.select("state_code", "must_have_rows", upper_aliases), "states"
    )

    codes_by_alias: dict[str, set[str]] = {}
    for code, _, state_aliases in states:
        for alias in state_aliases:
            codes_by_alias.setdefault(alias, set()).add(code)
    return replace(
        spec,
        aliases={
            alias: min(codes)
            for alias, codes in codes_by_alias.items()
            if len(codes) == 1
        },
        scope=sorted(code for code, _, _ in states),
        required_states=sorted(code for code, required, _ in states if required),
    )


def check_state_volumes(tagged_df: DataFrame, settings: DataFrame) -> DataFrame:
    """Count rows by status per configured state; ``FAIL`` required states with no passing rows."""
    statuses = {"rows_ok": OK, "rows_warned": WARNING, "rows_quarantined": QUARANTINED}
    counts = tagged_df.groupBy("state_code").agg(
        *(
            F.count_if(has_status(status)).alias(name)
            for name, status in statuses.items()
        )
    )
    states = settings.select("state_code", "must_have_rows").join(
        counts, "state_code", "left"
    )
    is_failing = F.col("must_have_rows") & (
        F.col("rows_ok") + F.col("rows_warned") == 0
    )
    return states.fillna(0, list(statuses)).select(
        "state_code",
        *statuses,
        F.when(is_failing, "FAIL").otherwise("OK").alias("verdict"),
    )


def with_rule_table(rules: DataFrame, spec: ProductSpec = CHAPTERS) -> ProductSpec:
    """Return the spec with its rules replaced by those in a ``quality_rules`` table.

    ``required`` flags nulls, empty strings and NaN, and is the only rule type that flags null or
    NaN. ``bounds`` checks a numeric range, ``length`` checks string length in code points, and
    ``banned`` is a case-insensitive denylist. A missing limit is unbounded. A rule never fires if it
    is disabled, references an unknown field, or does not apply to the field's data type.
    """
    rule_rows = sorted(
        collect_small(rules, "quality rules"), key=lambda row: row.rule_no
    )

    def build_rules() -> list[Rule]:
        return [
            Rule(
                Severity(row.severity),
                row.reason,
                _build_violation_condition(row, spec),
            )
            for row in rule_rows
            if row.severity in tuple(Severity) and row.field_name in spec.fields
        ]

    return replace(spec, rules=build_rules)


def _build_violation_condition(rule_row: Row, spec: ProductSpec) -> Column:
    value = F.col(rule_row.field_name)
    match rule_row.test_kind, spec.types.get(rule_row.field_name, "string"):
        case "required", "string":
            return is_missing(rule_row.field_name)
        case "required", "double":
            return value.isNull() | F.isnan(value)
        case "bounds", "double":
            return ~F.isnan(value) & _is_out_of_range(
                value, rule_row.low, rule_row.high
            )
        case "length", "string":
            return _is_out_of_range(F.length(value), rule_row.low, rule_row.high)
        case "banned", "string":
            banned = [
                F.upper(F.lit(text))
                for text in rule_row.banned or ()
                if text is not None
            ]
            return F.upper(value).isin(banned)
    return F.lit(False)


def _is_out_of_range(value: Column, low: float | None, high: float | None) -> Column:
    low = -math.inf if low is None or math.isnan(low) else low
    high = math.inf if high is None or math.isnan(high) else high
    return (value < low) | (value > high)
