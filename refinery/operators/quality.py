"""Row-level data quality rules. A failure quarantines the row; a warning only flags it."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.geo import is_valid_coordinate
from refinery.functions.text import is_missing

# The dq_status values and the delimiter used to join reasons.
OK = "OK"
WARNING = "WARNING"
QUARANTINED = "QUARANTINED"
REASON_SEPARATOR = "; "


class Severity(StrEnum):
    FAIL = "FAIL"
    WARN = "WARN"


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that rejects or flags rows where ``violated`` is true. Null is not a violation.

    ``reads`` optionally lists the payload fields that ``violated`` uses, so jobs can prune the rest.
    """

    severity: Severity
    reason: str
    violated: Column
    reads: Sequence[str] | None = None


def rule_required_key(column: str, reason: str) -> Rule:
    """Fail rows whose key is null or empty."""
    return Rule(Severity.FAIL, reason, is_missing(column), [column])


def rule_coordinates(longitude: str, latitude: str, reason: str) -> Rule:
    """Fail rows whose coordinates are null, NaN or out of range. Bounds are inclusive."""
    is_invalid = ~is_valid_coordinate(F.col(longitude), F.col(latitude))
    return Rule(Severity.FAIL, reason, is_invalid, [longitude, latitude])


def rule_not_empty(column: str, reason: str) -> Rule:
    """Warn on null or empty strings."""
    return Rule(Severity.WARN, reason, is_missing(column), [column])


def rule_not_null(column: str, reason: str) -> Rule:
    """Warn on null values."""
    return Rule(Severity.WARN, reason, F.col(column).isNull(), [column])


def rule_not_placeholder(column: str, placeholders: Sequence[str], reason: str) -> Rule:
    """Warn on null values and case-insensitive matches of ``placeholders``."""
    is_placeholder = F.upper(column).isin(
        [F.upper(F.lit(text)) for text in placeholders]
    )
    return Rule(
        Severity.WARN, reason, F.col(column).isNull() | is_placeholder, [column]
    )


def collect_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_fail`` and ``dq_warnings``: violation reasons in rule order, or an empty string."""

    def concat_reasons(severity: Severity) -> Column:
        reasons = (
            F.when(rule.violated, rule.reason)
            for rule in rules
            if rule.severity == severity
        )
        return F.concat_ws(REASON_SEPARATOR, *reasons)

    return df.withColumns(
        {
            "dq_fail": concat_reasons(Severity.FAIL),
            "dq_warnings": concat_reasons(Severity.WARN),
        }
    )


def any_violated(rules: Sequence[Rule], severity: Severity) -> Column:
    """Return whether the row violates any rule of this severity. The result is never null."""
    conditions = (rule.violated for rule in rules if rule.severity == severity)
    return F.coalesce(
        functools.reduce(operator.or_, conditions, F.lit(False)), F.lit(False)
    )


def classify_status(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_status``: QUARANTINED on any failure, else WARNING on any warning, else OK."""
    status = (
        F.when(any_violated(rules, Severity.FAIL), QUARANTINED)
        .when(any_violated(rules, Severity.WARN), WARNING)
        .otherwise(OK)
    )
    return df.withColumn("dq_status", status)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``dq_fail``, ``dq_warnings`` and ``dq_status`` columns."""
    return classify_status(collect_reasons(df, rules), rules)


def has_status(status: str) -> Column:
    """Return whether a tagged row has the given ``dq_status``."""
    return F.col("dq_status") == status


def has_reason(column: str, reason: str) -> Column:
    """Return whether ``column`` (``dq_fail`` or ``dq_warnings``) lists the given reason."""
    return F.array_contains(F.split(column, REASON_SEPARATOR), reason)


def filter_passing_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows with status OK or WARNING."""
    return tagged_df.where(~has_status(QUARANTINED))


def filter_quarantined_rows(
    tagged_df: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the quarantined rows, projected to ``columns``."""
    return tagged_df.where(has_status(QUARANTINED)).select(*columns)
