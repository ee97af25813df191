"""Silver stage: write the latest version of each chapter and quarantine rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row

from refinery.chapters import CHAPTERS, QUARANTINE_COLUMNS, SILVER_COLUMNS
from refinery.operators.quality import (
    OK,
    QUARANTINED,
    WARNING,
    filter_passing_rows,
    filter_quarantined_rows,
)
from refinery.operators.reports import group_volumes, summary_metrics
from refinery.plans.layout import conform_to_schema
from refinery.plans.ledger import read_effective_rows
from refinery.plans.refine import refine
from refinery.scratch import cached
from refinery.sources.lakehouse import Product
from refinery.sources.tables import write_snapshot
from refinery.spec import Load, ProductSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """Row counts and data quality results for a load, after scope filtering and deduplication.

    ``volumes`` has a ``state_code``, ``row_count`` and ``verdict`` for each state in scope.
    """

    rows_in: int
    rows_quarantined: int
    rows_warned: int
    rows_ok: int
    rows_passing: int
    volumes: Sequence[Row]

    @staticmethod
    def metrics(spec: ProductSpec = CHAPTERS) -> list[Column]:
        """Return the aggregate expressions that compute a report from quality-tagged rows."""
        volumes = group_volumes("state_code", spec.scope, spec.required_states)
        return [*summary_metrics(), volumes.alias("volumes")]

    @property
    def by_status(self) -> list[tuple[str, int]]:
        """Nonzero row counts per status, sorted by status."""
        counts = {
            OK: self.rows_ok,
            WARNING: self.rows_warned,
            QUARANTINED: self.rows_quarantined,
        }
        return sorted((status, count) for status, count in counts.items() if count)

    def log(self, name: str) -> None:
        """Log the report, with failed volume checks as warnings."""
        log.info(
            "%s: %d rows in, %d quarantined, %d warned, %d OK",
            name,
            self.rows_in,
            self.rows_quarantined,
            self.rows_warned,
            self.rows_ok,
        )
        for status, count in self.by_status:
            log.info("%s: %d rows with status %s", name, count, status)
        for state_code, row_count, verdict in self.volumes:
            level = logging.WARNING if verdict.startswith("FAIL") else logging.INFO
            log.log(
                level,
                "%s: %s has %d passing rows: %s",
                name,
                state_code,
                row_count,
                verdict,
            )


def rebuild_silver(
    product: Product,
    load: Load,
    spec: ProductSpec = CHAPTERS,
    *,
    keep_old_rejects: bool = False,
) -> QualityReport:
    """Rebuild the silver and quarantine tables from all runs that have not been withdrawn."""
    tagged_df = refine(read_effective_rows(product), load, spec)
    return write_silver(tagged_df, product, spec, keep_old_rejects=keep_old_rejects)


def write_silver(
    tagged_df: DataFrame,
    product: Product,
    spec: ProductSpec = CHAPTERS,
    *,
    keep_old_rejects: bool = False,
    quarantine_columns: Sequence[str] = QUARANTINE_COLUMNS,
    already_cached: bool = False,
) -> QualityReport:
    """Split rows with quality tags and load metadata into silver and quarantine; return a report.

    The input is computed once, and metrics are collected during the first write. Failed volume
    checks are non-blocking. A load with no rejected rows empties the quarantine table unless
    ``keep_old_rejects`` is set. Set ``already_cached`` to avoid caching the input again.
    """
    observation = Observation()
    with nullcontext() if already_cached else cached(tagged_df):
        valid_df = filter_passing_rows(
            tagged_df.observe(observation, *QualityReport.metrics(spec))
        )
        write_snapshot(conform_to_schema(valid_df, SILVER_COLUMNS), product.silver)
        report = QualityReport(**observation.get)
        if report.rows_quarantined or not keep_old_rejects:
            quarantined_df = conform_to_schema(
                filter_quarantined_rows(tagged_df), quarantine_columns
            )
            write_snapshot(quarantined_df, product.quarantine)
    report.log(product.name)
    return report
