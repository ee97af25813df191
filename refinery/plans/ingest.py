"""The bronze stage: ingest fetched pages into the append-only raw log."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import BRONZE_COLUMNS
from refinery.operators.shape import add_ingest_metadata
from refinery.plans.layout import declare_bronze, conform_to_schema
from refinery.plans.ledger import sync_ledger, list_log_files
from refinery.scratch import MaterializedFrame, materialize
from refinery.sources.lakehouse import Product
from refinery.sources.pages import (
    check_pages,
    is_complete_run,
    validate_runs,
    explode_features,
    select_pages_to_ingest,
)
from refinery.sources.tables import append_history

log = logging.getLogger(__name__)


class FailedRunError(RuntimeError):
    """Raised when a run cannot be ingested and ``all_or_nothing`` is set."""


@dataclass(frozen=True)
class IngestReport:
    """The ingested row count and the failed runs, with their reasons from ``validate_runs``."""

    landed_rows: int
    failed_runs: MaterializedFrame


def ingest(
    pages: DataFrame, product: Product, *, all_or_nothing: bool = False
) -> IngestReport:
    """Append the features of every complete run in ``pages`` to bronze.

    A run with an invalid or missing page is skipped and reported. The other runs are still
    ingested, unless ``all_or_nothing`` is set, which raises an error instead. Ingestion is
    idempotent: runs already in the ledger are skipped without reading earlier bronze files.
    """
    declare_bronze(product)
    runs = find_pending_runs(check_pages(pages), product)
    return ingest_runs(pages, runs, product, all_or_nothing=all_or_nothing)


def find_pending_runs(checked_pages: DataFrame, product: Product) -> MaterializedFrame:
    """Return the ``validate_runs`` results for the runs that have not been ingested yet.

    Complete runs with no features are excluded. They write nothing to bronze, so they would
    otherwise trigger a page scan and an empty append every time they are submitted.
    """
    ingested_run_ids = sync_ledger(product).select("run_id").distinct()
    return materialize(
        validate_runs(checked_pages, keep_empty=False).join(
            ingested_run_ids, "run_id", "anti"
        )
    )


def ingest_runs(
    pages: DataFrame,
    runs: MaterializedFrame,
    product: Product,
    *,
    all_or_nothing: bool = False,
) -> IngestReport:
    """Append the validated ``runs`` that are complete to bronze, and report the rest as failed."""
    failed_runs = _report_failures(runs, product)
    if failed_runs.row_count and all_or_nothing:
        raise FailedRunError(
            f"Nothing was landed because of {failed_runs.rows.first().asDict()}"
        )

    ingested_count = 0
    if runs.row_count > failed_runs.row_count:
        projected_pages = pages.select(
            "run_id", "result_offset", "source_url", "run_at", "body"
        )
        features = explode_features(select_pages_to_ingest(projected_pages, runs))
        rows = add_ingest_metadata(
            features, F.col("source_url"), F.col("run_id"), F.col("run_at")
        )
        # Finding the pending runs already synced the ledger, so only the new files need adding.
        existing_files = list_log_files(product)
        ingested_count = append_raw(rows.select(*BRONZE_COLUMNS), product)
        sync_ledger(product, existing_files)
    log.info("%s: %d rows landed in bronze", product.name, ingested_count)
    return IngestReport(ingested_count, failed_runs)


def append_raw(rows: DataFrame, product: Product) -> int:
    """Append raw rows to bronze, including any extra columns, and return the appended row count.

    Rows are rebalanced first; otherwise every task would write a small file to every partition. A
    skewed ``ingest_date`` is still split across tasks.
    """
    rebalanced = conform_to_schema(rows, BRONZE_COLUMNS).hint(
        "rebalance", "ingest_date"
    )
    return append_history(rebalanced, product.bronze, "ingest_date")


def _report_failures(runs: MaterializedFrame, product: Product) -> MaterializedFrame:
    """Return the runs that cannot be ingested, and log their count per failure reason."""
    failed = runs.where(~is_complete_run())
    failure_counts = sorted(
        failed.rows.groupBy("outcome", "last_verdict").count().collect()
    )
    for outcome, verdict, count in failure_counts:
        log.info(
            "%s: %d runs not landed: %s, last page %s",
            product.name,
            count,
            outcome,
            verdict,
        )
    return replace(failed, row_count=sum(count for _, _, count in failure_counts))
