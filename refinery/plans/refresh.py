"""Run the pipeline from fetched pages through bronze, silver and gold to the consumer view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from refinery.chapters import CHAPTERS
from refinery.plans.gold import publish
from refinery.plans.incremental import load_increment
from refinery.plans.ingest import IngestReport, ingest
from refinery.plans.restart import ensure_silver
from refinery.plans.silver import QualityReport
from refinery.sources.lakehouse import BRONZE, GOLD, LAYERS, SILVER, Lakehouse
from refinery.spec import Load, ProductSpec


@dataclass(frozen=True)
class RefreshReport:
    """Results of each stage; None for a stage that was not run or had nothing to process."""

    ingested: IngestReport
    quality: QualityReport | None = None
    view_rows: int | None = None


def refresh(
    lakehouse: Lakehouse,
    object_name: str,
    pages: DataFrame,
    load: Load,
    spec: ProductSpec = CHAPTERS,
    *,
    stop_after: str = GOLD,
    all_or_nothing: bool = False,
    incremental: bool = False,
    retired: DataFrame | None = None,
) -> RefreshReport:
    """Ingest the pages, rebuild silver from the full bronze log, and publish to gold.

    If a stage fails, later stages do not run and earlier writes are not rolled back. To retry, call
    this again: every stage reads only persisted tables and is idempotent. With the same ``load``,
    a completed silver stage is skipped; see ``ensure_silver``.

    Args:
        stop_after: The last layer to update.
        all_or_nothing: Fail if any run in ``pages`` cannot be ingested, instead of skipping it.
        incremental: Process only the runs added since the last load, with the same result as a
            full rebuild. Disable it for the first load after a spec change.
        retired: The ids of chapters to delete from gold; see ``get_retired_chapters``.
    """
    if stop_after not in LAYERS:
        raise ValueError(f"stop_after must be one of {LAYERS}")
    product = lakehouse.product(object_name)
    ingest_report = ingest(pages, product, all_or_nothing=all_or_nothing)
    if stop_after == BRONZE:
        return RefreshReport(ingest_report)
    if incremental:
        quality_report = load_increment(product, load, spec)
    else:
        quality_report = ensure_silver(product, load, spec)
    if stop_after == SILVER:
        return RefreshReport(ingest_report, quality_report)
    return RefreshReport(ingest_report, quality_report, publish(product, load, retired))
