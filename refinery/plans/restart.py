"""Resume a restarted load from the silver and quarantine tables it has already written."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace

from refinery.chapters import CHAPTERS, QUARANTINE_COLUMNS, SILVER_COLUMNS
from refinery.plans.layout import build_schema
from refinery.plans.ledger import list_log_files
from refinery.plans.silver import QualityReport, rebuild_silver
from refinery.sources.folders import leave_marker, glob_paths
from refinery.sources.lakehouse import Product
from refinery.sources.tables import declare_table
from refinery.spec import Load, ProductSpec

log = logging.getLogger(__name__)


def ensure_silver(
    product: Product, load: Load, spec: ProductSpec = CHAPTERS
) -> QualityReport:
    """Run ``rebuild_silver``, unless this load already completed it and nothing has changed since.

    After both tables are written, a marker in the silver snapshot records fingerprints of their
    inputs and output files. Any change to the load id or timestamp, spec, raw files, withdrawn runs
    or either table's files triggers a rebuild. Rules are compared by their ``repr``, so a change
    that is not visible there, such as one inside a UDF, requires a new load.

    User-owned tables are always rebuilt, because their format may change rows without changing the
    file list.
    """
    if product.lakehouse.user_owned:
        return rebuild_silver(product, load, spec)
    settings = (
        load.run_id,
        load.at.timestamp(),
        replace(spec, rules=None),
        spec.rules(),
    )
    sources = (sorted(list_log_files(product)), product.withdrawn.snapshots()[-1:])
    marker = f"_BUILT-{_digest(settings, sources)}"
    if _has_valid_marker(product, marker):
        log.info("%s: load %s has already written silver", product.name, load.run_id)
        return _build_report_from_tables(product, spec)
    report = rebuild_silver(product, load, spec)
    leave_marker(
        product.spark,
        f"{product.silver.snapshots()[-1]}/{marker}-{_fingerprint_tables(product)}",
    )
    return report


def _has_valid_marker(product: Product, marker: str) -> bool:
    """Check that silver has the marker and that its fingerprint still matches both tables."""
    snapshots = product.silver.snapshots()
    if not snapshots or not glob_paths(product.spark, snapshots[-1], f"{marker}-*"):
        return False
    declare_table(product.silver, build_schema(SILVER_COLUMNS))
    declare_table(product.quarantine, build_schema(QUARANTINE_COLUMNS))
    return bool(
        glob_paths(
            product.spark, snapshots[-1], f"{marker}-{_fingerprint_tables(product)}"
        )
    )


def _fingerprint_tables(product: Product) -> str:
    """Hash the schemas and file lists of the silver and quarantine tables in the catalog."""
    tables = (product.silver.read(), product.quarantine.read())
    return _digest(*((df.dtypes, sorted(df.inputFiles())) for df in tables))


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _build_report_from_tables(product: Product, spec: ProductSpec) -> QualityReport:
    df = product.silver.read().unionByName(
        product.quarantine.read(), allowMissingColumns=True
    )
    report = QualityReport(**df.agg(*QualityReport.metrics(spec)).first().asDict())
    report.log(product.name)
    return report
