"""Incrementally load new runs into silver."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from refinery.chapters import (
    BRONZE_COLUMNS,
    CHAPTERS,
    KEY,
    LOAD_METADATA_COLUMNS,
    SILVER_COLUMNS,
)
from refinery.functions.calendar import from_micros
from refinery.operators.quality import filter_passing_rows, filter_quarantined_rows
from refinery.plans.layout import conform_to_schema, build_schema
from refinery.plans.ledger import (
    read_effective_rows,
    is_in_files,
    sync_ledger,
    exclude_withdrawn_runs,
)
from refinery.plans.refine import refine, version
from refinery.plans.silver import QualityReport, write_silver
from refinery.scratch import materialize
from refinery.sources.lakehouse import SILVER, Product
from refinery.sources.merging import merge_rows
from refinery.sources.tables import declare_table, write_snapshot
from refinery.spec import Load, ProductSpec

# The progress table records each (bronze file, ingest timestamp) pair that has been loaded.
_PROGRESS_SCHEMA = (
    StructType().add("file", StringType()).add("ingest_date", TimestampType())
)


def load_increment(
    product: Product,
    load: Load,
    spec: ProductSpec = CHAPTERS,
    *,
    before: datetime | None = None,
) -> QualityReport | None:
    """Load unprocessed bronze rows into silver and quarantine, or return None if there are none.

    New rows are detected by file, regardless of their timestamps, and only those rows are parsed.
    Silver and quarantine together hold the latest version of every chapter, and incoming records
    are upserted unless they are older. To support this, the job's quarantine table uses the full
    silver schema.

    Progress is committed last, so a partially completed load can safely be rerun.

    Args:
        before: Exclusive cutoff. Rows at or after this timestamp are deferred to a later load.
    """
    progress = product.table(SILVER, "progress")
    declare_table(progress, _PROGRESS_SCHEMA)
    for table in (product.silver, product.quarantine):
        declare_table(table, build_schema(SILVER_COLUMNS))
    is_before_cutoff = F.lit(True) if before is None else F.col("ingest_date") < before
    batches = (
        sync_ledger(product)
        .where(is_before_cutoff)
        .select(*_PROGRESS_SCHEMA.names)
        .distinct()
    )

    if _can_resume(product, progress.read()):
        pending_batches = batches.join(progress.read(), _PROGRESS_SCHEMA.names, "anti")
        scan_bounds = pending_batches.agg(
            F.collect_set("file"), F.unix_micros(F.min("ingest_date"))
        )
        files, start_micros = scan_bounds.first()
        if not files:
            return None
        is_recent = F.col("ingest_date") >= from_micros(start_micros)
        new_df = product.bronze.read().where(
            is_in_files(files) & is_recent & is_before_cutoff
        )
        updates = refine(exclude_withdrawn_runs(new_df, product), load, spec)
        report = _merge_latest_records(updates, is_recent, product, spec)
        batches = progress.read().unionByName(pending_batches)
    else:
        tagged_df = refine(
            read_effective_rows(product).where(is_before_cutoff), load, spec
        )
        report = write_silver(
            tagged_df, product, spec, quarantine_columns=SILVER_COLUMNS
        )
    write_snapshot(batches, progress)
    return report


def diff_silver(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``change_kind``, plus a null-filled row for each removed chapter.

    A chapter is ``REPLACED`` when its row comes from another run, even with the same values. The
    other kinds are ``ADDED``, ``REMOVED`` and ``KEPT``.
    """
    source_run = F.struct("ingest_date", "run_id")
    old, new = F.col("_old"), F.col("_new")
    change_kind = (
        F.when(old.isNull(), "ADDED")
        .when(new.isNull(), "REMOVED")
        .when(old != new, "REPLACED")
        .otherwise("KEPT")
    )
    previous = before.select(KEY, source_run.alias("_old"))
    joined = after.withColumn("_new", source_run).join(previous, KEY, "full")
    return joined.withColumn("change_kind", change_kind).drop("_old", "_new")


def _can_resume(product: Product, progress: DataFrame) -> bool:
    """Check that the stored state allows an incremental load; a full rebuild or reset breaks it."""
    tables = (product.silver, product.quarantine)
    has_bronze_columns = all(
        set(BRONZE_COLUMNS) <= set(table.read().columns) for table in tables
    )
    return (
        has_bronze_columns
        and progress.columns == _PROGRESS_SCHEMA.names
        and bool(progress.inputFiles())
    )


def _read_silver_and_quarantine(product: Product) -> DataFrame:
    return product.silver.read().unionByName(
        product.quarantine.read(), allowMissingColumns=True
    )


def _merge_latest_records(
    updates: DataFrame, is_recent: Column, product: Product, spec: ProductSpec
) -> QualityReport:
    """Upsert records with no newer stored version. Only rows matching ``is_recent`` can be newer."""
    existing_cols = (F.col(KEY).alias("rival_id"), version().alias("rival_version"))
    existing = (
        _read_silver_and_quarantine(product).where(is_recent).select(*existing_cols)
    )
    is_stale = F.col(KEY).eqNullSafe(F.col("rival_id")) & (
        F.col("rival_version") > version()
    )
    changed = materialize(
        conform_to_schema(updates.join(existing, is_stale, "anti"), SILVER_COLUMNS)
    )
    if changed.row_count:
        passing = filter_passing_rows(changed.rows)
        quarantined = filter_quarantined_rows(changed.rows)
        merge = partial(
            merge_rows, keys=[KEY], known_unique=True, stamps=LOAD_METADATA_COLUMNS
        )
        merge(passing, product.silver, deletes=quarantined)
        merge(quarantined, product.quarantine, deletes=passing)
    report = QualityReport(
        **_read_silver_and_quarantine(product)
        .agg(*QualityReport.metrics(spec))
        .first()
        .asDict()
    )
    report.log(product.name)
    return report
