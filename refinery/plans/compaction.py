"""Compact the bronze log to limit its growth."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.operators.joins import lookup_join
from refinery.plans.ledger import exclude_withdrawn_runs
from refinery.plans.refine import RANKING_FIELDS, newest, flatten_in_scope
from refinery.scratch import materialize
from refinery.sources.folders import next_snapshot_number
from refinery.sources.lakehouse import Product
from refinery.sources.tables import IncompatibleTableError, append_history, rewrite_log
from refinery.spec import ProductSpec

_ROW_LOCATION_COLUMNS = ("_file", "_row")


def compact(
    product: Product, before: datetime, spec: ProductSpec = CHAPTERS
) -> tuple[int, int]:
    """Archive the bronze rows older than ``before`` that silver no longer needs.

    An old row is retained only if it is its chapter's latest version, so rebuilding silver and
    quarantine gives the same result. No data is lost: every row is either retained or archived.
    Returns the counts of live rows and newly archived rows.

    The archive is written first, to a partition named after the source snapshot. If the job fails
    before bronze is replaced, a retry overwrites that partition without creating duplicates.
    Streaming readers of bronze do not treat rewritten rows as new.
    """
    if product.bronze.user_owned:
        raise IncompatibleTableError(
            f"{product.bronze.name} is the user's own, and is only appended to"
        )
    # File path and row index distinguish exact duplicates and form a skew-free join key.
    bronze = product.bronze.read().select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    columns = [name for name in bronze.columns if name not in _ROW_LOCATION_COLUMNS]
    is_old = F.col("ingest_date") < before
    in_scope = flatten_in_scope(
        exclude_withdrawn_runs(bronze, product), *RANKING_FIELDS, spec=spec
    )
    latest_df = newest(in_scope, [KEY], bronze.columns)
    retained = materialize(latest_df.where(is_old).select(*bronze.columns))

    retained_keys = retained.select(*_ROW_LOCATION_COLUMNS)
    to_archive = lookup_join(
        bronze.where(is_old),
        retained_keys,
        _ROW_LOCATION_COLUMNS,
        "anti",
        count_keys_in=retained_keys.rows,
    )
    compaction_no = F.lit(next_snapshot_number(product.bronze.snapshots())).alias(
        "compaction_no"
    )
    archived_count = append_history(
        to_archive.select(*columns, compaction_no),
        product.archive,
        "compaction_no",
        replace_partitions=True,
    )
    # Retained rows come from a shuffle and span every partition, so rebalance to avoid small files.
    rebalanced = retained.rows.select(*columns).hint("rebalance", "ingest_date")
    live_df = bronze.where(~is_old).select(*columns).unionByName(rebalanced)
    return rewrite_log(live_df, product.bronze, "ingest_date"), archived_count
