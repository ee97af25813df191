"""Stream pages into bronze, handling out-of-order pages, duplicates and runs that span batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.joins import lookup_join
from refinery.plans.ingest import ingest_runs, find_pending_runs
from refinery.plans.layout import declare_bronze
from refinery.scratch import materialize
from refinery.sources.lakehouse import BRONZE, Product
from refinery.sources.pages import check_pages, is_awaiting_pages
from refinery.sources.tables import Table, append_history, declare_table, write_snapshot
from refinery.streaming.runner import StreamJob, for_each_batch

PENDING_PAGES_TABLE = "waiting_pages"


def stream_to_bronze(
    pages_df: DataFrame, product: Product, *, tidy_every: int = 16
) -> StreamJob:
    """Ingest each run into bronze as soon as all its pages have arrived and passed validation.

    Until then, its pages and their validation results are buffered in a table rather than the state
    store, because run size is unbounded. Each micro-batch re-evaluates only the runs it has pages
    for. Replays are safe: duplicate pages count once, and bronze records which runs were ingested.

    Args:
        tidy_every: How often, in micro-batches, to prune ingested or permanently failed runs from
            the pending pages table.
    """
    checked_df = check_pages(pages_df).drop("features")
    pending_table = product.table(BRONZE, PENDING_PAGES_TABLE)
    declare_table(
        pending_table, checked_df.withColumn("batch_no", F.lit(0)).schema, "batch_no"
    )
    declare_bronze(product)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        _ingest_or_buffer_pages(
            batch_df.withColumn("batch_no", F.lit(batch_id)), pending_table, product
        )
        if (batch_id + 1) % tidy_every == 0:
            _prune_pending_pages(pending_table, product)

    return for_each_batch(checked_df, ingest_batch, product.checkpoint(BRONZE))


def _ingest_or_buffer_pages(
    batch_df: DataFrame, pending_table: Table, product: Product
) -> None:
    run_ids_df = materialize(batch_df.select("run_id").distinct())
    pages_df = lookup_join(
        pending_table.read(), run_ids_df, ["run_id"], "semi"
    ).unionByName(batch_df)
    runs_df = find_pending_runs(pages_df, product)
    uningested_runs = ingest_runs(pages_df, runs_df, product).failed_runs
    if uningested_runs.row_count:
        append_history(
            lookup_join(batch_df, uningested_runs, ["run_id"], "semi"),
            pending_table,
            "batch_no",
        )


def _prune_pending_pages(pending_table: Table, product: Product) -> None:
    pages_df = pending_table.read()
    runs_df = find_pending_runs(pages_df, product)
    pending_df = lookup_join(
        pages_df, runs_df.where(is_awaiting_pages()), ["run_id"], "semi"
    )
    write_snapshot(pending_df, pending_table, "batch_no")
