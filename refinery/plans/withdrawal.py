"""Roll back a product's published runs, as if they had never been ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, RUN_KEY
from refinery.functions.text import quoted
from refinery.monitoring.services import check_run_volumes
from refinery.operators.joins import bloom_filter_join, lookup_join
from refinery.operators.quality import QUARANTINED, has_status
from refinery.plans.gold import (
    project_to_gold,
    get_published_columns,
    create_consumer_view,
)
from refinery.plans.ledger import read_full_history, withdrawn_runs
from refinery.plans.refine import refine
from refinery.plans.silver import write_silver
from refinery.scratch import cached, release, materialize, store_as_table
from refinery.sources.lakehouse import GOLD, SILVER, Product
from refinery.sources.merging import merge_rows
from refinery.sources.tables import write_snapshot
from refinery.spec import Load, ProductSpec


def find_suspect_runs(
    bronze: DataFrame, services: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Return runs from unconfigured services or with a ``MISSING`` or ``DROP`` volume verdict."""
    volume_checks = check_run_volumes(bronze, spec)
    # Every run has a volume check per in-scope state, so listing runs needs no extra bronze scan.
    runs = (volume_checks if spec.scope else bronze).select(*RUN_KEY).distinct()
    unconfigured_runs = lookup_join(
        runs, materialize(services.select("source_url")), ["source_url"], "anti"
    )
    failed_checks = volume_checks.where(F.col("verdict").isin("MISSING", "DROP"))
    return unconfigured_runs.unionByName(failed_checks.select(*RUN_KEY)).distinct()


def withdraw(
    product: Product,
    runs: DataFrame,
    baseline: DataFrame,
    load: Load,
    spec: ProductSpec = CHAPTERS,
) -> int:
    """Roll back ``runs`` in silver, quarantine and gold, and return the number newly withdrawn.

    Their rows stay in bronze but are excluded from later loads, and the silver and gold streams
    restart without them. The list of withdrawn runs is written last, so an interrupted withdrawal
    can be retried, and repeating a completed one is a no-op.

    Args:
        runs: The ``source_url`` and ``run_id`` of each run to withdraw.
        baseline: Gold before the runs were published, such as an earlier snapshot. An affected
            chapter that is no longer in silver is restored from here, or deleted if not found.
    """
    previous_runs = withdrawn_runs(product)
    new_runs = materialize(runs.select(*RUN_KEY).subtract(previous_runs))
    if not new_runs.row_count:
        return 0
    flagged_runs = new_runs.rows.withColumn("is_new", F.lit(True))
    all_withdrawn = materialize(
        previous_runs.withColumn("is_new", F.lit(False)).unionByName(flagged_runs)
    )
    history_df = bloom_filter_join(
        read_full_history(product), all_withdrawn, RUN_KEY, "left"
    )
    # A single scan of the log yields both the new silver rows and the affected chapters.
    chapters = refine(
        history_df.where("is_new IS NOT FALSE"), load, spec, excluded=F.col("is_new")
    )
    is_fully_withdrawn = F.col("raw_payload").isNull()
    is_orphan = F.col("has_excluded") & (
        is_fully_withdrawn | has_status(QUARANTINED) | F.col(KEY).isNull()
    )
    with cached(chapters):
        remaining_df = chapters.where(~is_fully_withdrawn).drop("has_excluded")
        write_silver(remaining_df, product, spec, already_cached=True)
        updates_df = project_to_gold(
            product.silver.read(), load.at, get_published_columns(product)
        )
        restorable_df = baseline.to(updates_df.schema.toNullable()).withColumn(
            "restorable", F.lit(True)
        )
        orphans = store_as_table(
            chapters.where(is_orphan).select(KEY).join(restorable_df, KEY, "left")
        )

    restored_df = orphans.rows.where("restorable").drop("restorable")
    if "point_source" in restored_df.columns:
        restored_df = restored_df.fillna("NONE", ["point_source"])
    deletes_df = orphans.rows.where("restorable IS NULL")
    gold_rows = merge_rows(
        updates_df.unionByName(restored_df), product.gold, [KEY], deletes_df
    )
    release(orphans)
    create_consumer_view(product, gold_rows)
    for stream in (SILVER, GOLD):
        product.restart_stream(stream)
    write_snapshot(all_withdrawn.rows.select(*RUN_KEY), product.withdrawn)
    return new_runs.row_count


def read_gold_with_lineage(product: Product) -> DataFrame:
    """Read gold with an ``origin`` struct: the silver row's run key, or null fields if unmatched."""
    lineage_df = product.silver.read().select(KEY, *RUN_KEY)
    joined_df = product.gold.read().join(lineage_df, KEY, "left")
    return joined_df.withColumn("origin", F.struct(*RUN_KEY)).drop(*RUN_KEY)


def classify_withdrawal_effects(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two results of ``read_gold_with_lineage``; deleted chapters have null data columns.

    ``effect`` is ``DELETED``, ``KEPT`` with the same origin, ``RESTORED`` from the baseline, or
    ``REPUBLISHED`` from another run.
    """
    effect = (
        F.when(F.col("origin").isNull(), "DELETED")
        .when(F.col("origin") == F.col("old_origin"), "KEPT")
        .when(F.col("origin.run_id").isNull(), "RESTORED")
        .otherwise("REPUBLISHED")
    )
    joined_df = after_df.join(
        before_df.select(KEY, F.col("origin").alias("old_origin")), KEY, "full"
    )
    value_columns = (
        quoted(name) for name in after_df.columns if name not in (KEY, "origin")
    )
    return joined_df.select(KEY, effect.alias("effect"), *value_columns)
