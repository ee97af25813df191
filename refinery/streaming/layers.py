"""Stream raw rows into silver and gold, handling late, duplicate and out-of-order data.

The state store holds the latest version of each chapter. Each micro-batch therefore emits current
rows only for the affected chapters, and merging them is idempotent.

A merge rewrites only the shards that contain a changed chapter. ``shards`` is the initial shard
count, one per core by default; the count grows with the table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import (
    CHAPTERS,
    GOLD_COLUMNS,
    KEY,
    LOAD_METADATA_COLUMNS,
    SILVER_COLUMNS,
    VIEW_COLUMNS,
)
from refinery.operators.quality import filter_passing_rows, filter_quarantined_rows
from refinery.plans.gold import project_to_gold, get_published_columns
from refinery.plans.layout import conform_to_schema, build_schema
from refinery.plans.refine import (
    RANKING_FIELDS,
    flatten_remaining_fields,
    in_scope,
    newest,
    refine,
    flag_rejected_rows,
    add_quality_tags,
)
from refinery.sources.lakehouse import GOLD, SILVER, Product
from refinery.sources.merging import declare_sharded_table, merge_rows
from refinery.sources.tables import publish_view
from refinery.spec import Load, ProductSpec
from refinery.streaming.runner import StreamJob, for_each_batch


def stream_to_silver(
    bronze_df: DataFrame,
    product: Product,
    load: Load,
    spec: ProductSpec = CHAPTERS,
    *,
    shards: int | None = None,
) -> StreamJob:
    """Upsert each chapter's latest version into silver, or into quarantine if it is rejected.

    Both tables use the full silver schema. The stream must start at the beginning of the log.
    """
    tagged_df = conform_to_schema(refine(bronze_df, load, spec), SILVER_COLUMNS)
    for table in (product.silver, product.quarantine):
        declare_sharded_table(table, tagged_df.schema, [KEY], shards)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = filter_passing_rows(batch_df)
        rejected_df = filter_quarantined_rows(batch_df)
        merge = partial(
            merge_rows, keys=[KEY], known_unique=True, stamps=LOAD_METADATA_COLUMNS
        )
        # Delete from the old table first, so an interruption never leaves a chapter in both tables.
        merge(rejected_df.limit(0), product.quarantine, deletes=valid_df)
        merge(valid_df, product.silver, deletes=rejected_df)
        merge(rejected_df, product.quarantine)

    return for_each_batch(tagged_df, merge_batch, product.checkpoint(SILVER))


def stream_to_gold(
    bronze_df: DataFrame,
    product: Product,
    spec: ProductSpec = CHAPTERS,
    *,
    shards: int | None = None,
) -> StreamJob:
    """Upsert each chapter's latest valid version into gold, timestamped with its ingestion time.

    Unlike in a batch refresh, a rejected version never supersedes a valid one.
    """
    declare_sharded_table(product.gold, build_schema(GOLD_COLUMNS), [KEY], shards)
    publish_view(product.view, product.gold, VIEW_COLUMNS)
    valid_df = flag_rejected_rows(bronze_df, *RANKING_FIELDS, spec=spec).where(
        in_scope(spec) & ~F.col("rejected")
    )
    latest_df = add_quality_tags(
        flatten_remaining_fields(newest(valid_df, [KEY], ()), spec), spec
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_rows(batch_df, product.gold, [KEY], known_unique=True)

    gold_df = project_to_gold(
        latest_df, F.col("ingest_date"), get_published_columns(product)
    )
    return for_each_batch(gold_df, merge_batch, product.checkpoint(GOLD))
