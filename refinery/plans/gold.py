"""The gold stage: merge silver into the published table and serve it through a view."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import (
    GOLD_COLUMNS,
    KEY,
    POINT_COLUMNS,
    COORDINATE_RATIO_COLUMN,
    VIEW_COLUMNS,
)
from refinery.functions.text import quoted
from refinery.plans.layout import build_schema
from refinery.sources.lakehouse import Product
from refinery.sources.merging import merge_rows
from refinery.sources.tables import declare_table, publish_view
from refinery.spec import Load

log = logging.getLogger(__name__)


def project_to_gold(
    chapters: DataFrame,
    published_at: Column | datetime,
    columns: Sequence[str] = GOLD_COLUMNS,
) -> DataFrame:
    """Project chapters to gold rows as of ``published_at``. ``columns`` may include coordinates."""
    derived_cols = {
        COORDINATE_RATIO_COLUMN: F.try_divide("longitude", "latitude"),
        "lastloaddate": F.lit(published_at),
        "point_source": F.lit("SILVER"),
    }
    return chapters.withColumns(derived_cols).select(*map(quoted, columns))


def get_published_columns(product: Product) -> Sequence[str]:
    """Return the gold columns written on publish. Any others are user-owned and left unchanged."""
    has_coordinates = set(POINT_COLUMNS) <= set(product.gold.read().columns)
    return (*GOLD_COLUMNS, *POINT_COLUMNS) if has_coordinates else GOLD_COLUMNS


def publish(product: Product, load: Load, retired_ids: DataFrame | None = None) -> int:
    """Upsert the stored silver table into gold, and return the row count of the consumer view.

    Every silver chapter gets a new load timestamp, even if unchanged. Chapters missing from silver
    stay in gold unless listed in ``retired_ids``. If silver has duplicate ids, gold is not modified.
    """
    declare_table(product.gold, build_schema(GOLD_COLUMNS))
    updates = project_to_gold(
        product.silver.read(), load.at, get_published_columns(product)
    )
    gold_row_count = merge_rows(updates, product.gold, [KEY], retired_ids)
    return create_consumer_view(product, gold_row_count)


def create_consumer_view(product: Product, gold_row_count: int | None = None) -> int:
    """Create or replace the view of gold without its quality columns, and return its row count.

    The view includes every gold row, so it is only counted if ``gold_row_count`` is not provided.
    """
    publish_view(product.view, product.gold, VIEW_COLUMNS)
    row_count = (
        product.view.read().count() if gold_row_count is None else gold_row_count
    )
    log.info("%s: %s has %d rows", product.name, product.view.table_name, row_count)
    return row_count


def get_retired_chapters(registry: DataFrame) -> DataFrame:
    """Return the ids in the source registry that have no row with the exact status ``ACTIVE``."""
    statuses = registry.select("attrs.chapter_id", "attrs.status").where(
        F.col(KEY).isNotNull()
    )
    is_active = F.bool_or(F.col("status").eqNullSafe("ACTIVE"))
    return (
        statuses.groupBy(KEY)
        .agg(is_active.alias("active"))
        .where("NOT active")
        .select(KEY)
    )
