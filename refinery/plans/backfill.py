"""Backfill gold after missed loads."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, GOLD_COLUMNS, KEY
from refinery.functions.calendar import day_start_timestamp, week_start_day_number
from refinery.operators.quality import filter_passing_rows
from refinery.operators.small import collect_distinct_weeks, create_small_dataframe
from refinery.plans.gold import (
    project_to_gold,
    get_published_columns,
    create_consumer_view,
)
from refinery.plans.layout import build_schema
from refinery.plans.ledger import read_effective_rows
from refinery.plans.refine import latest_versions, add_quality_tags
from refinery.scratch import cached
from refinery.sources.lakehouse import Product
from refinery.sources.merging import merge_rows
from refinery.sources.tables import declare_table
from refinery.spec import ProductSpec


def backfill(product: Product, spec: ProductSpec = CHAPTERS) -> int:
    """Backfill gold as if it had been refreshed at the end of each UTC week that has bronze rows.

    Returns the row count of the consumer view.
    """
    declare_table(product.gold, build_schema(GOLD_COLUMNS))
    updates = get_last_weekly_publications(
        read_effective_rows(product), spec, get_published_columns(product)
    )
    with cached(updates):
        merge_rows(updates, product.gold, [KEY], known_unique=True)
    return create_consumer_view(product)


def get_last_weekly_publications(
    bronze: DataFrame,
    spec: ProductSpec = CHAPTERS,
    columns: Sequence[str] = GOLD_COLUMNS,
) -> DataFrame:
    """Return each chapter's gold row as of the last weekly refresh that would have published it.

    Weeks are not replayed individually. A chapter keeps the version from its last passing week,
    and every refresh updates its load timestamp until the week in which it is next rejected.
    """
    weekly = bronze.withColumn("week", week_start_day_number("ingest_date"))
    weeks = collect_distinct_weeks(weekly, F.col("week"))
    week_pairs = pairwise([*weeks, None])
    refreshes = create_small_dataframe(
        bronze.sparkSession, week_pairs, "last int, following int"
    )

    # The window runs after deduplication, so it sees at most one row per chapter and week.
    latest_first = Window.partitionBy(KEY).orderBy(F.desc("week"))
    versions = add_quality_tags(latest_versions(weekly, by=["week"], spec=spec), spec)
    last_passing = (
        filter_passing_rows(
            versions.withColumn("rejected_in", F.lag("week").over(latest_first))
        )
        .withColumn("recency", F.row_number().over(latest_first))
        .where("recency = 1")
    )
    with_last_refresh = last_passing.join(
        F.broadcast(refreshes), F.col("rejected_in").eqNullSafe(F.col("following"))
    )
    return project_to_gold(
        with_last_refresh, day_start_timestamp(F.col("last") + 7), columns
    )
