"""Backfill coordinates into a gold table that stores only the longitude/latitude ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.chapters import CHAPTERS, KEY, POINT_COLUMNS, COORDINATE_RATIO_COLUMN
from refinery.functions.geo import is_valid_coordinate
from refinery.functions.text import quoted
from refinery.operators.joins import lookup_join
from refinery.plans.gold import get_published_columns, create_consumer_view
from refinery.plans.layout import build_schema
from refinery.plans.ledger import read_full_history, exclude_withdrawn_runs
from refinery.plans.refine import flatten, version
from refinery.scratch import MaterializedFrame, materialize
from refinery.sources.lakehouse import Product
from refinery.sources.tables import write_snapshot
from refinery.spec import ProductSpec

# Maximum difference between a point's coordinate ratio and the published ratio for them to match.
_QUOTIENT_TOLERANCE = 1e-9
_COORDINATE_COLUMNS = ("longitude", "latitude")


def add_points(
    product: Product, registry: DataFrame, spec: ProductSpec = CHAPTERS
) -> bool:
    """Add ``longitude``, ``latitude`` and ``point_source`` to gold; return False if they exist.

    Coordinates come from ``SILVER`` if the chapter is there. Otherwise they come from the latest
    point with a matching ratio in ``BRONZE``, falling back to ``REGISTRY``. Unmatched rows get the
    source ``NONE``. Other values and the view are unchanged, and later publishes keep the
    coordinates up to date.
    """
    if set(POINT_COLUMNS) <= set(get_published_columns(product)):
        return False
    gold = product.gold.read()
    silver_points = product.silver.read().select(
        KEY, _point_struct("SILVER").alias("point")
    )
    unmatched = materialize(
        gold.select(KEY, quoted(COORDINATE_RATIO_COLUMN)).join(
            silver_points, KEY, "anti"
        )
    )

    history_df = exclude_withdrawn_runs(read_full_history(product), product)
    bronze_points = flatten(
        history_df, KEY, "source_object_id", *_COORDINATE_COLUMNS, spec=spec
    )
    registry_points = registry.selectExpr(
        f"attrs.{KEY}",
        "geom.x AS longitude",
        "geom.y AS latitude",
        "edited_at",
        "object_id",
    )
    bronze_matches = _get_latest_matching_points(
        bronze_points, unmatched, version(), "BRONZE"
    )
    registry_matches = _get_latest_matching_points(
        registry_points, unmatched, F.struct("edited_at", "object_id"), "REGISTRY"
    )
    recovered_points = bronze_matches.join(registry_matches, KEY, "full").select(
        KEY, F.coalesce("BRONZE", "REGISTRY")
    )

    backfilled_df = gold.join(
        silver_points.union(recovered_points), KEY, "left"
    ).select("*", "point.*")
    schema = StructType([*gold.schema, *build_schema(POINT_COLUMNS)])
    write_snapshot(
        backfilled_df.fillna("NONE", ["point_source"]).to(schema), product.gold
    )
    create_consumer_view(product)
    return True


def _point_struct(source: str) -> Column:
    return F.struct(*_COORDINATE_COLUMNS, F.lit(source).alias("point_source"))


def _get_latest_matching_points(
    points: DataFrame, chapters: MaterializedFrame, order_by: Column, source: str
) -> DataFrame:
    """Return the latest valid point that matches each chapter's published coordinate ratio."""
    ratio_diff = F.abs(
        F.try_divide(*_COORDINATE_COLUMNS) - F.col(quoted(COORDINATE_RATIO_COLUMN))
    )
    valid_points = points.where(is_valid_coordinate(*map(F.col, _COORDINATE_COLUMNS)))
    matching_points = lookup_join(valid_points, chapters, [KEY]).where(
        ratio_diff <= _QUOTIENT_TOLERANCE
    )
    return matching_points.groupBy(KEY).agg(
        F.max_by(_point_struct(source), order_by).alias(source)
    )
