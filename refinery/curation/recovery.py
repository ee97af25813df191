"""Recover chapter ids for rows rejected because the id was missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.functions.geo import is_valid_coordinate
from refinery.functions.text import is_missing
from refinery.operators.joins import lookup_join
from refinery.operators.timeline import Timeline
from refinery.plans.refine import RANKING_FIELDS, flatten, flatten_in_scope
from refinery.scratch import MaterializedFrame, materialize
from refinery.spec import ProductSpec

_SOURCE_OBJECT_KEY = ("source_url", "source_object_id")
_OBSERVATION_KEY = (*_SOURCE_OBJECT_KEY, "ingest_date")


def recover_ids(
    bronze_df: DataFrame, registry_df: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Recover missing ids for in-scope rows from their source object's history or the registry.

    ``id_source`` records the origin of ``recovered_id``: the object's latest id at or before the
    row's timestamp (``EARLIER``), its first id afterwards (``LATER``), the ``REGISTRY``, or ``NONE``.
    Timestamp ties use the lowest id. Rows with a recovered id and valid coordinates are ``releasable``.
    """
    in_scope_df = flatten_in_scope(
        bronze_df, *RANKING_FIELDS, "longitude", "latitude", spec=spec
    )
    has_valid_coordinates = is_valid_coordinate(
        F.col("longitude"), F.col("latitude")
    ).alias("placed")
    rejected_df = materialize(
        in_scope_df.where(is_missing(KEY)).select(
            *_OBSERVATION_KEY, "run_id", has_valid_coordinates
        )
    ).rows
    lookup_keys = materialize(rejected_df.select(*_OBSERVATION_KEY).dropna().distinct())
    source_objects = materialize(
        lookup_keys.rows.select(*_SOURCE_OBJECT_KEY).distinct()
    )

    registry_entries_df = registry_df.select(
        "source_url",
        F.col("object_id").cast("string").alias("source_object_id"),
        F.nullif(f"attrs.{KEY}", F.lit("")).alias("registered"),
    )
    registry_ids = materialize(
        lookup_join(registry_entries_df, source_objects, _SOURCE_OBJECT_KEY, "semi")
    )
    enriched_df = lookup_join(
        rejected_df,
        _find_observed_ids(bronze_df, lookup_keys, source_objects, spec),
        _OBSERVATION_KEY,
        "left",
    )
    enriched_df = lookup_join(
        enriched_df, registry_ids, _SOURCE_OBJECT_KEY, "left", count_keys_in=rejected_df
    )

    recovered_id = F.coalesce("witnessed", "registered")
    id_source = (
        F.when(F.col("witnessed_at") <= F.col("ingest_date"), "EARLIER")
        .when(F.col("witnessed").isNotNull(), "LATER")
        .when(F.col("registered").isNotNull(), "REGISTRY")
        .otherwise("NONE")
    )
    return enriched_df.select(
        "source_url",
        "run_id",
        "ingest_date",
        "source_object_id",
        recovered_id.alias("recovered_id"),
        id_source.alias("id_source"),
        (recovered_id.isNotNull() & F.col("placed")).alias("releasable"),
    )


def _find_observed_ids(
    bronze_df: DataFrame,
    lookup_keys: MaterializedFrame,
    source_objects: MaterializedFrame,
    spec: ProductSpec,
) -> MaterializedFrame:
    """Return each object's id as of the lookup timestamp, or else its first id, as ``witnessed``.

    A running count of each object's timestamps that have an id serves as the join key. This turns
    the as-of join into an equi-join and avoids joining each rejected row to the object's full history.
    """
    with_id_df = flatten(bronze_df, KEY, "source_object_id", spec=spec).where(
        ~is_missing(KEY)
    )
    observations_df = lookup_join(
        with_id_df.select(*_OBSERVATION_KEY, KEY),
        source_objects,
        _SOURCE_OBJECT_KEY,
        "semi",
    )
    events = materialize(
        observations_df.unionByName(lookup_keys.rows, allowMissingColumns=True)
        .groupBy(*_OBSERVATION_KEY)
        .agg(F.min(KEY).alias("witnessed"), F.bool_or(F.isnull(KEY)).alias("asked"))
    )
    has_id = F.col("witnessed").isNotNull()
    timeline = Timeline.measured(events, _SOURCE_OBJECT_KEY, ["ingest_date"])
    numbered_events = materialize(timeline.count_so_far(events.rows, "number", has_id))
    observed_ids = numbered_events.where(has_id).select(
        *_SOURCE_OBJECT_KEY,
        "number",
        "witnessed",
        F.col("ingest_date").alias("witnessed_at"),
    )
    lookups_df = numbered_events.rows.where("asked").selectExpr(
        *_OBSERVATION_KEY, "greatest(number, 1) AS number"
    )
    return materialize(
        lookup_join(lookups_df, observed_ids, [*_SOURCE_OBJECT_KEY, "number"]).drop(
            "number"
        )
    )
