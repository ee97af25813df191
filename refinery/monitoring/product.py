"""Reports on the current chapters and on the published table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY, TRACKED_COLUMNS, UNKNOWN_CITY
from refinery.functions.text import is_missing
from refinery.operators.quality import REASON_SEPARATOR, WARNING, has_status
from refinery.operators.ranking import rank_by_count
from refinery.operators.shape import filter_scope, normalize_codes
from refinery.operators.versions import get_latest_per_key
from refinery.scratch import materialize
from refinery.spec import ProductSpec

# Label for rollup rows that total all states or all reasons.
ALL = "ALL"

_DEGREES_TOLERANCE = 1e-7


def count_reasons_by_state(tagged: DataFrame) -> DataFrame:
    """Return the count and share of chapters with each failure or warning, per state and overall.

    Chapters are aggregated once by tag combination, and all later steps use those counts.
    """
    tag_counts = tagged.groupBy("state_code", "dq_fail", "dq_warnings").count()
    raw_reasons = F.split(
        F.concat_ws(REASON_SEPARATOR, "dq_fail", "dq_warnings"), REASON_SEPARATOR
    )
    reasons = F.array_distinct(F.array_remove(raw_reasons, ""))
    # Every chapter is also counted under a null reason, which gives the denominator for the shares.
    reason_keys = F.concat(
        reasons, F.array(F.when(F.size(reasons) > 0, ALL), F.lit(None))
    )
    counts = (
        tag_counts.withColumn("reason", F.explode(F.array_distinct(reason_keys)))
        .withColumn("state_code", F.explode(F.array("state_code", F.lit(ALL))))
        .groupBy("state_code", "reason")
        .agg(F.sum("count").alias("chapter_count"))
    )
    state_total = F.max("chapter_count").over(Window.partitionBy("state_code"))
    shares = counts.withColumn("chapter_share", F.col("chapter_count") / state_total)
    return shares.where(F.col("reason").isNotNull())


def count_chapters_by_location(gold: DataFrame) -> DataFrame:
    """Count published chapters per city, per state and overall, and rank cities within each state.

    City names are trimmed and uppercased for grouping. Missing cities become ``UNKNOWN``.
    """
    city_key = F.coalesce(
        F.nullif(F.upper(F.trim("city")), F.lit("")), F.lit(UNKNOWN_CITY)
    )
    city_counts = materialize(
        gold.groupBy("state_code", city_key.alias("city_key")).agg(
            F.count("*").alias("chapter_count"),
            F.count_if(has_status(WARNING)).alias("warned_count"),
        )
    ).rows
    count_columns = ("chapter_count", "warned_count")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns]
    state_counts = city_counts.groupBy("state_code").agg(
        F.lit("STATE").alias("grain"), *sums
    )
    ranked = rank_by_count(city_counts, ["state_code"], "chapter_count", "city_rank")
    return (
        ranked.withColumn("grain", F.lit("CITY"))
        .unionByName(state_counts, allowMissingColumns=True)
        .unionByName(
            city_counts.agg(F.lit(ALL).alias("grain"), *sums), allowMissingColumns=True
        )
        .select("grain", "state_code", "city_key", *count_columns, "city_rank")
    )


def reconcile(
    silver: DataFrame, registry: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Reconcile silver against the active, in-scope chapters in the source's export.

    ``finding`` is ``MISSING`` (only in the export), ``SURPLUS`` (only in silver), ``DIFFERENT`` or
    ``MATCH``. If several active objects share an id, the most recently edited one is expected.
    """
    active_objects = registry.selectExpr(
        "object_id", "edited_at", "attrs.*", "geom.x AS longitude", "geom.y AS latitude"
    ).where((F.col("status") == "ACTIVE") & ~is_missing(KEY))
    scoped = filter_scope(
        normalize_codes(active_objects, "state", "state_code", spec.aliases),
        "state_code",
        spec.scope,
    )
    tracked_values = F.struct(*TRACKED_COLUMNS)
    expected = get_latest_per_key(
        scoped.select(KEY, "edited_at", "object_id", tracked_values.alias("expected")),
        [KEY],
        ["edited_at", "object_id"],
    )

    def column_matches(name: str) -> Column:
        expected_value = F.col("expected")[name]
        actual_value = F.col("found")[name]
        if name in spec.types:
            return F.abs(expected_value - actual_value) <= _DEGREES_TOLERANCE
        return expected_value.eqNullSafe(actual_value)

    all_match = F.forall(
        F.array(*map(column_matches, TRACKED_COLUMNS)), lambda is_match: is_match
    )
    finding = (
        F.when(F.col("found").isNull(), "MISSING")
        .when(F.col("expected").isNull(), "SURPLUS")
        .when(all_match, "MATCH")
        .otherwise("DIFFERENT")
    )
    joined = expected.join(
        silver.select(KEY, tracked_values.alias("found")), KEY, "full"
    )
    return joined.select(KEY, finding.alias("finding"), "object_id")
