"""Reports on the raw log, including the data that refinement silently drops or hides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.functions.calendar import utc_day
from refinery.functions.text import is_missing
from refinery.operators.quality import OK, QUARANTINED, WARNING
from refinery.operators.reports import preview
from refinery.operators.small import create_small_dataframe
from refinery.plans.refine import (
    RANKING_FIELDS,
    flatten,
    flatten_remaining_fields,
    in_scope,
    add_quality_tags,
    version,
)
from refinery.spec import ProductSpec


def count_state_spellings(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Return each raw state spelling with its normalized code and its row and chapter counts."""
    return (
        flatten(bronze, KEY, "state", spec=spec)
        .groupBy("state", "state_code", in_scope(spec).alias("in_scope"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.nullif(KEY, F.lit(""))).alias("chapter_count"),
        )
    )


def find_rows_without_id(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Return all in-scope rows with a null or empty id, with quality tags.

    Deduplication would collapse these to at most two rows.
    """
    missing_id_rows = flatten(bronze, KEY, spec=spec).where(is_missing(KEY))
    return add_quality_tags(
        flatten_remaining_fields(missing_id_rows, spec).where(in_scope(spec)), spec
    )


def count_daily_row_outcomes(
    bronze: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Count rows by outcome for each UTC ingest day. The six outcomes sum to ``rows_landed``.

    To avoid a second scan, a row enters the shuffle up to twice: once for the daily count and, if
    it is in scope, once as a candidate for its chapter's latest version. In-scope rows that are
    not the latest version count as superseded.
    """
    drop_reason = F.when(~F.col("readable"), "unreadable").when(
        ~in_scope(spec), "out_of_scope"
    )
    count_key = F.struct(utc_day("ingest_date").alias("day"), drop_reason.alias("fate"))
    entry_types = F.array(F.lit("tally"), F.when(in_scope(spec), "candidate"))
    is_candidate = F.col("entry") == "candidate"
    groups = (
        flatten(bronze, *RANKING_FIELDS, spec=spec, readable="readable")
        .withColumn("entry", F.explode(entry_types))
        .where(F.col("entry").isNotNull())
        .groupBy(
            F.when(~is_candidate, count_key).alias("tally"),
            F.when(is_candidate, F.col(KEY)).alias(KEY),
        )
        .agg(
            F.count("*").alias("rows"),
            F.max(F.when(is_candidate, version())).alias("winner"),
        )
    )
    tagged = add_quality_tags(
        flatten_remaining_fields(groups.select("*", "winner.raw_payload"), spec), spec
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    def count_latest(*statuses: str) -> Column:
        return F.count_if(
            F.col("winner").isNotNull() & F.col("dq_status").isin(*statuses)
        )

    is_count_row = F.col("tally").isNotNull()
    group_drop_reason = F.col("tally.fate")
    superseded = count_rows_where(
        is_count_row & group_drop_reason.isNull()
    ) - count_latest(QUARANTINED, WARNING, OK)
    day = F.coalesce("tally.day", utc_day("winner.ingest_date"))
    return tagged.groupBy(day.alias("ingest_day")).agg(
        count_rows_where(is_count_row).alias("rows_landed"),
        count_rows_where(group_drop_reason == "unreadable").alias("rows_unreadable"),
        count_rows_where(group_drop_reason == "out_of_scope").alias(
            "rows_out_of_scope"
        ),
        superseded.alias("rows_superseded"),
        count_latest(QUARANTINED).alias("rows_quarantined"),
        count_latest(WARNING).alias("rows_warned"),
        count_latest(OK).alias("rows_ok"),
    )


def find_duplicate_keys(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Find ids that occur more than once in a run and classify each conflict.

    ``conflict_kind`` is ``REPEAT`` for identical payloads, ``SHARED_ID`` for multiple source
    objects, and ``EDITED`` otherwise. Payloads are compared by SHA-256 digest to avoid shuffling
    their text.
    """
    payload_counts = (
        flatten(bronze, KEY, "source_object_id", spec=spec)
        .where(~is_missing(KEY))
        .groupBy("run_id", KEY, "source_object_id", F.unhex(F.sha2("raw_payload", 256)))
        .count()
    )
    key_counts = payload_counts.groupBy("run_id", KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("payload_count"),
        F.count_distinct("source_object_id").alias("object_count"),
    )
    conflict_kind = (
        F.when(F.col("payload_count") == 1, "REPEAT")
        .when(F.col("object_count") > 1, "SHARED_ID")
        .otherwise("EDITED")
    )
    return key_counts.where("row_count > 1").withColumn("conflict_kind", conflict_kind)


def profile_text_fields(bronze: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Profile each text field: null, empty, padded and distinct counts, max length and mode."""
    fields = [name for name in spec.fields if name not in spec.types]
    values = flatten(bronze, *fields, spec=spec).unpivot(
        [], fields, "field_name", "value"
    )
    counts = values.groupBy("field_name", "value").agg(F.count("*").alias("rows"))
    # Add a zero-count row per field so that every field is reported even when the log is empty.
    zero_counts = create_small_dataframe(
        bronze.sparkSession, [(name, None, 0) for name in fields], counts.schema
    )

    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("rows")).alias("rank"), value))
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("field_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def get_latest_rows(bronze: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently ingested rows, numbered in a deterministic order.

    A scalar subquery on ``ingest_date`` alone finds the cutoff first, so the payloads of older
    rows are skipped.
    """
    ingest_date = F.col("ingest_date")
    cutoff = (
        bronze.select(ingest_date)
        .orderBy(ingest_date.desc())
        .limit(n)
        .agg(F.min(ingest_date))
        .scalar()
    )
    order = [
        ingest_date.desc(),
        F.desc("run_id"),
        F.asc_nulls_last("raw_payload"),
        F.asc("source_url"),
    ]
    return preview(bronze.where(ingest_date >= cutoff), n, order)
