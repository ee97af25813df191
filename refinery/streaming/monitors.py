"""Streaming data quality monitors for raw rows. Each maintains a table in the silver layer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.functions.calendar import MICROS_PER_DAY, floor_div
from refinery.functions.text import is_missing
from refinery.operators.quality import QUARANTINED, WARNING, has_status
from refinery.plans.refine import (
    flatten,
    flatten_remaining_fields,
    in_scope,
    flag_rejected_rows,
    add_quality_tags,
)
from refinery.sources.lakehouse import SILVER, Product
from refinery.sources.merging import declare_sharded_table, merge_rows
from refinery.spec import ProductSpec
from refinery.streaming.runner import (
    StreamJob,
    first_seen,
    for_each_batch,
    append_to_feed,
    apply_watermark,
)

# Identifiers used in the names of the monitors' output tables.
REJECT_FEED = "reject_feed"
QUALITY_WINDOWS = "quality_windows"
REJECT_FIXES = "reject_fixes"


def stream_reject_feed(
    bronze_df: DataFrame, product: Product, spec: ProductSpec = CHAPTERS
) -> StreamJob:
    """Append rejected payloads to a feed, deduplicated per source service.

    The deduplication key uses the payload's SHA-256 digest, so payload size does not affect state.
    """
    rejected_df = (
        add_quality_tags(
            flatten_remaining_fields(_filter_rejects(bronze_df, spec), spec), spec
        )
        .select("source_url", "raw_payload", KEY, "state_code", "dq_fail")
        .withColumn("digest", F.unhex(F.sha2("raw_payload", 256)))
    )
    deduplicated_df = first_seen(rejected_df, ["source_url", "digest"]).drop("digest")
    return append_to_feed(deduplicated_df, product, REJECT_FEED)


def stream_weekly_quality(
    bronze_df: DataFrame,
    product: Product,
    spec: ProductSpec = CHAPTERS,
    *,
    lateness: str | None = None,
) -> StreamJob:
    """Maintain row counts and reject rates over seven-day windows that slide by one UTC day.

    Every raw row is counted under its state code, or ``OTHER`` if out of scope. Running totals from
    the state store are upserted rather than incremented, so a replayed batch is not counted twice.

    Args:
        lateness: Watermark delay, such as ``"30 days"``. Windows behind the watermark are closed.
    """
    tagged_df = add_quality_tags(
        flatten(apply_watermark(bronze_df, "ingest_date", lateness), spec=spec), spec
    )
    state_code = F.when(in_scope(spec), F.col("state_code")).otherwise("OTHER")
    totals_df = (
        tagged_df.groupBy(
            F.window("ingest_date", "7 days", "1 day"), state_code.alias("state_code")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_status(QUARANTINED)).alias("rows_quarantined"),
            F.count_if(has_status(WARNING)).alias("rows_warned"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "state_code",
            "row_count",
            "rows_quarantined",
            "rows_warned",
            (F.col("rows_quarantined") / F.col("row_count")).alias("reject_rate"),
        )
    )
    table = product.table(SILVER, QUALITY_WINDOWS)
    keys = ["window_start", "state_code"]
    declare_sharded_table(table, totals_df.schema, keys, shards=1)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_rows(batch_df, table, keys, known_unique=True)

    return for_each_batch(totals_df, merge_batch, product.checkpoint(QUALITY_WINDOWS))


def stream_answered_rejects(
    bronze_df: DataFrame,
    corrections_df: DataFrame,
    product: Product,
    spec: ProductSpec = CHAPTERS,
    *,
    within_days: int = 14,
    salts: int = 8,
    lateness: str | None = None,
) -> StreamJob:
    """Join each coordinate correction to its chapter's rejects from the preceding ``within_days``.

    Either side may arrive first. The join key includes a time bucket of that length, so a
    correction is compared with only two buckets of rejects rather than the chapter's full history.

    Args:
        salts: Number of salt values per ID, to mitigate skew: a default ID has rejects in most
            runs. It must not change for the lifetime of the checkpoint.
        lateness: Watermark delay, such as ``"30 days"``. It bounds the state size, and rows that
            arrive later than this are not joined.
    """
    lookback_micros = within_days * MICROS_PER_DAY
    rejected_at = F.unix_micros("ingest_date")
    corrected_at = F.unix_micros("made_at")

    salted_rejects_df = _deduplicate_rejects(
        apply_watermark(bronze_df, "ingest_date", lateness), spec
    ).withColumns(
        {
            "period": floor_div(rejected_at, lookback_micros),
            "salt": F.pmod(F.hash("run_id", "ingest_date"), F.lit(salts)),
        }
    )
    correction_period = floor_div(corrected_at, lookback_micros)
    salted_corrections_df = (
        _deduplicate_point_corrections(
            apply_watermark(corrections_df, "made_at", lateness)
        )
        .withColumn(
            "period", F.explode(F.array(correction_period - 1, correction_period))
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )

    # Spark evicts state using a timestamp range, whose day length varies with DST in the session
    # time zone. Pad that range by one day and apply the exact bound in microseconds.
    ingest_date = F.col("ingest_date")
    in_padded_range = F.col("made_at").between(
        ingest_date, ingest_date + timedelta(days=within_days + 1)
    )
    matched_df = (
        salted_rejects_df.join(salted_corrections_df, [KEY, "period", "salt"])
        .where(in_padded_range & (corrected_at - rejected_at <= lookback_micros))
        .select("correction_id", "run_id", "ingest_date", KEY, "made_at")
    )
    return append_to_feed(matched_df, product, REJECT_FIXES)


def _filter_rejects(bronze_df: DataFrame, spec: ProductSpec) -> DataFrame:
    return flag_rejected_rows(bronze_df, KEY, spec=spec).where(
        in_scope(spec) & F.col("rejected")
    )


def _deduplicate_rejects(bronze_df: DataFrame, spec: ProductSpec) -> DataFrame:
    columns = [KEY, "run_id", "ingest_date"]
    return first_seen(
        _filter_rejects(bronze_df, spec).where(~is_missing(KEY)).select(*columns),
        columns,
    )


def _deduplicate_point_corrections(corrections_df: DataFrame) -> DataFrame:
    columns = ["correction_id", KEY, "made_at"]
    has_coordinate = F.col("longitude").isNotNull() | F.col("latitude").isNotNull()
    return first_seen(
        corrections_df.where(has_coordinate & ~is_missing(KEY)).select(*columns),
        columns,
    )
