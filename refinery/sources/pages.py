"""Validate fetched pages, identify complete runs, and explode their pages into features.

A page is one row with the ``api_pages`` schema. Rows with the same ``run_id`` and
``result_offset`` are duplicates of the same page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.joins import lookup_join
from refinery.operators.shape import STRICT_JSON_OPTIONS, evaluate_once, parse_object
from refinery.scratch import MaterializedFrame, materialize

PAGE_KEY = ("run_id", "result_offset")

# Verdicts for pages that are valid for ingestion. A short page is the last page of its run.
FULL, SHORT = "FULL", "SHORT"
# Outcomes for runs that reached a short page with no gaps or invalid pages.
COMPLETE, CAPPED = "COMPLETE", "CAPPED"
# Outcomes for runs that a late-arriving page could still complete.
GAP, UNFINISHED = "GAP", "UNFINISHED"

_BODY_SCHEMA = """struct<
    features: array<string>, error: struct<code: bigint>, exceededTransferLimit: boolean>"""


def check_pages(pages_df: DataFrame) -> DataFrame:
    """Validate each page independently and add columns parsed from its response body.

    ``verdict`` is the first that applies: ``NO_RESPONSE``, ``HTTP_ERROR`` (status 400 or above),
    ``NOT_JSON`` (not a JSON object), ``API_ERROR`` (a top-level ``error`` key, even if null),
    ``BAD_FEATURES`` (``features`` is present but not an array), ``SHORT`` and ``FULL``.

    Also adds ``features`` and ``feature_count`` for short and full pages, ``error_code`` for an
    ``API_ERROR``, and ``more_available``, which is true if the service reported more records.
    """
    body = F.col("_body")
    json_keys = F.col("_members")
    features = F.coalesce(body["features"], F.array().cast("array<string>"))
    verdict = (
        F.when(F.col("http_status").isNull(), "NO_RESPONSE")
        .when(F.col("http_status") >= 400, "HTTP_ERROR")
        .when(body.isNull(), "NOT_JSON")
        .when(F.array_contains(json_keys, "error"), "API_ERROR")
        .when(
            F.array_contains(json_keys, "features") & body["features"].isNull(),
            "BAD_FEATURES",
        )
        .when(F.size(features) < F.col("page_size"), SHORT)
        .otherwise(FULL)
    )
    is_valid = F.col("verdict").isin(FULL, SHORT)
    # Only the JSON keys distinguish a missing field from a null one. For a page with features,
    # extract them only if the body might contain an "error" key, literal or Unicode-escaped.
    needs_key_check = body["features"].isNull()
    for substring in ('"error"', r"\u006", r"\u007"):
        needs_key_check |= F.col("body").contains(substring)
    return (
        parse_object(pages_df, "body", _BODY_SCHEMA, "_body")
        .withColumn(
            "_members",
            evaluate_once(F.when(needs_key_check, F.json_object_keys("body"))),
        )
        .withColumn("verdict", verdict)
        .withColumns(
            {
                "features": F.when(is_valid, features),
                "feature_count": F.when(is_valid, F.size(features)),
                "error_code": F.when(
                    F.col("verdict") == "API_ERROR", body["error"]["code"]
                ),
                "more_available": F.coalesce(
                    body["exceededTransferLimit"], F.lit(False)
                ),
            }
        )
        .drop("_body", "_members")
    )


def validate_runs(checked_pages_df: DataFrame, *, keep_empty: bool = True) -> DataFrame:
    """Return one row per run, evaluating its pages in offset order up to the first non-full page.

    ``outcome`` is the first that applies: ``GAP`` (a page is missing or misaligned), ``UNFINISHED``
    (all pages are full), ``FAILED`` (ends on an invalid page), ``CAPPED`` (ends on a short page
    although more records are available) and ``COMPLETE``. ``last_offset``, ``last_verdict`` and
    ``error_code`` describe the last page evaluated. If ``keep_empty`` is false, complete or capped
    runs with no features are excluded.

    Pages are contiguous if and only if each one starts at offset 0 or where another page ends.
    Checking this needs two aggregations and no sort, so runs of any length spread across all tasks.
    """
    offset = F.col("result_offset")
    page_size = F.col("page_size")
    page = F.struct("verdict", "error_code", "more_available", "feature_count")
    start = F.struct(
        offset.alias("position"), page.alias("page"), F.lit(False).alias("is_end")
    )
    end = F.struct(
        F.try_add(offset, page_size).alias("position"),
        F.lit(None).alias("page"),
        (page_size > 0).alias("is_end"),
    )
    page_starts_df = (
        checked_pages_df.select("run_id", F.inline(F.array(start, end)))
        .groupBy("run_id", "position")
        .agg(F.max("page").alias("page"), F.bool_or("is_end").alias("follows_page"))
        .where(F.col("page").isNotNull())
    )
    position = F.col("position")
    runs_df = page_starts_df.groupBy("run_id").agg(
        F.min(
            F.when(F.col("page.verdict") != FULL, F.struct(position, "page.*"))
        ).alias("stop"),
        F.min(F.when((position != 0) & ~F.col("follows_page"), position)).alias(
            "first_gap"
        ),
        F.max(position).alias("greatest_offset"),
    )
    last_offset = F.coalesce("stop.position", "greatest_offset")
    outcome = (
        F.when(F.col("first_gap") <= last_offset, GAP)
        .when(F.col("stop").isNull(), UNFINISHED)
        .when(F.col("stop.verdict") != SHORT, "FAILED")
        .when(F.col("stop.more_available"), CAPPED)
        .otherwise(COMPLETE)
    )
    runs_df = runs_df.withColumn("outcome", outcome)
    if not keep_empty:
        is_empty = F.col("stop.position").eqNullSafe(0) & (
            F.col("stop.feature_count") == 0
        )
        runs_df = runs_df.where(~(is_complete_run() & is_empty))
    return runs_df.select(
        "run_id",
        "outcome",
        last_offset.alias("last_offset"),
        F.coalesce("stop.verdict", F.lit(FULL)).alias("last_verdict"),
        "stop.error_code",
    )


def is_complete_run() -> Column:
    """Return a predicate on ``validate_runs`` output for runs that can be ingested."""
    return F.col("outcome").isin(COMPLETE, CAPPED)


def is_awaiting_pages() -> Column:
    """Return a predicate on ``validate_runs`` output for incomplete runs that have not failed."""
    return F.col("outcome").isin(GAP, UNFINISHED)


def select_pages_to_ingest(
    pages_df: DataFrame, runs: MaterializedFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the deduplicated pages of each complete run in ``runs``, up to its last page.

    Only duplicated pages are shuffled, unless ``num_partitions`` is set, in which case all pages
    are repartitioned by page key.
    """
    complete_runs = runs.where(is_complete_run()).select("run_id", "last_offset")
    selected_df = lookup_join(pages_df, complete_runs, ["run_id"]).where(
        "result_offset <= last_offset"
    )
    selected_df = selected_df.drop("last_offset")
    if num_partitions:
        return selected_df.repartition(num_partitions, *PAGE_KEY).dropDuplicates(
            list(PAGE_KEY)
        )
    duplicate_keys = materialize(pages_df.groupBy(*PAGE_KEY).count().where("count > 1"))
    if not duplicate_keys.row_count:
        return selected_df
    unique_df, duplicates_df = (
        lookup_join(selected_df, duplicate_keys, PAGE_KEY, how, key_counts="count")
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(list(PAGE_KEY)))


def explode_features(pages_df: DataFrame) -> DataFrame:
    """Explode valid pages into features, replacing ``body`` with ``feature_no`` and ``raw_payload``."""

    def parse_features(element_type: str) -> Column:
        return F.from_json(
            "body", f"features array<{element_type}>", STRICT_JSON_OPTIONS
        )["features"]

    # Parsing features as strings preserves key order but strips the quotes from bare JSON strings.
    # The rare pages that may contain non-object features are therefore reparsed as variants.
    raw_features = F.col("_texts")
    all_start_with_brace = F.forall(
        raw_features, lambda text: F.coalesce(text.startswith("{"), F.lit(False))
    )
    has_only_objects = all_start_with_brace & ~F.col("body").contains('"{')
    reserialized = F.coalesce(
        F.transform(parse_features("variant"), lambda value: F.to_json(value)),
        raw_features,
    )
    payloads = F.when(has_only_objects, raw_features).otherwise(reserialized)
    return (
        pages_df.withColumn("_texts", evaluate_once(parse_features("string")))
        .select("*", F.posexplode(payloads).alias("feature_no", "raw_payload"))
        .drop("body", "_texts")
    )
