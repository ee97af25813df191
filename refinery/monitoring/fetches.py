"""Paging and service health reports built from recorded page responses.

Requests with no recorded duration are assumed to have taken the full timeout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS
from refinery.operators.joins import lookup_join
from refinery.scratch import materialize
from refinery.sources.paged import TIMEOUT_SECONDS
from refinery.sources.pages import (
    CAPPED,
    PAGE_KEY,
    check_pages,
    is_complete_run,
    validate_runs,
)
from refinery.spec import ProductSpec


def audit_paging(pages: DataFrame, spec: ProductSpec = CHAPTERS) -> DataFrame:
    """Return one row per run with its ``validate_runs`` outcome and totals for the pages read.

    An ``object_count`` below ``feature_count`` indicates that duplicate records were served.
    """
    object_path = "$." + spec.fields["source_object_id"]
    object_ids = F.transform(
        "features", lambda feature: F.get_json_object(feature, object_path)
    )
    pages_with_outcomes = _with_run_outcomes(
        check_pages(pages).withColumn("object_ids", object_ids)
    )
    was_read = F.col("result_offset") <= F.col("last_offset")
    totals = pages_with_outcomes.groupBy("run_id", "outcome").agg(
        F.count_if(was_read).alias("pages_read"),
        F.count_if(~was_read).alias("pages_ignored"),
        F.sum(F.when(was_read, F.col("feature_count"))).alias("feature_count"),
        F.sum(F.when(was_read, _duration_ms())).alias("total_ms"),
    )
    object_counts = (
        pages_with_outcomes.where(was_read)
        .select("run_id", F.explode("object_ids").alias("object_id"))
        .groupBy("run_id")
        .agg(F.count_distinct("object_id").alias("object_count"))
    )
    metric_columns = [
        "pages_read",
        "pages_ignored",
        "feature_count",
        "object_count",
        "total_ms",
    ]
    report = totals.join(object_counts, "run_id", "left").fillna(0, metric_columns)
    return report.select("run_id", "outcome", *metric_columns)


def summarise_service_health(pages: DataFrame) -> DataFrame:
    """Return one row per service with its run counts, bad response count and latency.

    A recorded run can be silently truncated when the service returns fewer records than requested.
    ``page_limit`` is the smallest record count on such a page, or null if there was none. Pass
    that column to ``LiveServices.pages`` to request that page size from the start.
    """
    is_last_page = F.col("result_offset") == F.col("last_offset")
    is_capped = is_last_page & (F.col("outcome") == CAPPED)
    feature_count = F.col("feature_count")
    return (
        _with_run_outcomes(check_pages(pages))
        .groupBy("source_url")
        .agg(
            F.count_if(is_last_page).alias("runs"),
            F.count_if(is_last_page & is_complete_run()).alias("runs_landed"),
            F.count_if(is_capped).alias("runs_capped"),
            F.count("*").alias("requests"),
            F.count_if(feature_count.isNull()).alias("bad_responses"),
            F.avg(_duration_ms()).alias("mean_ms"),
            F.max(_duration_ms()).alias("max_ms"),
            F.min(F.when(is_capped & (feature_count > 0), feature_count)).alias(
                "page_limit"
            ),
        )
    )


def _with_run_outcomes(checked_pages: DataFrame) -> DataFrame:
    """Deduplicate checked pages, drop their bodies, and add each run's outcome and last offset."""
    unique_pages = materialize(
        checked_pages.drop("body", "features").dropDuplicates(list(PAGE_KEY))
    ).rows
    runs = materialize(
        validate_runs(unique_pages).select("run_id", "outcome", "last_offset")
    )
    return lookup_join(unique_pages, runs, ["run_id"])


def _duration_ms() -> Column:
    return F.coalesce("elapsed_ms", F.lit(TIMEOUT_SECONDS * 1000))
