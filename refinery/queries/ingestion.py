"""Queries that fetch and validate API pages, ingest them into bronze and compact the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.chapters import CHAPTERS, KEY, STATE_ATTRIBUTE
from refinery.monitoring.fetches import audit_paging, summarise_service_health
from refinery.monitoring.raw_log import get_latest_rows
from refinery.plans.compaction import compact
from refinery.plans.ingest import ingest
from refinery.plans.refine import flatten
from refinery.queries.trial import (
    CUTOFF,
    LOAD,
    empty_product,
    create_product_on_log,
    read_bronze,
)
from refinery.sources import pages
from refinery.sources.datasets import dataset_path, read_dataset
from refinery.sources.paged import LiveServices, RecordedServices, Scope

STATES_IN_SCOPE = Scope(STATE_ATTRIBUTE, CHAPTERS.scope)


def fetch_live_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every configured service over HTTP and return each request with its verdict.

    An unreachable service produces a single row with the verdict ``NO_RESPONSE``.
    """
    services_df = read_dataset(spark, data_dir, "feature_services")
    checked_df = pages.check_pages(
        LiveServices(STATES_IN_SCOPE).pages(services_df, LOAD)
    )
    request_columns = ("source_url", "result_offset", "page_size")
    return checked_df.select(
        *request_columns, "http_status", "verdict", "feature_count", "body"
    )


def read_pages_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read in-scope features from all complete runs in parallel, using filter pushdown."""
    source = RecordedServices(
        spark,
        dataset_path(data_dir, "api_pages"),
        scope=STATES_IN_SCOPE,
        readers=spark.sparkContext.defaultParallelism,
    )
    fields = {
        name: CHAPTERS.fields[name] for name in (KEY, "state", "source_object_id")
    }
    return source.features(fields).select(*pages.PAGE_KEY, "feature_no", *fields)


def check_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched page; its verdict gives the reason it would fail its run, if any."""
    checked_df = pages.check_pages(read_dataset(spark, data_dir, "api_pages"))
    return checked_df.select(
        *pages.PAGE_KEY, "verdict", "feature_count", "error_code"
    ).distinct()


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch completed, failed, lost pages, had duplicates or was truncated."""
    return audit_paging(read_dataset(spark, data_dir, "api_pages"))


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's reliability and the page size that avoids truncated runs."""
    return summarise_service_health(read_dataset(spark, data_dir, "api_pages"))


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest complete runs into a new bronze table and return it with chapter and object ids."""
    product = empty_product(spark)
    ingest(read_dataset(spark, data_dir, "api_pages"), product)
    return flatten(product.bronze.read(), KEY, "source_object_id")


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that cannot be ingested, with the cause and the first page to investigate."""
    runs_df = pages.validate_runs(
        pages.check_pages(read_dataset(spark, data_dir, "api_pages"))
    )
    return runs_df.where(~pages.is_complete_run())


def preview_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five of the most recently ingested bronze rows."""
    return get_latest_rows(read_bronze(spark, data_dir))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded rows from before March 2026 and return the remaining bronze rows."""
    product = create_product_on_log(spark, data_dir)
    compact(product, CUTOFF)
    return product.bronze.read()
