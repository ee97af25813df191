"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.chapters import GOLD_COLUMNS, KEY, TRACKED_COLUMNS
from refinery.plans.layout import build_schema
from refinery.plans.refine import flatten
from refinery.queries.trial import (
    LOAD,
    empty_product,
    rename_quotient_column,
    read_gold,
    read_stored_chapters,
)
from refinery.sources.datasets import stream_dataset
from refinery.sources.lakehouse import SILVER, Product
from refinery.sources.merging import declare_sharded_table, merge_rows
from refinery.streaming import landing, layers, monitors
from refinery.streaming.runner import StreamJob


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API pages into bronze and return feature and chapter counts per run."""
    product = empty_product(spark)
    landing.stream_to_bronze(
        stream_dataset(spark, data_dir, "api_pages"), product
    ).catch_up()
    return (
        flatten(product.bronze.read(), KEY)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("feature_count"),
            F.count_distinct(KEY).alias("chapter_count"),
            F.min("ingest_date").alias("ingest_date"),
        )
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and quarantine and return each chapter with its target table."""
    product = empty_product(spark)
    layers.stream_to_silver(_stream_bronze(spark, data_dir), product, LOAD).catch_up()
    dq_columns = ("dq_fail", "dq_warnings", "dq_status")
    return read_stored_chapters(product).select(
        KEY, "stored_in", *TRACKED_COLUMNS, "run_id", "ingest_date", *dq_columns
    )


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid versions from bronze into the existing gold table and return the result."""
    product = empty_product(spark)
    declare_sharded_table(product.gold, build_schema(GOLD_COLUMNS), [KEY])
    merge_rows(read_gold(spark, data_dir), product.gold, [KEY], known_unique=True)
    layers.stream_to_gold(_stream_bronze(spark, data_dir), product).catch_up()
    return rename_quotient_column(product.gold.read())


def stream_new_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated feed of each service's rejected records."""
    product = empty_product(spark)
    stream = monitors.stream_reject_feed(_stream_bronze(spark, data_dir), product)
    return _run_stream_and_read(stream, product, monitors.REJECT_FEED)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per state over a one-week sliding window on ingest time."""
    product = empty_product(spark)
    stream = monitors.stream_weekly_quality(_stream_bronze(spark, data_dir), product)
    return _run_stream_and_read(stream, product, monitors.QUALITY_WINDOWS)


def stream_reject_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match corrections to rejects from the preceding two weeks using a stream-stream join."""
    product = empty_product(spark)
    corrections_df = stream_dataset(spark, data_dir, "chapter_corrections")
    stream = monitors.stream_answered_rejects(
        _stream_bronze(spark, data_dir), corrections_df, product
    )
    return _run_stream_and_read(stream, product, monitors.REJECT_FIXES)


def _stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "chapter_bronze")


def _run_stream_and_read(
    stream: StreamJob, product: Product, table_name: str
) -> DataFrame:
    stream.catch_up()
    return product.table(SILVER, table_name).read()
