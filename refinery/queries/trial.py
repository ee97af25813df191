"""Fixed parameters and temporary lakehouse setup shared by the queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.chapters import (
    BRONZE_COLUMNS,
    DECLARED_SILVER_COLUMNS,
    GOLD_COLUMNS,
    KEY,
    SANITIZED_COORDINATE_RATIO_COLUMN,
    QUARANTINE_COLUMNS,
    COORDINATE_RATIO_COLUMN,
)
from refinery.functions.text import quoted, sql_text
from refinery.plans.layout import conform_to_schema, build_schema
from refinery.scratch import new_scratch_path
from refinery.sources.datasets import dataset_path, read_dataset
from refinery.sources.lakehouse import GOLD, LAYERS, Lakehouse, Product
from refinery.sources.tables import attach_table, publish_view, write_snapshot
from refinery.spec import Load

OBJECT_NAME = "chapters"
LOAD = Load("refine-1", datetime(2026, 5, 1, tzinfo=UTC))
# Timestamp at which queries split the bronze log into earlier and later data.
CUTOFF = datetime(2026, 3, 1, tzinfo=UTC)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input bronze log."""
    return read_dataset(spark, data_dir, "chapter_bronze")


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold table published by previous loads, using the lakehouse column names."""
    gold_df = read_dataset(spark, data_dir, "chapter_gold")
    return gold_df.withColumnRenamed(
        SANITIZED_COORDINATE_RATIO_COLUMN, COORDINATE_RATIO_COLUMN
    )


def rename_quotient_column(gold_df: DataFrame) -> DataFrame:
    """Rename the coordinate ratio column to the sanitized name used in the input tables."""
    return gold_df.withColumnRenamed(
        COORDINATE_RATIO_COLUMN, SANITIZED_COORDINATE_RATIO_COLUMN
    )


def empty_product(spark: SparkSession) -> Product:
    """Create a product with no tables in a scratch lakehouse."""
    return Lakehouse.scratch(spark).product(OBJECT_NAME)


def create_product_on_log(spark: SparkSession, data_dir: str) -> Product:
    """Create a product whose bronze table points at the input log; treat bronze as read-only."""
    product = empty_product(spark)
    attach_table(
        product.bronze,
        dataset_path(data_dir, "chapter_bronze"),
        build_schema(BRONZE_COLUMNS),
    )
    return product


def create_managed_product(spark: SparkSession, data_dir: str) -> Product:
    """Create a product backed by user-owned managed tables, seeded from the input tables.

    Its gold table has a user-defined comment, property, view and ``legacy_loaddate`` column.
    """
    product = replace(Lakehouse.scratch(spark), user_owned=True).product(OBJECT_NAME)
    for layer in LAYERS:
        schema = quoted(product.table(layer).schema_name)
        location = new_scratch_path(spark, layer)
        spark.sql(f"CREATE SCHEMA {schema} LOCATION {sql_text(location)}")

    bronze_df = read_bronze(spark, data_dir).hint("rebalance", "ingest_date")
    bronze_df.write.saveAsTable(
        product.bronze.name, partitionBy="ingest_date", timeZone="UTC"
    )
    spark.catalog.createTable(
        product.silver.name, schema=build_schema(DECLARED_SILVER_COLUMNS)
    )
    spark.catalog.createTable(
        product.quarantine.name, schema=build_schema(QUARANTINE_COLUMNS)
    )
    gold_df = conform_to_schema(read_gold(spark, data_dir), GOLD_COLUMNS)
    gold_df.selectExpr("lastloaddate AS legacy_loaddate", "*").write.saveAsTable(
        product.gold.name
    )
    spark.sql(f"COMMENT ON TABLE {product.gold.name} IS 'The published chapters'")
    spark.sql(
        f"ALTER TABLE {product.gold.name} SET TBLPROPERTIES ('steward' = 'directory team')"
    )
    view_columns = [KEY, "legacy_loaddate", "lastloaddate"]
    publish_view(product.table(GOLD, "ages"), product.gold, view_columns)
    return product


def read_stored_chapters(product: Product) -> DataFrame:
    """Union silver and quarantine, recording each row's table in ``stored_in``."""
    silver_df = product.silver.read().withColumn("stored_in", F.lit("silver"))
    quarantine_df = product.quarantine.read().withColumn(
        "stored_in", F.lit("quarantine")
    )
    return silver_df.unionByName(quarantine_df, allowMissingColumns=True)


def seed_gold(product: Product, data_dir: str) -> None:
    """Seed the product's gold table with the rows published by previous loads."""
    write_snapshot(
        conform_to_schema(read_gold(product.spark, data_dir), GOLD_COLUMNS),
        product.gold,
    )
