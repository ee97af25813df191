"""Queries that set up the layers, publish to gold and run the pipeline end to end."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.chapters import GOLD_COLUMNS, VIEW_COLUMNS
from refinery.operators import reports
from refinery.operators.small import create_small_dataframe
from refinery.plans.backfill import backfill
from refinery.plans.gold import project_to_gold, publish, get_retired_chapters
from refinery.plans.ingest import append_raw
from refinery.plans.layout import build_schema, register_product, set_up
from refinery.plans.migration import add_points
from refinery.plans.objects import refresh_objects
from refinery.plans.preview import preview_merge
from refinery.plans.refine import get_valid_chapters
from refinery.plans.refresh import refresh
from refinery.plans.silver import rebuild_silver
from refinery.plans.withdrawal import (
    read_gold_with_lineage,
    find_suspect_runs,
    withdraw,
    classify_withdrawal_effects,
)
from refinery.queries.trial import (
    LOAD,
    empty_product,
    create_managed_product,
    rename_quotient_column,
    create_product_on_log,
    read_bronze,
    read_gold,
    seed_gold,
)
from refinery.scratch import new_scratch_path
from refinery.sources.datasets import read_dataset
from refinery.sources.feature_files import read_feature_files, write_feature_files
from refinery.sources.lakehouse import GOLD, LAYERS, SILVER, Lakehouse, Product


def setup_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver and gold schemas, with row counts after a setup rerun and after a reset."""
    product = empty_product(spark)
    tables = {SILVER: product.silver, GOLD: product.gold}

    def count_rows() -> dict[str, int]:
        return dict(
            reports.count_layer_rows(
                {name: t.read() for name, t in tables.items()}
            ).collect()
        )

    set_up(product)
    seed_gold(product, data_dir)
    set_up(product)
    after_rerun = count_rows()
    set_up(product, reset=True)
    after_reset = count_rows()
    return create_small_dataframe(
        spark,
        (
            (layer, column_no, name, data_type, after_rerun[layer], after_reset[layer])
            for layer, table in tables.items()
            for column_no, (name, data_type) in enumerate(table.read().dtypes, 1)
        ),
        """layer string, column_no int, column_name string, data_type string,
        rows_after_rerun bigint, rows_after_reset bigint""",
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a rebuilt silver table into the existing gold table and return the result."""
    product = _prepare_product_for_publish(spark, data_dir)
    publish(product, LOAD)
    return rename_quotient_column(product.gold.read())


def sync_gold_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to gold, deleting chapters that are no longer active in the registry."""
    product = _prepare_product_for_publish(spark, data_dir)
    publish(
        product,
        LOAD,
        get_retired_chapters(read_dataset(spark, data_dir, "chapter_registry")),
    )
    return rename_quotient_column(product.gold.read())


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, publish to gold and return the row counts of each table and the view."""
    product = _prepare_product_for_publish(spark, data_dir)
    publish(product, LOAD)
    tables = product.tables() | {"view": product.view}
    return reports.count_layer_rows(
        {name: table.read() for name, table in tables.items()}
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which rows the gold merge would insert, actually change or leave stale, and why."""
    return preview_merge(read_bronze(spark, data_dir), read_gold(spark, data_dir))


def first_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new product's initial load into empty layers and return its consumer view."""
    product = create_product_on_log(spark, data_dir)
    set_up(product)
    rebuild_silver(product, LOAD)
    publish(product, LOAD)
    return rename_quotient_column(product.view.read())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fetched pages through all three layers of an existing product and return its view."""
    product = _create_seeded_product(spark, data_dir)
    refresh(
        product.lakehouse,
        product.name,
        read_dataset(spark, data_dir, "api_pages"),
        LOAD,
    )
    return rename_quotient_column(product.view.read())


def refresh_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh user-owned managed tables and return gold with its custom column and table type."""
    product = create_managed_product(spark, data_dir)
    refresh(
        product.lakehouse,
        product.name,
        read_dataset(spark, data_dir, "api_pages"),
        LOAD,
    )
    table_type = F.lit(product.gold.entry()["type"]).alias("table_kind")
    return rename_quotient_column(
        product.gold.read().select(*GOLD_COLUMNS, "legacy_loaddate", table_type)
    )


def withdraw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, withdraw unconfigured and low-volume runs, and return the effect on each chapter."""
    product = _prepare_product_for_publish(spark, data_dir)
    publish(product, LOAD)
    before_df = read_gold_with_lineage(product)
    runs_df = find_suspect_runs(
        product.bronze.read(), read_dataset(spark, data_dir, "feature_services")
    )
    withdraw(product, runs_df, read_gold(spark, data_dir), LOAD)
    return rename_quotient_column(
        classify_withdrawal_effects(before_df, read_gold_with_lineage(product))
    )


def migrate_gold_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, backfill actual coordinates from any source that has them, and return gold."""
    product = _prepare_product_for_publish(spark, data_dir)
    publish(product, LOAD)
    add_points(product, read_dataset(spark, data_dir, "chapter_registry"))
    return rename_quotient_column(product.gold.read())


def restart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after bronze and again after silver, then finish; count rows per attempt."""
    product = register_product(_create_seeded_product(spark, data_dir))
    pages_df = read_dataset(spark, data_dir, "api_pages")
    attempts = []
    for attempt, last_layer in enumerate(LAYERS, 1):
        refresh(product.lakehouse, product.name, pages_df, LOAD, stop_after=last_layer)
        dfs_to_count = {
            f"{name}_rows": table.read() for name, table in product.tables().items()
        }
        dfs_to_count["gold_restamped"] = product.gold.read().where(
            F.col("lastloaddate") == LOAD.at
        )
        counts = dict(reports.count_layer_rows(dfs_to_count).collect())
        attempts.append((attempt, *(counts[name] for name in dfs_to_count)))
    columns_ddl = ", ".join(f"{name} bigint" for name in dfs_to_count)
    return create_small_dataframe(spark, attempts, f"attempt int, {columns_ddl}")


def refresh_all_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine and publish each configured object to its own tables, then union their views."""
    services_df = read_dataset(spark, data_dir, "feature_services")
    bronze_df = read_bronze(spark, data_dir)
    products = refresh_objects(Lakehouse.scratch(spark), bronze_df, services_df, LOAD)
    views = {product.name: product.view.read() for product in products}
    views = views or {"": create_small_dataframe(spark, [], build_schema(VIEW_COLUMNS))}
    labelled_dfs = (
        df.select(F.lit(name).alias("object_name"), "*") for name, df in views.items()
    )
    return rename_quotient_column(functools.reduce(DataFrame.unionByName, labelled_dfs))


def backfill_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold to the state weekly refreshes would have produced and return it."""
    product = create_product_on_log(spark, data_dir)
    seed_gold(product, data_dir)
    backfill(product)
    return rename_quotient_column(product.gold.read())


def export_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid chapters as newline-delimited GeoJSON per state and read the files back."""
    export_dir = new_scratch_path(spark, "features")
    write_feature_files(get_valid_chapters(read_bronze(spark, data_dir)), export_dir)
    return read_feature_files(spark, export_dir)


def current_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold rows from the bronze log alone, without writing anything."""
    gold_df = project_to_gold(get_valid_chapters(read_bronze(spark, data_dir)), LOAD.at)
    return rename_quotient_column(gold_df)


def _prepare_product_for_publish(spark: SparkSession, data_dir: str) -> Product:
    product = create_product_on_log(spark, data_dir)
    seed_gold(product, data_dir)
    rebuild_silver(product, LOAD)
    return product


def _create_seeded_product(spark: SparkSession, data_dir: str) -> Product:
    """Create a product seeded with the existing gold rows and an appendable copy of bronze."""
    product = empty_product(spark)
    append_raw(read_bronze(spark, data_dir), product)
    seed_gold(product, data_dir)
    return product
