"""Track the runs in a product's bronze log, the files that contain them, and withdrawn runs."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import BRONZE_COLUMNS, RUN_KEY
from refinery.functions.text import sql_text
from refinery.operators.joins import bloom_filter_join
from refinery.operators.small import create_small_dataframe
from refinery.plans.layout import build_schema
from refinery.scratch import materialize
from refinery.sources.folders import escape_glob, glob_paths
from refinery.sources.lakehouse import Product
from refinery.sources.tables import declare_table

_LEDGER_SCHEMA = "file string, run_id string, ingest_date timestamp"
# A file is identified by its partition directory and file name.
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"


def sync_ledger(
    product: Product, tracked_files: Collection[str] | None = None
) -> DataFrame:
    """Update the ledger and return its ``file``, ``run_id`` and ``ingest_date`` entries.

    Only bronze and archive files that are not yet in the ledger are scanned. This also picks up
    files appended by other writers, or by an ingest that was interrupted right after its append.

    Args:
        tracked_files: All files already in the ledger, if known. Avoids reading the ledger.
    """
    spark = product.spark
    ledger_dir = f"{product.bronze.folder}-ledger"
    read_ledger = partial(
        spark.read.schema(_LEDGER_SCHEMA).parquet, escape_glob(ledger_dir)
    )
    has_entries = bool(glob_paths(spark, ledger_dir, "*.parquet"))
    if tracked_files is None:
        # Safe to collect: Spark already holds a table's file list on the driver to plan any scan.
        tracked_files = (
            read_ledger().agg(F.collect_set("file")).first()[0] if has_entries else []
        )
    for log in _read_logs(product):
        files = _list_input_files(log)
        if new_files := files.difference(tracked_files):
            new_df = log if new_files == files else log.where(is_in_files(new_files))
            entries_df = new_df.select(
                F.expr(_RELATIVE_PATH_EXPR).alias("file"), "run_id", "ingest_date"
            )
            # Write all entries for a file together, so that no file is ever partially recorded.
            entries_df.distinct().repartition("file").write.parquet(
                ledger_dir, mode="append"
            )
            has_entries = True
    return (
        read_ledger()
        if has_entries
        else create_small_dataframe(spark, [], _LEDGER_SCHEMA)
    )


def list_log_files(product: Product) -> set[str]:
    """List bronze and archive files in the ledger's path format, without opening them."""
    return set().union(*map(_list_input_files, _read_logs(product)))


def is_in_files(files: Iterable[str]) -> Column:
    """Return a predicate matching rows from the given ledger paths. Spark prunes other files."""
    return F.expr(f"{_RELATIVE_PATH_EXPR} IN ({', '.join(map(sql_text, files))})")


def withdrawn_runs(product: Product) -> DataFrame:
    """Return the ``source_url`` and ``run_id`` of each withdrawn run."""
    if not product.withdrawn.snapshots():
        return create_small_dataframe(product.spark, [], build_schema(RUN_KEY))
    declare_table(product.withdrawn, build_schema(RUN_KEY))
    return product.withdrawn.read()


def exclude_withdrawn_runs(df: DataFrame, product: Product) -> DataFrame:
    """Filter withdrawn runs out of a batch or streaming DataFrame of raw rows."""
    if not product.withdrawn.snapshots():
        return df
    if df.isStreaming:
        return df.join(withdrawn_runs(product), list(RUN_KEY), "anti")
    return bloom_filter_join(df, materialize(withdrawn_runs(product)), RUN_KEY, "anti")


def read_full_history(product: Product) -> DataFrame:
    """Read every ingested row from bronze and its archive."""
    live_df, *archive_dfs = (log.select(*BRONZE_COLUMNS) for log in _read_logs(product))
    return live_df.union(*archive_dfs) if archive_dfs else live_df


def read_effective_rows(product: Product) -> DataFrame:
    """Read the raw rows used to build silver.

    Once a run is withdrawn, the archive is included, because an archived row that the run
    superseded may become the latest version again.
    """
    if not product.withdrawn.snapshots():
        return product.bronze.read()
    return exclude_withdrawn_runs(read_full_history(product), product)


def _list_input_files(log: DataFrame) -> set[str]:
    return {"/".join(path.split("/")[-2:]) for path in log.inputFiles()}


def _read_logs(product: Product) -> list[DataFrame]:
    if not product.archive.snapshots():
        return [product.bronze.read()]
    declare_table(product.archive, build_schema(BRONZE_COLUMNS))
    return [product.bronze.read(), product.archive.read()]
