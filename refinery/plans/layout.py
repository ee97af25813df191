"""Set up a product's empty tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from refinery.chapters import (
    BRONZE_COLUMNS,
    COLUMN_CATALOG,
    DECLARED_SILVER_COLUMNS,
    GOLD_COLUMNS,
    QUARANTINE_COLUMNS,
    VIEW_COLUMNS,
)
from refinery.sources.lakehouse import GOLD, SILVER, Product, ensure_layers
from refinery.sources.tables import declare_table, publish_view

_TYPES = {"string": StringType(), "double": DoubleType(), "timestamp": TimestampType()}


def layout(columns: Sequence[str]) -> StructType:
    """The schema of these columns, each with its catalog comment."""
    entries = ((name, *COLUMN_CATALOG[name]) for name in columns)
    return StructType(
        [
            StructField(name, _TYPES[kind], True, {"comment": note})
            for name, kind, note in entries
        ]
    )


def in_layout(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select these columns with their comments, followed by any that the catalog does not know."""
    further = [field for field in rows.schema if field.name not in COLUMN_CATALOG]
    return rows.to(StructType([*layout(columns), *further]))


def set_up(product: Product, reset: bool = False) -> None:
    """Create the silver and gold schemas and tables where they are absent.

    With ``reset``, both tables are emptied and declared anew, and their streams start again from
    the beginning of the log. Bronze is never reset.
    """
    ensure_layers(product, (SILVER, GOLD))
    if reset:
        for stream in (SILVER, GOLD):
            product.restart_stream(stream)
    declare_table(product.silver, layout(DECLARED_SILVER_COLUMNS), replace=reset)
    declare_table(product.gold, layout(GOLD_COLUMNS), replace=reset)


def declare_bronze(product: Product) -> None:
    """Create the bronze schema and log where they are absent."""
    declare_table(product.bronze, layout(BRONZE_COLUMNS), "ingest_date")


def reopen(product: Product) -> Product:
    """Enter the product's four tables and its view in a catalog that lacks them, and return it.

    Each table takes up what its folder holds, and is empty if that is nothing.
    """
    declare_bronze(product)
    set_up(product)
    declare_table(product.quarantine, layout(QUARANTINE_COLUMNS))
    if not product.view.exists():
        publish_view(product.view, product.gold, VIEW_COLUMNS)
    return product
