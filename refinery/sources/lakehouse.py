"""Table names and storage paths for the bronze, silver and gold layers."""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from refinery.scratch import new_scratch_path
from refinery.sources.folders import qualify_path, leave_marker, glob_paths
from refinery.sources.tables import Table, ensure_schema

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
OBJECT_NAME_PATTERN = "[A-Za-z0-9_]+"


@dataclass(frozen=True)
class Lakehouse:
    """One schema per layer, named ``<prefix><layer>`` and stored under ``<root>/<layer>``.

    If ``user_owned`` is set, the bronze, silver, quarantine and gold tables are existing catalog
    tables with these names, of any type and format. The root then stores only internal state.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    user_owned: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the session's scratch storage, for trial or ad hoc runs."""
        return cls(
            spark, new_scratch_path(spark, "layers"), f"t{uuid.uuid4().hex[:12]}_"
        )

    @functools.cached_property
    def folder(self) -> str:
        """The fully qualified root path."""
        return qualify_path(self.spark, str(self.root)).rstrip("/")

    def product(self, object_name: str) -> Product:
        """Return the data product for an object. The name is case-insensitive."""
        if not re.fullmatch(OBJECT_NAME_PATTERN, object_name):
            raise ValueError(
                f"{object_name!r} may only hold ASCII letters, digits and underscores"
            )
        return Product(self, object_name.lower())

    def products(self, object_names: Iterable[str]) -> list[Product]:
        """Return the objects' data products, sorted by name, with table name collisions resolved.

        An object named ``x_quarantine`` collides with the quarantine table of ``x``, so that
        quarantine table is named ``tbl_x_quarantine_rows`` instead.
        """
        names = {name.lower() for name in object_names}
        products = []
        for product in map(self.product, sorted(names)):
            while f"{product.name}_{product.quarantine_suffix}" in names:
                product = replace(
                    product, quarantine_suffix=f"{product.quarantine_suffix}_rows"
                )
            products.append(product)
        return products


@dataclass(frozen=True)
class Product:
    """A data product: one object's tables, from raw ingestion to the consumer-facing view."""

    lakehouse: Lakehouse
    name: str
    quarantine_suffix: str = "quarantine"

    @property
    def spark(self) -> SparkSession:
        return self.lakehouse.spark

    def table(self, layer: str, suffix: str | None = None) -> Table:
        """Return a layer's ``tbl_<object>`` table, or the auxiliary ``tbl_<object>_<suffix>``."""
        name = f"tbl_{self.name}_{suffix}" if suffix else f"tbl_{self.name}"
        table_path = f"{self.lakehouse.folder}/{layer}/{name}"
        user_owned = self.lakehouse.user_owned and suffix in (
            None,
            self.quarantine_suffix,
        )
        return Table(
            self.spark, self.lakehouse.prefix + layer, name, table_path, user_owned
        )

    @property
    def bronze(self) -> Table:
        return self.table(BRONZE)

    @property
    def archive(self) -> Table:
        """The table of raw rows removed from bronze by compaction."""
        return self.table(BRONZE, "archive")

    @property
    def withdrawn(self) -> Table:
        """The table of withdrawn runs, which remain in bronze but are excluded from processing."""
        return self.table(BRONZE, "withdrawn_runs")

    @property
    def silver(self) -> Table:
        return self.table(SILVER)

    @property
    def quarantine(self) -> Table:
        return self.table(SILVER, self.quarantine_suffix)

    @property
    def gold(self) -> Table:
        return self.table(GOLD)

    @property
    def view(self) -> Table:
        """The consumer-facing view of the gold table."""
        return Table(
            self.spark, self.gold.schema_name, f"vw_tbl_{self.name}", self.gold.folder
        )

    def tables(self) -> dict[str, Table]:
        """Return the four tables that a refresh writes, keyed by role."""
        quarantine = self.quarantine
        return {
            BRONZE: self.bronze,
            SILVER: self.silver,
            "quarantine": quarantine,
            GOLD: self.gold,
        }

    def checkpoint(self, stream_name: str) -> str:
        """Return the current checkpoint location for one of the object's streams."""
        base_path = f"{self.lakehouse.folder}/checkpoints/{self.name}"
        restarts = len(
            glob_paths(self.spark, base_path, f"{stream_name}{{,-*}}/_ABANDONED")
        )
        return (
            f"{base_path}/{stream_name}-{restarts}"
            if restarts
            else f"{base_path}/{stream_name}"
        )

    def restart_stream(self, stream_name: str) -> None:
        """Abandon a stream's checkpoint so its next run reprocesses all input with a new one."""
        leave_marker(self.spark, f"{self.checkpoint(stream_name)}/_ABANDONED")


def ensure_layers(product: Product, layers: Iterable[str] = LAYERS) -> None:
    """Create each layer's schema if it does not exist."""
    for layer in layers:
        ensure_schema(product.table(layer))


def scan_layer(lakehouse: Lakehouse, layer: str, object_name: str) -> DataFrame:
    """Read an object's full table from the given layer."""
    return lakehouse.product(object_name).table(layer.lower()).read()
