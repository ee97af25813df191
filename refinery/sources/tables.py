"""Write catalog tables backed by plain Parquet files.

Parquet has no transactions, so each type of write uses its own strategy to stay safe:

* An **overwrite** writes a new snapshot directory before pointing the catalog at it. A failed
  write changes nothing, and a table can be rebuilt from itself. An unpartitioned table with an
  unchanged schema switches atomically. Any other table is dropped and re-registered, so a reader
  may briefly find it missing or empty.
* A **log** table is partitioned, and an append adds files to its current snapshot.
* A **user-owned** table is never relocated. New rows are written to a staging directory and then
  copied over the table; see ``Table.user_owned``.

Concurrent writers are not supported. Declaring a table registers any data already in its
directory, so a new session can resume even if the catalog was not persisted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.functions.text import quoted, sql_text
from refinery.operators.small import create_small_dataframe
from refinery.sources import folders

# The shard column name ends with the shard count, so a key's shard is derivable from the files.
SHARD_PREFIX = "shard_of_"

# Flags log rows that are copies of earlier rows. Stored in the files but not in the table schema.
_REWRITTEN = "_rewritten"
# Marker file indicating that a staged snapshot has been applied to its table.
_APPLIED = "_APPLIED"
_WRITE_OPTIONS = {
    # Timestamp partition directory names must not depend on the session time zone.
    "timeZone": "UTC",
    "partitionOverwriteMode": "dynamic",
    **folders.SUCCESS_MARKER_OPTIONS,
}


class IncompatibleTableError(RuntimeError):
    """The existing table has a different type or format, and replacing it could lose data."""


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table, which may not exist yet, and its snapshot directory.

    A ``user_owned`` table is written at its catalog location and keeps its type and format. It is
    created as a managed table if it does not exist.
    """

    spark: SparkSession
    schema_name: str
    table_name: str
    folder: str
    user_owned: bool = False

    @property
    def name(self) -> str:
        """The qualified name, quoted for SQL."""
        return f"{quoted(self.schema_name)}.{quoted(self.table_name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, dropping its shard column if it has one."""
        df = self.spark.table(self.name)
        shard_column = get_shard_column(df)
        return df.drop(shard_column) if shard_column else df

    def stream(self) -> DataFrame:
        """Stream a log table's existing and future rows, skipping rewritten copies.

        Rows are read from the snapshot they were appended to, until that snapshot is expired.
        """
        reader = folders.create_file_stream_reader(self.spark)
        if not self.snapshots():
            return reader.table(self.name)
        reader = reader.schema(
            StructType(list(self.read().schema)).add(_REWRITTEN, "boolean")
        )
        reader = reader.options(basePath=self.folder, ignoreInvalidPartitionPaths=True)
        df = reader.option("timeZone", "UTC").parquet(
            folders.snapshot_glob(self.folder)
        )
        return df.where(F.col(_REWRITTEN).isNull()).drop(_REWRITTEN)

    def entry(self) -> dict:
        """Return the table's catalog metadata, such as its ``type`` and ``provider``."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def snapshots(self) -> list[str]:
        """Return the paths of the completed snapshots, oldest first.

        The last one is current. The library never deletes older snapshots: retain them for
        restores, or expire them once they have no readers.
        """
        return folders.list_completed_snapshots(self.spark, self.folder)


def ensure_schema(table: Table) -> None:
    """Create the catalog schema if missing, in the table's parent directory unless user-owned."""
    location_clause = (
        ""
        if table.user_owned
        else f"LOCATION {sql_text(table.folder.rpartition('/')[0])}"
    )
    table.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(table.schema_name)} {location_clause}"
    )


def attach_table(
    table: Table, location: str, schema: StructType, partition_by: str | None = None
) -> None:
    """Register existing Parquet data as an external table without copying it."""
    ensure_schema(table)
    schema = StructType([field for field in schema if field.name != _REWRITTEN])
    options = ", ".join(f"'{name}' '{value}'" for name, value in _WRITE_OPTIONS.items())
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    )
    table.spark.sql(
        f"CREATE TABLE {table.name} ({schema.toNullable().toDDL()}) USING parquet "
        f"OPTIONS ({options}) {partition_clause} LOCATION {sql_text(location)}"
    )
    if partition_by:
        table.spark.catalog.recoverPartitions(table.name)


def declare_table(
    table: Table,
    schema: StructType,
    partition_by: str | None = None,
    *,
    replace: bool = False,
) -> None:
    """Create the table if it does not exist. With ``replace``, always recreate it empty."""
    if table.user_owned:
        if replace or not table.exists():
            write_snapshot(
                create_small_dataframe(table.spark, [], schema), table, partition_by
            )
    elif replace:
        if _get_replaceable_entry(table):
            _drop_table(table)
        write_snapshot(
            create_small_dataframe(table.spark, [], schema), table, partition_by
        )
    elif not table.exists():
        snapshots = table.snapshots()
        location = (
            snapshots[-1]
            if snapshots
            else folders.create_empty_snapshot(table.spark, table.folder)
        )
        attach_table(
            table,
            location,
            *_infer_stored_layout(table, location, schema, partition_by),
        )


def write_snapshot(df: DataFrame, table: Table, partition_by: str | None = None) -> int:
    """Overwrite the table's data and schema, even if ``df`` is empty, and return the row count."""
    if table.user_owned:
        _, row_count = _write_next_snapshot(
            df, _staging_folder(table), partition_by=None
        )
        apply_staged(table, partition_by)
        return row_count
    entry = _get_replaceable_entry(table)
    location, row_count = _write_next_snapshot(df, table.folder, partition_by)
    stays_unpartitioned = (
        entry and not partition_by and not entry.get("partition_columns")
    )
    if stays_unpartitioned and table.read().dtypes == df.dtypes:
        table.spark.sql(f"ALTER TABLE {table.name} SET LOCATION {sql_text(location)}")
    else:
        if entry:
            _drop_table(table)
        attach_table(table, location, df.schema, partition_by)
    return row_count


def rewrite_log(df: DataFrame, table: Table, partition_by: str) -> int:
    """Write existing log rows as a new snapshot, flagged so that streaming readers skip them."""
    return write_snapshot(df.withColumn(_REWRITTEN, F.lit(True)), table, partition_by)


def apply_staged(table: Table, partition_by: str | None = None) -> None:
    """Overwrite a user-owned table with its latest staged snapshot, unless already applied.

    This also recovers a table left incomplete by an interrupted overwrite. Comments and properties
    are preserved as long as the table's columns are a prefix of the staged columns.
    """
    staged_snapshots = folders.list_completed_snapshots(
        table.spark, _staging_folder(table)
    )
    if not staged_snapshots or folders.glob_paths(
        table.spark, staged_snapshots[-1], _APPLIED
    ):
        return
    staged_df = table.spark.read.parquet(folders.escape_glob(staged_snapshots[-1]))
    if not table.exists():
        ensure_schema(table)
        staged_df.write.saveAsTable(table.name, partitionBy=partition_by)
    elif staged_df.dtypes[: len(table_dtypes := table.read().dtypes)] == table_dtypes:
        add_columns(table, staged_df.schema)
        staged_df.to(table.read().schema).write.insertInto(table.name, overwrite=True)
    else:
        entry = table.entry()
        options = {"path": entry["location"]} if entry["type"] == "EXTERNAL" else {}
        staged_df.write.saveAsTable(
            table.name, entry["provider"], "overwrite", partition_by, **options
        )
    folders.leave_marker(table.spark, f"{staged_snapshots[-1]}/{_APPLIED}")


def restore_snapshot(table: Table, snapshot: str) -> int:
    """Restore the table to one of its ``snapshots`` and return the row count.

    The restored rows are written as a new snapshot, so a restore can itself be rolled back.
    """
    location = folders.qualify_path(table.spark, snapshot)
    if location not in table.snapshots():
        raise ValueError(f"{snapshot} is not a finished snapshot of {table.name}")
    schema, partition_by = _infer_stored_layout(
        table, location, table.read().schema, None
    )
    return write_snapshot(
        table.spark.read.schema(schema).parquet(location), table, partition_by
    )


def append_history(
    df: DataFrame, table: Table, partition_by: str, *, replace_partitions: bool = False
) -> int:
    """Append rows to a log table, creating it if needed, and return the number written.

    Columns are matched by name: new columns are added to the table, and missing ones are filled
    with null. Existing files are left untouched unless ``replace_partitions`` is set, which
    overwrites the partitions present in ``df``.
    """
    declare_table(table, df.schema, partition_by)
    add_columns(table, df.schema)
    input_columns = {name.lower() for name in df.columns}
    aligned_df = df.selectExpr(
        *(
            quoted(name) if name.lower() in input_columns else "NULL"
            for name in table.read().columns
        )
    )
    observation = Observation()
    observed_df = aligned_df.observe(observation, F.count("*").alias("rows"))
    insert(observed_df, table, replace_partitions=replace_partitions)
    return observation.get["rows"]


def add_columns(table: Table, schema: StructType) -> None:
    """Add any columns of ``schema`` missing from the table. They are null for existing rows."""
    existing_columns = {name.lower() for name in table.read().columns}
    new_fields = StructType(
        [field for field in schema if field.name.lower() not in existing_columns]
    )
    if new_fields:
        table.spark.sql(
            f"ALTER TABLE {table.name} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
        )


def insert(df: DataFrame, table: Table, *, replace_partitions: bool) -> None:
    """Insert rows into the current snapshot. Columns must match the table's by position."""
    # A micro-batch runs in its own session, and each session caches the table's file listing.
    df.sparkSession.catalog.refreshTable(table.name)
    df.write.insertInto(table.name, overwrite=replace_partitions)
    table.spark.catalog.refreshTable(table.name)


def get_shard_column(df: DataFrame) -> str | None:
    """Return the shard column name, or None if the table is not sharded."""
    return next((name for name in df.columns if name.startswith(SHARD_PREFIX)), None)


def publish_view(view: Table, table: Table, columns: Sequence[str]) -> None:
    """Create or replace a view of the given columns. It reflects later changes to the table."""
    select_list = ", ".join(map(quoted, columns))
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view.name} AS SELECT {select_list} FROM {table.name}"
    )


def _write_next_snapshot(
    df: DataFrame, folder: str, partition_by: str | None
) -> tuple[str, int]:
    """Write the next snapshot under ``folder`` and return its location and row count."""
    location = folders.next_snapshot_path(df.sparkSession, folder)
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.options(
        **_WRITE_OPTIONS
    )
    writer.parquet(location, partitionBy=partition_by)
    return location, observation.get["rows"]


def _staging_folder(table: Table) -> str:
    return f"{table.folder}-staged"


def _infer_stored_layout(
    table: Table, location: str, schema: StructType, partition_by: str | None
) -> tuple[StructType, str | None]:
    """Infer the schema and partition column at ``location``, or use the given ones if empty."""
    if not folders.has_data(table.spark, location):
        return schema, partition_by
    declared_fields = {field.name: field for field in schema}
    file_schema = table.spark.read.parquet(location, mergeSchema=True).schema
    is_partitioned = bool(folders.glob_paths(table.spark, location, "*=*"))
    return (
        StructType([declared_fields.get(field.name, field) for field in file_schema]),
        file_schema.names[-1] if is_partitioned else None,
    )


def _get_replaceable_entry(table: Table) -> dict | None:
    """Return the table's catalog entry, if any. Raise if it is not an external Parquet table."""
    if not table.exists():
        return None
    entry = table.entry()
    if (entry["type"], entry.get("provider")) != ("EXTERNAL", "parquet"):
        raise IncompatibleTableError(
            f"{table.name} is no external Parquet table; use another prefix, or declare the layers "
            "as user-owned to write into it"
        )
    return entry


def _drop_table(table: Table) -> None:
    """Drop the table from the catalog. Its files are kept because the table is external."""
    table.spark.sql(f"DROP TABLE {table.name}")
