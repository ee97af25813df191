"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from refinery.functions.text import quoted
from refinery.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPARTITION_ROWS_PER_TASK = 20_000
# Write tasks are sized by the minimum for small tables and by the target for large tables.
_MIN_BYTES_PER_TASK = 512 * 1024
_TARGET_BYTES_PER_TASK = 8 * 1024 * 1024
# Paths of the scratch tables written by this process. Only these are ever deleted.
_scratch_tables: set[str] = set()


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized in shared storage, with its row count and uncompressed size."""

    rows: DataFrame
    row_count: int
    byte_count: int
    folder: str | None = None
    dictionaries: bool = True

    def select(self, *columns: str | Column) -> MaterializedFrame:
        """Select or rename columns; the measured size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> MaterializedFrame:
        """Filter rows; the measured size remains an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def derive(self, rows: DataFrame) -> MaterializedFrame:
        """Coalesce and write ``rows``, which should take at most about as much work as this frame.

        Uses ``store_as_table``. A small table gets few files whatever the shuffle partition count.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        min_partitions = min(cores, 1 + self.byte_count // _MIN_BYTES_PER_TASK)
        num_partitions = max(min_partitions, self.byte_count // _TARGET_BYTES_PER_TASK)
        return store_as_table(
            rows.coalesce(num_partitions), dictionaries=self.dictionaries
        )

    def spread(self, *keys: str) -> DataFrame:
        """Repartition by ``keys`` into enough partitions for a step with high row fan-out.

        Spark sizes tasks by their input, so such a step would otherwise get far too few tasks.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return self.rows.repartition(
            max(cores, self.row_count // _REPARTITION_ROWS_PER_TASK), *keys
        )


def materialize(rows: DataFrame) -> MaterializedFrame:
    """Compute and measure ``rows`` once, writing a reliable checkpoint that truncates lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    observation = Observation()
    return MaterializedFrame(
        _observe_size(rows, observation).checkpoint(), **observation.get
    )


def store_as_table(
    rows: DataFrame, partition_by: str | None = None, *, dictionaries: bool = True
) -> MaterializedFrame:
    """Like ``materialize``, but write Parquet files, which support partition pruning.

    Iterative self-joins need this. Files give the optimizer their actual size, whereas a
    checkpoint inherits a size estimate that every iteration would square.

    Args:
        dictionaries: Whether to allow Parquet dictionary encoding, which is wasted on hashes.
            Tables derived from this one inherit the setting.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "table")
    options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
    with _eager_shuffle_cleanup(spark):
        _observe_size(rows, observation).write.options(**options).parquet(
            path, partitionBy=partition_by
        )
    _scratch_tables.add(path)
    written_df = spark.read.schema(rows.schema).parquet(path)
    return MaterializedFrame(
        written_df, **observation.get, folder=path, dictionaries=dictionaries
    )


def release(*tables: MaterializedFrame) -> None:
    """Delete the files of ``store_as_table`` results. They must not be read afterwards."""
    for table in tables:
        if table.folder in _scratch_tables:
            _scratch_tables.remove(table.folder)
            file_system, path = resolve_hadoop_path(
                table.rows.sparkSession, table.folder
            )
            file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    app_dir = f"refinery-{spark.sparkContext.applicationId}"
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_temp_folder()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@functools.cache
def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="refinery-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def _observe_size(rows: DataFrame, observation: Observation) -> DataFrame:
    row_bytes = " + ".join(
        _estimate_bytes_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    metrics = ("count(*) AS row_count", f"coalesce(sum({row_bytes}), 0) AS byte_count")
    return rows.observe(observation, *map(F.expr, metrics))


def _estimate_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that estimates a value's in-memory size: 8 bytes per element plus string bytes."""
    if isinstance(dtype, NumericType | BooleanType | DateType | TimestampType):
        return "8L"
    if isinstance(dtype, StructType):
        size_sql = " + ".join(
            _estimate_bytes_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size_sql = f"8L * array_size({expr})"
    elif isinstance(dtype, ArrayType):
        item_bytes = _estimate_bytes_sql("item", dtype.elementType)
        size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {item_bytes})"
    else:
        size_sql = f"octet_length(cast({expr} AS string))"
    return f"(8L + coalesce({size_sql}, 0))"
