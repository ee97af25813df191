"""Numbered snapshot directories on any file system that Spark can write to.

Data is replaced by writing a new snapshot alongside the previous one. Spark's ``_SUCCESS`` marker
distinguishes complete snapshots from incomplete ones, so a failed write does not affect readers.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Write option that enables the _SUCCESS marker, even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Per-core size limit for a micro-batch. Any remaining backlog is read in later batches.
BATCH_BYTES_PER_CORE = 1024**3

_SNAPSHOT_PREFIX = "snapshot-"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader whose micro-batch size scales with the cluster.

    Reads files of any age; by default, Spark skips files over a week older than the newest one.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def list_completed_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List the completed snapshots in a directory, oldest first."""
    markers = glob_paths(spark, folder, f"{_SNAPSHOT_PREFIX}*/_SUCCESS")
    return [f"{folder}/{marker.split('/')[-2]}" for marker in markers]


def next_snapshot_path(spark: SparkSession, folder: str) -> str:
    """Return the next snapshot path, numbered after all existing snapshots, complete or not."""
    existing_snapshots = glob_paths(spark, folder, f"{_SNAPSHOT_PREFIX}*")
    return f"{folder}/{_SNAPSHOT_PREFIX}{next_snapshot_number(existing_snapshots):09d}"


def next_snapshot_number(snapshots: list[str]) -> int:
    """Return the last snapshot's number plus one (0 if none), even if earlier ones were deleted."""
    return int(snapshots[-1].rpartition(_SNAPSHOT_PREFIX)[2]) + 1 if snapshots else 0


def snapshot_glob(folder: str) -> str:
    """Return a glob pattern that matches every snapshot in a directory."""
    return f"{escape_glob(folder)}/{_SNAPSHOT_PREFIX}*"


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or []
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a non-empty file. The marker file is empty."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength() > 0


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths differently."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def create_empty_snapshot(spark: SparkSession, folder: str) -> str:
    """Create an empty, completed snapshot to be populated in place, and return its path."""
    snapshot = next_snapshot_path(spark, folder)
    leave_marker(spark, f"{snapshot}/_SUCCESS")
    return snapshot


def leave_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, marker = resolve_hadoop_path(spark, location)
    file_system.createNewFile(marker)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop FileSystem and Path for a location. PySpark has no directory API."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
