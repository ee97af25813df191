"""Read and write chapters as newline-delimited GeoJSON features, partitioned by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    list_completed_snapshots,
    next_snapshot_path,
)

_LINE_SCHEMA = """
    type string, id string, geometry struct<type: string, coordinates: array<double>>,
    properties struct<chapter_name: string, city: string>, state_code string"""


def write_feature_files(chapters_df: DataFrame, export_dir: str) -> str:
    """Export silver rows with their actual coordinates and return the output path.

    The export is written as the next snapshot in ``export_dir``. Once complete, it fully replaces
    the previous one, including for states that no longer have chapters. Each task writes its own
    file per state, so a large state is not bottlenecked on a single task.
    """
    coordinates = F.array("longitude", "latitude").alias("coordinates")
    features_df = chapters_df.select(
        F.lit("Feature").alias("type"),
        F.col("chapter_id").alias("id"),
        F.struct(F.lit("Point").alias("type"), coordinates).alias("geometry"),
        F.struct("chapter_name", "city").alias("properties"),
        "state_code",
    )
    snapshot_path = next_snapshot_path(chapters_df.sparkSession, export_dir)
    writer = features_df.write.partitionBy("state_code").options(
        **SUCCESS_MARKER_OPTIONS
    )
    writer.json(snapshot_path, ignoreNullFields=False, encoding="UTF-8")
    return snapshot_path


def read_feature_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest completed export in ``export_dir`` as flat rows; fail on malformed lines."""
    snapshot_paths = list_completed_snapshots(spark, export_dir)
    if not snapshot_paths:
        raise FileNotFoundError(f"{export_dir} holds no finished export")
    coordinates = F.col("geometry.coordinates")
    return spark.read.json(snapshot_paths[-1], _LINE_SCHEMA, mode="FAILFAST").select(
        F.col("id").alias("chapter_id"),
        "properties.*",
        coordinates[0].alias("longitude"),
        coordinates[1].alias("latitude"),
        "state_code",
    )
