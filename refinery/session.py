"""SparkSession configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams checkpoint in every micro-batch, so unreferenced checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Compressed JSON costs far more to parse than to open, so small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs with many steps generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    Omit ``local_cores`` under ``spark-submit``, which then sets the master and the number of
    shuffle partitions. These settings do not affect job results.
    """
    builder = SparkSession.builder.appName("refinery").config(map=dict(_SETTINGS))
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
