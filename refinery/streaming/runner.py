"""Shared streaming utilities for starting queries, configuring sinks and deduplicating rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from refinery.scratch import cached
from refinery.sources.lakehouse import SILVER, Product
from refinery.sources.tables import Table, attach_table

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that always resumes from its ``checkpoint`` directory.

    ``feed`` is the table, if any, whose files the stream writes directly, bypassing the catalog.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    feed: Table | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query in the background, triggered every ``interval``, e.g. ``"5 minutes"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _default_state_store_settings(self.spark):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint
            )

    def catch_up(self) -> None:
        """Process all data since the last checkpoint and block until the output is readable."""
        self.start().awaitTermination()
        if self.feed:
            self.spark.catalog.refreshTable(self.feed.name)


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamJob:
    """Build a job that passes each micro-batch of new or updated rows, and its ID, to ``handler``.

    The batch is cached so that it is computed only once. The last batch may be replayed after a
    restart, so ``handler`` must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_cached_batch)
    return StreamJob(df.sparkSession, writer, checkpoint)


def append_to_feed(df: DataFrame, product: Product, name: str) -> StreamJob:
    """Append a stream to the product's silver table ``name`` with exactly-once semantics.

    While the stream is running, readers must run ``REFRESH TABLE`` to see new batches.
    """
    feed = product.table(SILVER, name)
    if not feed.exists():
        attach_table(feed, feed.folder, df.schema)
    writer = df.writeStream.format("parquet").option("path", feed.folder)
    return StreamJob(df.sparkSession, writer, product.checkpoint(name), feed)


def first_seen(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Streaming deduplication has no map-side step before the shuffle. A salted first pass therefore
    spreads hot keys across tasks, leaving at most one row per key and salt for the second pass.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_partitions)
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def apply_watermark(df: DataFrame, event_time: str, lateness: str | None) -> DataFrame:
    """Add a watermark to evict state older than ``lateness``. If None, all late rows are kept."""
    return df.withWatermark(event_time, lateness) if lateness else df


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
