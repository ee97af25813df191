"""Join strategies for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.scratch import MaterializedFrame, materialize

# Maximum uncompressed size of a broadcast lookup. With narrow rows, its hash table takes several
# times as much memory.
BROADCAST_BYTES = 16 * 1024 * 1024
# Approximate limits per salt bucket of a hot key: fact rows, and bytes of lookup data they join to.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_BYTES = 64 * 1024 * 1024
# Maximum number of hot keys to salt. Any key beyond these has under 1/10,000 of the rows.
HOT_KEYS = 10_000
# Target number of left rows per salt bucket in a many-to-many join.
PAIRED_ROWS = 64
# Maximum Bloom filter size in 64-bit words. Gives about 1% false positives with 4 million keys.
FILTER_WORDS = 1 << 20

_LOOKUP_JOIN_TYPES = ("inner", "left", "semi", "anti")
_FILTER_BITS_PER_KEY = 3


def is_broadcastable(lookup: MaterializedFrame) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return lookup.byte_count <= BROADCAST_BYTES


def with_shuffle_hash_hint(lookup: MaterializedFrame) -> DataFrame:
    """Add a shuffle hash join hint to a lookup with unique keys, to avoid sorting the other side.

    Hash tables cannot spill, so the hint is added only if the lookup is small per shuffle
    partition. Otherwise both sides are still sorted.
    """
    num_partitions = int(
        lookup.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fits_in_memory = lookup.byte_count <= num_partitions * BROADCAST_BYTES
    return lookup.rows.hint("shuffle_hash") if fits_in_memory else lookup.rows


def lookup_join(
    facts: DataFrame,
    lookup: MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    count_keys_in: DataFrame | None = None,
    key_counts: str | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a lookup with few rows per key.

    Broadcasts the lookup if its measured size allows, and falls back to ``salted_join`` otherwise.
    """
    if is_broadcastable(lookup) and how in _LOOKUP_JOIN_TYPES:
        return facts.join(F.broadcast(lookup.rows), list(keys), how)
    return salted_join(
        facts, lookup, keys, how, count_keys_in=count_keys_in, key_counts=key_counts
    )


def bloom_filter_join(
    facts: DataFrame, lookup: MaterializedFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``semi``, ``anti`` or ``left`` ``lookup_join`` for wide ``facts`` that rarely match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only
    facts that pass the filter are shuffled for the exact join. An ``anti`` or ``left`` join scans
    the facts again for the remaining rows. The join keys must have the same types on both sides.
    """
    if how not in ("semi", "anti", "left"):
        raise ValueError(f"A {how} join is no filter")
    if is_broadcastable(lookup):
        return lookup_join(facts, lookup, keys, how)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(min(FILTER_WORDS, 1 + lookup.row_count // 2)))
    # Shift amounts are taken modulo 64, so each bit position uses a different six bits of the hash.
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * i) for i in range(_FILTER_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = materialize(
        lookup.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )
    probed = facts.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter.rows), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    joined = salted_join(
        probed.where(may_match).drop("_word", "_bits"), lookup, keys, how
    )
    if how == "semi":
        return joined
    unmatched = probed.where(~may_match).drop("_word", "_bits")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    facts: DataFrame,
    lookup: MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    count_keys_in: DataFrame | None = None,
    key_counts: str | None = None,
) -> DataFrame:
    """Join by salting each hot key's facts across tasks and replicating its lookup rows per salt.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        count_keys_in: A DataFrame with roughly the same key distribution as ``facts`` that is
            cheaper to count.
        key_counts: A lookup column holding the precomputed number of fact rows per key.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    keys = list(keys)
    if key_counts is None:
        count_source = facts if count_keys_in is None else count_keys_in
        counts = count_source.groupBy(*keys).agg(F.count("*").alias("_facts"))
    else:
        counts = lookup.rows.select(*keys, F.col(key_counts).alias("_facts"))
    row_bytes = 1 + lookup.byte_count // max(1, lookup.row_count)
    rows_per_bucket = min(HOT_KEY_ROWS, 1 + HOT_KEY_BYTES // row_bytes)
    hot_keys = F.broadcast(
        counts.select(
            *keys, F.ceil(F.col("_facts") / rows_per_bucket).cast("int").alias("_parts")
        )
        .where("_parts > 1")
        .orderBy(F.desc("_parts"), *keys)
        .limit(HOT_KEYS)
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    # Salt by partition id. Unlike a random salt, it is stable across task retries. Unlike a row
    # hash, it also spreads duplicate rows.
    salted = facts.withColumn("_salt", F.spark_partition_id()).join(
        hot_keys, keys, "left"
    )
    salted = salted.withColumn("_salt", F.col("_salt") % num_buckets).drop("_parts")
    replicated = lookup.rows.join(hot_keys, keys, "left")
    replicated = replicated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("_parts")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str
) -> DataFrame:
    """Inner join two DataFrames where a key may have many rows on both sides.

    Each key's left rows are hashed by ``left_id`` into a number of salt buckets proportional to
    their count, and its right rows are replicated to every bucket. This prevents a single task
    from producing all the pairs for a hot key.
    """
    keys, num_buckets = list(keys), F.coalesce("_pieces", F.lit(1))
    left_counts = left.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = materialize(
        left_counts.withColumn("_pieces", F.ceil(F.col("_rows") / PAIRED_ROWS)).where(
            "_pieces > 1"
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = lookup_join(df, hot_keys, keys, "left", key_counts="_rows")
        return with_bucket_counts.withColumn("_piece", salt).drop("_rows", "_pieces")

    salted = add_salt(left, F.pmod(F.xxhash64(left_id), num_buckets))
    replicated = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_piece"]).drop("_piece")
