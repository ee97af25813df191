"""Remove exact and near-duplicate lines across the corpus.

Exact duplicates are removed first. Each distinct line then gets a MinHash signature over all of its
character shingles. Lines that match in an LSH band are verified by exact Jaccard similarity and
clustered with union-find, and the first line of each connected component is kept. Only built-in
Spark expressions are used.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.frames import packed, unpack_rows
from refinery.llm.linking import JaccardThreshold, document_key, find_duplicate_sets
from refinery.operators.joins import with_shuffle_hash_hint, lookup_join
from refinery.scratch import MaterializedFrame, release, store_as_table

# A fixed-width encoding allows slicing a shingle by byte offset without scanning the line.
_ENCODING, _CHARACTER_BYTES = "UTF-16LE", 2
# Large enough to amortize the per-row aggregation cost, small enough to skip most bins per row.
_SHINGLES_PER_ROW = 6
# The low bits of a hash are its rank within a bin; the higher bits are the bin index.
_RANK_BITS = 48
_WHITESPACE = " \t\r\f\v"


@dataclass(frozen=True)
class LineHashing:
    """Shingling and MinHash LSH settings for lines.

    Characters outside Unicode's Basic Multilingual Plane, such as emoji, count as two. With the
    defaults, 99% of pairs with a similarity of 0.8 share a band, and 99.99% at 0.9.
    """

    shingle_chars: int = 8
    bands: int = 10
    rows_per_band: int = 4
    seed: int = 0

    def shingles(self, line: Column) -> Column:
        """Return a line's distinct shingle hashes. Lines shorter than a shingle are hashed whole."""
        return F.array_distinct(self.shingles_in_order(line))

    def shingles_in_order(self, line: Column) -> Column:
        """Return the shingle hash at each position in a line, including duplicates."""

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), self._last_start(encoded), F.lit(_CHARACTER_BYTES)
            )
            return F.transform(starts, lambda start: self._hashed(encoded, start))

        # Bind the encoded line to a lambda variable so it is encoded once, not once per shingle.
        return F.transform(F.array(F.encode(line, _ENCODING)), hash_shingles)[0]

    def banded(self, lines_df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the ``keys`` of each ``line`` with its LSH ``buckets``, one per band.

        Uses one-permutation MinHash: shingles are hashed into one bin per signature position, and
        each bin keeps its minimum hash. Empty bins are densified by probing the other bins in a
        bin-specific order, so two lines match at a position with probability equal to their
        Jaccard similarity.
        """
        bins = range(self.bands * self.rows_per_band)
        # All bins use the same probe offsets, so densification is not biased toward any bin.
        probe_offsets = [0, *random.Random(self.seed).sample(bins[1:], len(bins) - 1)]

        def hash_band(band: int) -> Column:
            band_bins = bins[
                band * self.rows_per_band : (band + 1) * self.rows_per_band
            ]
            probe_orders = (
                [(bin_index + offset) % len(bins) for offset in probe_offsets]
                for bin_index in band_bins
            )
            signature_exprs = (
                f"coalesce({', '.join(f'bin_{i}' for i in order)})"
                for order in probe_orders
            )
            return F.expr(f"xxhash64({band}, {', '.join(signature_exprs)})")

        # Each group has one row. Wrapping each band in an aggregate gives it its own codegen
        # method; a single method for all bands would be too large for the JVM to compile.
        buckets = F.array(*(F.min(hash_band(band)) for band in range(self.bands)))
        return (
            self._minima(lines_df, keys, len(bins))
            .groupBy(*keys)
            .agg(buckets.alias("buckets"))
        )

    def _minima(self, lines_df: DataFrame, keys: list[str], n_bins: int) -> DataFrame:
        """Return each line's minimum hash per bin (``bin_0``, ``bin_1``, ...), or null if empty."""
        stride = F.lit(_SHINGLES_PER_ROW * _CHARACTER_BYTES)
        encoded = F.coalesce(F.encode("line", _ENCODING), F.lit(b""))
        chunks_df = (
            lines_df.select(*keys, encoded.alias("encoded"))
            .withColumn("last", self._last_start(F.col("encoded")))
            .withColumn("start", F.explode(F.sequence(F.lit(1), "last", stride)))
        )
        mask = random.Random(self.seed).getrandbits(63)

        def compute_binned_hash(offset: int) -> Column:
            # Pad the final chunk by repeating the last shingle, which does not affect any minimum.
            start = F.least(F.col("start") + offset * _CHARACTER_BYTES, "last")
            shingle_hash = self._hashed(F.col("encoded"), start).bitwiseXOR(mask)
            return F.shiftrightunsigned(shingle_hash, 64 - _RANK_BITS) * n_bins

        hash_cols = {
            f"hash_{i}": compute_binned_hash(i) for i in range(_SHINGLES_PER_ROW)
        }
        bin_mask_expr = " | ".join(
            f"(1L << int({name} >> {_RANK_BITS}))" for name in hash_cols
        )

        def compute_bin_min(bin_index: int) -> Column:
            # XOR clears the high bits only for this bin. Bins 64 apart share a bit in ``touched``.
            ranks = ", ".join(
                f"{name} ^ {bin_index << _RANK_BITS}L" for name in hash_cols
            )
            min_rank = F.expr(
                f"min(least({ranks})) FILTER (WHERE (touched >> {bin_index}) & 1 = 1)"
            )
            return F.when(min_rank < 1 << _RANK_BITS, min_rank).alias(
                f"bin_{bin_index}"
            )

        hashed_df = chunks_df.withColumns(hash_cols).withColumn(
            "touched", F.expr(bin_mask_expr)
        )
        return hashed_df.groupBy(*keys).agg(*map(compute_bin_min, range(n_bins)))

    def _last_start(self, encoded: Column) -> Column:
        max_offset = F.octet_length(encoded) - self.shingle_chars * _CHARACTER_BYTES
        return F.greatest(max_offset, F.lit(0)) + 1

    def _hashed(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(
            F.substring(encoded, start, self.shingle_chars * _CHARACTER_BYTES)
        )


def remove_similar_lines(
    documents_df: DataFrame,
    threshold: float = 0.8,
    hashing: LineHashing = LineHashing(),
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first line of each cluster of similar lines.

    Lines are split on line feeds and trimmed for comparison. Two lines match if their shingles have
    a Jaccard similarity of at least ``threshold``. The first line is chosen by lowest ``doc_id``,
    then position. Adds the columns ``n_kept_lines`` and ``n_removed_lines``.

    All rows are preserved, with empty text if every line is removed. Blank lines are kept but not
    counted, and null text stays null. Rows with the same ID and text are treated as one document
    and get the same result; null IDs sort first. Other columns pass through unchanged, except that
    those named like an output column are overwritten.
    """
    keyed_df = documents_df.select(document_key().alias("document"), "text")
    unique_lines = _distinct_lines(keyed_df, hashing)

    def load_contents(candidates: MaterializedFrame) -> DataFrame:
        positions_agg = F.collect_list(F.struct("node", "position"))
        positions = candidates.derive(
            _aggregate_by_document(candidates.rows, places=positions_agg)
        )
        matched_df = lookup_join(keyed_df, positions, ["document"]).select(
            "places", _split_lines("text")
        )
        exploded_df = matched_df.select("lines", F.inline("places"))
        return exploded_df.select(
            "node", _trim_line(F.get("lines", "position")).alias("content")
        )

    similarity = JaccardThreshold(
        threshold, hashing.shingles, hashing.shingles_in_order
    )
    duplicates = find_duplicate_sets(unique_lines, load_contents, similarity)
    deduplicated_df = lookup_join(
        unique_lines.rows, duplicates, ["node"], "anti", count_keys_in=duplicates.rows
    )
    all_lines_retained = F.count("*") == F.max("n_lines")
    retained_positions = unique_lines.derive(
        _aggregate_by_document(
            deduplicated_df,
            staying=F.collect_list("position"),
            whole=all_lines_retained,
        )
    )
    release(unique_lines, duplicates)
    packed_df = packed(documents_df, document=document_key())
    return _rewritten(
        packed_df.join(with_shuffle_hash_hint(retained_positions), "document", "left")
    )


def _aggregate_by_document(lines_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate lines by ``first.document``, exposing ``first.position`` as ``position``."""
    # Primitive columns sort faster than a struct. A document's lines are spread across all tasks,
    # so partial aggregation before the shuffle would not help.
    key_cols = ("version", "doc_id")
    flat_df = lines_df.select("*", "first.document.*", "first.position").repartition(
        *key_cols
    )
    aggregated_df = flat_df.groupBy(*key_cols).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    return aggregated_df.select(
        F.struct("doc_id", "version").alias("document"), *aggregates
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n").alias("lines")


def _trim_line(line: Column) -> Column:
    """Trim whitespace, calling ``btrim`` only when needed because it indexes every character."""
    whitespace_checks = (
        predicate(char)
        for char in _WHITESPACE
        for predicate in (line.startswith, line.endswith)
    )
    return F.when(
        reduce(or_, whitespace_checks), F.btrim(line, F.lit(_WHITESPACE))
    ).otherwise(line)


def _is_blank(line: Column) -> Column:
    """Check for a blank line. Whitespace sorts before ``!``, so most lines short-circuit."""
    return (line < "!") & (F.btrim(line, F.lit(_WHITESPACE)) == "")


def _distinct_lines(keyed_df: DataFrame, hashing: LineHashing) -> MaterializedFrame:
    """Return the ``node`` ID, ``first`` occurrence and ``buckets`` of each distinct non-blank line.

    ``n_lines`` is the total line count of the document containing the first occurrence.
    """
    lines_df = (
        keyed_df.select("document.*", _split_lines("text"))
        .withColumn("n_lines", F.array_size("lines"))
        # With a non-outer generator, Spark would infer a non-empty filter that repeats the split.
        .select("*", F.posexplode_outer("lines").alias("position", "line"))
        .drop("lines")
        .withColumn("line", _trim_line(F.col("line")))
        .where("line != ''")
    )
    # The window and all aggregates are keyed on the same 128-bit digest, so they share one shuffle.
    # Spark also applies the window group limit before that shuffle, so each task emits a line once.
    digest_cols = {f"digest_{i}": F.xxhash64(F.lit(i), "line") for i in range(2)}
    location_cols = ["doc_id", "version", "position"]
    first_occurrences_df = (
        lines_df.withColumns(digest_cols)
        .withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy(*digest_cols).orderBy(*location_cols)
            ),
        )
        .where("copy = 1")
    )
    # Parquet writes and reads flat columns faster than nested ones.
    band_cols = {
        f"band_{band}": F.col("buckets")[band] for band in range(hashing.bands)
    }
    banded_df = hashing.banded(
        first_occurrences_df, [*digest_cols, *location_cols, "n_lines"]
    ).withColumns(band_cols)
    flat_df = banded_df.select(
        F.monotonically_increasing_id().alias("node"),
        *location_cols,
        "n_lines",
        *band_cols,
    )
    return store_as_table(flat_df, dictionaries=False).select(
        "node",
        F.struct(F.struct("doc_id", "version").alias("document"), "position").alias(
            "first"
        ),
        "n_lines",
        F.array(*band_cols).alias("buckets"),
    )


def _rewritten(df: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines at the positions in ``staying``."""
    retained_positions = F.coalesce("staying", F.array().cast("array<int>")).alias(
        "staying"
    )
    # Skip the split when every line is retained, leaving ``lines`` null.
    lines = (
        F.when(F.col("whole"), None).otherwise(_split_lines("row.text")).alias("lines")
    )
    blank_positions = F.array_compact(
        F.transform("lines", lambda line, pos: F.when(_is_blank(line), pos))
    )
    split_df = df.select("row", retained_positions, lines).withColumn(
        "blank", blank_positions
    )
    output_lines = F.transform(
        F.sort_array(F.concat("staying", "blank")), lambda pos: F.get("lines", pos)
    )
    n_removed = F.array_size("lines") - F.array_size("blank") - F.array_size("staying")
    return unpack_rows(
        split_df,
        text=F.when(F.isnull("lines"), F.col("row.text")).otherwise(
            F.concat_ws("\n", output_lines)
        ),
        n_kept_lines=F.array_size("staying"),
        n_removed_lines=F.coalesce(n_removed, F.lit(0)),
    )
