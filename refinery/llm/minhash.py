"""Find near-duplicate documents by min-max hashing (Ji et al., 2013).

Each permutation of a document's word shingles yields two signature values, the minimum and the
maximum. This halves the hashing cost, and since the two come from different shingles, the
similarity estimate stays unbiased and has lower variance. Identical shingle sets are deduplicated
first. Candidate pairs that share an LSH band are then verified against their full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from refinery.llm.batches import (
    apply_in_slices,
    arrays_to_list_array,
    lengths_to_offsets,
    struct_array,
    encode_utf8,
)
from refinery.llm.frames import packed, unpack_rows
from refinery.llm.linking import JaccardThreshold, document_key, find_duplicate_sets
from refinery.llm.words import Words, splitmix64
from refinery.operators.joins import lookup_join
from refinery.scratch import MaterializedFrame, release, store_as_table


@dataclass(frozen=True)
class MinMaxHashing:
    """Shingling and LSH banding configuration.

    Each group of ``rows_per_band`` permutations yields one band of minima and one of maxima. With
    the defaults, the false negative rate for a pair with similarity 0.8 is below 1 in 15,000.
    """

    shingle_words: int = 5
    permutations: int = 96
    rows_per_band: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % self.rows_per_band:
            raise ValueError("The permutations must fill whole bands")

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
        ``shingle_words`` words yields a single shingle, and a text with no words yields none.
        """
        words = Words.of([text.lower() for text in texts])
        width = self.shingle_words
        word_hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
        shingle_hashes = _combine_hashes(
            np.lib.stride_tricks.sliding_window_view(word_hashes, width)
        )

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start < width:
                return _combine_hashes(word_hashes[None, start:end])[: end - start]
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            return sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]

        return [build_shingle_set(*span) for span in pairwise(words.offsets.tolist())]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minima under all permutations followed by its maxima; 0 if empty."""
        rng = np.random.default_rng(self.seed)
        permutations = rng.integers(
            1 << 32, size=(self.permutations, 2), dtype=np.uint32
        )
        shingles = np.concatenate(sets).astype(np.uint32)
        offsets = lengths_to_offsets([*map(len, sets)])
        non_empty = np.flatnonzero(np.diff(offsets))
        extrema = np.zeros((2, self.permutations, len(sets)), np.uint32)
        for (multiplier, increment), minima, maxima in zip(
            permutations, *extrema, strict=True
        ):
            permuted = shingles * (multiplier | 1)
            permuted += increment
            minima[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
            maxima[non_empty] = np.maximum.reduceat(permuted, offsets[non_empty])
        return extrema.reshape(-1, len(sets)).T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band for each signature."""
        bands = signatures.reshape(len(signatures), -1, self.rows_per_band)
        return _combine_hashes(bands) + np.arange(bands.shape[1])


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    hashing: MinMaxHashing = MinMaxHashing(),
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether the document has that id).

    Rows whose text is null or has no words never match. Rows with a null id never match and are
    kept. Rows that share an id are each matched on their own text. Other columns are ignored.
    """
    signatures, representatives = _hash_and_cluster(documents, threshold, hashing)
    doc_id = F.col("document.doc_id")
    component_id = F.when(doc_id.isNotNull(), F.coalesce("keeper.doc_id", doc_id))
    return lookup_join(
        signatures.rows, representatives, ["digest"], "left", key_counts="copies"
    ).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    hashing: MinMaxHashing = MinMaxHashing(),
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. If several rows share that id, including exact duplicates, a content
    hash selects one. Rows with no words or a null id are always kept.
    """
    signatures, representatives = _hash_and_cluster(documents, threshold, hashing)
    with_id_df = signatures.rows.where("document.doc_id IS NOT NULL")
    duplicate_keys = signatures.derive(
        lookup_join(with_id_df, representatives, ["digest"], key_counts="copies")
        .groupBy("document", F.expr("document = keeper AS stays_once"))
        .count()
        .where("NOT stays_once OR count > 1")
    )
    release(signatures, representatives)

    packed_df = packed(documents, document=document_key())
    deduplicated_df = lookup_join(
        packed_df, duplicate_keys, ["document"], "anti", key_counts="count"
    )
    tied_keys = duplicate_keys.where(F.col("stays_once"))
    if not tied_keys.rows.isEmpty():
        tied_df = lookup_join(
            packed_df, tied_keys, ["document"], "semi", key_counts="count"
        )
        selected_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
        deduplicated_df = deduplicated_df.unionByName(
            tied_df.groupBy("document").agg(selected_row.alias("row"))
        )
    return unpack_rows(deduplicated_df)


def _hash_and_cluster(
    documents: DataFrame, threshold: float, hashing: MinMaxHashing
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Return each row's shingle set ``digest``, and the ``keeper`` of each digest with duplicates."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = hashing.shingle_sets(texts.to_pylist())
        return struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            digest=pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
            ),
            buckets=arrays_to_list_array(
                hashing.buckets(hashing.signatures(shingle_sets))
            ),
        )

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return arrays_to_list_array(hashing.shingle_sets(texts.to_pylist()))

    def load_shingle_sets(candidates: MaterializedFrame) -> DataFrame:
        nodes = candidates.select("node", F.col("first").alias("document"))
        content = apply_in_slices(
            compute_shingles, encode_utf8("text"), "array<long>"
        ).alias("content")
        matched_df = lookup_join(
            keyed_df, nodes, ["document"], count_keys_in=signatures.rows
        )
        return matched_df.select("node", content)

    similarity = JaccardThreshold(threshold)
    keyed_df = documents.select(document_key().alias("document"), "text")
    signature = apply_in_slices(
        compute_signatures,
        encode_utf8("text"),
        "n_shingles long, digest binary, buckets array<long>",
    )
    signatures = store_as_table(
        keyed_df.withColumn("signed", signature).select("document", "signed.*")
    )
    distinct_sets = signatures.derive(
        signatures.rows.where("n_shingles > 0 AND document.doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("document").alias("first"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    duplicate_sets = find_duplicate_sets(distinct_sets, load_shingle_sets, similarity)
    representatives = distinct_sets.derive(
        distinct_sets.rows.join(duplicate_sets.rows, "node", "left")
        .where("copies > 1 OR keeper IS NOT NULL")
        .select("digest", "copies", F.coalesce("keeper", "first").alias("keeper"))
    )
    release(distinct_sets, duplicate_sets)
    return signatures, representatives


def _combine_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence along the last axis into a single 64-bit hash."""
    combined = np.zeros(hashes.shape[:-1], np.uint64)
    for i in range(hashes.shape[-1]):
        combined = splitmix64(combined ^ hashes[..., i])
    return combined.view(np.int64)
