"""Deduplicate passages using content-defined chunking with a gear rolling hash.

Chunk boundaries are placed at local maxima of the gear hash over the preceding 16 bytes. They
depend only on nearby content, so a passage produces the same chunks at any offset and an insertion
affects only adjacent chunks. Long segments with no local maximum, such as periodic text, get forced
boundaries where the hash is highest. Each chunk's first occurrence is identified by its digest, and
sufficiently long runs of later occurrences are removed.

Chunk matching misses the edges of a passage, and can miss it entirely if its words are very short.
Fifty-word phrases (n-grams) are therefore also compared, unless their chunks prove them unique.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.batches import (
    apply_in_slices,
    list_array,
    lengths_to_offsets,
    run_indices,
    struct_array,
    encode_utf8,
)
from refinery.llm.frames import packed, unpack_rows
from refinery.llm.words import NOT_SPACE, Words, hash_spans, splitmix64
from refinery.operators.joins import salted_join
from refinery.scratch import MaterializedFrame, release, store_as_table

# Minimum size of a duplicate chunk run. The whole chunks within a common phrase total less.
MIN_BYTES = 150
# Duplicates of at least this many words are removed regardless of byte length.
MIN_WORDS = 50

_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16
# Low bits reserved for a byte offset within a text. The text index is packed into the high bits.
_OFFSET_BITS = 32
_CLEANED_TYPE = (
    "text binary, repeated_bytes long, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges over a batch of texts, each with a text index and start/end offsets."""

    text_count: int
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def by_text(
        self, values: np.ndarray | pa.Array, spans: np.ndarray | slice
    ) -> pa.ListArray:
        """Group the values of the selected spans, given in span order, into one list per text."""
        offsets = np.searchsorted(self.owners[spans], np.arange(self.text_count + 1))
        return list_array(values, offsets)

    def union(self, other: Spans) -> Spans:
        """Return the union of both span sets, merging overlapping and adjacent spans."""
        base_offsets = np.append(self.owners, other.owners) << _OFFSET_BITS
        starts = np.sort(base_offsets + np.append(self.starts, other.starts))
        ends = np.sort(base_offsets + np.append(self.ends, other.ends))
        is_start = starts > np.append(-1, ends)[:-1]
        text_ids, offsets = np.divmod(starts[is_start], 1 << _OFFSET_BITS)
        sizes = ends[np.roll(is_start, -1)] - starts[is_start]
        return Spans(self.text_count, text_ids, offsets, offsets + sizes)

    def between(self, first: np.ndarray, last: np.ndarray) -> Spans:
        """Return spans from the start of each ``first`` span to the end of its paired ``last``."""
        return Spans(
            self.text_count, self.owners[first], self.starts[first], self.ends[last]
        )


@dataclass(frozen=True)
class HashedSpans(Spans):
    """Spans with a digest of their bytes."""

    digests: np.ndarray

    def distinct_digests(self) -> pa.ListArray:
        """Return the distinct digests of each text."""
        first = np.sort(
            np.unique(_per_text_keys(self.digests, self.owners), return_index=True)[1]
        )
        return self.by_text(self.digests[first], first)

    def repeats(
        self, earlier: pa.ListArray, later: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: spans with an earlier occurrence, and spans with any duplicate."""
        unique_keys, first_index, inverse, counts = np.unique_all(
            _per_text_keys(self.digests, self.owners)
        )

        def is_in(digests: pa.ListArray) -> np.ndarray:
            text_ids = np.repeat(
                np.arange(self.text_count), digests.value_lengths().to_numpy()
            )
            lookup_keys = _per_text_keys(digests.flatten().to_numpy(), text_ids)
            return np.isin(unique_keys, lookup_keys, assume_unique=True)

        seen = is_in(earlier)[inverse] | (
            first_index[inverse] < np.arange(len(inverse))
        )
        return seen, seen | (is_in(later) | (counts > 1))[inverse]


@dataclass(frozen=True)
class Chunks(HashedSpans):
    """Spans that cover their texts. ``forced`` flags those with a forced boundary at either end."""

    forced: np.ndarray

    def long_runs(self, mask: np.ndarray, min_bytes: int) -> Spans:
        """Return runs of consecutive chunks selected by ``mask`` spanning ``min_bytes`` or more."""
        continues_run = mask & np.roll(mask, 1) & (self.starts > 0)
        first, last = (
            np.flatnonzero(mask & ~np.roll(continues_run, shift)) for shift in (0, -1)
        )
        is_long = self.ends[last] - self.starts[first] >= min_bytes
        return self.between(first[is_long], last[is_long])


@dataclass(frozen=True)
class Chunker:
    """Splits text into content-defined chunks of about ``2 * reach`` bytes, up to ``max_bytes``."""

    reach: int = 16

    @property
    def max_bytes(self) -> int:
        """Maximum chunk size, rarely reached in typical text."""
        return 6 * self.reach

    def chunks(self, texts: list[bytes]) -> Chunks:
        """Chunk all texts in one pass, padding between them to keep boundaries independent."""
        pad_size = max(self.reach + 1, _GEAR_WINDOW_BYTES)
        data = np.frombuffer(bytes(pad_size).join([b"", *texts, b""]), np.uint8)
        lengths = np.array([len(text) for text in texts])
        pad_offsets = lengths_to_offsets(lengths + pad_size)
        scores = _score_boundaries(data)
        scores[run_indices(pad_offsets, np.full(len(pad_offsets), pad_size))] = 0

        centre = scores[self.reach : -self.reach]
        window_max = _sliding_maximum(scores, self.reach)
        is_peak = (centre > window_max[: len(centre)]) & (
            centre >= window_max[self.reach + 1 :]
        )
        is_peak[pad_offsets[:-1][lengths > 0] + pad_size - self.reach] = True

        def measure_chunks(boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            text_ids = np.searchsorted(pad_offsets, boundaries) - 1
            return (
                text_ids,
                np.minimum(
                    np.append(boundaries[1:], len(data)), pad_offsets[text_ids + 1]
                )
                - boundaries,
            )

        peaks = np.flatnonzero(is_peak) + self.reach
        _, segment_sizes = measure_chunks(peaks)
        oversized = segment_sizes > self.max_bytes
        forced_boundaries = _find_forced_boundaries(
            scores, peaks[oversized], segment_sizes[oversized], self.max_bytes
        )
        boundaries = np.sort(np.append(peaks, forced_boundaries), kind="stable")
        text_ids, sizes = measure_chunks(boundaries)
        starts = boundaries - pad_offsets[text_ids] - pad_size
        digests = hash_spans(data, boundaries, sizes).view(np.int64)
        forced = oversized[np.searchsorted(peaks, boundaries, "right") - 1]
        return Chunks(len(texts), text_ids, starts, starts + sizes, digests, forced)

    def phrases(
        self, texts: list[bytes], chunks: Chunks, repeated: np.ndarray, num_words: int
    ) -> HashedSpans:
        """Return candidate duplicate phrases of ``num_words`` words, given the ``repeated`` chunks.

        A phrase that contains a chunk and all the bytes determining its boundaries produces that
        chunk at any offset. If the chunk is unique, the phrase is too and can be skipped.
        """
        words = Words.of(texts)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        word_ends = words.starts + words.lengths
        unique = np.flatnonzero(~repeated & ~chunks.forced)
        base_offsets = text_starts[chunks.owners[unique]]
        context_starts = (
            base_offsets + chunks.starts[unique] - self.reach - _GEAR_WINDOW_BYTES
        )
        context_ends = base_offsets + chunks.ends[unique] + self.reach + 1

        # Find the first-word index ranges of phrases that contain no unique chunk's full context.
        low = np.append(0, np.searchsorted(words.starts, context_starts, "right"))
        high = (
            np.append(np.searchsorted(word_ends, context_ends), len(word_ends))
            - num_words
            + 1
        )
        low[1:] = np.maximum(low[1:], high[:-1])
        first_words = run_indices(low, np.maximum(high - low, 0))
        text_ids = np.searchsorted(words.offsets, first_words, "right") - 1
        in_bounds = first_words + num_words <= words.offsets[text_ids + 1]
        first_words = first_words[in_bounds]
        text_ids = text_ids[in_bounds]
        bounds = (
            np.array(
                [words.starts[first_words], word_ends[first_words + num_words - 1]]
            )
            - text_starts[text_ids]
        )
        return HashedSpans(
            len(texts),
            text_ids,
            *bounds,
            _phrase_digests(words, first_words, num_words),
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    chunker: Chunker = Chunker(),
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence.

    A duplicate is a previously seen phrase of at least ``min_words`` words, from its first word to
    its last, or a run of previously seen chunks spanning at least ``min_bytes``. Occurrences are
    ordered by ``doc_id``, then by position in the text. Periodic passages keep their first period.
    Adds the following columns:

    - ``removed_bytes`` and ``removed_spans``, with byte offsets into the original text;
    - ``repeated_bytes``, which also counts the first occurrences of repeated passages.

    Null and empty texts are unchanged. Rows that share a ``doc_id`` are not compared with each
    other, and a row with a null ``doc_id`` is only deduplicated against itself. Other columns are
    preserved unless they share a name with an output column, in which case they are overwritten.
    """

    def hash_chunks(texts: pa.Array) -> pa.Array:
        return chunker.chunks(texts.to_pylist()).distinct_digests()

    def hash_phrases(column: pa.Array, *shared_digests: pa.Array) -> pa.Array:
        chunks = chunker.chunks(texts := column.to_pylist())
        _, repeated = chunks.repeats(*shared_digests)
        return chunker.phrases(texts, chunks, repeated, min_words).distinct_digests()

    def clean_texts(texts: pa.Array, *shared_digests: pa.Array) -> pa.Array:
        return _remove_repeated_spans(
            texts.to_pylist(), shared_digests, chunker, min_bytes, min_words
        )

    keyed_df = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    chunks_df = _find_shared_digests(keyed_df, "chunks", hash_chunks).rows
    chunked_df = keyed_df.join(chunks_df, "doc_id", "left")
    phrases_df = _find_shared_digests(
        chunked_df, "phrases", hash_phrases, *_shared_digest_columns("chunks")
    ).rows
    packed_df = packed(documents, doc_id=F.col("doc_id"))
    joined_df = packed_df.join(chunks_df, "doc_id", "left").join(
        phrases_df, "doc_id", "left"
    )
    digest_cols = (
        *_shared_digest_columns("chunks"),
        *_shared_digest_columns("phrases"),
    )
    cleaned = apply_in_slices(
        clean_texts, encode_utf8("row.text"), _CLEANED_TYPE, *digest_cols
    )
    return unpack_rows(
        joined_df.select("row", cleaned.alias("cleaned")),
        text=F.coalesce(F.col("cleaned.text").cast("string"), "row.text"),
        removed_bytes=F.expr(
            "aggregate(cleaned.spans, 0L, (sum, s) -> sum + s.end - s.start)"
        ),
        removed_spans=F.col("cleaned.spans"),
        repeated_bytes=F.col("cleaned.repeated_bytes"),
    )


def _find_shared_digests(
    documents: DataFrame,
    suffix: str,
    digest_fn: Callable[..., pa.Array],
    *extra_cols: Column,
) -> MaterializedFrame:
    """Per ``doc_id``, find digests shared with earlier documents, and with only later ones."""
    digests = apply_in_slices(
        digest_fn, encode_utf8("text"), "array<long>", *extra_cols
    ).alias("digests")
    hashed = store_as_table(documents.select("doc_id", digests))
    occurrences = hashed.rows.select("doc_id", F.explode("digests").alias("digest"))
    repeated = hashed.derive(
        occurrences.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    shared_digests = hashed.derive(
        salted_join(occurrences, repeated, ["digest"], key_counts="uses")
        .groupBy("doc_id")
        .agg(
            F.expr(
                f"collect_set(digest) FILTER (WHERE owner < doc_id) AS earlier_{suffix}"
            ),
            F.expr(
                f"collect_set(digest) FILTER (WHERE owner = doc_id) AS later_{suffix}"
            ),
        )
    )
    release(hashed, repeated)
    return shared_digests


def _shared_digest_columns(suffix: str) -> list[Column]:
    """Return both digest columns from ``_find_shared_digests``, with nulls as empty arrays."""
    empty_array = F.array().cast("array<long>")
    return [
        F.coalesce(f"{prefix}_{suffix}", empty_array) for prefix in ("earlier", "later")
    ]


def _remove_repeated_spans(
    texts: list[bytes],
    shared_digests: tuple[pa.Array, ...],
    chunker: Chunker,
    min_bytes: int,
    min_words: int,
) -> pa.StructArray:
    """Return each cleaned text (null if unchanged), its repeated byte count and removed spans."""
    chunks = chunker.chunks(texts)
    seen_chunks, repeated_chunks = chunks.repeats(*shared_digests[:2])
    phrases = chunker.phrases(texts, chunks, repeated_chunks, min_words)
    seen_phrases, repeated_phrases = phrases.repeats(*shared_digests[2:])

    def merge_spans(chunk_mask: np.ndarray, phrase_mask: np.ndarray) -> Spans:
        return chunks.long_runs(chunk_mask, min_bytes).union(
            phrases.between(phrase_mask, phrase_mask)
        )

    seen = merge_spans(seen_chunks, seen_phrases)
    repeated = merge_spans(repeated_chunks, repeated_phrases)
    sizes = repeated.ends - repeated.starts
    repeated_bytes = np.bincount(repeated.owners, sizes, len(texts)).astype(np.int64)
    spans = seen.by_text(struct_array(start=seen.starts, end=seen.ends), slice(None))
    cleaned_texts = pa.array(map(_remove_spans, texts, spans.to_pylist()), pa.binary())
    return struct_array(text=cleaned_texts, repeated_bytes=repeated_bytes, spans=spans)


def _phrase_digests(
    words: Words, first_words: np.ndarray, num_words: int
) -> np.ndarray:
    """Hash ``num_words`` words from each index in ``first_words``, including inner whitespace."""
    counts = np.minimum(np.diff(first_words, append=len(words.starts)), num_words)
    word_indices = run_indices(first_words, counts)
    offsets = lengths_to_offsets(counts)[:-1]
    digests = hash_spans(
        words.units, words.starts[first_words], words.lengths[first_words]
    )
    # Hash each remaining word with its leading whitespace, then combine in power-of-two blocks.
    ends = words.starts[word_indices] + words.lengths[word_indices]
    starts = np.minimum(
        words.starts[word_indices - 1] + words.lengths[word_indices - 1], ends
    )
    block_hashes = hash_spans(words.units, starts, ends - starts)
    consumed = 1
    for width in (1 << bit for bit in range((num_words - 1).bit_length())):
        if (num_words - 1) & width:
            digests = splitmix64(digests) + block_hashes[offsets + consumed]
            consumed = consumed + width
        block_hashes = splitmix64(
            splitmix64(block_hashes[:-width]) + block_hashes[width:]
        )
    return digests.view(np.int64)


def _per_text_keys(digests: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Build keys that match for identical spans within the same text."""
    return digests + text_ids


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes | None:
    if not spans:
        return None
    bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def _score_boundaries(data: np.ndarray) -> np.ndarray:
    """Score a candidate boundary before each byte using the gear hash of the preceding bytes.

    Word starts outrank all other positions. Positions inside a UTF-8 character score zero.
    """
    hashes = _GEAR_TABLE[data]
    # Four doubling steps are equivalent to applying ``hash = (hash << 1) + gear[byte]`` per byte.
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    word_start_bonus = (~NOT_SPACE).astype(np.uint16) << 15
    return np.roll(hashes >> 1 | word_start_bonus[data], 1) * (data >> 6 != 2)


def _find_forced_boundaries(
    scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return the top-scoring positions in each ``width``-byte window of the given segments.

    All ties become boundaries, so periodic text splits into its periods at any starting offset.
    """
    positions = run_indices(starts, sizes)
    # Give segment starts the highest score so they dominate windows that cross a segment edge.
    sentinel = 1 << 16
    values = scores[positions].astype(np.int32)
    values[lengths_to_offsets(sizes)[:-1]] = sentinel
    window_max = _sliding_maximum(
        np.pad(values, width - 1, constant_values=sentinel), width
    )
    is_window_max = values == -_sliding_maximum(-window_max, width)
    return positions[is_window_max & (values > 0) & (values < sentinel)]


def _sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered = covered + step
    return values
