"""Byte-level BPE encoding and decoding, with merges vectorized across each batch.

Texts are pre-tokenized into pieces by a regex. The distinct pieces of a batch are bucketed by
length and padded into matrices. In each iteration, every row merges its leftmost lowest-rank pair,
shifts the following tokens left and looks up its two new pairs in a hash table. Each iteration thus
drops one column and any finished rows. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import partial
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.batches import (
    binary_array,
    apply_in_slices,
    list_array,
    lengths_to_offsets,
    run_indices,
    struct_array,
    encode_utf8,
)
from refinery.llm.splitting import SPLIT_PATTERN, split

# Padded matrix width of each length bucket. Merge time per row is quadratic in the width, so the
# rare pieces that exceed the largest width use an equivalent heap-based merge.
MATRIX_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256)

_NO_PAIR = np.iinfo(np.int32).max
_PACKED_ID = np.dtype("<u4")


class PairTable:
    """An open-addressing hash table from token pairs to merged tokens, with vectorized lookups."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_PAIR, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._after(slots[~inserted])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id (also its rank), or ``_NO_PAIR`` if there is none."""
        keys, slots = self._hashed(left, right)
        stored_keys = self._keys.take(slots)
        probing = np.flatnonzero((stored_keys >= 0) & (stored_keys != keys))
        while len(probing):
            slots[probing] = self._after(slots[probing])
            stored_keys = self._keys.take(slots[probing])
            probing = probing[(stored_keys >= 0) & (stored_keys != keys[probing])]
        return self._merged.take(slots)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """A byte-level BPE vocabulary and its pre-tokenization regex. A token's rank is also its id."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = pattern
        self._pairs = PairTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        byte_id_pairs = np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        self._byte_pairs = self._pairs.merged(*byte_id_pairs)
        self._spellings = np.frombuffer(
            b"".join(sorted(ranks, key=ranks.get)), np.uint8
        )
        # Reserve an extra zero-length entry for out-of-vocabulary ids.
        self._lengths = np.zeros(max(ranks.values()) + 2, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._starts = lengths_to_offsets(self._lengths)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        pieces, text_offsets = split(texts, self._pattern)
        dict_encoded = pieces.dictionary_encode()
        indices = dict_encoded.indices.to_numpy()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids, starts, counts = self._encode_pieces(distinct_pieces.tolist())
        return (
            ids[run_indices(starts[indices], counts[indices])],
            lengths_to_offsets(counts[indices])[text_offsets],
        )

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the output of ``encode`` into a flat array of bytes and per-text offsets."""
        unknown_id = len(self._lengths) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = self._lengths[ids]
        decoded_bytes = self._spellings[run_indices(self._starts[ids], lengths)]
        return decoded_bytes, lengths_to_offsets(lengths)[offsets]

    def _encode_pieces(
        self, pieces: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge pieces in place in a flat id buffer. Return it with per-piece starts and counts."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self._byte_ids.take(data)
        initial_ranks = self._byte_pairs.take(
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        )
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = lengths_to_offsets(counts)[:-1]
        buckets = np.searchsorted(MATRIX_WIDTHS, counts)

        # A piece found in the vocabulary becomes one token, even if no merge sequence produces it.
        tokens = np.fromiter(
            map(self._ranks.get, pieces, repeat(-1)), np.int32, len(pieces)
        )
        in_vocab = tokens >= 0
        ids[starts[in_vocab]], counts[in_vocab], buckets[in_vocab] = (
            tokens[in_vocab],
            1,
            -1,
        )

        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            counts[rows] = self._merge_matrix(
                ids, initial_ranks, starts[rows], counts[rows], width
            )
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            merged = self._merge_long(pieces[row])
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return ids, starts, counts

    def _merge_matrix(
        self,
        ids: np.ndarray,
        initial_ranks: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Apply merges in place to ``ids`` segments up to ``width`` long. Return new lengths."""
        columns = np.arange(width)
        active = np.arange(len(starts))
        counts = counts.copy()
        tokens = ids.take(starts[:, None] + columns, mode="clip")
        # Merge rank of each token paired with the next. The last token and the padding have none.
        ranks = initial_ranks.take(starts[:, None] + columns, mode="clip")
        ranks[columns >= counts[:, None] - 1] = _NO_PAIR
        # Precompute the column indices that remain after a merge at each position.
        remaining_cols = columns + (columns > columns[:, None])

        while len(active):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks.take(np.arange(len(active)) * width + merge_pos)
            done = np.flatnonzero(min_ranks == _NO_PAIR)
            pending = np.flatnonzero(min_ranks != _NO_PAIR)
            lengths = counts[active[done]]
            done_token_idx = run_indices(done * width, lengths)
            ids[run_indices(starts[active[done]], lengths)] = tokens.take(
                done_token_idx
            )

            active = active[pending]
            merge_pos = merge_pos[pending]
            gather_idx = (
                remaining_cols[:, : width - 1].take(merge_pos, axis=0)
                + pending[:, None] * width
            )
            tokens = tokens.take(gather_idx)
            ranks = ranks.take(gather_idx)
            width = width - 1
            counts[active] -= 1
            merged_idx = np.arange(len(active)) * width + merge_pos
            tokens.put(merged_idx, min_ranks[pending])
            ranks.put(merged_idx, _NO_PAIR)
            new_pair_idx = np.concatenate(
                [
                    merged_idx[merge_pos > 0] - 1,
                    merged_idx[merge_pos < counts[active] - 1],
                ]
            )
            ranks.put(
                new_pair_idx,
                self._pairs.merged(
                    tokens.take(new_pair_idx), tokens.take(new_pair_idx + 1)
                ),
            )
        return counts

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a piece of any length using a min-heap. Tokens are indexed by their start byte."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := next_start[start]) < size:
                end = next_start[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, -1, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self._ranks[piece[pos:end]]
            for pos, end in enumerate(next_start[:size])
            if end > 0
        ]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, with no truncation or special-token handling.

    Null and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Every row,
    including duplicates, is encoded independently and keeps its columns. An existing ``token_ids``
    column is overwritten.

    Args:
        packed: Return the ids as binary (little-endian uint32, the training shard format) instead
            of as an array.
    """
    ids = apply_in_slices(
        partial(_encoded, vocabulary, packed), encode_utf8("text"), _ids_type(packed)
    )
    return documents.withColumn("token_ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, in array or packed format, into a binary ``decoded`` column.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes. An existing ``decoded``
    column is overwritten.
    """
    packed = dict(encoded.dtypes)["token_ids"] == "binary"
    ids = F.coalesce(
        "token_ids", F.lit(b"") if packed else F.array().cast("array<int>")
    )
    return encoded.withColumn(
        "decoded",
        apply_in_slices(partial(_decode_token_lists, vocabulary), ids, "binary"),
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, *, packed: bool = False
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encoded(vocabulary, packed, texts)
        return struct_array(token_ids=ids, decoded=_decode_token_lists(vocabulary, ids))

    result_struct = apply_in_slices(
        encode_and_decode,
        encode_utf8("text"),
        f"token_ids {_ids_type(packed)}, decoded binary",
    )
    output_cols = {name: F.col("decoded")[name] for name in ("token_ids", "decoded")}
    return documents.withColumn("decoded", result_struct).withColumns(output_cols)


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _encoded(vocabulary: Vocabulary, packed: bool, texts: pa.Array) -> pa.Array:
    ids, offsets = vocabulary.encode(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )
    if packed:
        return binary_array(ids.astype(_PACKED_ID), offsets * _PACKED_ID.itemsize)
    return list_array(ids, offsets)


def _decode_token_lists(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    if pa.types.is_list(lists.type):
        ids = lists.flatten().fill_null(-1).to_numpy()
        counts = lists.value_lengths().to_numpy()
    else:
        ids = np.frombuffer(b"".join(lists.to_pylist()), _PACKED_ID)
        counts = pc.binary_length(lists).to_numpy() // _PACKED_ID.itemsize
    return binary_array(*vocabulary.decode(ids, lengths_to_offsets(counts)))
