"""Vectorized tokenization and hashing of text batches, with no Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from refinery.llm.batches import lengths_to_offsets

# Lookup table that is true for every byte except ASCII whitespace.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Spans up to this many bytes use the vectorized hash, which reads eight bytes at a time.
_SHORT_SPAN = 96


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    Attributes:
        units: The concatenated code units of all texts, with a space around each text.
        starts: The start position of each word in ``units``; ``lengths`` holds its length.
        offsets: The index of each text's first word, followed by the total word count.
    """

    units: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], is_word_unit: np.ndarray = NOT_SPACE) -> Words:
        """Tokenize texts using a lookup table that marks the code units that form words.

        A table with 256 entries means bytes; one with 65,536 means little-endian UTF-16.
        """
        dtype = np.dtype("u1" if len(is_word_unit) == 256 else "<u2")
        space = b" ".ljust(dtype.itemsize, b"\0")
        units = np.frombuffer(space.join([b"", *texts, b""]), dtype)
        word_mask = is_word_unit[units]
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        text_starts = lengths_to_offsets(
            [len(text) // dtype.itemsize + 1 for text in texts]
        )
        return cls(units, starts, ends - starts, np.searchsorted(starts, text_starts))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.units, self.starts, self.lengths)


def hash_spans(
    units: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an unsigned 64-bit hash of the full contents of each span of an array."""
    data = units.tobytes() + bytes(8)
    starts = starts * units.itemsize
    lengths = lengths * units.itemsize
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    byte_masks = np.array([256**count - 1 for count in range(9)], np.uint64)
    hashes = splitmix64(uint64_view[starts] & byte_masks.take(lengths, mode="clip"))
    active = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN))
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[active] - offset
        blocks = uint64_view[starts[active] + offset] & byte_masks.take(
            remaining, mode="clip"
        )
        hashes[active] = splitmix64(hashes[active] ^ blocks)
        active = active[remaining > 8]
    for span in np.flatnonzero(lengths > _SHORT_SPAN):
        hashes[span] = xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes + lengths.view(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
