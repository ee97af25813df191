"""Split texts into pre-tokens, which a byte-level BPE tokenizer encodes independently.

The default pattern only distinguishes letters, numbers and whitespace, so boundaries can be found
for a whole batch by comparing adjacent characters, classified with Arrow. Other patterns fall back
to the ``regex`` module, which may recognise newer Unicode letters than common tokenizers do.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from refinery.llm.batches import binary_array, lengths_to_offsets

# Pre-tokenization pattern for the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Contraction suffixes that the pattern matches after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_ASCII_KINDS = np.array(
    [
        _LETTER * char.isalpha() + _NUMBER * char.isdigit() + _SPACE * char.isspace()
        for char in (bytes([byte]) for byte in range(256))
    ],
    np.uint8,
)


def split(
    texts: list[str], pattern: str = SPLIT_PATTERN
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all pattern matches as a flat UTF-8 array, plus each text's offset into it."""
    if pattern == SPLIT_PATTERN:
        return _split_by_kind([text.encode() for text in texts])
    matches = list(map(regex.compile(pattern).findall, texts))
    return pa.array(chain.from_iterable(matches), pa.binary()), lengths_to_offsets(
        [*map(len, matches)]
    )


def _split_by_kind(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    # Append a sentinel byte to mark the end of the last text.
    data = np.frombuffer(b"".join([*texts, b"\0"]), np.uint8)
    char_offsets = np.flatnonzero(data >> 6 != 2)
    lead_bytes = data[char_offsets]
    text_starts = lengths_to_offsets([*map(len, texts)])
    char_classes = _ASCII_KINDS.take(lead_bytes)
    char_classes[lead_bytes >= 0x80] = _classify_non_ascii(data[data >= 0x80])
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_starts)] = True

    boundaries = char_offsets[
        _is_pretoken_start(lead_bytes, char_classes, is_text_start)
    ]
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_starts)


def _classify_non_ascii(data: np.ndarray) -> np.ndarray:
    """Classify each character in a UTF-8 buffer that contains no ASCII."""
    offsets = np.append(np.flatnonzero(data >= 0xC0), len(data))
    characters = binary_array(data, offsets).view(pa.string())
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER)


def _is_pretoken_start(
    lead_bytes: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a ``SPLIT_PATTERN`` match."""
    is_start = is_text_start.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. A plain space joins the next pre-token.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:]
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (lead_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + offset] == letter)
                & ~is_text_start[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
