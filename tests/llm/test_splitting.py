"""Tests for batched pre-tokenization, checked against per-text regex matching."""

from __future__ import annotations

from itertools import pairwise

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.llm.splitting import SPLIT_PATTERN, split

TEXT_FRAGMENTS = [*"''  \n\t\x00\x1c\x85\xa0　stmdrevlS1½!é́日🎓", "'re", "'ve", "'ll"]


def split_texts(texts, pattern=SPLIT_PATTERN):
    pieces, offsets = split(texts, pattern)
    decoded = [piece.decode() for piece in pieces.to_pylist()]
    return [decoded[start:end] for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_split_matches_regex_findall(texts):
    assert split_texts(texts) == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_pieces_do_not_cross_text_boundaries():
    texts = ["we'", "", "re ", "here'l", "l  ", " ", ""]
    expected = [
        ["we", "'"],
        [],
        ["re", " "],
        ["here", "'", "l"],
        ["l", "  "],
        [" "],
        [],
    ]
    assert split_texts(texts) == expected


def test_supports_custom_pattern():
    assert split_texts(["12345 é", ""], r"\d{1,3}|\D+") == [["123", "45", " é"], []]
    assert split_texts([], r"\d") == []
