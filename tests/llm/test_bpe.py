"""Tests for BPE encoding, checked against tiktoken, and for round-trip decoding."""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.llm import bpe, queries
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import create_dataframe

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_sample_matches_tiktoken_and_round_trips(spark, sample_dir, expected_ids):
    expected = {}
    for row in pq.read_table(sample_dir / "documents.parquet").to_pylist():
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = (
            sha256(data).hexdigest() for data in (ids.tobytes(), row["text"].encode())
        )
        expected[row["doc_id"]] = (len(ids), *digests)
    result_df = queries.bpe_round_trip(spark, str(sample_dir))
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(
        st.text("ab", min_size=9) | st.text("ab '\n") | st.text("ab", min_size=257)
    ),
)
def test_merge_order_matches_tiktoken_for_any_vocabulary(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, len(BYTE_RANKS))
    }
    ids, offsets = bpe.Vocabulary(ranks).encode(texts)
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]]
    assert actual == [*map(tiktoken_encoder(ranks), texts)]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(vocabulary, expected_ids, packed):
    long_text = random_text(Random(0), 30_000)
    texts = [
        None,
        "",
        "same",
        "same",
        "it's  \n\n 'll\t\x00\x1c\x85 ",
        "<|endoftext|>",
        "日本語🎓½",
    ]
    texts += [
        " " * 700,
        "a" * 3000,
        long_text.replace(" ", "")[:5000],
        " ".join([long_text] * 7),
    ]
    df = with_conflicting_columns(documents((None, text) for text in texts))
    result_df = bpe.decode(bpe.encode(df, vocabulary, packed=packed), vocabulary)
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {
        "token_ids",
        "decoded",
    }

    def build_expected_row(text):
        ids = expected_ids(text or "")
        return (
            text,
            np.array(ids, "<u4").tobytes() if packed else tuple(ids),
            (text or "").encode(),
        )

    expected = {build_expected_row(text): texts.count(text) for text in texts}
    assert collect_multiset(result_df, "text", "token_ids", "decoded") == expected
    assert bpe.round_trip(documents([]), vocabulary, packed=packed).isEmpty()


def test_splitting_matches_tiktoken_for_every_character():
    # Each byte merges with the following probe character unless a split boundary separates them.
    probes = "a1!\n"
    pairs = (bytes([byte]) + probe.encode() for probe in probes for byte in range(256))
    ranks = BYTE_RANKS | {
        pair: rank for rank, pair in enumerate(pairs, len(BYTE_RANKS))
    }
    vocabulary = bpe.Vocabulary(ranks)
    reference_encode = tiktoken_encoder(ranks)
    characters = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    for probe in probes:
        text = (2 * probe).join(characters)
        assert np.array_equal(vocabulary.encode([text])[0], reference_encode(text))


def test_decode_skips_null_and_unknown_ids():
    df = create_dataframe(
        "token_ids array<int>", [(None,), ([104, None, -1, 256, 9999, 105],)]
    )
    assert collect_multiset(bpe.decode(df, bpe.Vocabulary(BYTE_RANKS)), "decoded") == {
        (b"",): 1,
        (b"hi",): 1,
    }


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
