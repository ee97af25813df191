"""Tests for content-defined chunking and the removal of duplicate passages."""

from __future__ import annotations

import re
from itertools import compress
from random import Random

from refinery.llm.substrings import MIN_BYTES, Chunker, remove_repeated_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_by_key


def pieces(text: bytes) -> list[bytes]:
    chunks = Chunker().chunks([text])
    return [
        text[start:end] for start, end in zip(chunks.starts, chunks.ends, strict=True)
    ]


def brute_force_deduplicate(texts):
    """Deduplicate texts sequentially by exact byte match on chunks and 50-word shingles."""
    seen_chunks = set()
    seen_shingles = set()
    cleaned = {}
    for doc_id, text in enumerate(map(str.encode, texts)):
        keep_mask = bytearray([1]) * len(text)
        start = 0
        end = 0
        for chunk in [*pieces(text), None]:
            if chunk in seen_chunks:
                end += len(chunk)
                continue
            if end - start >= MIN_BYTES:
                keep_mask[start:end] = bytes(end - start)
            start = end = end + len(chunk or b"")
            seen_chunks.add(chunk or b"")
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        for (start, _), (_, end) in zip(word_spans, word_spans[49:], strict=False):
            if text[start:end] in seen_shingles:
                keep_mask[start:end] = bytes(end - start)
            seen_shingles.add(text[start:end])
        cleaned[doc_id] = bytes(compress(text, keep_mask)).decode()
    return cleaned


def test_chunks_cover_text_on_character_boundaries_and_are_stable_under_insertion():
    rng = Random(0)
    for text in (
        random_text(rng, 2000),
        "".join(rng.choices("日本語のテキスト🎓", k=4000)),
    ):
        before, after = pieces(text.encode()), pieces(
            f"{text[:999]}+{text[999:]}".encode()
        )
        assert "".join(chunk.decode() for chunk in before) == text
        assert 25 < len(text.encode()) / len(before) < 45
        assert len(set(after) - set(before)) <= 3


def test_removes_all_duplicate_passages_and_preserves_other_text():
    rng = Random(1)
    passages = [random_text(rng, 51) for _ in range(100)]
    injected = [*passages, *passages, *[passages[0]] * 150]
    texts = [
        f"{random_text(rng, n % 60)} {passage} {random_text(rng, 20)}"
        for n, passage in enumerate(injected)
    ]
    texts += [random_text(rng, 300) for _ in range(50)] + [random_text(rng, 250_000)]
    texts += [
        f"{(repeated := random_text(rng, 60))} {random_text(rng, 9)} {repeated}",
        texts[-1],
    ]
    result_df = remove_repeated_passages(documents(enumerate(texts))).cache()

    expected = brute_force_deduplicate(texts)
    assert collect_by_key(result_df, "doc_id", "text") == expected
    removed_bytes = {
        n: len(text.encode()) - len(expected[n].encode())
        for n, text in enumerate(texts)
    }
    assert collect_by_key(result_df, "doc_id", "removed_bytes") == removed_bytes
    assert [n for n in removed_bytes if removed_bytes[n]] == [
        *range(100, 350),
        401,
        402,
    ]
    assert set(
        collect_multiset(result_df.where("repeated_bytes = 0"), "doc_id")
    ) == set(zip(range(350, 400)))
    result_df.unpersist()


def test_detects_periodic_passages_regardless_of_length_and_context():
    # The repetitive patterns are synthetic test data.
    rng = Random(3)
    patterns = ["the ", "buy it now ", "0.0,", "=", "哈"]
    runs = [
        pattern * (size // len(pattern.encode()))
        for size in (1900, 700)
        for pattern in patterns
    ]
    contexts = [
        (random_text(rng, 20 + n), random_text(rng, 30)) for n in range(len(runs))
    ]
    texts = [
        f"{left} {run} {right}"
        for run, (left, right) in zip(runs, contexts, strict=True)
    ]
    result_df = remove_repeated_passages(documents(enumerate(texts)))

    results = collect_by_key(
        result_df, "doc_id", "text", "removed_bytes", "repeated_bytes"
    )
    for n, (left, right) in enumerate(contexts):
        (text, removed, repeated), size = results[n], len(runs[n].encode())
        assert text.startswith(left) and text.endswith(right)
        assert size - 64 <= repeated <= size + 2
        assert patterns[n] in text if n < len(patterns) else removed >= size - 64
        assert max(map(len, pieces(texts[n].encode()))) <= Chunker().max_bytes


def test_removes_duplicate_short_word_passages_in_full():
    rng = Random(4)
    passages = [
        " ".join(str(rng.randrange(10**digits)) for _ in range(word_count))
        for digits, word_count in [(1, 51), (2, 51), (3, 51), (1, 50), (1, 49)]
    ]
    contexts = [(random_text(rng, 20 + n), random_text(rng, 30)) for n in range(10)]
    texts = [
        f"{left} {passage} {right}"
        for passage, (left, right) in zip(passages * 2, contexts, strict=True)
    ]
    result_df = remove_repeated_passages(documents(enumerate(texts)))

    expected = {n: (text, 0) for n, text in enumerate(texts)}
    for n, passage in enumerate(passages[:-1]):
        expected[n] = (texts[n], len(passage))
        expected[n + 5] = ("  ".join(contexts[n + 5]), len(passage))
    assert collect_by_key(result_df, "doc_id", "text", "repeated_bytes") == expected


def test_handles_duplicate_ids_nulls_and_conflicting_columns(as_if_large):
    text = random_text(Random(2), 80)
    unchanged = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    duplicates = [(doc_id, text) for doc_id in range(4, 30)]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents([*unchanged, *duplicates]))
    )
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {
        "removed_bytes"
    }
    emptied = [(doc_id, "") for doc_id, _ in duplicates]
    assert collect_multiset(result_df, "doc_id", "text") == collect_multiset(
        documents([*unchanged, *emptied])
    )


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(documents([])).isEmpty()
