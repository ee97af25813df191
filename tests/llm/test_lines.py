"""Tests for near-duplicate line removal, checked against brute-force pairwise comparison."""

from __future__ import annotations

from random import Random
from string import ascii_letters

import pytest

from refinery.llm.lines import LineHashing, remove_similar_lines
from refinery.operators import joins
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    brute_force_components,
    random_text,
    similar,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import create_dataframe


def shingles(line):
    return frozenset(line[start : start + 8] for start in range(max(1, len(line) - 7)))


def brute_force_deduplicate(texts):
    lines_by_doc = dict(enumerate(text.split("\n") for text in texts))
    lines = {
        (doc_id, i): line
        for doc_id in lines_by_doc
        for i, line in enumerate(lines_by_doc[doc_id])
    }
    shingle_sets = {
        key: shingles(line.strip()) for key, line in lines.items() if line.strip()
    }
    components = brute_force_components(shingle_sets, similar)
    retained_keys = [key for key in lines if components.get(key, key) == key]
    return {
        doc_id: "\n".join(lines[key] for key in retained_keys if key[0] == doc_id)
        for doc_id in lines_by_doc
    }


def test_keeps_first_line_of_each_component():
    rng = Random(4)
    common_line = random_text(rng, 60)
    edit_chain = [random_text(rng, 60)]
    for _ in range(15):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    lines = [common_line] * 80 + edit_chain
    lines += [
        replace_random_words(rng, common_line, rng.choice([1, 8])) for _ in range(80)
    ]
    lines += [random_text(rng, rng.randint(1, 30)) for _ in range(80)]
    lines += [
        "",
        " \t",
        "",
        "Hi",
        " Hi\r",
        "hi",
        long_line := random_text(rng, 30_000),
        long_line + "!",
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result_df = remove_similar_lines(documents(enumerate(texts)))
    assert collect_by_key(result_df, "doc_id", "text") == brute_force_deduplicate(texts)


def test_handles_edge_case_rows():
    rows = [
        (None, "zero"),
        (1, "one\n\none"),
        (1, "one\n\none"),
        (1, "zero\ntwo"),
        (2, "two"),
    ]
    result_df = remove_similar_lines(
        with_conflicting_columns(documents([*rows, (3, None), (4, "")]))
    )
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {
        "n_removed_lines"
    }
    assert collect_multiset(
        result_df, "doc_id", "text", "n_kept_lines", "n_removed_lines"
    ) == {
        (None, "zero", 1, 0): 1,
        (1, "one\n", 1, 1): 2,
        (1, "two", 1, 1): 1,
        (2, "", 0, 1): 1,
        (3, None, 0, 0): 1,
        (4, "", 0, 0): 1,
    }


@pytest.mark.parametrize("fits", [True, False])
def test_uses_sort_merge_join_only_if_retained_lines_exceed_broadcast_limit(
    monkeypatch, settings, fits
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if not fits:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    texts = [" one \n\x01", "two\n\x01", "\t\nthree\n", " \r\none"]
    result_df = remove_similar_lines(documents(enumerate(texts)))
    assert (
        "SortMergeJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    ) != fits
    assert collect_multiset(
        result_df, "doc_id", "text", "n_kept_lines", "n_removed_lines"
    ) == {
        (0, " one \n\x01", 2, 0): 1,
        (1, "two", 1, 1): 1,
        (2, "\t\nthree\n", 1, 0): 1,
        (3, " \r", 0, 1): 1,
    }


def test_empty_input_returns_no_rows():
    assert remove_similar_lines(documents([])).isEmpty()


def test_nearly_all_pairs_at_threshold_share_lsh_bucket():
    rng, pairs = Random(5), []
    while len(pairs) < 1000:
        line = random_text(rng, rng.randint(15, 70))
        variant = replace_random_words(rng, line, rng.randint(1, 3))
        left, right = shingles(line), shingles(variant)
        if 0.8 <= len(left & right) / len(left | right) < 0.82:
            pairs.append((line, variant))
    lines_df = create_dataframe(
        "number int, line string", enumerate(line for pair in pairs for line in pair)
    )
    buckets = collect_by_key(
        LineHashing().banded(lines_df, ["number"]), "number", "buckets"
    )
    assert (
        sum(not set(buckets[n]).isdisjoint(buckets[n + 1]) for n in range(0, 2000, 2))
        >= 990
    )


@pytest.mark.parametrize("places", [40, 70])
def test_adding_shingle_changes_at_most_one_signature_position(places):
    rng = Random(6)
    prefixes = ["".join(rng.choices(ascii_letters, k=30 * places)) for _ in range(30)]
    lines = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ["", *map(chr, range(200, 599))]
    ]
    lines_df = create_dataframe("number int, line string", enumerate(lines))
    hashing = LineHashing(bands=places, rows_per_band=1)
    buckets = collect_by_key(hashing.banded(lines_df, ["number"]), "number", "buckets")
    assert {len(set(buckets[n]) - set(buckets[n - n % 400])) for n in buckets} == {0, 1}


@pytest.mark.parametrize("size", [5, 10, 40])
def test_short_lines_share_lsh_buckets_only_with_near_duplicates(size):
    rng = Random(7)
    originals = ["".join(rng.choices(ascii_letters, k=size + 7)) for _ in range(2000)]
    variants = (variant for line in originals for variant in (line, line[: -size // 5]))
    lines_df = create_dataframe("number int, line string", enumerate(variants))
    buckets = collect_by_key(
        LineHashing().banded(lines_df, ["number"]), "number", "buckets"
    )
    pairs = [(set(buckets[n]), set(buckets[n + 1])) for n in range(0, 4000, 2)]
    assert sum(bool(left & right) for left, right in pairs) >= 1980
    used_buckets = [bucket for left, right in pairs for bucket in left | right]
    assert len(used_buckets) == len(set(used_buckets))
