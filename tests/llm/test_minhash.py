"""Tests for MinHash document deduplication, checked against brute-force pairwise comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from refinery.llm import queries
from refinery.llm.minhash import (
    MinMaxHashing,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from refinery.operators import joins
from tests.llm.support import (
    documents,
    replace_random_words,
    brute_force_components,
    random_text,
    similar,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_by_key


def brute_force_deduplicate(texts, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - width + 1) if words else 0)
        return frozenset(b" ".join(words[start : start + width]) for start in starts)

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = brute_force_components(shingle_sets, similar)
    return {
        key: (len(shingle_sets[key]), components[key], components[key] == key)
        for key in texts
    }


def collect_dedup_results(df):
    return collect_by_key(df, "doc_id", "n_shingles", "component_id", "kept")


def test_sample_groups_match_brute_force(spark, sample_dir):
    table = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    expected = brute_force_deduplicate(
        dict(zip(table["doc_id"], table["text"], strict=True)), width=4
    )
    assert (
        collect_dedup_results(queries.document_dedup(spark, str(sample_dir)))
        == expected
    )


def test_large_clusters_chains_and_boilerplate_match_brute_force(as_if_large):
    rng = Random(1)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 120)
    edit_chain = [random_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    variants = [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(70)
    ]
    texts = (
        [original] * 60
        + variants
        + [replace_random_words(rng, text, 2) for text in variants]
        + edit_chain
    )
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(8, 40))}" for _ in range(60)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One TWO",
        "one\ttwo",
        "two one",
        "É",
        "é",
        random_text(rng, 200_000),
    ]
    # Sharing 4 of 5 shingles is exactly at the Jaccard threshold; 3 of 5 is below it.
    texts += ["a b c d e f g h i", "a b c d e f g h", "c d e f g h i"]
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(documents(enumerate(texts)))
    assert collect_dedup_results(result_df) == brute_force_deduplicate(
        dict(enumerate(texts)), width=5
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    text = random_text(Random(2), 50)
    other_text = random_text(Random(3), 50)
    expected_rows = [
        (1, text),
        (2, other_text),
        (None, text),
        (None, text),
        (3, None),
        (3, None),
        (4, ""),
    ]
    duplicate_rows = [
        *[(1, text)] * 30,
        (2, text),
        (2, f"{other_text} "),
        (5, other_text),
        (5, other_text),
    ]
    df = with_conflicting_columns(documents([*expected_rows, *duplicate_rows]))
    df = df.withColumn("count", F.create_map(F.lit("unsortable"), "doc_id"))
    result_df = drop_near_duplicates(df)
    assert result_df.dtypes == df.dtypes
    assert collect_multiset(
        result_df.select("doc_id", F.trim("text").alias("text"))
    ) == collect_multiset(documents(expected_rows))


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_groups(documents([])).isEmpty()


def test_min_max_hash_similarity_estimate_is_unbiased():
    hashing = MinMaxHashing()
    rng = np.random.default_rng(0)
    shingle_hashes = rng.integers(1 << 62, size=(2000, 6))
    matches = hashing.signatures(list(shingle_hashes[:, :5])) == hashing.signatures(
        list(shingle_hashes[:, 2:])
    )
    assert matches.shape[1] == 2 * hashing.permutations
    assert abs(matches.mean() - 0.5) < 0.005
    assert matches.mean(axis=1).var() < 0.9 * 0.25 / matches.shape[1]
