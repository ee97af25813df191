"""Tests for the correctness and cost of linking duplicates within hash buckets."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from refinery.llm import linking
from refinery.llm.linking import JaccardThreshold, find_duplicate_sets
from refinery.scratch import store_as_table
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import create_dataframe


def test_tiled_comparison_skips_shingling_nodes_without_candidates(spark):
    # All nodes share one bucket, with the last as its leader. Only the first two are similar.
    contents = {node: list(range(100 * node, 100 * node + 50)) for node in range(41)}
    contents[1] = contents[0][:45]
    rows = ((node, node, [7], content) for node, content in contents.items())
    schema = "node long, first long, buckets array<long>, content array<long>"
    sets_table = store_as_table(create_dataframe(schema, rows))
    call_count = spark.sparkContext.accumulator(0)

    def shingle_spy(content):
        call_count.add(int(content[0] == 2000))
        return content

    similarity = JaccardThreshold(
        0.8, F.udf(shingle_spy, "array<long>").asNondeterministic()
    )
    duplicates = find_duplicate_sets(
        sets_table, lambda _: sets_table.rows.select("node", "content"), similarity
    )
    assert collect_by_key(duplicates.rows, "node", "keeper") == {1: 0}
    # The tracked node is shingled once for the leader comparison and once for its bitmap.
    assert call_count.value == 2


def test_small_and_large_buckets_are_counted_exactly(monkeypatch):
    monkeypatch.setattr(linking, "SORTED_BUCKETS", 64)
    rng = Random(8)
    rows = [(n, [0, -1 - n % 30, rng.randint(1, 3000), n - 2**63]) for n in range(2000)]
    shared_buckets = linking._find_shared_buckets(
        store_as_table(create_dataframe("node long, buckets array<long>", rows))
    )
    counts = Counter(bucket for _, buckets in rows for bucket in buckets)
    expected = {(bucket, count): 1 for bucket, count in counts.items() if count > 1}
    assert collect_multiset(shared_buckets.rows, "bucket", "count") == expected


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_duplicate_shingles_do_not_affect_linking(percent):
    rng = Random(9)
    shingle_lists = [rng.choices(range(6), k=rng.randint(1, 12)) for _ in range(2000)]
    pairs = [(n, shingle_lists[n], shingle_lists[n + 1000]) for n in range(1000)]
    pairs_df = create_dataframe("number int, one array<long>, other array<long>", pairs)
    similarity = JaccardThreshold(
        percent / 100, F.array_distinct, with_repeats=lambda content: content
    )
    actual = [
        row.number
        for row in similarity.linked_pairs(pairs_df, "one", "other").collect()
    ]
    expected = [
        n for n, a, b in pairs if 100 * len({*a} & {*b}) >= percent * len({*a, *b})
    ]
    assert expected and sorted(actual) == expected
