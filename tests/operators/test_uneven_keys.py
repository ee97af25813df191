"""Tests that skew-aware operators split hot keys and match their standard Spark equivalents."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from refinery.operators import joins, timeline
from refinery.operators.ranking import rank_by_count, stratified_sample
from refinery.operators.small import collect_small
from refinery.scratch import materialize
from tests.support.compare import collect_multiset
from tests.support.rows import create_dataframe


@pytest.fixture
def facts():
    """Return 600 skewed rows, more than half of which share one hot key."""
    rng = Random(3)
    keys = rng.choices(["hot", None, *"abcdefgh"], [12, *[1] * 9], k=600)
    rows = [(key, number, rng.randrange(4)) for number, key in enumerate(keys)]
    return materialize(
        create_dataframe("key string, number int, value int", rows).repartition(8)
    ).rows


@pytest.fixture
def lookup():
    return materialize(
        create_dataframe(
            "key string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
        )
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    monkeypatch.setattr(timeline, "MAX_WINDOW_ROWS", 25)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(nothing_is_small, facts, lookup, how):
    salted_df = joins.lookup_join(facts, lookup, ["key"], how)
    assert collect_multiset(salted_df) == collect_multiset(
        facts.join(lookup.rows, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    nothing_is_small, settings, facts, lookup
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    hot_key_df = joins.lookup_join(facts, lookup, ["key"], "semi").where("key = 'hot'")
    partition_sizes = collect_multiset(hot_key_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_left_join_matches_standard_join(
    nothing_is_small, monkeypatch, facts, lookup, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    result_df = joins.bloom_filter_join(facts, lookup, ["key"], "left")
    assert collect_multiset(result_df) == collect_multiset(
        facts.join(lookup.rows, "key", "left")
    )


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_join_is_exact_even_when_filter_is_saturated(
    nothing_is_small, monkeypatch, facts, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    join_keys = ["number", "key"]
    duplicated_df = facts.union(facts)
    key_lookup = materialize(duplicated_df.where("value = 0").select(*join_keys))
    result_df = joins.bloom_filter_join(duplicated_df, key_lookup, join_keys, how)
    assert collect_multiset(result_df) == collect_multiset(
        duplicated_df.join(key_lookup.rows, join_keys, how)
    )


def test_rejects_join_type_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(facts, lookup, ["key"], "full")


@pytest.mark.parametrize("reach", [1, 30])
def test_split_timeline_matches_standard_window(nothing_is_small, facts, reach):
    def build_window_columns(window):
        return {
            "before": F.sum("value").over(window.rowsBetween(-reach, -1)),
            "ahead": F.lead("number", reach).over(window),
        }

    split_timeline = timeline.Timeline.measured(materialize(facts), ["key"], ["number"])
    assert split_timeline.longest == max(collect_multiset(facts, "key").values())
    is_zero = F.col("value") == 0
    result_df = split_timeline.count_so_far(
        split_timeline.look_around(facts, build_window_columns, reach), "zeros", is_zero
    )

    standard_window = Window.partitionBy("key").orderBy("number")
    zero_count = F.count_if(is_zero).over(standard_window)
    assert collect_multiset(result_df) == collect_multiset(
        facts.withColumns(build_window_columns(standard_window) | {"zeros": zero_count})
    )


def test_rank_by_count_matches_window_rank(facts):
    df = facts.dropna()
    ranked_df = rank_by_count(df, ["key"], "value", "place")
    expected_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    assert collect_multiset(ranked_df, "number", "place") == collect_multiset(
        df.select("number", expected_rank)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, partitions):
    stratum = F.expr(
        "CASE WHEN id < 1 THEN 'one' WHEN id < 22 THEN 'few' ELSE 'most' END"
    )
    df = spark.range(60_000, numPartitions=partitions).select(
        F.nullif("id", F.lit(0)).alias("id"), stratum.alias("stratum")
    )
    sample_df = stratified_sample(df, ["stratum"], "id", one_in=20, seed=42)

    hashed_rows = sorted(
        collect_multiset(df.select(F.xxhash64(F.lit(42), "id"), "stratum", "id"))
    )
    expected = Counter()
    for name, size, quota in [("one", 1, 1), ("few", 21, 2), ("most", 59_978, 2_999)]:
        sampled_keys = [key for _, stratum, key in hashed_rows if stratum == name][
            :quota
        ]
        expected.update((key, name, size, quota) for key in sampled_keys)
    assert collect_multiset(sample_df) == expected


def test_materialized_size_includes_nested_strings():
    materialized = materialize(
        create_dataframe(
            "tags array<struct<text: string>>", [([("x" * 5_000,)] * 2,), (None,)]
        )
    )
    assert materialized.row_count == 2
    assert 10_000 <= materialized.byte_count <= 10_100


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "rules", at_most=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_small(spark.range(4), "rules", at_most=3)
