"""Check that sketch estimates and the audit sample stay within their bounds of exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from itertools import product
from random import Random
from types import SimpleNamespace

import pytest

from refinery.monitoring.estimates import PERCENTILES
from refinery.queries.definitions import with_shared_ctes
from tests.support.compare import collect_multiset, collect_by_key, run_query, run_sql
from tests.support.hostile import write_tables
from tests.support.rows import feature, raw


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write a bronze table whose ID and coordinate cardinality exceeds every sketch's capacity."""
    rng = Random(13)
    ids = [*map(str, range(40_000)), *["hot"] * 20_000, *["warm"] * 125, *["cool"] * 55]
    features = (
        feature(key, x=rng.gauss(-120, 2), y=rng.expovariate(0.1)) for key in ids
    )
    rows = [raw(payload, on=rng.randrange(14)) for payload in features]
    rng.shuffle(rows)
    return write_tables(tmp_path_factory.mktemp("varied"), {"chapter_bronze": rows})


@pytest.fixture(params=["sample", "hostile", "varied", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def get_exact_rows(from_clause, data_dir):
    columns = (
        "chapter_id, state_code, ingest_date, longitude, latitude, run_id, dq_status"
    )
    rows = run_sql(with_shared_ctes(f"SELECT {columns} FROM {from_clause}"), data_dir)
    return [SimpleNamespace(**row) for row in rows.to_pylist()]


def test_approx_distinct_counts_are_within_five_percent(data_dir):
    ids_by_group = defaultdict(list)
    for row in get_exact_rows("scoped WHERE chapter_id <> ''", data_dir):
        ingest_date = row.ingest_date.astimezone(UTC).date()
        for group in product(
            [row.state_code, "ALL"],
            [ingest_date - timedelta(ingest_date.weekday()), None],
        ):
            ids_by_group[group].append(row.chapter_id)

    actual = run_query("approx_distinct_chapters", data_dir).collect()
    assert Counter(
        (row.state_code, row.ingest_week) for row in actual
    ) == dict.fromkeys(ids_by_group, 1)
    for row in actual:
        ids = ids_by_group[row.state_code, row.ingest_week]
        assert row.row_count == len(ids)
        assert row.approx_chapters == pytest.approx(len(set(ids)), rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(data_dir):
    values = defaultdict(list)
    for row, axis in product(
        get_exact_rows("scoped", data_dir), ["longitude", "latitude"]
    ):
        value = getattr(row, axis)
        if value is not None and math.isfinite(value):
            values[row.state_code, axis].append(value)

    actual = run_query("approx_coordinate_quantiles", data_dir).collect()
    assert sorted((row[:2], row.pct) for row in actual) == sorted(
        product(values, PERCENTILES)
    )
    for row in actual:
        sorted_values = sorted(values[row.state_code, row.axis])
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        tolerance = 0.001 * len(sorted_values) + 1
        assert row.value_count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.pct * len(sorted_values) / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_include_all_frequent_ids_and_no_rare_ids(data_dir):
    rows = get_exact_rows("tagged WHERE chapter_id IS NOT NULL", data_dir)
    counts = Counter(row.chapter_id for row in rows)
    total = len(rows)
    heavy_hitters_df = run_query("approx_heavy_ids", data_dir)
    actual = collect_by_key(heavy_hitters_df, "chapter_id", "approx_rows", "total_rows")
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= set(
        actual
    )
    for key, (estimate, total_rows) in actual.items():
        assert total_rows == total and counts[key] >= 0.001 * total
        assert estimate == pytest.approx(counts[key], abs=0.001 * total)


def test_audit_sample_draws_five_percent_of_each_stratum(data_dir):
    chapters = {
        row.chapter_id: (row.run_id, row.state_code, row.dq_status)
        for row in get_exact_rows("latest", data_dir)
    }
    stratum_sizes = Counter(chapter[1:] for chapter in chapters.values())
    quotas = {
        (*stratum, size, math.ceil(size / 20))
        for stratum, size in stratum_sizes.items()
    }

    sample_df = run_query("audit_sample", data_dir)
    sampled_chapters = collect_by_key(
        sample_df, "chapter_id", "run_id", "state_code", "dq_status"
    )
    assert sampled_chapters.items() <= chapters.items()
    counts_by_stratum = collect_multiset(
        sample_df, "state_code", "dq_status", "stratum_size", "sample_size"
    )
    assert counts_by_stratum == {quota: quota[-1] for quota in quotas}
