"""Tests for changes to a published product: user-owned tables, withdrawals and migrations."""

from __future__ import annotations

from dataclasses import replace
from random import Random
from unittest.mock import Mock

import pytest

from refinery import refresh
from refinery.chapters import GOLD_COLUMNS, SILVER_COLUMNS, VIEW_COLUMNS
from refinery.operators import joins
from refinery.plans.compaction import compact
from refinery.plans.migration import add_points
from refinery.plans.silver import rebuild_silver
from refinery.plans.withdrawal import withdraw
from refinery.queries.trial import create_managed_product
from refinery.sources import folders, merging
from refinery.sources.lakehouse import GOLD
from refinery.sources.merging import merge_rows
from refinery.sources.tables import write_snapshot
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.hostile import write_tables
from tests.support.rows import (
    LOAD,
    SERVICE_URL,
    day,
    feature,
    create_dataframe,
    pages,
    raw,
    make_single_page_run,
)


def run(product, *page_rows, **options):
    return refresh(product.lakehouse, product.name, pages(*page_rows), LOAD, **options)


def key_value_df(**values):
    return create_dataframe("key string, value int", values.items())


def shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.fixture
def owned_table(product):
    table = replace(product.lakehouse, user_owned=True).product(product.name).gold
    write_snapshot(key_value_df(a=1), table)
    return table


def test_refresh_preserves_user_owned_table_metadata_and_views(spark, tmp_path):
    legacy_rows = [
        (key, "Old", "Reno", "CA", -3.0, day(-9), "CA", "", "OK")
        for key in ("CA-1", "gone")
    ]
    input_dir = write_tables(
        tmp_path, {"chapter_gold": legacy_rows, "chapter_bronze": [raw(feature())]}
    )
    product = create_managed_product(spark, str(input_dir))

    def get_gold_metadata():
        entry = product.gold.entry()
        return [
            entry[field]
            for field in ("columns", "comment", "table_properties", "location")
        ]

    metadata_before = get_gold_metadata()
    for expected_row_count in (1, 0):
        assert (
            run(product, make_single_page_run(7, feature("new"))).ingested.landed_rows
            == expected_row_count
        )
        ages_df = product.table(GOLD, "ages").read()
        assert collect_by_key(
            ages_df, "chapter_id", "legacy_loaddate", "lastloaddate"
        ) == {
            "CA-1": (day(-9), LOAD.at),
            "gone": (day(-9), day(-9)),
            "new": (None, LOAD.at),
        }
    assert get_gold_metadata() == metadata_before
    assert {table.entry()["type"] for table in product.tables().values()} == {"MANAGED"}
    assert tuple(product.silver.read().columns) == SILVER_COLUMNS
    assert tuple(product.view.read().columns) == VIEW_COLUMNS


def test_merge_recovers_interrupted_overwrite_of_user_owned_table(
    spark, owned_table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "leave_marker", Mock(side_effect=OSError))
        merge_rows(key_value_df(b=2), owned_table, ["key"])
    spark.sql(f"TRUNCATE TABLE {owned_table.name}")
    merge_rows(key_value_df(c=3), owned_table, ["key"])
    assert collect_by_key(owned_table.read(), "key", "value") == {
        "a": 1,
        "b": 2,
        "c": 3,
    }


def test_transactional_format_uses_native_merge(owned_table, monkeypatch):
    # Parquet stands in for a transactional format. Its error confirms that MERGE INTO was issued.
    monkeypatch.setattr(merging, "TRANSACTIONAL_FORMATS", ("parquet",))
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        merge_rows(key_value_df(b=2), owned_table, ["key"], deletes=key_value_df(a=0))


def test_withdrawn_run_remains_excluded_after_compaction(product):
    run(product, make_single_page_run(0, feature()))
    baseline_df = product.gold.read()
    run(product, make_single_page_run(7, feature(city="Wrong"), feature("phantom")))
    compact(product, day(9))
    bad_runs_df = create_dataframe(
        "source_url string, run_id string", [(SERVICE_URL, "run-7")]
    )

    assert withdraw(product, bad_runs_df, baseline_df, LOAD) == 1
    assert collect_by_key(product.view.read(), "chapter_id", "city") == {
        "CA-1": "Fresno"
    }
    snapshots = [table.snapshots() for table in product.tables().values()]
    assert withdraw(product, bad_runs_df, baseline_df, LOAD) == 0
    assert [table.snapshots() for table in product.tables().values()] == snapshots

    for day_offset, incremental in [(14, False), (21, True)]:
        run(
            product,
            make_single_page_run(day_offset, feature("new")),
            incremental=incremental,
        )
        cities = collect_by_key(product.view.read(), "chapter_id", "city")
        assert cities == {"CA-1": "Fresno", "new": "Fresno"}
    assert collect_multiset(product.bronze.read(), "run_id")[("run-7",)] == 2


def test_withdrawal_above_broadcast_threshold_does_not_shuffle_log(
    spark, product, monkeypatch
):
    # Use random notes so that compression cannot hide a shuffle of the payloads.
    rng = Random(1)
    note_bytes = 10_000
    num_versions = 400
    notes = (rng.randbytes(note_bytes // 2).hex() for _ in range(num_versions))
    run(product, make_single_page_run(0, *(feature(Note=note) for note in notes)))
    baseline_df = product.gold.read()
    run(product, make_single_page_run(7, feature(city="Wrong"), feature("phantom")))
    bad_runs_df = create_dataframe(
        "source_url string, run_id string", [(SERVICE_URL, "run-7")]
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)

    bytes_before = shuffle_write_bytes(spark)
    assert withdraw(product, bad_runs_df, baseline_df, LOAD) == 1
    rebuild_silver(product, LOAD)
    assert (
        0 < shuffle_write_bytes(spark) - bytes_before < num_versions * note_bytes / 10
    )
    for table in (product.silver, product.view):
        assert collect_by_key(table.read(), "chapter_id", "city") == {"CA-1": "Fresno"}


def test_added_coordinates_are_refreshed_and_excluded_from_view(product):
    run(product, make_single_page_run(0, feature()))
    view_rows_before = collect_multiset(product.view.read())
    assert [
        add_points(product, create_dataframe("chapter_registry", [])) for _ in range(2)
    ] == [True, False]
    assert collect_multiset(product.view.read()) == view_rows_before

    run(product, make_single_page_run(7, feature(x=-118.0)))
    assert collect_multiset(product.gold.read().drop(*GOLD_COLUMNS)) == {
        (-118.0, 40.0, "SILVER"): 1
    }
    assert tuple(product.view.read().columns) == VIEW_COLUMNS
