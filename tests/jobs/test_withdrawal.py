"""Tests for run withdrawal: bronze scan counts and handling of edge-case rows."""

from __future__ import annotations

from dataclasses import replace

import pytest

from refinery import CHAPTERS
from refinery.chapters import SANITIZED_COORDINATE_RATIO_COLUMN, COORDINATE_RATIO_COLUMN
from refinery.operators import joins
from refinery.plans.gold import publish
from refinery.plans.ingest import append_raw
from refinery.plans.silver import rebuild_silver
from refinery.plans.withdrawal import find_suspect_runs, withdraw
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import (
    LOAD,
    SERVICE_URL,
    bronze,
    day,
    feature,
    create_dataframe,
    raw,
)
from tests.support.work import count_rows_read

NUM_VERSIONS = 500
UNLISTED = "made-up://service/unlisted"


def ingest_and_publish(product, *rows, spec=CHAPTERS):
    append_raw(bronze(*rows), product)
    rebuild_silver(product, LOAD, spec)
    publish(product, LOAD)


def runs(*day_offsets):
    return create_dataframe(
        "source_url string, run_id string",
        [(SERVICE_URL, f"run-{day_offset}") for day_offset in day_offsets],
    )


def make_existing_gold(*keys):
    rows = [(key, "Old", "Reno", "CA", -3.0, day(-9), "CA", "", "OK") for key in keys]
    return create_dataframe("chapter_gold", rows).withColumnRenamed(
        SANITIZED_COORDINATE_RATIO_COLUMN, COORDINATE_RATIO_COLUMN
    )


def services():
    return create_dataframe(
        "source_url string", [(SERVICE_URL,), (SERVICE_URL,), (None,)]
    )


def test_find_suspect_runs_scans_bronze_once(product):
    append_raw(bronze(*NUM_VERSIONS * [raw(feature())]), product)
    rows_read = count_rows_read(
        lambda: collect_multiset(find_suspect_runs(product.bronze.read(), services()))
    )
    assert NUM_VERSIONS <= rows_read < 2 * NUM_VERSIONS


def test_withdraw_scans_bronze_once(product):
    ingest_and_publish(
        product, *NUM_VERSIONS * [raw(feature())], raw(feature("phantom"), 7)
    )
    rows_read = count_rows_read(
        lambda: withdraw(product, runs(7), make_existing_gold(), LOAD)
    )
    assert NUM_VERSIONS <= rows_read < 2 * NUM_VERSIONS
    assert collect_by_key(product.view.read(), "chapter_id", "city") == {
        "CA-1": "Fresno"
    }


def test_run_from_unlisted_source_is_suspect_regardless_of_payload():
    bronze_df = bronze(
        raw(feature(), 0),
        raw(feature(state="OR"), 1),
        raw(None, 2, service=UNLISTED),
        raw(feature(state="TX"), 3, service=UNLISTED),
        raw(feature(), 4, service=None),
    )
    unlisted_runs = {(UNLISTED, "run-2"): 1, (UNLISTED, "run-3"): 1, (None, "run-4"): 1}
    assert collect_multiset(
        find_suspect_runs(bronze_df, services())
    ) == unlisted_runs | {(SERVICE_URL, "run-1"): 1}
    assert (
        collect_multiset(
            find_suspect_runs(bronze_df, services(), replace(CHAPTERS, scope=()))
        )
        == unlisted_runs
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_restores_or_deletes_only_chapters_in_newly_withdrawn_runs(
    product, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    ingest_and_publish(
        product, *(raw(feature(key)) for key in ("back", "hidden", "stale", "moved"))
    )
    invalid_rows = [
        raw(feature(key, x=None), 3) for key in ("stale", "moved", "relapses", None)
    ]
    wrong_city_payloads = [
        feature(key, city="Wrong")
        for key in ("back", "relapses", "old", "phantom", None, "")
    ]
    # The last payload is intentionally truncated JSON.
    edge_case_payloads = [
        feature("hidden", x=None),
        feature("moved", state="TX"),
        None,
        '{"attributes":',
    ]
    ingest_and_publish(
        product,
        *invalid_rows,
        *(
            raw(payload, 7)
            for payload in [
                *wrong_city_payloads,
                *wrong_city_payloads,
                *edge_case_payloads,
            ]
        ),
    )
    append_raw(
        bronze(raw(feature("late"), 9), (*raw(feature("undated"))[:2], None, None)),
        product,
    )

    expected_cities = dict.fromkeys(
        ["back", "hidden", "stale", "moved", "undated"], "Fresno"
    )
    expected_cities |= {"old": "Reno"}
    assert (
        withdraw(
            product,
            runs(7, 7),
            make_existing_gold("old", "stale", "moved", "back"),
            LOAD,
        )
        == 1
    )
    assert collect_by_key(
        product.view.read(), "chapter_id", "city"
    ) == expected_cities | {"late": "Fresno"}
    assert withdraw(product, runs(7, 9), make_existing_gold(), LOAD) == 1
    assert collect_by_key(product.view.read(), "chapter_id", "city") == expected_cities
    assert collect_multiset(product.withdrawn.read()) == collect_multiset(runs(7, 9))

    rows_after_withdrawal = collect_multiset(product.silver.read()), collect_multiset(
        product.quarantine.read()
    )
    rebuild_silver(product, LOAD)
    assert rows_after_withdrawal == (
        collect_multiset(product.silver.read()),
        collect_multiset(product.quarantine.read()),
    )


def test_withdrawing_all_runs_empties_tables_even_without_quality_rules(product):
    spec = replace(CHAPTERS, rules=list)
    ingest_and_publish(
        product, raw(feature()), raw(feature(None)), raw(feature("")), spec=spec
    )
    withdraw(product, runs(0), make_existing_gold(), LOAD, spec)
    for table in (product.silver, product.quarantine, product.view):
        assert table.read().isEmpty()
