"""Check that a restarted refresh skips completed work and never resumes from stale tables."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest

from refinery import CHAPTERS, refresh, set_up
from refinery.operators.quality import rule_not_placeholder
from refinery.plans import ingest
from refinery.plans.silver import rebuild_silver
from refinery.sources.tables import write_snapshot
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import (
    LOAD,
    SERVICE_URL,
    bronze,
    day,
    feature,
    create_dataframe,
    page,
    pages,
    raw,
    make_single_page_run,
)
from tests.support.work import count_rows_read

# Synthetic features: a duplicate pair, an invalid record, two with missing IDs, and a null.
EDGE_CASE_RUN = make_single_page_run(
    0, feature(), feature(), feature("bad", x=None), feature(None), feature(""), None
)


def spec_with_city_rule(city):
    rules = [rule_not_placeholder("city", [city], "DOUBTFUL_CITY")]
    return replace(CHAPTERS, rules=lambda: [*CHAPTERS.rules(), *rules])


def run(product, load=LOAD, spec=None, **options):
    spec = spec or spec_with_city_rule("Bend")
    return refresh(
        product.lakehouse, product.name, pages(EDGE_CASE_RUN), load, spec, **options
    )


def collect_silver_and_quarantine(product):
    return collect_multiset(product.silver.read()), collect_multiset(
        product.quarantine.read()
    )


@pytest.mark.parametrize("new_catalog", [False, True])
def test_restart_after_silver_does_not_rescan_bronze(product, new_catalog):
    num_versions = 500
    ingest.append_raw(bronze(*num_versions * [raw(feature("old"), on=-7)]), product)
    initial_report = run(product, stop_after="silver")
    expected_rows = collect_silver_and_quarantine(product)
    if new_catalog:
        lakehouse = replace(
            product.lakehouse, prefix=f"{product.lakehouse.prefix}again_"
        )
        product = lakehouse.product(product.name)

    reports = []
    assert count_rows_read(lambda: reports.append(run(product))) < num_versions
    assert (reports[0].quality, reports[0].view_rows) == (initial_report.quality, 2)
    assert collect_silver_and_quarantine(product) == expected_rows
    assert collect_by_key(product.view.read(), "chapter_id", "city") == {
        "CA-1": "Fresno",
        "old": "Fresno",
    }


@pytest.mark.parametrize(
    "changed",
    [
        "load id",
        "load time",
        "scope",
        "rule",
        "log",
        "withdrawn",
        "silver",
        "quarantine",
    ],
)
def test_restart_rebuilds_silver_after_any_change(product, changed):
    run(product, stop_after="silver")
    load, spec = LOAD, spec_with_city_rule("Bend")
    match changed:
        case "load id":
            load = replace(load, run_id="load-2")
        case "load time":
            load = replace(load, at=day(200))
        case "scope":
            spec = replace(spec, scope=("OR",))
        case "rule":
            spec = spec_with_city_rule("Fresno")
        case "log":
            ingest.append_raw(bronze(raw(feature("late"), run_id="other")), product)
        case "withdrawn":
            withdrawn_runs_df = create_dataframe(
                "source_url string, run_id string", [(SERVICE_URL, "run-0")]
            )
            write_snapshot(withdrawn_runs_df, product.withdrawn)
        case "silver":
            set_up(product, reset=True)
        case "quarantine":
            product.quarantine.read().write.insertInto(product.quarantine.name)
    stale_rows = collect_silver_and_quarantine(product)

    report = run(product, load, spec, stop_after="silver")
    rows_after_restart = collect_silver_and_quarantine(product)
    assert report.quality == rebuild_silver(product, load, spec)
    assert rows_after_restart == collect_silver_and_quarantine(product) != stale_rows


def test_empty_run_does_not_trigger_append(product, monkeypatch):
    run_with_empty_last_page = [
        page("long", 0, [feature(), feature()]),
        page("long", 2, []),
    ]
    pages_df = pages(
        make_single_page_run(0),
        make_single_page_run(0),
        *run_with_empty_last_page,
        page("late start", 2, []),
    )
    append_spy = Mock(wraps=ingest.append_raw)
    monkeypatch.setattr(ingest, "append_raw", append_spy)
    for expected_count in (2, 0):
        report = ingest.ingest(pages_df, product)
        assert report.landed_rows == expected_count
        assert collect_by_key(report.failed_runs.rows, "run_id", "outcome") == {
            "late start": "GAP"
        }
    assert append_spy.call_count == 1
