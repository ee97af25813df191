"""Check that a refresh does not rescan a table for information already known from writing it."""

from __future__ import annotations

from dataclasses import replace

import pytest

from refinery import refresh
from refinery.chapters import GOLD_COLUMNS, KEY
from refinery.plans.gold import publish
from refinery.plans.ingest import append_raw, ingest_runs, find_pending_runs
from refinery.plans.layout import build_schema
from refinery.plans.ledger import sync_ledger, list_log_files
from refinery.sources.merging import declare_sharded_table
from refinery.sources.pages import check_pages
from refinery.sources.tables import write_snapshot
from tests.support.compare import collect_multiset
from tests.support.rows import (
    LOAD,
    bronze,
    feature,
    create_dataframe,
    pages,
    raw,
    make_single_page_run,
)
from tests.support.work import count_rows_read

LARGE_COUNT = 500


def run(product, *page_rows, **options):
    return refresh(product.lakehouse, product.name, pages(*page_rows), LOAD, **options)


def test_append_updates_ledger_without_scanning_it(product):
    append_raw(
        bronze(*(raw(feature(), run_id=str(i)) for i in range(LARGE_COUNT))), product
    )
    pages_df = pages(
        make_single_page_run(0, feature()),
        *2 * [make_single_page_run(7, feature(None), None)],
    )
    pending_runs = find_pending_runs(check_pages(pages_df), product)
    assert (
        count_rows_read(lambda: ingest_runs(pages_df, pending_runs, product))
        < LARGE_COUNT
    )

    ledger_df = sync_ledger(product, list_log_files(product))
    ingested_runs_df = product.bronze.read().select("run_id", "ingest_date").distinct()
    assert collect_multiset(ledger_df, "run_id", "ingest_date") == collect_multiset(
        ingested_runs_df
    )
    assert {name for (name,) in collect_multiset(ledger_df, "file")} == list_log_files(
        product
    )


def test_publish_scans_gold_once(product):
    run(
        product, make_single_page_run(0, *(feature(str(i)) for i in range(LARGE_COUNT)))
    )
    write_snapshot(product.silver.read().limit(1), product.silver)
    assert (
        LARGE_COUNT <= count_rows_read(lambda: publish(product, LOAD)) < 2 * LARGE_COUNT
    )


@pytest.mark.parametrize("kind", ["plain", "sharded", "user-owned"])
def test_reported_row_count_matches_view(product, kind):
    product = replace(product.lakehouse, user_owned=kind == "user-owned").product(
        product.name
    )
    if kind == "sharded":
        declare_sharded_table(product.gold, build_schema(GOLD_COLUMNS), [KEY])
    assert run(product).view_rows == product.view.read().count() == 0

    page_row = make_single_page_run(
        0, *map(feature, ["twice", "twice", "once", "retired", None, ""])
    )
    retired_df = create_dataframe("chapter_id string", [("retired",), (None,)])
    assert (
        run(product, page_row, retired=retired_df).view_rows
        == product.view.read().count()
        == 2
    )
