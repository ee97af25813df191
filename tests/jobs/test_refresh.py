"""Tests for batch refreshes of a data product: what each load writes and how restarts recover."""

from __future__ import annotations

import logging
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest

from refinery import CHAPTERS, Load, refresh, set_up
from refinery.chapters import BRONZE_COLUMNS, QUARANTINE_COLUMNS, VIEW_COLUMNS
from refinery.plans import compaction, incremental
from refinery.plans.ingest import FailedRunError, append_raw, ingest
from refinery.plans.layout import register_product
from refinery.plans.silver import rebuild_silver
from refinery.sources.datasets import read_dataset
from tests.support.compare import collect_multiset, collect_by_key, run_query
from tests.support.hostile import write_tables
from tests.support.rows import (
    LOAD,
    bronze,
    day,
    feature,
    page,
    pages,
    raw,
    make_single_page_run,
)

# Between the two runs, one chapter becomes invalid, one is fixed, one changes city and one is
# removed from the source.
FIRST = make_single_page_run(
    0, feature("breaks"), feature("heals", x=None), feature("moves"), feature("goes")
)
SECOND_RUN = make_single_page_run(
    7, feature("breaks", y=91), feature("heals", y=0), feature("moves", city="")
)
LATER = Load("load-2", day(200))


def run(product, *page_rows, load=LOAD, **options):
    return refresh(product.lakehouse, product.name, pages(*page_rows), load, **options)


def ids(table):
    return sorted(
        chapter_id
        for (chapter_id,) in collect_multiset(table.read(), "chapter_id").elements()
    )


def local(location):
    return Path(location.removeprefix("file:"))


def in_new_catalog(product):
    """Return the product with the same storage paths under new catalog names.

    This simulates a new session without a persistent catalog.
    """
    lakehouse = product.lakehouse
    return replace(lakehouse, prefix=f"{lakehouse.prefix}again_").product(product.name)


def test_consecutive_refreshes_propagate_changes_through_layers(product):
    run(product, FIRST)
    report = run(product, SECOND_RUN, load=LATER)

    assert (report.ingested.landed_rows, report.view_rows) == (3, 4)
    assert report.quality.by_status == [("OK", 2), ("QUARANTINED", 1), ("WARNING", 1)]
    assert ids(product.silver) == ["goes", "heals", "moves"]
    assert ids(product.quarantine) == ["breaks"]
    view_df = product.view.read()
    assert tuple(view_df.columns) == VIEW_COLUMNS
    assert collect_by_key(
        view_df, "chapter_id", "city", "`longitude/latitude`", "lastloaddate"
    ) == {
        "breaks": ("Fresno", -3.0, LOAD.at),
        "heals": ("Fresno", None, LATER.at),
        "moves": ("", -3.0, LATER.at),
        "goes": ("Fresno", -3.0, LATER.at),
    }


def test_failed_stage_blocks_downstream_stages_and_new_session_resumes(product):
    set_up(product)
    with pytest.raises(ZeroDivisionError):
        run(
            product,
            FIRST,
            spec=replace(CHAPTERS, rules=Mock(side_effect=ZeroDivisionError)),
        )
    assert (product.bronze.read().count(), ids(product.silver), ids(product.gold)) == (
        4,
        [],
        [],
    )

    restarted_product = in_new_catalog(product)
    report = run(restarted_product, FIRST)
    assert (report.ingested.landed_rows, restarted_product.bronze.read().count()) == (
        0,
        4,
    )
    assert ids(restarted_product.view) == ["breaks", "goes", "moves"]


def test_failed_run_blocks_other_runs_only_in_all_or_nothing_mode(product):
    pages_df = pages(FIRST, page("broken", 0, None, status=None))
    with pytest.raises(FailedRunError, match="NO_RESPONSE"):
        ingest(pages_df, product, all_or_nothing=True)
    assert product.bronze.read().isEmpty()
    report = ingest(pages_df, product)
    assert report.landed_rows == 4
    assert collect_by_key(report.failed_runs.rows, "run_id", "outcome") == {
        "broken": "FAILED"
    }


def test_small_append_writes_one_file_per_ingest_timestamp(product):
    bronze_df = bronze(*(raw(feature(str(i)), on=i % 3) for i in range(60)))
    assert append_raw(bronze_df.repartition(5), product) == 60
    assert len(product.bronze.read().inputFiles()) == 3


def test_load_without_rejects_clears_quarantine_unless_keep_old_rejects_is_set(product):
    run(product, FIRST, stop_after="silver")
    ingest(pages(make_single_page_run(7, feature("heals"))), product)
    rebuild_silver(product, LATER, keep_old_rejects=True)
    assert ids(product.quarantine) == ["heals"]
    rebuild_silver(product, LATER)
    assert ids(product.quarantine) == []


def test_incremental_loads_match_full_rebuild_with_late_arriving_run(product):
    late_run = make_single_page_run(
        3, feature("breaks", city="Too old"), feature("goes", city="Bend")
    )
    for page_row in (FIRST, SECOND_RUN, late_run):
        run(product, page_row, incremental=True, stop_after="silver")
    incremental_rows = collect_multiset(product.silver.read()), collect_multiset(
        product.quarantine.read(), *QUARANTINE_COLUMNS
    )
    rebuild_silver(product, LOAD)
    assert incremental_rows == (
        collect_multiset(product.silver.read()),
        collect_multiset(product.quarantine.read()),
    )


def test_incremental_load_includes_rows_with_same_or_earlier_timestamp(product):
    for name, day_offset in [("A", 5), ("B", 5), ("C", 9), ("D", 1)]:
        append_raw(
            bronze(
                raw(feature(name), day_offset, name),
                raw(feature(city=name), day_offset, name),
            ),
            product,
        )
        if name != "B":
            incremental.load_increment(product, LOAD)
    assert ids(product.silver) == ["A", "B", "C", "CA-1", "D"]
    incremental_rows = collect_multiset(product.silver.read())
    rebuild_silver(product, LOAD)
    assert incremental_rows == collect_multiset(product.silver.read())


def test_incremental_load_recovers_from_failure_between_table_merges(
    product, monkeypatch
):
    run(product, FIRST, incremental=True, stop_after="silver")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        failing_merge = Mock(
            wraps=incremental.merge_rows, side_effect=[DEFAULT, OSError]
        )
        patch.setattr(incremental, "merge_rows", failing_merge)
        run(product, SECOND_RUN, incremental=True)
    incremental.load_increment(product, LOAD)
    assert ids(product.silver) == ["goes", "heals", "moves"]
    assert ids(product.quarantine) == ["breaks"]


def test_incremental_refresh_skips_processed_bronze_files(product):
    run(product, FIRST, incremental=True, stop_after="silver")
    # Corrupt the already processed files so that any attempt to read them fails.
    for file in local(product.bronze.folder).rglob("*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    report = run(product, FIRST, SECOND_RUN, incremental=True)
    assert (report.ingested.landed_rows, ids(product.view)) == (
        3,
        ["goes", "heals", "moves"],
    )


def test_appended_run_missing_from_ledger_is_not_reingested(product):
    ingest(pages(FIRST), product)
    append_raw(bronze(raw(feature(), on=7)), product)
    assert ingest(pages(FIRST, SECOND_RUN), product).landed_rows == 0


def test_incremental_load_parses_only_new_rows(product, monkeypatch):
    ingest(
        pages(
            *(make_single_page_run(day_offset, feature()) for day_offset in range(5))
        ),
        product,
    )
    incremental.load_increment(product, LOAD, before=day(4))
    refine_spy = Mock(wraps=incremental.refine)
    monkeypatch.setattr(incremental, "refine", refine_spy)
    incremental.load_increment(product, LOAD)
    assert collect_multiset(refine_spy.call_args.args[0], "run_id") == {("run-4",): 1}

    snapshots = product.silver.snapshots()
    assert incremental.load_increment(product, LATER) is None
    assert product.silver.snapshots() == snapshots


def test_interrupted_compaction_preserves_all_rows(
    spark, product, hostile_dir, monkeypatch
):
    bronze_df = read_dataset(spark, hostile_dir, "chapter_bronze")
    append_raw(bronze_df, product)
    report = rebuild_silver(product, LOAD)
    expected_rows = collect_multiset(product.silver.read()), collect_multiset(
        product.quarantine.read()
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(compaction, "rewrite_log", Mock(side_effect=OSError))
        compaction.compact(product, day(40))
    archived_count = sum(
        compaction.compact(product, cutoff)[1] for cutoff in (day(40), day(70))
    )

    assert product.archive.read().count() == archived_count > 0
    assert collect_multiset(product.bronze.read()) + collect_multiset(
        product.archive.read(), *BRONZE_COLUMNS
    ) == collect_multiset(bronze_df)
    assert rebuild_silver(product, LOAD) == report
    assert (
        collect_multiset(product.silver.read()),
        collect_multiset(product.quarantine.read()),
    ) == expected_rows


def test_archived_run_is_not_reingested(product):
    pages_df = pages(
        make_single_page_run(0, feature()), make_single_page_run(7, feature())
    )
    ingest(pages_df, product)
    assert compaction.compact(product, day(7)) == (1, 1)
    assert ingest(pages_df, register_product(in_new_catalog(product))).landed_rows == 0


def test_compaction_preserves_all_rows_after_snapshot_expiration(product):
    rows = [raw(feature(), day_offset) for day_offset in range(6)]
    for start in (0, 3):
        append_raw(bronze(*rows[start : start + 3]), product)
        compaction.compact(product, day(9))
        for old_snapshot in product.bronze.snapshots()[:-1]:
            shutil.rmtree(local(old_snapshot))
    retained_rows = collect_multiset(product.bronze.read()) + collect_multiset(
        product.archive.read(), *BRONZE_COLUMNS
    )
    assert retained_rows == collect_multiset(bronze(*rows))


def test_load_reports_status_counts_and_volume_checks(product, tmp_path, caplog):
    rows = [raw(feature("ok", state="OR")), raw(feature("warned", state="OR", city=""))]
    rows += [raw(feature("rejected", x=None))]
    append_raw(bronze(*rows), product)
    with caplog.at_level(logging.INFO, "refinery"):
        report = rebuild_silver(product, LOAD)
        run_query("quality_summary", write_tables(tmp_path, {"chapter_bronze": rows}))

    missing_state_message = "FAIL — CA missing when historically present"
    assert [tuple(volume) for volume in report.volumes] == [
        ("CA", 0, missing_state_message),
        ("OR", 2, "OK (2 rows)"),
        ("WA", 0, "OK (zero is acceptable)"),
    ]
    assert [(record.levelname, record.message) for record in caplog.records] == 2 * [
        ("INFO", "chapters: 3 rows in, 1 quarantined, 1 warned, 1 OK"),
        ("INFO", "chapters: 1 rows with status OK"),
        ("INFO", "chapters: 1 rows with status QUARANTINED"),
        ("INFO", "chapters: 1 rows with status WARNING"),
        ("WARNING", f"chapters: CA has 0 passing rows: {missing_state_message}"),
        ("INFO", "chapters: OR has 2 passing rows: OK (2 rows)"),
        ("INFO", "chapters: WA has 0 passing rows: OK (zero is acceptable)"),
    ]
