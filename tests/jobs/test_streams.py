"""Check that streaming results match their SQL definitions regardless of batching or restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from refinery import Load, set_up
from refinery.plans.compaction import compact
from refinery.plans.ingest import append_raw
from refinery.queries import streams
from refinery.sources import folders, merging
from refinery.sources.datasets import dataset_path, stream_dataset
from refinery.sources.lakehouse import BRONZE, SILVER
from refinery.sources.merging import merge_rows
from refinery.streaming import landing, layers, monitors
from tests.support.compare import (
    assert_matches_sql_definition,
    collect_multiset,
    collect_by_key,
    run_query,
)
from tests.support.rows import LOAD, bronze, day, feature, page, pages, raw

STREAMED_TABLES = ("api_pages", "chapter_bronze", "chapter_corrections")
NUM_BATCHES = 3


def write_input_batch(source_dir: Path, target_dir: Path, batch_index: int) -> None:
    """Write one batch of each streamed table's rows to the target directory."""
    for name in STREAMED_TABLES:
        table = pq.read_table(dataset_path(source_dir, name))
        table_dir = Path(dataset_path(target_dir, name))
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            table[batch_index::NUM_BATCHES], table_dir / f"{batch_index}.parquet"
        )


def list_commit_files(product) -> list[Path]:
    """Return the checkpoint commit files of the product's only stream, in batch order."""
    return sorted(Path(product.lakehouse.root).glob("checkpoints/*/*/commits/[0-9]"))


def delete_last_commit(product) -> None:
    """Delete the last commit file to simulate a crash between writing and committing a batch."""
    last_commit = list_commit_files(product)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "stream_ingest",
        "stream_silver",
        "stream_new_rejects",
        "stream_quality_windows",
        "stream_reject_fixes",
    ],
)
def test_restarts_and_replays_do_not_change_results(
    hostile_dir, tmp_path, product, monkeypatch, name
):
    monkeypatch.setattr(streams, "empty_product", lambda _: product)
    for batch_index in range(NUM_BATCHES):
        write_input_batch(hostile_dir, tmp_path, batch_index)
        if batch_index == NUM_BATCHES - 1:
            delete_last_commit(product)
        result_df = run_query(name, tmp_path)
    assert_matches_sql_definition(result_df, name, hostile_dir)


def test_backlog_is_processed_in_multiple_micro_batches(
    hostile_dir, tmp_path, product, monkeypatch
):
    monkeypatch.setattr(streams, "empty_product", lambda _: product)
    monkeypatch.setattr(folders, "BATCH_BYTES_PER_CORE", 1)
    for batch_index in range(NUM_BATCHES):
        write_input_batch(hostile_dir, tmp_path, batch_index)
    shutil.copy(dataset_path(hostile_dir, "chapter_gold"), tmp_path)
    assert_matches_sql_definition(
        run_query("stream_gold", tmp_path), "stream_gold", hostile_dir
    )
    assert len(list_commit_files(product)) == NUM_BATCHES


def test_gold_never_reverts_to_older_version(spark, tmp_path, product):
    def publish_and_collect(*rows):
        bronze(*rows).write.parquet(
            dataset_path(tmp_path, "chapter_bronze"), mode="append"
        )
        layers.stream_to_gold(
            stream_dataset(spark, tmp_path, "chapter_bronze"), product
        ).catch_up()
        return collect_by_key(product.view.read(), "chapter_id", "city", "lastloaddate")

    assert publish_and_collect(raw(feature(), on=5)) == {"CA-1": ("Fresno", day(5))}
    older_row = raw(feature(city="Bend"), on=1)
    invalid_row = raw(feature(x=None), on=9)
    assert publish_and_collect(older_row, invalid_row) == {"CA-1": ("Fresno", day(5))}
    delete_last_commit(product)
    assert publish_and_collect(raw(feature(city="Salem"), on=6)) == {
        "CA-1": ("Salem", day(6))
    }


def test_pages_stay_pending_only_while_their_run_can_still_complete(
    spark, tmp_path, product
):
    def ingest_and_get_pending_runs(*rows):
        pages(*rows).write.parquet(dataset_path(tmp_path, "api_pages"), mode="append")
        pages_stream = stream_dataset(spark, tmp_path, "api_pages")
        landing.stream_to_bronze(pages_stream, product, tidy_every=1).catch_up()
        return set(
            collect_multiset(
                product.table(BRONZE, landing.PENDING_PAGES_TABLE).read(), "run_id"
            )
        )

    assert ingest_and_get_pending_runs(
        page("slow", 2, [feature()]), page("failed", 0, "<html>")
    ) == {("slow",)}
    assert product.bronze.read().isEmpty()
    assert ingest_and_get_pending_runs(page("slow", 0, [feature(), feature()])) == set()
    assert collect_multiset(product.bronze.read(), "run_id") == {("slow",): 3}


def test_watermark_closes_old_windows(spark, tmp_path, product):
    for day_offset in (50, 0):
        bronze_df = bronze(raw(feature(), day_offset))
        bronze_df.write.parquet(dataset_path(tmp_path, "chapter_bronze"), mode="append")
        bronze_stream = stream_dataset(spark, tmp_path, "chapter_bronze")
        monitors.stream_weekly_quality(
            bronze_stream, product, lateness="10 days"
        ).catch_up()
    windows_df = product.table(SILVER, monitors.QUALITY_WINDOWS).read()
    assert collect_by_key(windows_df, "window_start", "row_count") == {
        day(n): 1 for n in range(44, 51)
    }


def append_and_stream_to_silver(product, *rows, load=LOAD):
    append_raw(bronze(*rows), product)
    layers.stream_to_silver(product.bronze.stream(), product, load).catch_up()


def read_chapter_ids(table):
    return {
        chapter_id for (chapter_id,) in collect_multiset(table.read(), "chapter_id")
    }


def test_silver_and_quarantine_are_disjoint_after_every_merge(product, monkeypatch):
    append_and_stream_to_silver(
        product, raw(feature("heals", x=None)), raw(feature("breaks"))
    )
    overlaps = []

    def merge_and_record_overlap(*args, **kwargs):
        merge_rows(*args, **kwargs)
        overlaps.append(
            read_chapter_ids(product.silver) & read_chapter_ids(product.quarantine)
        )

    monkeypatch.setattr(layers, "merge_rows", merge_and_record_overlap)
    append_and_stream_to_silver(
        product, raw(feature("heals"), 1), raw(feature("breaks", x=None), 1)
    )
    assert overlaps == [set()] * 3
    assert (read_chapter_ids(product.silver), read_chapter_ids(product.quarantine)) == (
        {"heals"},
        {"breaks"},
    )


def test_stream_rewrites_only_changed_shards_and_backfills_after_reset(
    product, monkeypatch
):
    def list_data_files():
        return {
            *product.silver.read().inputFiles(),
            *product.quarantine.read().inputFiles(),
        }

    monkeypatch.setattr(merging, "ROWS_PER_SHARD", 10)
    set_up(product)
    chapter_rows = (raw(feature(f"{n}"), 5) for n in range(200))
    append_and_stream_to_silver(product, raw(feature(x=None), 5), *chapter_rows)
    initial_files = list_data_files()
    assert len(initial_files) > 16
    older_rows = (raw(feature(f"{n}", city="Bend"), 1) for n in range(200))
    append_and_stream_to_silver(product, *older_rows, load=Load("later", day(200)))
    assert list_data_files() == initial_files
    append_and_stream_to_silver(product, raw(feature("7", city="Bend"), 6))
    assert len(initial_files - list_data_files()) == 1

    set_up(product, reset=True)
    append_and_stream_to_silver(product)
    assert len(read_chapter_ids(product.silver)) == 200


def test_compaction_does_not_affect_quality_window_counts(product):
    def stream_and_collect_window_counts():
        monitors.stream_weekly_quality(product.bronze.stream(), product).catch_up()
        windows_df = product.table(SILVER, monitors.QUALITY_WINDOWS).read()
        return collect_by_key(windows_df, "window_start", "row_count")

    append_raw(bronze(raw(feature(), 0), raw(feature(), 0.5)), product)
    assert stream_and_collect_window_counts() == {day(n): 2 for n in range(-6, 1)}
    append_raw(bronze(raw(feature(), 0.25)), product)
    compact(product, day(0.4))
    append_raw(bronze(raw(feature(), 0.75)), product)
    assert stream_and_collect_window_counts() == {day(n): 4 for n in range(-6, 1)}
