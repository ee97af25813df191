"""Tests for the CLI, from product setup through maintenance."""

from __future__ import annotations

import pytest

from refinery.cli import main
from refinery.queries import get_registered_queries
from refinery.sources.datasets import dataset_path
from refinery.sources.feature_files import read_feature_files
from tests.support.compare import assert_matches_sql_definition, collect_by_key
from tests.support.rows import (
    day,
    feature,
    create_dataframe,
    pages,
    make_single_page_run,
)


@pytest.fixture
def command(product, capsys):
    """A function that runs a CLI command against the product and returns its stdout."""

    def run(*args):
        lakehouse = product.lakehouse
        main([*map(str, args), "--root", lakehouse.root, "--prefix", lakehouse.prefix])
        return capsys.readouterr().out

    return run


def save_rows(df, location):
    df.write.parquet(str(location), mode="append")
    return location


def cities_by_chapter(df):
    return collect_by_key(df, "chapter_id", "city")


def test_setup_refresh_and_maintenance_commands(spark, product, command, tmp_path):
    command("setup")
    for day_offset, city in [(0, "Fresno"), (7, "Bend")]:
        pages_path = save_rows(
            pages(make_single_page_run(day_offset, feature(city=city))),
            tmp_path / "pages",
        )
        assert "Landed 1 rows; 0 runs failed" in command(
            "refresh", "--pages", pages_path
        )
    assert cities_by_chapter(product.view.read()) == {"CA-1": "Bend"}

    command(
        "restore", "--snapshot", command("status").split("Superseded: ")[-1].strip()
    )
    assert cities_by_chapter(product.view.read()) == {"CA-1": "Fresno"}
    assert "Archived 1 rows; 1 stay live" in command(
        "compact", "--before", "2026-02-01"
    )
    command("backfill")
    assert cities_by_chapter(product.view.read()) == {"CA-1": "Bend"}
    command("export", "--to", tmp_path / "export")
    assert cities_by_chapter(read_feature_files(spark, str(tmp_path / "export"))) == {
        "CA-1": "Bend"
    }


def test_withdraws_run_after_add_points_migration(product, command, tmp_path):
    pages_path = save_rows(
        pages(make_single_page_run(0, feature(), feature("new"))), tmp_path / "pages"
    )
    command("refresh", "--pages", pages_path)
    baseline_df = (
        product.gold.read().where("chapter_id = 'CA-1'").replace("Fresno", "Bend")
    )
    baseline_path = save_rows(baseline_df, tmp_path / "baseline")
    registry_path = save_rows(
        create_dataframe("chapter_registry", []), tmp_path / "registry"
    )
    assert "now has coordinates" in command("add-points", "--registry", registry_path)

    runs_path = save_rows(product.bronze.read(), tmp_path / "runs")
    assert "Withdrew 1 runs" in command(
        "withdraw", "--runs", runs_path, "--baseline", baseline_path
    )
    assert collect_by_key(
        product.gold.read(), "chapter_id", "city", "point_source"
    ) == {"CA-1": ("Bend", "NONE")}


def test_refresh_loads_states_and_rules_from_tables(product, command, tmp_path):
    nevada_features = [
        feature("kept", state="Nevada"),
        feature("banned", state="NV", city="Reno"),
    ]
    states_df = create_dataframe("state_settings", [("NV", ["Nevada"], True, None)])
    rules_df = create_dataframe(
        "quality_rules", [(1, "FAIL", "city", "banned", None, None, ["reno"], "CITY")]
    )
    command(
        "refresh",
        *(
            "--pages",
            save_rows(
                pages(make_single_page_run(0, feature(), *nevada_features)),
                tmp_path / "pages",
            ),
        ),
        *("--states", save_rows(states_df, tmp_path / "states")),
        *("--rules", save_rows(rules_df, tmp_path / "rules")),
    )
    assert cities_by_chapter(product.view.read()) == {"kept": "Fresno"}
    assert cities_by_chapter(product.quarantine.read()) == {"banned": "Reno"}


def test_streams_pages_through_bronze_silver_and_gold(product, command, tmp_path):
    for day_offset, city in [(0, "Fresno"), (7, "Bend")]:
        save_rows(
            pages(make_single_page_run(day_offset, feature(city=city))),
            dataset_path(tmp_path, "api_pages"),
        )
        for job in ("bronze", "silver", "gold"):
            command("stream", job, "--data", tmp_path)
        assert (
            cities_by_chapter(product.silver.read())
            == cities_by_chapter(product.view.read())
            == {"CA-1": city}
        )
    assert collect_by_key(product.view.read(), "chapter_id", "lastloaddate") == {
        "CA-1": day(7)
    }


def test_query_writes_all_result_rows(spark, hostile_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["query", "quality_tags", "--data", str(hostile_dir), "--output", output_path])
    assert_matches_sql_definition(
        spark.read.parquet(output_path), "quality_tags", hostile_dir
    )


def test_lists_all_registered_queries(capsys):
    main(["queries"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_registered_queries())
