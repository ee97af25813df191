"""Tests for table overwrites, appends and merges."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from refinery import Lakehouse, set_up
from refinery.operators.merge import DuplicateKeyError
from refinery.scratch import CHECKPOINT_SETTING, new_scratch_path
from refinery.sources.feature_files import read_feature_files, write_feature_files
from refinery.sources.lakehouse import scan_layer
from refinery.sources.merging import declare_sharded_table, merge_rows
from refinery.sources.tables import (
    IncompatibleTableError,
    append_history,
    declare_table,
    ensure_schema,
    publish_view,
    restore_snapshot,
    write_snapshot,
)
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import day, create_dataframe


def key_value_df(**values):
    return create_dataframe("key string, value int", values.items())


def read_as_dict(table):
    return collect_by_key(table.read(), "key", "value")


@pytest.fixture(params=["plain", "sharded"])
def table(request, product):
    """Return a table seeded with the keys ``a`` and ``b``."""
    if request.param == "sharded":
        declare_sharded_table(product.gold, key_value_df().schema, ["key"], shards=4)
    declare_table(product.gold, key_value_df().schema)
    merge_rows(key_value_df(a=1, b=1), product.gold, ["key"])
    return product.gold


def test_snapshot_overwrites_data_and_schema_even_when_empty(product):
    assert write_snapshot(key_value_df(a=1), product.silver) == 1
    assert write_snapshot(create_dataframe("other double", []), product.silver) == 0
    assert product.silver.read().dtypes == [("other", "double")]
    assert product.silver.read().isEmpty()


def test_failed_write_leaves_table_unchanged(table):
    failing_df = (
        key_value_df(c=1)
        .repartition(2)
        .withColumn("value", F.raise_error("key").cast("int"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_snapshot(failing_df, table)
    redeclared_table = replace(table, table_name="taken_up_again")
    declare_table(redeclared_table, key_value_df().schema)
    assert read_as_dict(table) == read_as_dict(redeclared_table) == {"a": 1, "b": 1}


def test_managed_table_with_same_name_is_not_overwritten(product):
    ensure_schema(product.silver)
    key_value_df(a=1).write.saveAsTable(product.silver.name)
    with pytest.raises(IncompatibleTableError):
        write_snapshot(key_value_df(b=2), product.silver)
    with pytest.raises(IncompatibleTableError):
        set_up(product, reset=True)
    assert read_as_dict(product.silver) == {"a": 1}


def test_view_reflects_merged_updates_inserts_and_deletes(product, table):
    publish_view(product.view, table, ["key", "value"])
    for _ in range(2):
        merge_rows(key_value_df(a=None, c=2), table, ["key"], deletes=key_value_df(b=0))
        assert read_as_dict(product.view) == {"a": None, "c": 2}
    merge_rows(key_value_df(), table, ["key"], deletes=key_value_df(a=0, c=0))
    assert read_as_dict(product.view) == {}


def test_merge_rejects_duplicate_source_keys(table):
    with pytest.raises(DuplicateKeyError):
        merge_rows(key_value_df(a=2).union(key_value_df(a=3)), table, ["key"])
    assert read_as_dict(table) == {"a": 1, "b": 1}


def test_merge_rewrites_only_affected_shards(product):
    declare_sharded_table(product.gold, key_value_df().schema, ["key"], shards=4)
    merge_rows(key_value_df(**{f"k{n}": n for n in range(40)}), product.gold, ["key"])
    original_files = set(product.gold.read().inputFiles())
    merge_rows(key_value_df(k0=-1), product.gold, ["key"])
    assert (
        len(original_files),
        len(original_files & set(product.gold.read().inputFiles())),
    ) == (4, 3)


def test_restores_earlier_snapshot(table, tmp_path):
    earlier_snapshot = table.snapshots()[-1]
    write_snapshot(key_value_df(z=9), table)
    assert restore_snapshot(table, earlier_snapshot) == 2
    merge_rows(key_value_df(b=2), table, ["key"])
    assert read_as_dict(table) == {"a": 1, "b": 2}
    with pytest.raises(ValueError, match="not a finished snapshot"):
        restore_snapshot(table, str(tmp_path))


def test_append_evolves_schema_without_rewriting_existing_files(product):
    bronze_table = product.bronze
    append_history(
        create_dataframe("key string, at timestamp", [("a", day(0.5))]),
        bronze_table,
        "at",
    )
    original_files = set(bronze_table.read().inputFiles())
    append_history(
        create_dataframe("extra int, at timestamp, KEY string", [(7, day(1), "b")]),
        bronze_table,
        "at",
    )
    append_history(
        create_dataframe("at timestamp, key string", [(day(0.5), "c")]),
        bronze_table,
        "at",
    )

    expected = {"a": (day(0.5), None), "b": (day(1), 7), "c": (day(0.5), None)}
    assert collect_by_key(bronze_table.read(), "key", "at", "extra") == expected
    assert original_files < set(bronze_table.read().inputFiles())
    redeclared_table = replace(bronze_table, table_name="taken_up_again")
    declare_table(
        redeclared_table, create_dataframe("key string, at timestamp", []).schema, "at"
    )
    assert collect_by_key(redeclared_table.read(), "key", "at", "extra") == expected


def test_setup_comments_every_column(spark, product):
    set_up(product)
    for table in (product.silver, product.gold):
        assert all(
            column.description for column in spark.catalog.listColumns(table.name)
        )


def test_table_lookup_is_case_insensitive(product):
    write_snapshot(key_value_df(a=1), product.silver)
    assert collect_multiset(scan_layer(product.lakehouse, "Silver", "CHAPTERS")) == {
        ("a", 1): 1
    }


@pytest.mark.parametrize("name", ["", "two words", "../up", "a`b", "chapters\n"])
def test_rejects_invalid_table_name(product, name):
    with pytest.raises(ValueError, match="ASCII"):
        product.lakehouse.product(name)


def test_lakehouse_path_supports_special_characters(spark, product, tmp_path):
    lakehouse = Lakehouse(
        spark, str(tmp_path / "it's a lake"), product.lakehouse.prefix
    )
    gold_table = lakehouse.product("chapters").gold
    write_snapshot(key_value_df(a=1), gold_table)
    merge_rows(key_value_df(b=2), gold_table, ["key"])
    assert read_as_dict(gold_table) == {"a": 1, "b": 2}


def test_scratch_paths_are_under_checkpoint_directory(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    schema = """chapter_id string, chapter_name string, city string, longitude double,
        latitude double, state_code string"""
    chapters = [
        ("007", 'The "Nórth"\n', "", -120.1, 1e-7, "CA"),
        (" ", "", None, 0.0, 90.0, "CA"),
    ]
    write_feature_files(
        create_dataframe(schema, [("old", "", "", 0.0, 0.0, "WA")]), str(tmp_path)
    )
    location = write_feature_files(create_dataframe(schema, chapters), str(tmp_path))
    assert collect_multiset(read_feature_files(spark, str(tmp_path))) == dict.fromkeys(
        chapters, 1
    )
    features = [
        json.loads(line)
        for (line,) in collect_multiset(spark.read.text(f"{location}/state_code=CA"))
    ]
    assert {
        "type": "Feature",
        "id": " ",
        "geometry": {"type": "Point", "coordinates": [0.0, 90.0]},
        "properties": {"chapter_name": "", "city": None},
    } in features
