"""Test the physical plan properties that queries need to scale to a large bronze table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refinery.operators import joins
from refinery.plans.ingest import ingest
from refinery.scratch import materialize
from tests.support.compare import run_query
from tests.support.rows import day, feature, pages, make_single_page_run


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flatten_payloads", 0),
        ("quality_tags", 0),
        ("keyless_rejects", 0),
        ("check_pages", 1),
        ("latest_versions", 1),
        ("current_product", 1),
        ("locate_in_states", 1),
        ("row_fates", 2),
        ("silver_as_of", 2),
    ],
)
def test_single_scan_expected_shuffles_no_python_or_joins(
    plan_of, hostile_dir, name, shuffles
):
    plan = plan_of(run_query(name, hostile_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "Python" not in plan and "Join" not in plan


def test_latest_versions_uses_partial_aggregation_before_shuffle(plan_of, hostile_dir):
    plan = plan_of(run_query("latest_versions", hostile_dir))
    assert "partial_max" in plan.partition("Exchange")[2] and "Window" not in plan


def test_service_freshness_prunes_payload_column(plan_of, hostile_dir):
    assert "raw_payload" not in plan_of(run_query("service_freshness", hostile_dir))


def test_ingest_date_filter_prunes_bronze_partitions(plan_of, product):
    ingest(pages(make_single_page_run(0, feature())), product)
    plan = plan_of(product.bronze.read().where(F.col("ingest_date") > day(0)))
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, monkeypatch):
    facts_df = spark.range(100)
    lookup = materialize(spark.range(10))
    assert "SortMergeJoin" not in plan_of(joins.lookup_join(facts_df, lookup, ["id"]))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", lookup.byte_count - 1)
    assert "SortMergeJoin" in plan_of(joins.lookup_join(facts_df, lookup, ["id"]))
