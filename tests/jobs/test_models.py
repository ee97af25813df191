"""Evaluate the models on held-out data."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.models.anomalies import flag_unusual_runs
from refinery.models.logistic import fit_logistic
from refinery.models.matcher import score_pairs
from refinery.models.regions import assign_regions
from refinery.models.risk import predict_reject_risk
from refinery.plans.refine import get_valid_chapters
from refinery.queries.models import RISK_CUTOFF
from refinery.queries.trial import CUTOFF, read_bronze
from refinery.sources.datasets import read_dataset
from tests.support.compare import collect_multiset, collect_by_key, run_query
from tests.support.rows import bronze, day, feature, create_dataframe, raw

POINTS_SCHEMA = "chapter_id string, longitude double, latitude double"


def area_under_roc(labels, scores):
    labels = np.array(labels, bool)
    scores = np.array(scores, float)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def within_cluster_sum_of_squares(points, cluster_labels):
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


@pytest.mark.parametrize("data_dir", ["sample", "hostile"], indirect=True)
def test_region_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    regions_df = run_query("chapter_regions", data_dir)
    silver_df = get_valid_chapters(read_bronze(spark, data_dir))
    assert collect_multiset(
        assign_regions(silver_df.repartition(7))
    ) == collect_multiset(regions_df)

    regions_pdf = (
        regions_df.join(silver_df.select("chapter_id", "state_code"), "chapter_id")
        .toArrow()
        .to_pandas()
    )
    points = regions_pdf[["longitude", "latitude"]]
    centroids = regions_pdf[["centre_longitude", "centre_latitude"]]
    sq_distances = ((points.to_numpy() - centroids.to_numpy()) ** 2).sum(axis=1)
    all_sq_distances = (
        (points.to_numpy()[:, None] - centroids.drop_duplicates().to_numpy()) ** 2
    ).sum(axis=2)
    assert set(regions_pdf.region_no) == set(range(12))
    assert sq_distances == pytest.approx(all_sq_distances.min(axis=1))
    assert (
        within_cluster_sum_of_squares(points, regions_pdf.region_no)
        >= 0.98 * sq_distances.sum()
    )
    assert (
        sq_distances.sum()
        <= within_cluster_sum_of_squares(points, regions_pdf.state_code) / 2
    )


@pytest.mark.parametrize("distinct", [1, 5, 30])
def test_nearby_points_use_as_many_regions_as_possible(distinct):
    nearby_points = [(str(n), -120.05 + n % distinct * 1e-4, 38.05) for n in range(60)]
    invalid_points = [
        ("far", 10.0, 50.0),
        ("none", None, None),
        ("nan", math.nan, 40.0),
    ]
    region_counts = collect_multiset(
        assign_regions(create_dataframe(POINTS_SCHEMA, nearby_points + invalid_points)),
        "region_no",
    )
    assert region_counts.total() == len(nearby_points)
    assert sorted(region_counts) == [
        (region_no,) for region_no in range(min(distinct, 12))
    ]


def test_risk_model_beats_constant_baseline_and_is_no_worse_than_last_status():
    rng, rows = Random(17), []
    for i in range(800):
        failure_rate = rng.choice([0.01, 0.01, 0.3])
        is_invalid = False
        for week in range(12):
            is_invalid = rng.random() < (0.7 if is_invalid else failure_rate)
            if rng.random() < 0.9:
                rows.append(
                    raw(feature(str(i), x=None if is_invalid else -120), on=7 * week)
                )

    predictions_pdf = (
        predict_reject_risk(bronze(*rows), day(70)).toArrow().to_pandas().dropna()
    )
    labels = predictions_pdf.later_quarantined.astype(float)
    assert ((predictions_pdf.risk - labels) ** 2).mean() < labels.var(ddof=0)
    assert area_under_roc(labels, predictions_pdf.risk) >= area_under_roc(
        labels, predictions_pdf.was_quarantined
    )


def test_risk_scores_ignore_rows_at_or_after_cutoff(spark, hostile_dir):
    risks = collect_by_key(
        run_query("quarantine_risk", hostile_dir), "chapter_id", "risk"
    )
    before_cutoff_df = read_bronze(spark, hostile_dir).where(
        F.col("ingest_date") < RISK_CUTOFF
    )
    assert risks and all(0 <= risk <= 1 for risk in risks.values())
    assert collect_by_key(
        predict_reject_risk(before_cutoff_df, RISK_CUTOFF), "chapter_id", "risk"
    ) == pytest.approx(risks)


def test_risk_model_reports_quarantine_status_before_and_after_cutoff():
    bronze_df = bronze(
        raw(feature("healed", x=None), on=60),
        raw(feature("healed"), on=69),
        raw(feature("healed", x=None), on=70),
        raw(feature("silent", x=None), on=0),
        raw(feature("silent"), on=84),
        raw(feature("new"), on=70),
        raw(feature(""), on=0),
    )
    actual = collect_by_key(
        predict_reject_risk(bronze_df, day(70)),
        "chapter_id",
        "was_quarantined",
        "later_quarantined",
    )
    assert actual == {"healed": (False, True), "silent": (True, None)}


def test_matcher_meets_auc_threshold_on_held_out_pairs(sample_dir):
    predictions_pdf = (
        run_query("duplicate_matcher", sample_dir).toArrow().to_pandas().dropna()
    )
    assert (
        area_under_roc(predictions_pdf.same_chapter, predictions_pdf.match_score)
        >= 0.85
    )


def test_matcher_learns_that_duplicates_match_on_both_name_and_location():
    rng, features, reviews = Random(23), [], []
    for i in range(300):
        name, other_name = ("".join(rng.choices("aeilmnorst", k=9)) for _ in range(2))
        chapter_a = {"name": f"{name} College", "x": rng.uniform(-124, -118)}
        is_duplicate, overrides = rng.choice(
            [
                (True, {"name": f"{name} Coll.", "x": chapter_a["x"] + 0.0003}),
                (False, {"name": f"{other_name} College"}),
                (False, {"x": chapter_a["x"] + 1}),
            ]
        )
        chapter_b = (
            chapter_a | overrides | {"city": rng.choice(["Fresno", "Unknown", None])}
        )
        features += [feature(f"a{i}", **chapter_a), feature(f"b{i}", **chapter_b)]
        reviews.append((i, f"a{i}", f"b{i}", is_duplicate, day(i)))

    silver_df = get_valid_chapters(bronze(*map(raw, features)))
    scored_pairs = score_pairs(
        silver_df, create_dataframe("duplicate_reviews", reviews), day(200)
    ).collect()
    assert sorted(pair.review_id for pair in scored_pairs) == list(range(200, 300))
    assert (
        sum((pair.match_score > 0.5) == pair.same_chapter for pair in scored_pairs)
        >= 95
    )


def test_match_scores_ignore_id_order_and_held_out_labels(spark, hostile_dir):
    scores = collect_by_key(
        run_query("duplicate_matcher", hostile_dir), "review_id", "match_score"
    )
    modified_reviews_df = read_dataset(
        spark, hostile_dir, "duplicate_reviews"
    ).withColumns(
        {
            "chapter_id_a": F.col("chapter_id_b"),
            "chapter_id_b": F.col("chapter_id_a"),
            "same_chapter": F.col("same_chapter") == (F.col("queued_at") < CUTOFF),
        }
    )
    rescored_df = score_pairs(
        get_valid_chapters(read_bronze(spark, hostile_dir)), modified_reviews_df, CUTOFF
    )
    assert scores and all(0 <= score <= 1 for score in scores.values())
    assert collect_by_key(rescored_df, "review_id", "match_score") == pytest.approx(
        scores
    )


def test_flags_each_anomaly_type_without_false_positives():
    rng = Random(19)

    def make_features(count=100, prefix="CA", **overrides):
        sampled_indices = (n for n in range(count) if rng.random() < 0.99)
        return [
            feature(f"{prefix}-{n}", **(overrides if n % 2 else {}))
            for n in sampled_indices
        ]

    last_runs = {
        "": make_features(),
        "rows_landed,churn": make_features(30),
        "churn": make_features(prefix="renamed"),
        "reject_rate": make_features(x=None),
        "warning_rate": make_features(city=None),
        "dropped_rate": make_features(state="NV"),
    }
    rows = [
        raw(payload, on=week, service=reasons)
        for reasons, last_run in last_runs.items()
        for week, run in enumerate([*(make_features() for _ in range(7)), last_run])
        for payload in run
    ]
    classified_runs = flag_unusual_runs(bronze(*rows)).collect()
    unusual_runs = {
        (*run[:2], run.reasons) for run in classified_runs if run.verdict == "UNUSUAL"
    }
    warmup_run_ids = {
        run.run_id for run in classified_runs if run.verdict == "LEARNING"
    }
    assert unusual_runs == {
        (reasons, "run-7", reasons) for reasons in last_runs if reasons
    }
    assert warmup_run_ids == {"run-0", "run-1", "run-2"}


def test_classifies_each_run_once_despite_dirty_data(spark, hostile_dir):
    counts_by_run = collect_multiset(
        read_bronze(spark, hostile_dir), "source_url", "run_id"
    )
    actual = collect_multiset(
        run_query("unusual_runs", hostile_dir), "source_url", "run_id", "rows_landed"
    )
    assert actual == {(*run, row_count): 1 for run, row_count in counts_by_run.items()}


@pytest.mark.parametrize(
    "name", ["chapter_regions", "quarantine_risk", "duplicate_matcher", "unusual_runs"]
)
def test_empty_input_returns_no_rows(empty_dir, name):
    assert run_query(name, empty_dir).isEmpty()


def test_fit_logistic_logs_non_convergence(caplog):
    train_df = create_dataframe(
        "x double, y boolean", [(n, n % 7 > n // 9) for n in range(50)]
    )
    fit_logistic(train_df, ["x"], "y")
    assert not caplog.messages
    fit_logistic(train_df, ["x"], "y", max_passes=1)
    assert caplog.messages == ["The model of y has not converged after 1 passes"]
