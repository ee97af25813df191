"""Tests for the toxicity classifier chain and the quality model, evaluated on held-out data.

The abusive and spam texts generated here are synthetic test data.
"""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import queries
from refinery.llm.quality import (
    Bags,
    ForwardPass,
    extract_passage_features,
    fit_quality,
    initial_weights,
    score_quality,
)
from refinery.llm.toxicity import select_candidate_terms, fit_chain, score_toxicity
from refinery.llm.training import SampleSize, sample_labelled_documents
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import create_dataframe

EDGE_CASE_ROWS = [
    (None, None),
    (1, ""),
    (2, " \n"),
    *[(3, "twice")] * 2,
    (4, "long text " * 150_000),
]


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    large_sample_dir = str(sample_dir.with_name("sf0.1"))
    docs_df, labels_df = (
        queries.read_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    chain = fit_chain(docs_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = labels_df.where("doc_id % 4 = 0 AND quality = 1").selectExpr(
        "doc_id", "toxic AS label"
    )
    confusion = collect_multiset(
        score_toxicity(docs_df.join(held_out_df, "doc_id"), chain), "label", "toxic"
    )
    assert confusion[1, True] > 0.95 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] < 0.01 * confusion[0, False]


def test_chain_uses_earlier_categories_and_scores_full_text():
    rng = Random(0)
    flags = [(rng.random() < 0.2, rng.random() < 0.2) for _ in range(300)]
    texts = [
        random_text(rng, 30) + " grobnik" * rude + " zorch" * menacing
        for rude, menacing in flags
    ]
    label_rows = [
        (n, int(rude), int(menacing) if n % 9 else None, int(rude or menacing))
        for n, (rude, menacing) in enumerate(flags)
    ]
    labels_df = create_dataframe(
        "doc_id long, rude int, menacing int, toxic int", label_rows
    )
    chain = fit_chain(
        documents(enumerate(texts)), labels_df, labels_df.columns[1:], cue_words={}
    )
    assert (chain.links[-1].earlier_weights > 0).all()

    long_text = random_text(rng, 100_000)
    scored_df = score_toxicity(
        documents([(0, long_text), (1, f"{long_text} ZORCH!"), (2, "“Grobnik”")]), chain
    )
    predictions_df = scored_df.selectExpr(
        "doc_id", "toxic", "category_scores.rude", "category_scores.menacing"
    )
    actual = {
        doc_id: (toxic, round(rude), round(menacing))
        for doc_id, toxic, rude, menacing in collect_multiset(predictions_df)
    }
    assert actual == {0: (False, 0, 0), 1: (True, 0, 1), 2: (True, 1, 0)}


def test_term_selection_excludes_held_out_fold():
    benign_rows = [(fold, b"plain", [0.0]) for fold in (0, 0, 1, 1)]
    toxic_rows = [(0, b"plain zorch", [1.0])] * 2 + [(1, b"plain grob nik", [1.0])] * 2
    sample_df = create_dataframe(
        "fold int, text binary, targets array<double>", benign_rows + toxic_rows
    )
    without_fold_0, without_fold_1, all_terms = map(
        set, select_candidate_terms(sample_df, folds=2)
    )
    assert (len(without_fold_0), len(without_fold_1), len(all_terms)) == (2, 1, 3)
    assert without_fold_0 | without_fold_1 == all_terms


def test_edge_case_rows_default_to_non_toxic_and_neutral_quality_without_labels():
    docs_df = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    labels_df = with_conflicting_columns(
        create_dataframe("doc_id long, label int", [(1, None), (None, 1), (99, 1)])
    )
    chain = fit_chain(docs_df, labels_df, ["label"])
    model = fit_quality(docs_df, labels_df, "label")
    scored_df = score_quality(score_toxicity(docs_df, chain), model)
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMNS) - {
        "toxic",
        "score",
    }
    assert collect_multiset(scored_df, "toxic", "score") == {
        (False, 0.5): len(EDGE_CASE_ROWS)
    }
    assert score_quality(score_toxicity(documents([]), chain), model).isEmpty()


def test_trains_on_edge_case_rows():
    docs_df = documents(EDGE_CASE_ROWS)
    labels_df = create_dataframe(
        "doc_id long, label int", [(1, 0), (2, 0), (3, 1), (3, 1), (4, 0)]
    )
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, labels_df, "label", steps=20)
    )
    scored_df = score_toxicity(scored_df, fit_chain(docs_df, labels_df, ["label"]))
    assert collect_multiset(
        scored_df.select(
            "doc_id", F.col("score") > 0.5, F.col("toxicity").between(0, 1)
        )
    ) == {
        (None, False, True): 1,
        (1, False, True): 1,
        (2, False, True): 1,
        (3, True, True): 2,
        (4, False, True): 1,
    }


def test_sampling_respects_both_size_limits():
    docs_df = documents((n, "x" * (10 if n else 1000)) for n in range(50))
    labels_df = create_dataframe(
        "doc_id long, label int", ((n, n % 2) for n in range(90))
    )
    for size, expected in [(SampleSize(20, 10**6), 20), (SampleSize(50, 75), 7)]:
        assert (
            sample_labelled_documents(docs_df, labels_df, ["label"], size).rows.count()
            == expected
        )


def test_predicts_quality_for_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, str(sample_dir), "labels")
    scored_df = (
        queries.quality_scores(spark, str(sample_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = collect_multiset(scored_df, "quality", "predicted")
    assert confusion[0, 0] >= 0.9 * (confusion[0, 0] + confusion[0, 1]) > 0
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[1, 0]) > 0


def test_attention_identifies_single_spam_passage_in_long_document():
    rng, spam = Random(1), "$$$ 4U!!! " * 32
    prefixes = (random_text(rng, 64 * rng.randrange(6)) for _ in range(200))
    texts = [
        f"{prefix} {spam * (n % 2)} {random_text(rng, 64)}"
        for n, prefix in enumerate(prefixes)
    ]
    labels_df = create_dataframe(
        "doc_id long, quality int", ((n, 1 - n % 2) for n in range(200))
    )
    model = fit_quality(documents(enumerate(texts)), labels_df)
    long_text = random_text(rng, 64 * 19)
    scored_df = score_quality(
        documents([(0, long_text), (1, f"{long_text} {spam}")]), model
    )
    actual = collect_by_key(scored_df, "doc_id", "score", "attention")
    assert actual[0][0] > 0.9 and actual[1][0] < 0.3
    *prose_attention, spam_attention = actual[1][1]
    assert len(prose_attention) == 19 and spam_attention > 10 * max(prose_attention)


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    shapes = {name: weight.shape for name, weight in initial_weights(rng).items()}
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    num_features = extract_passage_features([b""]).passages.shape[1]
    bags = Bags(rng.normal(size=(9, num_features)), np.array([0, 1, 4, 9]))
    targets = np.array([1, 0, 1])

    def loss(name, step):
        scores = ForwardPass(weights | {name: weights[name] + step}, bags).scores
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for name, gradient in ForwardPass(weights, bags).gradients(targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (loss(name, step) - loss(name, -step)) / 2
        assert central_difference == pytest.approx(np.sum(gradient * step), rel=1e-4)
