"""Toxicity classifier chain: one linear model per category, each fed the earlier predictions.

Each model's features are the hashed words and word stems of the full text, plus the probabilities
of the preceding categories. During training those probabilities are out-of-fold predictions, so a
later model learns how reliable its predecessors are on unseen texts. The chain is fitted on a
bounded sample; scoring is a single pass over the documents with no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.batches import apply_in_slices, list_array, struct_array, encode_utf8
from refinery.llm.frames import packed, unpack_rows
from refinery.llm.training import (
    Parameters,
    SampleSize,
    sample_labelled_documents,
    minimise_with_adam,
    sigmoid,
)
from refinery.llm.words import Words, hash_spans
from refinery.scratch import release

# Common abusive English words, grouped by the toxicity category they indicate.
CUE_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
}
# Feature selection: the maximum number of terms per model, and the minimum G statistic per term.
MAX_TERMS = 20_000
MIN_EVIDENCE = 12.0

_IS_LETTER = np.array(
    [unicodedata.category(chr(unit))[0] in "LM" for unit in range(1 << 16)]
)
_STEM_LETTERS = 5
_RIDGE = 0.1
_COUNTED_TYPE = "terms array<int>, values array<float>"


@dataclass(frozen=True)
class _TermMatrix:
    """A sparse document-term matrix of hashed terms, in coordinate (COO) format."""

    text_count: int
    text: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, term_counts: pa.StructArray) -> _TermMatrix:
        terms = term_counts.field("terms")
        values = term_counts.field("values")
        text_ids = np.repeat(
            np.arange(len(terms), dtype=np.int32), terms.value_lengths().to_numpy()
        )
        return cls(
            len(terms),
            text_ids,
            terms.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def numbered(self, vocabulary: np.ndarray) -> _TermMatrix:
        """Keep only terms in the sorted ``vocabulary``, replacing each with its vocabulary index."""
        # Prefilter by hash prefix so that most out-of-vocabulary terms skip the binary search.
        has_prefix = np.zeros(1 << 20, bool)
        has_prefix[vocabulary >> 12] = True
        hits = np.flatnonzero(has_prefix[self.term >> 12])
        indices = np.searchsorted(vocabulary, self.term[hits])
        found = vocabulary.take(indices, mode="clip") == self.term[hits]
        return _TermMatrix(
            self.text_count,
            self.text[hits[found]],
            indices[found],
            self.value[hits[found]],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.value * weights[self.term], self.text_count)


@dataclass(frozen=True)
class _CategoryModel:
    """The linear model for one category."""

    terms: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(
        self, matrix: _TermMatrix, previous_probs: np.ndarray
    ) -> np.ndarray:
        term_logits = matrix.numbered(self.terms).times(self.term_weights)
        return sigmoid(
            term_logits
            + (previous_probs * self.earlier_weights).sum(axis=1)
            + self.bias
        )


@dataclass(frozen=True)
class ToxicityChain:
    """The fitted models in chain order. The last one predicts overall toxicity."""

    categories: tuple[str, ...]
    links: tuple[_CategoryModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per UTF-8 encoded text and one column per category."""
        matrix = _TermMatrix.of(_count_terms(texts))
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.probabilities(matrix, probs)])
        return probs


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    *,
    cue_words: Mapping[str, Sequence[str]] = CUE_WORDS,
    folds: int = 4,
    sample_size: SampleSize = SampleSize(),
) -> ToxicityChain:
    """Fit a classifier chain on a sample of the labelled ``documents``, capped at ``sample_size``.

    A null label excludes the document from that category's model. A category with no positive
    examples gets a model that never predicts positive. To prevent leakage, duplicate texts go to
    the same one of the ``folds``, and a held-out fold is excluded from feature selection.

    Args:
        labels: ``doc_id`` and a 0/1 column for each of the ``categories``.
        categories: Label columns in chain order; the last is overall toxicity.
        cue_words: Extra categories to prepend, for labels that do not distinguish types of
            toxicity. A sampled document is positive if it is toxic and contains any of the
            category's words.
    """
    sample = sample_labelled_documents(documents, labels, categories, sample_size)
    with_folds = sample.rows.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(folds))
    )
    cue_terms = [
        np.unique(_tokenize_words(words).hashes().astype(np.int32))
        for words in cue_words.values()
    ]
    candidates = [
        np.unique(np.hstack([terms, *cue_terms]))
        for terms in select_candidate_terms(with_folds, folds)
    ]
    count_terms = partial(_count_terms, only=np.unique(np.hstack(candidates)))
    term_counts = apply_in_slices(count_terms, F.col("text"), _COUNTED_TYPE)
    table = with_folds.select(
        "draw", "fold", "targets", term_counts.alias("counted")
    ).toArrow()
    release(sample)
    table = table.sort_by("draw")
    targets = np.array(table["targets"].to_pylist()).reshape(-1, len(categories))
    matrix = _TermMatrix.of(table["counted"].combine_chunks())
    cue_targets = [
        targets[:, -1] * (matrix.numbered(terms).times(np.ones(len(terms))) > 0)
        for terms in cue_terms
    ]

    fold_ids = table["fold"].to_numpy()
    models = []
    out_of_fold = np.empty((matrix.text_count, 0))
    for target in [*cue_targets, *targets.T]:
        predictions = np.empty(matrix.text_count)
        for fold in range(folds):
            held_out = fold_ids == fold
            train_target = np.where(held_out, np.nan, target)
            model = _fit_category_model(
                matrix, candidates[fold], out_of_fold, train_target
            )
            predictions[held_out] = model.probabilities(matrix, out_of_fold)[held_out]
        models.append(_fit_category_model(matrix, candidates[-1], out_of_fold, target))
        out_of_fold = np.column_stack([out_of_fold, predictions])
    return ToxicityChain((*cue_words, *categories), tuple(models))


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.3
) -> DataFrame:
    """Add the ``category_scores`` struct, the overall ``toxicity`` score and the ``toxic`` flag.

    Every row, including duplicates, is scored independently on its full ``text``. A null text is
    treated as empty and scores the same as a text with no predictive terms. Input columns are
    preserved, except that any sharing a name with an output column are overwritten.
    """
    num_categories = len(chain.categories)

    def score_texts(texts: pa.Array) -> pa.Array:
        return list_array(
            chain.probabilities(texts).ravel(),
            np.arange(len(texts) + 1) * num_categories,
        )

    scored = packed(
        documents,
        scores=apply_in_slices(score_texts, encode_utf8("text"), "array<double>"),
    )
    scores = [F.col("scores")[i].alias(name) for i, name in enumerate(chain.categories)]
    return unpack_rows(
        scored,
        toxicity=scores[-1],
        toxic=scores[-1] >= threshold,
        category_scores=F.struct(scores),
    )


def select_candidate_terms(sample: DataFrame, folds: int) -> list[np.ndarray]:
    """Return hashed terms found in multiple harmful texts, at twice the harmless rate or more.

    Returns one array per held-out ``fold``, followed by one for the full sample. Only these terms,
    a small fraction of the vocabulary, are collected to the driver for fitting.
    """
    is_harmful = F.exists("targets", lambda target: F.nanvl(target, F.lit(0.0)) > 0)
    flagged = sample.withColumn("harmful", is_harmful)
    train_filters = [F.col("fold") != fold for fold in range(folds + 1)]
    class_counts = [
        F.array(
            *(
                F.count_if(in_train & (F.col("harmful") == label))
                for in_train in train_filters
            )
        ).alias(name)
        for name, label in (("bad", True), ("good", False))
    ]
    totals = flagged.agg(*class_counts).first()
    positives = F.col("bad")
    negatives = F.col("good")
    candidate_flags = (
        (positives[fold] > 1)
        & (
            positives[fold] * totals.good[fold]
            >= 2 * negatives[fold] * totals.bad[fold]
        )
        for fold in range(folds + 1)
    )
    terms = apply_in_slices(
        lambda texts: _count_terms(texts).field("terms"), F.col("text"), "array<int>"
    )
    candidates = (
        flagged.withColumn("terms", terms)
        .select("fold", "harmful", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*class_counts)
        .select("term", F.posexplode(F.array(*candidate_flags)).alias("fold", "chosen"))
        .where("chosen")
        .toArrow()
    )
    selected_terms = candidates["term"].to_numpy()
    fold_ids = candidates["fold"].to_numpy()
    return [selected_terms[fold_ids == fold] for fold in range(folds + 1)]


def _count_terms(texts: pa.Array, only: np.ndarray | None = None) -> pa.StructArray:
    """Return each text's distinct word and stem hashes with their sublinear TF, 1 + log(count)."""
    words = _tokenize_words(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )
    text_ids = words.owners()
    has_stem = words.lengths > _STEM_LETTERS
    stems = ~hash_spans(
        words.units, words.starts[has_stem], np.full(has_stem.sum(), _STEM_LETTERS)
    )
    terms = np.append(words.hashes(), stems).astype(np.uint32)
    text_terms, counts = np.unique(
        np.append(text_ids, text_ids[has_stem]) << 32 | terms, return_counts=True
    )
    if only is not None:
        in_vocabulary = np.isin(text_terms.astype(np.int32), only)
        text_terms = text_terms[in_vocabulary]
        counts = counts[in_vocabulary]
    offsets = np.searchsorted(text_terms, np.arange(len(texts) + 1) << 32)
    return struct_array(
        terms=list_array(text_terms.astype(np.int32), offsets),
        values=list_array(1 + np.log(counts.astype(np.float32)), offsets),
    )


def _tokenize_words(texts: Sequence[str]) -> Words:
    return Words.of([text.lower().encode("utf-16-le") for text in texts], _IS_LETTER)


def _select_predictive_terms(
    texts: _TermMatrix, term_count: int, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly more common in positive texts, and their log rate ratios.

    Negatively associated terms are excluded, so harmless text cannot outweigh abuse.
    """
    class_weights = np.nan_to_num([target, 1 - target]).astype(np.float32)
    doc_freqs = np.array(
        [
            np.bincount(texts.term, weights[texts.text], term_count)
            for weights in class_weights
        ]
    )
    totals = class_weights.sum(axis=1, keepdims=True)
    observed = np.array([doc_freqs, totals - doc_freqs]).clip(1e-9)
    expected = observed.sum(1, keepdims=True) * observed.sum(0) / observed.sum((0, 1))
    g_statistic = 2 * np.sum(observed * np.log(observed / expected), axis=(0, 1))
    rates = (doc_freqs + (totals + 1) / (totals.sum() + 2)) / (totals + 1)
    log_ratio = np.log(rates[0] / rates[1])
    significant = np.flatnonzero((g_statistic >= MIN_EVIDENCE) & (log_ratio > 1))
    top_terms = np.sort(
        significant[np.argsort(-g_statistic[significant], kind="stable")[:MAX_TERMS]]
    )
    return top_terms, log_ratio[top_terms]


def _fit_category_model(
    texts: _TermMatrix,
    candidates: np.ndarray,
    previous_probs: np.ndarray,
    target: np.ndarray,
) -> _CategoryModel:
    """Fit an L2-regularised logistic regression on the texts whose target is not NaN.

    Terms more strongly associated with the positive class are penalised less.
    """
    selected, log_ratio = _select_predictive_terms(
        texts.numbered(candidates), len(candidates), target
    )
    features = texts.numbered(candidates[selected])

    def compute_gradients(params: Parameters) -> Parameters:
        logits = (
            features.times(params["terms"])
            + previous_probs @ params["earlier"]
            + params["bias"]
        )
        error = np.nan_to_num(sigmoid(logits) - target)
        term_gradient = np.bincount(
            features.term, features.value * error[features.text], len(selected)
        )
        return {
            "terms": term_gradient + _RIDGE * params["terms"] * (4 / log_ratio) ** 4,
            "earlier": error @ previous_probs + _RIDGE * params["earlier"],
            # One negative pseudo-example stops a model with no examples from predicting positive.
            "bias": error.sum() + sigmoid(params["bias"]),
        }

    initial_params = {
        "terms": log_ratio / 4,
        "earlier": np.zeros(previous_probs.shape[1]),
        "bias": -np.ones(1),
    }
    params = minimise_with_adam(initial_params, compute_gradients, steps=150, rate=0.25)
    return _CategoryModel(
        candidates[selected], params["terms"], params["earlier"], params["bias"].item()
    )
