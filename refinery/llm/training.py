"""Shared classifier training utilities: bounded sampling of labelled documents, and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.batches import encode_utf8
from refinery.scratch import MaterializedFrame, store_as_table

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleSize:
    """Upper limits on a training sample's document count and total text bytes."""

    documents: int = 20_000
    text_bytes: int = 64 * 1024 * 1024


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, targets: Sequence[str], size: SampleSize
) -> MaterializedFrame:
    """Return a deterministic sample with the sort key ``draw``, the full ``text`` and ``targets``.

    ``targets`` is an array with a value from 0 to 1 for each named label column: the mean of the
    document's labels, or NaN if all are null. Unlabelled documents are excluded.
    """
    values = F.array(*(F.col(name).cast("double") for name in targets))
    valid_labels = labels.select("doc_id", values.alias("targets")).where(
        "array_max(targets) IS NOT NULL"
    )
    means = (
        F.coalesce(F.avg(F.col("targets")[i]), F.lit(np.nan))
        for i in range(len(targets))
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.array(*means).alias("targets"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size.documents)
    )
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    sample = store_as_table(
        texts.join(F.broadcast(sampled_labels), "doc_id").select(
            F.xxhash64("doc_id", "text").alias("draw"), "text", "targets"
        )
    ).where(F.octet_length("text") <= size.text_bytes)
    if sample.row_count <= size.documents and sample.byte_count <= size.text_bytes:
        return sample

    lengths = sample.rows.select("draw", F.octet_length("text").alias("bytes"))
    head = lengths.orderBy("draw").limit(size.documents + 1).toArrow()
    row_limit = min(
        size.documents, np.sum(np.cumsum(head["bytes"].to_numpy()) <= size.text_bytes)
    )
    if row_limit == head.num_rows:
        return sample
    return sample.where(F.col("draw") < head["draw"][int(row_limit)].as_py())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Run the Adam optimiser with a learning rate that decays linearly to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    for step in range(1, steps + 1):
        bias_corrected_rate = rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in gradient_fn(params).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            update = first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            params[name] -= bias_corrected_rate * (1 - (step - 1) / steps) * update
    return params
