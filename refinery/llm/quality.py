"""Document quality by attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Every passage is encoded, a gated
attention learns how much each one should count, and the weighted mean of the encodings is scored.
The model is fitted on a bounded sample; scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.batches import (
    apply_in_slices,
    list_array,
    lengths_to_offsets,
    run_indices,
    struct_array,
    encode_utf8,
)
from refinery.llm.frames import packed, unpack_rows
from refinery.llm.training import (
    Parameters,
    SampleSize,
    sample_labelled_documents,
    minimise_with_adam,
    sigmoid,
)
from refinery.llm.words import NOT_SPACE, Words, splitmix64
from refinery.scratch import release

# A text is cut into equal passages of at most this many words.
PASSAGE_WORDS = 64

# The kinds of bytes whose shares describe a passage. Any other byte is of one further kind.
_BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
    bytes(range(128, 256)),
)
_WORD_LENGTHS = (1, 2, 3, 5, 8, 12, 20)
_FEATURES = len(_BYTE_KINDS) + 1 + len(_WORD_LENGTHS) + 1 + 7
_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_STEP = 64
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Bags:
    """The passages of several documents in one matrix, and where each document's rows start."""

    passages: np.ndarray
    offsets: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum values of the passages by document."""
        return np.add.reduceat(values, self.offsets[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat values of the documents for each of their passages."""
        return np.repeat(values, np.diff(self.offsets), axis=0)

    def take(self, documents: np.ndarray) -> Bags:
        """The bags at these positions."""
        starts = self.offsets[documents]
        sizes = self.offsets[documents + 1] - starts
        return Bags(
            self.passages[run_indices(starts, sizes)], lengths_to_offsets(sizes)
        )


class ForwardPass:
    """One forward pass of the network over some bags."""

    def __init__(self, weights: Parameters, bags: Bags) -> None:
        self._weights, self._bags = weights, bags
        self._encoded = np.tanh(
            bags.passages @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        logits = (self._content * self._gate) @ weights["attention"]
        raised = np.exp(
            logits - bags.spread(np.maximum.reduceat(logits, bags.offsets[:-1]))
        )
        self.attention = raised / bags.spread(bags.total(raised))
        self._pooled = bags.total(self.attention[:, None] * self._encoded)
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, targets: np.ndarray) -> Parameters:
        """The gradients of the mean cross-entropy between the scores and the targets."""
        weights, bags = self._weights, self._bags
        by_logit = (self.scores - targets) / len(targets)
        by_pooled = bags.spread(np.outer(by_logit, weights["output"]))
        gain = np.sum(by_pooled * (self._encoded - bags.spread(self._pooled)), axis=1)
        by_attention = self.attention * gain
        by_gated = np.outer(by_attention, weights["attention"])
        by_content = by_gated * self._gate * (1 - self._content**2)
        by_gate = by_gated * self._content * self._gate * (1 - self._gate)
        by_encoded = self.attention[:, None] * by_pooled
        by_encoded += by_content @ weights["content"].T + by_gate @ weights["gate"].T
        by_encoder = by_encoded * (1 - self._encoded**2)
        return {
            "encoder": bags.passages.T @ by_encoder,
            "encoder_bias": by_encoder.sum(axis=0),
            "content": self._encoded.T @ by_content,
            "gate": self._encoded.T @ by_gate,
            "attention": by_attention @ (self._content * self._gate),
            "output": by_logit @ self._pooled,
            "output_bias": by_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """The network's weights, and the centre and scale that standardise its input."""

    weights: Parameters
    centre: np.ndarray
    scale: np.ndarray

    def pool(self, bags: Bags) -> ForwardPass:
        """Weigh and score bags as ``describe_passages`` gives them."""
        return ForwardPass(
            self.weights, Bags((bags.passages - self.centre) / self.scale, bags.offsets)
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    sample_size: SampleSize = SampleSize(),
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a sample of the labelled ``documents``, of at most ``sample_size``.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``. Null labels are ignored, and repeated
    ones are averaged. Without any label, the model gives every document 0.5.
    """
    sample = sample_labelled_documents(documents, labels, [label], sample_size)
    passages = apply_in_slices(
        _extract_flat_features, F.col("text"), "array<float>"
    ).alias("passages")
    table = sample.rows.select(
        "draw", F.col("targets")[0].alias("target"), passages
    ).toArrow()
    release(sample)
    random = np.random.default_rng(seed)
    if not table.num_rows:
        return QualityModel(
            initial_weights(random), np.zeros(_FEATURES), np.ones(_FEATURES)
        )

    table = table.sort_by("draw")
    targets = table["target"].to_numpy()
    lists = table["passages"].combine_chunks()
    features = lists.flatten().to_numpy().reshape(-1, _FEATURES)
    bags = Bags(
        features, lengths_to_offsets(lists.value_lengths().to_numpy() // _FEATURES)
    )
    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.05

    def gradients(weights: Parameters) -> Parameters:
        chosen = random.integers(len(targets), size=_BAGS_PER_STEP)
        pooling = QualityModel(weights, centre, scale).pool(bags.take(chosen))
        found = pooling.gradients(targets[chosen])
        return {name: found[name] + _WEIGHT_DECAY * weights[name] for name in weights}

    return QualityModel(
        minimise_with_adam(initial_weights(random), gradients, steps, 0.01),
        centre,
        scale,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, each passage's weight in it.

    Only the ``text`` is read, and all of it. A null or blank text is one passage without words.
    Every row is scored on its own, repeated rows too. The other columns stay; those named like a
    result are replaced.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts.to_pylist())
        pooling = model.pool(bags)
        attention = list_array(pooling.attention.astype(np.float32), bags.offsets)
        return struct_array(score=pooling.scores, attention=attention)

    verdict = apply_in_slices(
        score_texts, encode_utf8("text"), "score double, attention array<float>"
    )
    scored = packed(documents, verdict=verdict)
    return unpack_rows(
        scored, score=F.col("verdict.score"), attention=F.col("verdict.attention")
    )


def initial_weights(random: np.random.Generator) -> Parameters:
    """Random hidden layers under an output layer that scores everything 0.5."""
    shapes = {
        "encoder": (_FEATURES, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
    }
    hidden = {
        name: random.normal(0, shape[0] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    sizes = {"encoder_bias": _ENCODING_SIZE, "output": _ENCODING_SIZE, "output_bias": 1}
    return hidden | {name: np.zeros(size) for name, size in sizes.items()}


def extract_passage_features(texts: list[bytes]) -> Bags:
    """Describe every passage by its bytes, word lengths and repetition, in no language's terms."""
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    offsets = lengths_to_offsets(passage_counts)
    text, hashes = words.owners(), words.hashes()
    place = np.arange(len(text)) - words.offsets[text]
    passage = offsets[text] + place * passage_counts[text] // word_counts[text]
    phrases = hashes
    for back in (1, 2, 3):
        phrases = splitmix64(phrases) ^ np.roll(hashes, back) * (place >= back)

    def shares(passages: np.ndarray, kinds: np.ndarray, kind_count: int) -> np.ndarray:
        counts = np.bincount(
            passages * kind_count + kinds, minlength=offsets[-1] * kind_count
        )
        counts = counts.reshape(-1, kind_count)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    byte_kinds = _build_byte_kind_table()[words.units]
    length_kinds = np.searchsorted(_WORD_LENGTHS, np.arange(_WORD_LENGTHS[-1] + 2))
    word_flags = {
        "same as the word before": (hashes == np.roll(hashes, 1)) & (place > 0),
        "recurs in its passage": _is_repeated(
            hashes ^ splitmix64(passage.view(np.uint64))
        ),
        "ends a recurring phrase": _is_repeated(
            phrases ^ splitmix64(text.view(np.uint64))
        ),
        "starts in upper case": byte_kinds[words.starts] == 1,
        "ends in lower case": byte_kinds[words.starts + words.lengths - 1] == 0,
    }
    in_words = byte_kinds[NOT_SPACE[words.units]]
    features = [
        shares(np.repeat(passage, words.lengths), in_words, len(_BYTE_KINDS) + 1),
        shares(
            passage,
            length_kinds.take(words.lengths, mode="clip"),
            len(_WORD_LENGTHS) + 1,
        ),
        *(shares(passage, flag, 2)[:, 1] for flag in word_flags.values()),
        np.log1p(np.bincount(passage, minlength=offsets[-1])),
        np.repeat(1 / passage_counts, passage_counts),
    ]
    return Bags(np.column_stack(features).astype(np.float32), offsets)


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    bags = extract_passage_features(texts.to_pylist())
    return list_array(bags.passages.ravel(), bags.offsets * _FEATURES)


def _build_byte_kind_table() -> np.ndarray:
    kinds = np.full(256, len(_BYTE_KINDS), np.uint8)
    for kind, members in enumerate(_BYTE_KINDS):
        kinds[list(members)] = kind
    return kinds


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
