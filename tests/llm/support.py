"""Synthetic text generators and brute-force reference helpers shared by the tests."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.rows import create_dataframe

# Internal and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "node",
    "score",
    "scores",
    "verdict",
    "toxic",
    "token_ids",
    "decoded",
    "epoch",
    "tokens",
    "origin",
    "lines",
    "n_removed_lines",
    "removed_bytes",
    "earlier",
    "kept",
    "part",
    "chat",
    "digest",
    "shard",
    "_salt",
    "a.b",
)


def random_text(rng: Random, num_words: int) -> str:
    """Generate text from random words, so that repeated phrases are very unlikely."""
    letters = "abcdefghijklmnopqrstuvwxyzéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a two-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_dataframe("doc_id long, text string", rows).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Assert unique column names and return the ``CONFLICTING_COLUMNS`` that are still strings."""
    assert len(set(df.columns)) == len(df.columns)
    return {
        name
        for name, dtype in df.dtypes
        if name in CONFLICTING_COLUMNS and dtype == "string"
    }


def similar(one: frozenset, other: frozenset) -> bool:
    """Return whether two sets are non-empty and have a Jaccard similarity of at least 0.8."""
    threshold = 4 * (len(one) + len(other))
    return 0 < threshold <= 9 * min(len(one), len(other)) and threshold <= 9 * len(
        one & other
    )


def brute_force_components(
    items: Mapping[Hashable, object], is_linked: Callable[..., bool]
) -> dict:
    """Map each key to the smallest key in its connected component, comparing all value pairs."""
    labels = {key: key for key in items}
    for left, right in combinations(items, 2):
        if labels[left] != labels[right] and is_linked(items[left], items[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
