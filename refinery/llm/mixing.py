"""Mix sources with temperature sampling to fill a token budget.

A source's weight is its share of all tokens raised to an exponent, then normalised. Exponent 1
keeps the natural distribution and 0 makes it uniform; bisection finds the largest exponent that
reaches the target entropy. Each source is then sampled in epochs. Every epoch uses a new permutation
of the source's document blocks, and the last one is truncated at the source's budget.

Only ids and counts are shuffled. The texts are scanned twice and joined to one row per source.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.frames import packed, unpack_rows, with_prefix_sum
from refinery.operators.joins import lookup_join
from refinery.scratch import MaterializedFrame, release, store_as_table

BLOCKS_PER_SOURCE = 4096


@dataclass(frozen=True)
class Mixture:
    """The sampled documents, a per-source summary, and the exponent used for the weights."""

    documents: DataFrame
    sources: DataFrame
    exponent: float


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: the distinct token counts and the number of sources with each.

    With n tokens in total there are fewer than sqrt(2n) distinct counts, for any number of sources.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        """Return the sum of ``tokens ** exponent`` over all sources."""
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, normalised by that of a uniform distribution."""
        if self.sources.sum() < 2:
            return 1.0
        weights = self.tokens**exponent / self.normaliser(exponent)
        return float(
            -self.sources @ (weights * np.log(weights)) / math.log(self.sources.sum())
        )

    def epochs(self, exponent: float, budget: int) -> float:
        """Return the number of epochs for the smallest source, which is repeated the most."""
        return budget * self.tokens.min() ** (exponent - 1) / self.normaliser(exponent)

    def exponent(self, target_entropy: float, max_epochs: float, budget: int) -> float:
        """Find the largest exponent meeting ``target_entropy``, increased to satisfy ``max_epochs``."""
        if not len(self.tokens):
            return 1.0
        entropy_exponent = 1 - _bisect_lower_bound(
            lambda delta: self.entropy(1 - delta) >= target_entropy
        )
        return max(
            entropy_exponent,
            _bisect_lower_bound(lambda x: self.epochs(x, budget) <= max_epochs),
        )


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0))


def mix_sources(
    documents: DataFrame,
    *,
    target_entropy: float = 1.0,
    max_epochs: float = math.inf,
    budget: int | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens from the documents using temperature-scaled ``source`` weights.

    ``Mixture.documents`` has one row for each time a document is sampled, with the input columns
    plus ``n_tokens``, a zero-based ``epoch`` and a ``position`` from 0 to 1. Existing columns with
    those names are overwritten. Sorting by position preserves block order and interleaves the
    sources evenly. ``Mixture.sources`` lists each ``source`` with its ``tokens``, ``weight`` and
    ``budget``. No source exceeds its budget, and any shortfall is smaller than its next document.

    A null source is treated as a regular source. Zero-token documents are sampled normally and use
    no budget, but a source with no tokens gets no weight. Duplicate rows all count and are sampled
    together. Empty input produces empty output.

    Args:
        target_entropy: Target normalised entropy of the weights, where 1 is uniform.
        max_epochs: Maximum number of epochs per source. Takes precedence over ``target_entropy``,
            and reduces the budget if even the natural distribution cannot fill it.
        budget: Number of tokens to sample. Defaults to the total token count of the input.
        tokens: Expression for a document's token count. Defaults to ``word_count``.
    """
    if not 0 <= target_entropy <= 1 or max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "Expected an entropy from 0 to 1, positive epochs and no negative budget"
        )
    packed_df = packed(
        documents,
        origin=F.struct("source"),
        tokens=F.greatest(word_count() if tokens is None else tokens, F.lit(0)).cast(
            "long"
        ),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    doc_tokens = store_as_table(
        packed_df.groupBy("origin", "draw").agg(F.sum("tokens").alias("tokens"))
    )
    totals_df = (
        doc_tokens.rows.groupBy("origin")
        .agg(F.sum("tokens").alias("total"))
        .where("total > 0")
    )
    histogram = totals_df.groupBy("total").count().toArrow().sort_by("total")
    sizes = SourceSizes(
        *(column.to_numpy().astype(float) for column in histogram.columns)
    )

    total_tokens = sizes.normaliser(1)
    budget = int(total_tokens if budget is None else budget)
    budget = int(min(budget, max_epochs * total_tokens)) if total_tokens else 0
    exponent = sizes.exponent(target_entropy, max_epochs, budget)
    weight = F.try_divide(
        F.pow("total", F.lit(exponent)), F.lit(sizes.normaliser(exponent))
    )
    budgets = doc_tokens.derive(
        totals_df.withColumns(
            {"weight": weight, "budget": F.round(weight * budget).cast("long")}
        )
    )
    plan = doc_tokens.derive(
        budgets.rows.join(
            _find_partial_epoch_cutoffs(doc_tokens, budgets), "origin", "left"
        )
    )
    release(doc_tokens, budgets)

    sources_df = plan.rows.select(
        "origin.source", F.col("total").alias("tokens"), "weight", "budget"
    )
    return Mixture(
        _explode_epochs(lookup_join(packed_df, plan, ["origin"])), sources_df, exponent
    )


def _bisect_lower_bound(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] that satisfies a monotonic predicate; 1 if none."""
    if predicate(0.0):
        return 0.0
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _full_epochs() -> Column:
    return F.expr("budget DIV total")


def _epoch_sort_key(epoch: Column) -> Column:
    """Build a document's sort key within an epoch: per-epoch block hash, then document hash."""
    block = F.pmod("draw", F.lit(BLOCKS_PER_SOURCE))
    return F.struct(F.xxhash64("origin", epoch, block).alias("turn"), "draw")


def _find_partial_epoch_cutoffs(
    doc_tokens: MaterializedFrame, budgets: MaterializedFrame
) -> DataFrame:
    """Find the ``last`` sort key in each source's partial epoch that fits within its budget."""
    keyed_df = lookup_join(doc_tokens.rows, budgets, ["origin"]).select(
        "origin",
        "tokens",
        _epoch_sort_key(_full_epochs()).alias("place"),
        F.expr("budget % total AS remaining"),
    )
    cumulative_df = with_prefix_sum(
        keyed_df.where("remaining > 0"), "origin", ["place"], "tokens"
    )
    within_budget_df = cumulative_df.where("before + tokens <= remaining")
    return within_budget_df.groupBy("origin").agg(F.max("place").alias("last"))


def _explode_epochs(planned_df: DataFrame) -> DataFrame:
    """Explode each document into one row per epoch in which it is sampled."""

    def get_epoch_fraction(sort_key: Column) -> Column:
        return F.coalesce(sort_key["turn"] / 2.0**64 + 0.5, F.lit(0.0))

    in_partial_epoch = F.coalesce(
        _epoch_sort_key(_full_epochs()) <= F.col("last"), F.lit(False)
    )
    num_epochs = _full_epochs() + in_partial_epoch.cast("long")
    sampled_df = planned_df.where(num_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1))
    )
    fractional_epoch = F.col("epoch") + get_epoch_fraction(
        _epoch_sort_key(F.col("epoch"))
    )
    return unpack_rows(
        sampled_df,
        n_tokens=F.col("tokens"),
        epoch=F.col("epoch"),
        position=F.try_divide(
            fractional_epoch, _full_epochs() + get_epoch_fraction(F.col("last"))
        ),
    )
