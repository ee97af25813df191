"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized and retained until the next one is written. This truncates the query
plan and lets the job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from refinery.operators.joins import is_broadcastable, lookup_join
from refinery.scratch import MaterializedFrame, release, store_as_table

# Broadcast joins need no shuffle, so one iteration can chain several of them.
_BROADCAST_STEPS = 4


def resolve_chain_roots(
    links: DataFrame, size_hint: MaterializedFrame | None = None
) -> MaterializedFrame:
    """Follow each ``node`` along ``target`` to its root, the first id with no outgoing link.

    Each node must have at most one outgoing link. The result has ``node``, ``final`` (the root id)
    and ``hops`` (the distance to it). The last two are null if the chain leads into a cycle.

    Uses pointer jumping, so each iteration at least doubles the distance covered. If an iteration
    resolves no new nodes, the remaining ones can never resolve.

    Args:
        size_hint: A table at least as large as ``links``, used to size the initial write.
    """
    initial_paths = links.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    paths = (
        size_hint.derive(initial_paths) if size_hint else store_as_table(initial_paths)
    )
    unresolved_count = paths.row_count
    while unresolved_count:
        next_hops = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "arrived").alias("onward"),
        )
        active_paths = paths.rows.where("NOT arrived")
        for _ in range(_BROADCAST_STEPS if is_broadcastable(next_hops) else 1):
            active_paths = lookup_join(
                active_paths, next_hops, ["target"], "left"
            ).selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.arrived, true) AS arrived",
            )
        progress = Observation()
        all_paths = active_paths.unionByName(paths.rows.where("arrived"))
        unresolved_metric = F.count_if(~F.col("arrived")).alias("under_way")
        paths = paths.derive(all_paths.observe(progress, unresolved_metric))
        release(next_hops)
        if progress.get["under_way"] == unresolved_count:
            break
        unresolved_count = progress.get["under_way"]

    is_resolved = F.col("arrived")
    return paths.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("final"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def connected_components(
    edges: DataFrame, size_hint: MaterializedFrame | None = None
) -> MaterializedFrame:
    """Label each node with the smallest id in its component, given edges between ``a`` and ``b``.

    The result has ``node`` and ``component``. It omits isolated nodes and the smallest id of each
    component, as these are their own labels.

    Each phase links every node to its smallest neighbour, contracts the resulting trees to their
    roots, and keeps only edges between different trees. Every two phases at least halve the number
    of remaining nodes.

    Args:
        size_hint: A table at least as large as ``edges``, used to size the initial write.
    """
    phase_labels: list[MaterializedFrame] = []
    remaining = (size_hint.derive if size_hint else store_as_table)(
        _distinct_edges(edges)
    )
    while remaining.row_count:
        min_neighbours = remaining.rows.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        roots = resolve_chain_roots(min_neighbours, remaining).select(
            "node", F.col("final").alias("component")
        )
        phase_labels.append(roots)
        contracted = relabel(
            relabel(remaining.rows, "a", roots), "b", roots, remaining.rows
        )
        previous = remaining
        remaining = remaining.derive(_distinct_edges(contracted))
        release(previous)

    if not phase_labels:
        return remaining.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = phase_labels.pop()
    for earlier_labels in reversed(phase_labels):
        merged = relabel(earlier_labels.rows, "component", labels).unionByName(
            labels.rows
        )
        later_labels = labels
        labels = earlier_labels.derive(merged)
        release(earlier_labels, later_labels)
    release(remaining)
    return labels


def relabel(
    df: DataFrame,
    column: str,
    labels: MaterializedFrame,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Replace each id in ``column`` with its component label, if it has one."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = lookup_join(df, lookup, [column], "left", count_keys_in=count_keys_in)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a > b``, and remove duplicates and self-loops."""
    ordered = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return ordered.where("a != b").distinct()
