"""Cluster similar sets from LSH buckets without enumerating all pairs in a bucket.

1. Compare every bucket member with the bucket's leader, its most central member. This connects a
   near-duplicate cluster of any size with one comparison per member.
2. Run union-find over the verified edges to get connected components.
3. If a leader's followers still span several components, edges between them may have been missed.
   Compare them in bounded-size tiles, where a bitmap filter avoids the full comparison for nearly
   all members. In groups that need many tiles, first prune members that share too few shingles
   with the other components, which eliminates texts that have only boilerplate in common.

Neither filter has false negatives, so any two sets that share a bucket and meet the threshold end
up in the same component. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.frames import TILE_KEY, assign_tiles
from refinery.operators.graph import connected_components, relabel
from refinery.operators.joins import lookup_join
from refinery.scratch import MaterializedFrame, release

# Target shingle count per side of a tile. Each set is weighted as at least 1/1000 of this.
TILE_SHINGLES = 1 << 19
# Group size above which counting shingles is cheaper than comparing all bitmaps.
LARGE_GROUP = 4096
# Approximate number of bucket IDs per sorted list. Larger buckets are counted separately.
SORTED_BUCKETS = 1 << 14

_BITMAP_COLUMNS = tuple(f"bitmap_{word}" for word in range(16))
# Spark collects up to 128 lists per task before falling back to sort-based aggregation.
_LISTS_PER_TASK = 64
# Expected sample count for a bucket of ``SORTED_BUCKETS`` members when detecting large buckets.
_SIGHTINGS = 16


@dataclass(frozen=True)
class JaccardThreshold:
    """Jaccard similarity check. Uses integer arithmetic so pairs exactly at the threshold pass.

    Args:
        shingles: Converts a set's stored content to an array of distinct shingle hashes.
        with_repeats: Optional cheaper variant of ``shingles`` that may return duplicates.
    """

    threshold: float
    shingles: Callable[[Column], Column] = lambda content: content
    with_repeats: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be at most 1")

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check the threshold given two sets' intersection size and the sum of their sizes."""
        numerator, denominator = self._ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )

    def links(self, one: str, other: str) -> Column:
        """Check whether two shingle array columns meet the threshold."""
        # ``array_except`` builds one hash set, whereas ``array_intersect`` builds two.
        overlap = F.size(one) - F.size(F.array_except(one, other))
        return self.reached(overlap, F.size(one) + F.size(other))

    def linked_pairs(self, pairs_df: DataFrame, one: str, other: str) -> DataFrame:
        """Filter ``pairs_df`` to rows whose two content columns meet the threshold."""
        shingle_fn = self.with_repeats or self.shingles
        df = _with_columns_computed_once(
            pairs_df, _one=shingle_fn(F.col(one)), _other=shingle_fn(F.col(other))
        )
        if self.with_repeats is None:
            return df.where(self.links("_one", "_other")).select(*pairs_df.columns)

        def meets_threshold(size: Column, diff_size: Column) -> Column:
            numerator, denominator = self._ratio()
            return (size - F.col("_only_one")) * (
                denominator - numerator
            ) >= diff_size * numerator

        # Duplicates do not affect set differences and can only inflate a set's size. Deduplication
        # is the most expensive step, so run it on one side only, after the difference filters.
        df = _with_columns_computed_once(
            df, _only_one=F.expr("bigint(size(array_except(_one, _other)))")
        )
        df = df.where(meets_threshold(F.size("_one"), F.col("_only_one")))
        df = _with_columns_computed_once(
            df, _apart=F.expr("_only_one + size(array_except(_other, _one))")
        )
        exact_check = meets_threshold(F.size(F.array_distinct("_one")), F.col("_apart"))
        return df.where(
            meets_threshold(F.size("_one"), F.col("_apart")) & exact_check
        ).select(*pairs_df.columns)

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(100_000).as_integer_ratio()


def document_key() -> Column:
    """Build a non-null key that sorts by ID and distinguishes different texts with the same ID."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def find_duplicate_sets(
    sets: MaterializedFrame,
    load_contents: Callable[[MaterializedFrame], DataFrame],
    similarity: JaccardThreshold,
) -> MaterializedFrame:
    """Find every set that matches an earlier set, directly or transitively.

    Returns each duplicate's ``node`` and ``keeper``, the minimum ``first`` in its component.

    Args:
        sets: Rows with a unique long ``node``, a unique sortable location ``first`` and ``buckets``.
        load_contents: Returns ``node`` and ``content`` for the given ``node`` and ``first`` rows.
            Called only for sets that share a bucket.
    """
    candidates = _find_candidate_sets(sets)
    if not candidates.row_count:
        return candidates.select("node", F.col("first").alias("keeper"))
    leader_edges = _build_leader_edges(candidates)
    contents = sets.derive(
        load_contents(candidates.select("node", "first")).dropDuplicates(["node"])
    )
    initial_labels = connected_components(
        _verify_leader_edges(leader_edges, contents, similarity), leader_edges
    )
    label_mappings = [initial_labels]
    unresolved = _find_unresolved_members(leader_edges, initial_labels)
    if unresolved.row_count:
        label_mappings.append(
            _merge_linked_components(unresolved, contents, similarity)
        )

    labelled_df = candidates.rows.select(
        "node", "first", F.col("node").alias("component")
    )
    for labels in label_mappings:
        labelled_df = relabel(labelled_df, "component", labels)
    representatives = candidates.derive(
        labelled_df.groupBy("component")
        .agg(F.min("first").alias("keeper"), F.count("*").alias("members"))
        .where("members > 1")
    )
    clustered_df = lookup_join(
        labelled_df, representatives, ["component"], key_counts="members"
    )
    duplicates = candidates.derive(
        clustered_df.where("first != keeper").select("node", "keeper")
    )
    release(
        candidates, leader_edges, contents, unresolved, representatives, *label_mappings
    )
    return duplicates


def _find_candidate_sets(sets: MaterializedFrame) -> MaterializedFrame:
    """Return sets that share a bucket, with their shared buckets and those buckets' total size."""
    members_df = sets.rows.select("node", "first", F.explode("buckets").alias("bucket"))
    shared_buckets = _find_shared_buckets(sets)
    candidates = sets.derive(
        lookup_join(members_df, shared_buckets, ["bucket"], key_counts="count")
        .groupBy("node", "first")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )
    release(shared_buckets)
    return candidates


def _find_shared_buckets(sets: MaterializedFrame) -> MaterializedFrame:
    """Return each ``bucket`` with more than one member, along with its exact ``count``.

    Nearly all buckets are singletons, so a per-bucket aggregation would not reduce the data.
    Instead, bucket IDs are sorted in short lists, where duplicates are adjacent. Only buckets too
    large for a list are counted directly. They are detected by sampling, which does not affect the
    result.
    """
    bucket_col = F.explode("buckets").alias("bucket")
    sample_interval = max(1, SORTED_BUCKETS // _SIGHTINGS)
    sample_df = sets.rows.where(F.xxhash64("node") % sample_interval == 0).select(
        bucket_col
    )
    estimates_df = sample_df.groupBy("bucket").agg(
        (F.count("*") * sample_interval).alias("estimate")
    )
    large_buckets = sets.derive(estimates_df.where(F.col("estimate") > SORTED_BUCKETS))

    def join_large_buckets(how: str) -> DataFrame:
        return lookup_join(
            sets.rows.select(bucket_col),
            large_buckets,
            ["bucket"],
            how,
            key_counts="estimate",
        )

    parallelism = sets.rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, sets.byte_count // (8 * SORTED_BUCKETS * _LISTS_PER_TASK)
    )
    list_id = F.pmod("bucket", F.lit(n_partitions * _LISTS_PER_TASK))
    grouped = (
        join_large_buckets("anti").repartition(n_partitions, list_id).groupBy(list_id)
    )
    duplicates_df = (
        grouped.agg(F.sort_array(F.collect_list("bucket")).alias("sorted"))
        .select("sorted", F.posexplode_outer("sorted").alias("at", "bucket"))
        .where("bucket = get(sorted, at - 1)")
    )
    counts_df = duplicates_df.groupBy("bucket").agg((F.count("*") + 1).alias("count"))
    if large_buckets.row_count:
        counts_df = counts_df.unionByName(
            join_large_buckets("semi").groupBy("bucket").count()
        )
    shared_buckets = sets.derive(counts_df)
    release(large_buckets)
    return shared_buckets


def _build_leader_edges(candidates: MaterializedFrame) -> MaterializedFrame:
    """Build distinct edges from each ``node`` to each bucket's ``leader``, excluding self-loops."""
    members_df = candidates.rows.withColumn("bucket", F.explode("buckets"))
    leaders = candidates.derive(
        members_df.groupBy("bucket").agg(
            F.max_by("node", F.struct("centrality", "first")).alias("leader"),
            F.count("*").alias("count"),
        )
    )
    with_leaders_df = lookup_join(
        members_df.select("node", "bucket"), leaders, ["bucket"], key_counts="count"
    )
    leader_edges = candidates.derive(
        with_leaders_df.where("node != leader").select("node", "leader").distinct()
    )
    release(leaders)
    return leader_edges


def _verify_leader_edges(
    leader_edges: MaterializedFrame,
    contents: MaterializedFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    leader_contents = contents.select(
        F.col("node").alias("leader"), F.col("content").alias("leading")
    )
    pairs_df = lookup_join(
        leader_edges.rows.join(contents.rows, "node"),
        leader_contents,
        ["leader"],
        count_keys_in=leader_edges.rows,
    )
    verified_df = similarity.linked_pairs(pairs_df, "content", "leading")
    return verified_df.selectExpr("node AS a", "leader AS b")


def _with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns``, evaluating each only once per row.

    The generator acts as an optimizer barrier, so filters do not recompute the expressions at each
    reference. It only passes values through, because Spark would interpret its arguments instead
    of compiling them.
    """
    aliased_cols = (column.alias(name) for name, column in columns.items())
    computed_df = rows.withColumn("_computed", F.array(F.struct(*aliased_cols)))
    return computed_df.select(*rows.columns, F.inline_outer("_computed"))


def _find_unresolved_members(
    leader_edges: MaterializedFrame, labels: MaterializedFrame
) -> MaterializedFrame:
    """Return the followers of each leader whose followers span multiple components.

    Followers of leaders in the same component form one ``group``, identified by that component.
    """
    followers_df = relabel(
        leader_edges.rows.withColumn("component", F.col("node")), "component", labels
    )
    unresolved_leaders_df = (
        followers_df.groupBy("leader")
        .agg(
            F.count("*").alias("count"),
            F.expr("min(component) < max(component) AS divided"),
        )
        .where("divided")
        .selectExpr("leader", "count", "leader AS group")
    )
    leaders = leader_edges.derive(relabel(unresolved_leaders_df, "group", labels))
    with_groups_df = lookup_join(followers_df, leaders, ["leader"], key_counts="count")
    unresolved = leader_edges.derive(
        with_groups_df.select("group", "node", "component").distinct()
    )
    release(leaders)
    return unresolved


def _merge_linked_components(
    unresolved: MaterializedFrame,
    contents: MaterializedFrame,
    similarity: JaccardThreshold,
) -> MaterializedFrame:
    """Return labels that merge components connected by a matching pair within a group."""
    candidates = _filter_by_shared_shingles(unresolved, contents, similarity)
    # Join on bitmaps alone first, so shingles are recomputed only for members of a candidate pair.
    endpoints_df = _find_candidate_pairs(
        candidates.rows.drop("content"), candidates, similarity
    ).select("a.group", F.explode(F.array("a.node", "b.node")).alias("node"))
    paired_members = candidates.derive(
        candidates.rows.join(endpoints_df.distinct(), ["group", "node"])
    )
    shingled_df = paired_members.rows.withColumn(
        "shingles", similarity.shingles(F.col("content"))
    )
    pairs_df = _find_candidate_pairs(
        shingled_df, paired_members, similarity
    ).selectExpr(
        "a.component AS a",
        "b.component AS b",
        "a.shingles AS of_a",
        "b.shingles AS of_b",
    )
    edges_df = JaccardThreshold(similarity.threshold).linked_pairs(
        pairs_df, "of_a", "of_b"
    )
    labels = connected_components(edges_df, unresolved)
    release(candidates, paired_members)
    return labels


def _find_candidate_pairs(
    members: DataFrame, source: MaterializedFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return member pairs (``a``, ``b``) from different components that pass the bitmap filter."""
    left_df, right_df = assign_tiles(
        members.where("component != group"),
        members,
        F.greatest("size", F.lit(TILE_SHINGLES // 1000)),
        TILE_SHINGLES,
        source,
    )

    # Bound the overlap: each differing bit, and each shingle found in no other component, accounts
    # for an element of the symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in _BITMAP_COLUMNS
    )
    max_overlap = F.expr(
        f"least(a.shared, b.shared, (a.shared + b.shared - ({hamming_distance})) DIV 2)"
    )
    join_conditions = [
        *(F.col(f"a.{key}") == F.col(f"b.{key}") for key in TILE_KEY),
        F.expr("b.component = b.group OR a.component < b.component"),
        similarity.reached(max_overlap, F.expr("a.size + b.size")),
    ]
    return left_df.alias("a").join(right_df.alias("b").hint("merge"), join_conditions)


def _filter_by_shared_shingles(
    unresolved: MaterializedFrame,
    contents: MaterializedFrame,
    similarity: JaccardThreshold,
) -> MaterializedFrame:
    """Keep members that may share enough shingles to match another component in their group.

    Adds the set ``size``, the number of potentially ``shared`` shingles, and their parity bitmap.
    """
    group_sizes_df = unresolved.rows.groupBy("group").count()
    large_groups = unresolved.derive(group_sizes_df.where(F.col("count") > LARGE_GROUP))
    flagged_df = lookup_join(
        unresolved.rows, large_groups, ["group"], "left", key_counts="count"
    )
    members = contents.derive(flagged_df.join(contents.rows, "node"))

    def explode_shingles(subset: MaterializedFrame) -> DataFrame:
        return (
            _with_columns_computed_once(
                subset.spread("node"), shingles=similarity.shingles(F.col("content"))
            )
            .withColumn("size", F.size("shingles"))
            .select(
                "group",
                "node",
                "component",
                "size",
                F.explode("shingles").alias("shingle"),
            )
            .withColumn("shingle", F.xxhash64("group", "shingle"))
        )

    shingles_df = explode_shingles(members.where(F.isnull("count")))
    intermediates = [large_groups, members]
    if large_groups.row_count:
        large_group_shingles_df = explode_shingles(members.where(F.isnotnull("count")))
        shared_shingles = members.derive(
            large_group_shingles_df.groupBy("shingle")
            .agg(
                F.count("*").alias("count"),
                F.expr("min(component) < max(component) AS shared"),
            )
            .where("shared")
            .drop("shared")
        )
        shared_occurrences_df = lookup_join(
            large_group_shingles_df,
            shared_shingles,
            ["shingle"],
            "semi",
            key_counts="count",
        )
        shingles_df = shingles_df.unionByName(shared_occurrences_df)
        intermediates.append(shared_shingles)

    # Aggregate by bitmap word before pivoting to columns, so each shingle updates only one word.
    bitmap_cols = (
        F.expr(f"bit_xor(if(word = {i}, bits, 0)) AS {name}")
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    word_index = F.expr(f"(shingle >> 6) & {len(_BITMAP_COLUMNS) - 1} AS word")
    sketches_df = (
        shingles_df.groupBy("group", "node", "size", word_index)
        .agg(
            F.count("*").alias("shared"),
            F.expr("bit_xor(1L << (shingle & 63)) AS bits"),
        )
        .groupBy("group", "node", "size")
        .agg(F.sum("shared").alias("shared"), *bitmap_cols)
        .where(similarity.reached(F.col("shared"), F.col("size") + F.col("shared")))
    )
    candidates = members.derive(
        members.rows.drop("count").join(sketches_df, ["group", "node"])
    )
    release(*intermediates)
    return (
        _filter_by_min_overlap(candidates, similarity)
        if large_groups.row_count
        else candidates
    )


def _filter_by_min_overlap(
    members: MaterializedFrame, similarity: JaccardThreshold
) -> MaterializedFrame:
    """Keep members with enough shared shingles to match a set of their group's minimum size.

    This prunes near-duplicates whose own unique edits put them below the threshold.
    """
    min_sizes = members.derive(
        members.rows.groupBy("group").agg(F.min("size").alias("smallest"))
    )
    has_min_overlap = similarity.reached(
        F.col("shared"), F.col("size") + F.col("smallest")
    )
    candidates = members.derive(
        lookup_join(members.rows, min_sizes, ["group"]).where(has_min_overlap)
    )
    release(members, min_sizes)
    return candidates
