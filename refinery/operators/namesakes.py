"""Fuzzy-match the names of nearby points, finding every matching pair even in dense areas.

Points have a unique ``id``, a ``name``, a ``longitude`` and a ``latitude``. Distances are
great-circle distances in whole metres.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.geo import haversine_distance_m
from refinery.functions.grid import explode_nearby_cells, grid_cell, with_cartesian
from refinery.operators.joins import lookup_join, many_to_many_join
from refinery.scratch import MaterializedFrame, release, materialize, store_as_table

# Cells with more points than this are joined on matching names instead of compared pairwise.
CROWDED_CELL = 256
# If more names than this share a segment key, they are blocked again on their remaining text.
CROWDED_KEY = 32

# Names up to this length are blocked on deletion variants, and longer ones on three segments.
_SHORT_NAME_LENGTH = 18
_MAX_EDIT_DISTANCE = 2
# Names are compared within coarse cells whose edge length is this multiple of the search radius.
_COARSE_CELL_FACTOR = 64

_POINT_COLUMNS = ("id", "name", "longitude", "latitude")


def find_similar_neighbours(points: DataFrame, radius_m: int) -> DataFrame:
    """Return all unique pairs of points within the radius whose names are at most two edits apart.

    The result has ``id_a``, ``id_b``, ``distance_m`` and ``name_edits``, with ``id_a < id_b``.

    Each pair is generated only in its first point's home cell; the second point is replicated to
    every cell within the search radius. This bounds the number of comparisons in sparse cells. In
    dense cells, only points whose names are already known to match are compared.
    """
    reach = radius_m + 1
    cell_size = 4.0 * reach
    replicated = explode_nearby_cells(with_cartesian(points), reach, cell_size)
    is_home_cell = F.col("cell") == grid_cell(cell_size)
    cell_points = materialize(
        replicated.select("cell", *_POINT_COLUMNS, is_home_cell.alias("home"))
    ).rows
    cell_counts = cell_points.groupBy("cell").count()
    dense_cells = materialize(
        cell_counts.where(F.col("count") > CROWDED_CELL).select("cell")
    )

    sparse_points = lookup_join(cell_points, dense_cells, ["cell"], "anti")
    candidates = _select_join_side(sparse_points.where("home"), "a").join(
        _select_join_side(sparse_points, "b"), "cell"
    )
    if dense_cells.row_count:
        dense_candidates = _match_within_cells(
            lookup_join(cell_points, dense_cells, ["cell"], "semi"), reach
        )
        candidates = candidates.unionByName(dense_candidates)

    distance = haversine_distance_m(
        F.col("longitude_a"),
        F.col("latitude_a"),
        F.col("longitude_b"),
        F.col("latitude_b"),
    )
    return (
        candidates.where("id_a < id_b")
        .select(
            "id_a",
            "id_b",
            distance.alias("distance_m"),
            _edit_distance().alias("name_edits"),
        )
        .where((F.col("distance_m") <= radius_m) & (F.col("name_edits") >= 0))
    )


def _match_within_cells(cell_points: DataFrame, reach: float) -> DataFrame:
    """Return pairs of points with similar names, matched in the first point's home cell."""
    right = lookup_join(
        _select_join_side(cell_points, "b"),
        materialize(_find_similar_names(cell_points, reach)),
        ["name_b"],
    )
    return many_to_many_join(
        _select_join_side(cell_points.where("home"), "a"),
        right,
        ["cell", "name_a"],
        "id_a",
    )


def _find_similar_names(cell_points: DataFrame, reach: float) -> DataFrame:
    """Pair each ``name_a`` with itself and with every similar ``name_b`` in the same coarse cell.

    Each name has many blocking keys. Coarse cells are much wider than regular cells, so a point is
    rarely replicated to a second one and its keys are usually generated only once.
    """
    coarse_points = explode_nearby_cells(
        with_cartesian(cell_points), reach, _COARSE_CELL_FACTOR * reach
    )
    candidates = generate_candidate_pairs(
        coarse_points.select(F.xxhash64("cell").alias("group"), "name")
    ).rows
    symmetric_pairs = F.stack(F.lit(2), "name_a", "name_b", "name_b", "name_a")
    return (
        candidates.where(_edit_distance() >= 0)
        .select(symmetric_pairs.alias("name_a", "name_b"))
        .union(cell_points.select("name").distinct().select("name", "name"))
    )


def generate_candidate_pairs(names: DataFrame) -> MaterializedFrame:
    """Return distinct candidate pairs covering all names in a ``group`` at most two edits apart.

    Names that share a blocking key are paired, unless the key is a segment shared by too many
    names. Those names form a new group instead. The shared segment and the group's common prefix
    and suffix are stripped, which preserves edit distance, and the remaining text is blocked again.
    """
    pending = store_as_table(
        names.selectExpr("group", "name", "name AS rest").distinct()
    )
    pairs_by_level = []
    intermediates = [pending]
    while not pairs_by_level or pending.row_count:
        keyed = pending.spread("group", "name").select(
            "*", F.inline(_keys(F.col("rest")))
        )
        keyed = keyed.withColumn("group", F.xxhash64("group", "key"))
        counts = keyed.groupBy("group").agg(
            F.count("*").alias("uses"), F.max("own").alias("own")
        )
        blocks = store_as_table(counts.where("own AND uses > 1").drop("own"))
        block_members = store_as_table(
            lookup_join(keyed, blocks, ["group"], key_counts="uses")
        )
        is_hot_segment = (F.col("uses") > CROWDED_KEY) & F.col("start").isNotNull()
        left = block_members.rows.where(~is_hot_segment & F.col("own")).selectExpr(
            "group", "name AS name_a"
        )
        right = block_members.rows.where(~is_hot_segment).selectExpr(
            "group", "name AS name_b"
        )
        pairs_by_level.append(many_to_many_join(left, right, ["group"], "name_a"))
        pending = store_as_table(
            _strip_common_substrings(block_members.rows.where(is_hot_segment))
        )
        intermediates += [blocks, block_members, pending]

    pairs = reduce(DataFrame.union, pairs_by_level).where("name_a != name_b")
    name_columns = ("name_a", "name_b")
    ordered = pairs.select(F.least(*name_columns), F.greatest(*name_columns)).toDF(
        *name_columns
    )
    candidates = store_as_table(ordered.distinct())
    release(*intermediates)
    return candidates


def _keys(text: Column) -> Column:
    """Build the array of blocking keys for ``text``.

    Two strings within two edits always share a key that is flagged ``own`` for the shorter one.

    Short strings use symmetric deletion: matching strings become equal after deleting up to two
    characters from each, with few false positives. Long strings have too many deletion variants,
    so they are split into three segments instead. Two edits leave at least one segment of the
    shorter string intact and shift it by at most two positions. Segment keys include the segment's
    ``start`` and ``end`` offsets.
    """
    length = F.length(text)

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start)

    def build_entry(
        key: Column, is_own: Column, start: Column | None, end: Column | None
    ) -> Column:
        span = (
            F.lit(start).cast("int").alias("start"),
            F.lit(end).cast("int").alias("end"),
        )
        return F.struct(key.alias("key"), is_own.alias("own"), *span)

    def hash_deletion_variants(first_pos: Column) -> Column:
        def hash_variant(second_pos: Column) -> Column:
            slices = (
                slice_text(F.lit(0), first_pos),
                slice_text(first_pos + 1, second_pos),
                slice_text(second_pos + 1, length),
            )
            return F.xxhash64(F.concat(*slices))

        return F.transform(F.sequence(first_pos, length), hash_variant)

    def build_segment_keys(shorter_length: Column) -> Column:
        def build_shifted_keys(shift: Column) -> Column:
            boundaries = [
                (shorter_length * i / 3).cast("int") + shift for i in range(4)
            ]
            is_own = (shorter_length == length) & (shift == 0)
            entries = (
                build_entry(
                    F.xxhash64(shorter_length, F.lit(segment_index), slice_text(*span)),
                    is_own,
                    *span,
                )
                for segment_index, span in enumerate(pairwise(boundaries))
            )
            return F.array(*entries)

        return F.flatten(
            F.transform(
                F.sequence(F.lit(-_MAX_EDIT_DISTANCE), F.lit(_MAX_EDIT_DISTANCE)),
                build_shifted_keys,
            )
        )

    deletion_hashes = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(0), length), hash_deletion_variants))
    )
    deletion_keys = F.transform(
        deletion_hashes, lambda key: build_entry(key, F.lit(True), None, None)
    )
    segment_keys = F.filter(
        F.flatten(
            F.transform(
                F.sequence(length - _MAX_EDIT_DISTANCE, length), build_segment_keys
            )
        ),
        lambda segment: (segment["start"] >= 0) & (segment["end"] <= length),
    )
    return F.concat(
        F.when(
            length <= _SHORT_NAME_LENGTH + _MAX_EDIT_DISTANCE, deletion_keys
        ).otherwise(F.array()),
        F.when(length > _SHORT_NAME_LENGTH, segment_keys).otherwise(F.array()),
    )


def _strip_common_substrings(crowded: DataFrame) -> DataFrame:
    """Remove the shared segment from each ``rest``, then its group's common prefix and suffix."""

    def common_prefix_length(column: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(column), ""), F.split(F.max(column), ""), F.equal_null
        )
        return (
            F.array_position(F.array_append(char_matches, False), False).cast("int") - 1
        )

    remainder = F.col("rest")
    stripped = crowded.withColumn(
        "rest", F.expr("left(rest, start) || substr(rest, `end` + 1)")
    )
    prefix_length = F.least(common_prefix_length(remainder), F.min(F.length(remainder)))
    suffix_length = F.least(
        common_prefix_length(F.reverse(remainder)),
        F.min(F.length(remainder)) - prefix_length,
    )
    affix_lengths = materialize(
        stripped.groupBy("group").agg(
            prefix_length.alias("head"), suffix_length.alias("tail")
        )
    )
    trim_expr = "substr(rest, head + 1, length(rest) - head - tail) AS rest"
    return (
        lookup_join(stripped, affix_lengths, ["group"])
        .selectExpr("group", "name", trim_expr)
        .distinct()
    )


def _edit_distance() -> Column:
    """Return the Levenshtein distance between ``name_a`` and ``name_b``, or -1 above the limit."""
    return F.levenshtein("name_a", "name_b", _MAX_EDIT_DISTANCE)


def _select_join_side(cell_points: DataFrame, side: str) -> DataFrame:
    return cell_points.select(
        "cell", *(F.col(name).alias(f"{name}_{side}") for name in _POINT_COLUMNS)
    )
