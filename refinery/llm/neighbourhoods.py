"""Task-local similarity computations for NN-descent, each over a bounded set of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from refinery.llm.batches import SLICE_SIZE
from refinery.llm.vectors import to_unit_vectors

CANDIDATE_SCHEMA = "node long, neighbour long, cosine double"
PROBE_SCHEMA = "node long, group long"
COUNT_SCHEMA = "group long, component long, node long, links long, found long"
# In a sorted run, each vector is compared with at least this many rows on either side.
WINDOW_ROWS = 128

# Number of nearest neighbours emitted as candidates for each vector, even if below the threshold.
_NUM_NEAREST = 2
# Safety margin that exceeds the floating-point error of an angle, in radians.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CosineComparator:
    """Compares vectors by cosine similarity and emits links and nearest neighbours as candidates."""

    threshold: float
    max_neighbours: int

    def along_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each ``node`` with the rows in a sliding window over the input order.

        Rows with a null cosine map each linked vector to the root of its component in the batch.
        They keep dense clusters connected when members have more links than a neighbour list holds.
        """
        for batch in batches:
            nodes = batch["node"].to_numpy()
            vectors = to_unit_vectors(batch["embedding"])
            links = []
            for start in range(0, len(nodes), WINDOW_ROWS):
                block = slice(start, start + WINDOW_ROWS)
                window = slice(max(0, start - WINDOW_ROWS), start + 2 * WINDOW_ROWS)
                cosines = vectors[block] @ vectors[window].T
                cosines[nodes[block, None] == nodes[window]] = -np.inf
                row, column = np.nonzero(self._worth_proposing(cosines))
                yield _build_candidate_batch(
                    nodes[block][row], nodes[window][column], cosines[row, column]
                )
                links.append(
                    np.argwhere(cosines >= self.threshold) + (start, window.start)
                )
            roots = _find_component_roots(len(nodes), np.concatenate(links))
            non_root = roots != np.arange(len(nodes))
            yield _build_candidate_batch(
                nodes[non_root],
                nodes[roots[non_root]],
                pa.nulls(non_root.sum(), pa.float64()),
            )

    def around_pivots(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the local join on each neighbourhood's ``members``, skipping pairs of old members.

        A candidate must exceed the member's ``floor``, the lowest cosine in its full neighbour list.
        """
        for batch in batches:
            neighbourhoods = batch["members"]
            width = neighbourhoods.value_lengths().to_numpy().max()
            step = 1 + SLICE_SIZE // (width * len(neighbourhoods[0][0]["embedding"]))
            for start in range(0, len(neighbourhoods), step):
                yield self._introduce(neighbourhoods.slice(start, step), width)

    def within_reach(self, points: pa.Table, balls: pa.Table) -> pa.Table:
        """Pair each point with the bounding balls that could contain a vector linked to it.

        A ball contains the vectors whose cosine with its ``centre`` is at least its ``rim``.
        """
        row = column = np.empty(0, np.int64)
        if points.num_rows and balls.num_rows:
            radii = np.arccos(balls["rim"].to_numpy().clip(-1, 1))
            search_radii = radii + np.arccos(self.threshold) + _ANGLE_TOLERANCE
            cosines = (
                to_unit_vectors(points["embedding"])
                @ to_unit_vectors(balls["centre"]).T
            )
            row, column = np.nonzero(
                (cosines >= np.cos(search_radii)) | (search_radii >= np.pi)
            )
        return pa.table(
            {"node": points["node"].take(row), "group": balls["node"].take(column)}
        )

    def count_links(self, queries: pa.Table, cluster: pa.Table) -> pa.Table:
        """Count each vector's matches in a tile as ``found``, and sum their ``copies`` as ``links``.

        A link between two border (non-core) points of a cluster is seen from both ends, so it is
        counted only on the query side.
        """
        id_cols = ["group", "component", "node"]
        if not queries.num_rows or not cluster.num_rows:
            return pa.schema(
                dict.fromkeys([*id_cols, "links", "found"], pa.int64())
            ).empty_table()
        left = queries["node"].to_numpy()
        right = cluster["node"].to_numpy()
        cosines = (
            to_unit_vectors(queries["embedding"])
            @ to_unit_vectors(cluster["embedding"]).T
        )
        is_link = (cosines >= self.threshold) & (left[:, None] != right)
        seen_once = is_link & (
            queries["visiting"].to_numpy()[:, None] | cluster["core"].to_numpy()
        )
        link_counts = (
            is_link @ cluster["copies"].to_numpy(),
            queries["copies"].to_numpy() @ seen_once,
        )
        match_counts = np.append(is_link.sum(axis=1), seen_once.sum(axis=0))
        ids = {
            name: np.append(queries[name].to_numpy(), cluster[name].to_numpy())
            for name in id_cols
        }
        return pa.table(
            ids | {"links": np.concatenate(link_counts), "found": match_counts}
        ).filter(match_counts > 0)

    def _introduce(self, neighbourhoods: pa.ListArray, width: int) -> pa.RecordBatch:
        members = neighbourhoods.flatten()
        is_valid = np.arange(width) < neighbourhoods.value_lengths().to_numpy()[:, None]

        def pad(values: np.ndarray) -> np.ndarray:
            padded = np.zeros((*is_valid.shape, *values.shape[1:]), values.dtype)
            padded[is_valid] = values
            return padded

        nodes, is_new, min_cosines = (
            pad(members.field(name).to_numpy(zero_copy_only=False))
            for name in ("node", "fresh", "floor")
        )
        vectors = pad(to_unit_vectors(members.field("embedding")))
        cosines = vectors @ vectors.transpose(0, 2, 1)
        pair_mask = (
            is_valid[:, :, None]
            & is_valid[:, None]
            & (is_new[:, :, None] | is_new[:, None])
        )
        pair_mask &= nodes[:, :, None] != nodes[:, None]
        cosines[~pair_mask | (cosines <= min_cosines[:, :, None])] = -np.inf
        pivot, row, column = np.nonzero(self._worth_proposing(cosines))
        return _build_candidate_batch(
            nodes[pivot, row], nodes[pivot, column], cosines[pivot, row, column]
        )

    def _worth_proposing(self, cosines: np.ndarray) -> np.ndarray:
        sorted_cosines = np.sort(cosines, axis=-1)[..., ::-1]
        nearest_cutoff, capacity_cutoff = (
            sorted_cosines[..., :rank][..., -1:]
            for rank in (_NUM_NEAREST, self.max_neighbours)
        )
        cutoff = np.minimum(nearest_cutoff, np.maximum(capacity_cutoff, self.threshold))
        return (cosines >= cutoff) & (cosines > -np.inf)


def _build_candidate_batch(
    nodes: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"node": nodes, "neighbour": neighbours, "cosine": cosines})


def _find_component_roots(num_nodes: int, links: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(links := links[roots[links[:, 0]] != roots[links[:, 1]]]):
        endpoint_roots = roots[links]
        np.minimum.at(roots, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
