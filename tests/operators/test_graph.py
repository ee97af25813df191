"""Tests for chain resolution and connected components against brute-force references."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from refinery.operators.graph import connected_components, resolve_chain_roots
from tests.support.compare import collect_by_key
from tests.support.rows import create_dataframe


def find_root_and_depth(
    links: dict[int, int], node: int
) -> tuple[int | None, int | None]:
    visited = set()
    while node in links:
        if node in visited:
            return None, None
        visited.add(node)
        node = links[node]
    return node, len(visited)


def brute_force_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_resolves_chains_of_any_length_and_detects_cycles():
    links = {node: node + 1 for node in range(300)}
    links |= {400: 400, 500: 501, 501: 502, 502: 500}
    links |= {node: node - 1 for node in range(503, 540)}
    links |= dict.fromkeys(range(600, 900), 150)
    chains_df = resolve_chain_roots(
        create_dataframe("node int, target int", links.items())
    ).rows
    assert collect_by_key(chains_df, "node", "final", "hops") == {
        node: find_root_and_depth(links, node) for node in links
    }


def test_connected_components_on_path_star_and_random_graphs():
    rng = Random(5)
    edges = list(pairwise(rng.sample(range(120), 120)))
    edges += [(499, leaf) for leaf in range(200, 400)]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    edges += [(900, 900), *edges[:20]]
    labels_df = connected_components(create_dataframe("a int, b int", edges)).rows
    assert collect_by_key(labels_df, "node", "component") == brute_force_components(
        edges
    )


def test_trivial_graphs_return_no_rows():
    assert resolve_chain_roots(
        create_dataframe("node int, target int", [])
    ).rows.isEmpty()
    assert connected_components(
        create_dataframe("a int, b int", [(1, 1)])
    ).rows.isEmpty()
