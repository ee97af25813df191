"""Tests for spatial proximity searches against brute-force pairwise comparison."""

from __future__ import annotations

import math
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest

from refinery.operators import joins, namesakes
from refinery.operators.nearest import find_nearest_within_radius
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import create_dataframe

POINTS_SCHEMA = "id int, name string, longitude double, latitude double"
# A typical location, the antimeridian and the North Pole.
CLUSTER_CENTRES = [(-120.0, 38.0), (180.0, 10.0), (0.0, 89.9995)]


def generate_points(rng: Random, names: list[str], spreads: list[float]) -> list[tuple]:
    points = []
    for point_id, name in enumerate(names):
        (x, y), spread = rng.choice(CLUSTER_CENTRES), rng.choice(spreads)
        x = x + rng.uniform(-spread, spread)
        y = y + rng.uniform(-spread, spread)
        points.append((point_id, name, (x + 180) % 360 - 180, min(y, 89.99999)))
    return points


def haversine_m(a: tuple, b: tuple) -> int:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a[2:], *b[2:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    haversine = math.sin((lat_b - lat_a) / 2) ** 2 + lon_term
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(haversine)) + 0.5)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def misspell(rng: Random, name: str) -> str:
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(name) + 1)
        inserted = rng.choice(["", "z", "\U0001f393"])
        num_removed = rng.randrange(2)
        name = name[:position] + inserted + name[position + num_removed :]
    return name


@pytest.mark.parametrize(
    ("crowded_cell", "crowded_key"), [(1, 1_000), (1, 6), (1_000, 1_000)]
)
def test_finds_each_similar_pair_exactly_once(monkeypatch, crowded_cell, crowded_key):
    monkeypatch.setattr(namesakes, "CROWDED_CELL", crowded_cell)
    monkeypatch.setattr(namesakes, "CROWDED_KEY", crowded_key)
    monkeypatch.setattr(joins, "PAIRED_ROWS", 3)
    rng = Random(7)
    base_names = [
        "".join(rng.choices("abcé", k=length)) for length in (0, 2, 12, 64, 66, 90)
    ]
    names = [misspell(rng, rng.choice(base_names)) for _ in range(200)]
    points = generate_points(rng, names, [0, 0.0005, 0.002])

    nearby_pairs = (
        (a, b) for a, b in combinations(points, 2) if haversine_m(a, b) <= 100
    )
    scored_pairs = (
        (a[0], b[0], haversine_m(a, b), edit_distance(a[1], b[1]))
        for a, b in nearby_pairs
    )
    expected = {pair: 1 for pair in scored_pairs if pair[-1] <= 2}
    assert len(expected) > 100
    assert (
        collect_multiset(
            namesakes.find_similar_neighbours(
                create_dataframe(POINTS_SCHEMA, points), 100
            )
        )
        == expected
    )


def test_long_names_with_common_prefix_generate_few_candidate_pairs():
    prefix = "the western regional association of campus wetland volunteers, branch "
    rng = Random(3)
    names = [prefix + "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(3_000)]
    near_duplicate = names[0].replace("western", "eastern")
    df = create_dataframe(
        "group int, name string", ((0, name) for name in [*names, near_duplicate])
    )
    candidates = namesakes.generate_candidate_pairs(df)
    assert (near_duplicate, names[0]) in collect_multiset(candidates.rows)
    assert candidates.row_count < 100


def test_selects_nearest_donor_in_group_and_breaks_ties_by_lowest_id():
    rng = Random(11)
    points = generate_points(rng, rng.choices("ab", k=900), [0, 1e-6, 1e-4, 0.01, 0.5])
    query_points, donors = points[:200], points[200:]

    expected = {}
    for point in query_points:
        nearest = min(
            (haversine_m(point, donor), donor[0])
            for donor in donors
            if donor[1] == point[1]
        )
        if nearest[0] <= 5_000:
            expected[point[0]] = nearest
    assert 100 < len(expected) < len(query_points)
    result_df = find_nearest_within_radius(
        create_dataframe(POINTS_SCHEMA, query_points),
        create_dataframe(POINTS_SCHEMA, donors),
        ["name"],
        5_000,
    )
    assert collect_by_key(result_df, "id", "distance_m", "donor_id") == expected
