"""Test graph and distance operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from staylens.functions.geo import EARTH_RADIUS_KM
from staylens.guests.rivals import closest_rivals
from staylens.operators.clusters import cluster_within
from staylens.operators.components import label_components
from staylens.operators.nearest import nearest_within
from staylens.operators.pagerank import pagerank
from tests.awkward_tables import TOWN_COORDINATES
from tests.comparison import assert_rows


def reference_components(nodes, edges) -> list[tuple]:
    """Return each node with the minimum node ID and size of its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def haversine_km(a: tuple, b: tuple) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = map(math.radians, a), map(math.radians, b)
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def generate_points_near_towns(count: int, degrees: float, seed: int) -> list[tuple]:
    rng = random.Random(seed)

    def jitter_point(lat: float, lng: float) -> tuple:
        wrapped_lng = (lng + rng.uniform(-degrees, degrees) + 180) % 360 - 180
        return lat - rng.uniform(0, 2 * degrees), wrapped_lng

    return [jitter_point(*rng.choice(TOWN_COORDINATES)) for _ in range(count)]


def test_connected_components_handle_long_chains_and_hubs(table):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(150), 150)))
    hub_edges = [(299, node) for node in range(200, 260)]
    random_edges = [
        (rng.randrange(150, 200), rng.randrange(150, 200)) for _ in range(30)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, (270, 270), *chain_edges[:5]]

    nodes_df = table("node int", [(node,) for node in range(300)])
    result = label_components(
        nodes_df, "node", table("a int, b int", [*edges, (None, 1)])
    )

    expected = reference_components(range(300), edges)
    assert_rows(result.select("node", "group_id", "group_size"), expected)


@pytest.mark.parametrize(
    "senders", [15, 25, 0], ids=["dead ends", "no dead end", "no edge"]
)
def test_pagerank_matches_power_iteration(table, senders):
    rng, nodes = random.Random(2), range(25)
    edges = Counter((source, rng.randrange(22)) for source in [*range(senders)] * 4)
    out_degree = Counter(source for source, _ in edges.elements())
    scores = dict.fromkeys(nodes, 1 / 25)
    for _ in range(7):
        contribs = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_degree[n]) / 25
        )
        for (source, target), weight in edges.items():
            contribs[target] += scores[source] * weight / out_degree[source]
        scores = {node: 0.15 / 25 + 0.85 * contribs[node] for node in nodes}

    weighted_edges = [(*edge, weight) for edge, weight in edges.items()]
    result = pagerank(
        table("node int", [(node,) for node in nodes]),
        table("source int, target int, weight int", weighted_edges),
        iterations=7,
    )
    assert_rows(result, scores.items())


@pytest.mark.parametrize("agency_hotels", [0, 4])
def test_closest_rivals_are_exact_regardless_of_agency_threshold(table, agency_hotels):
    rng = random.Random(7)
    sizes = [60, 45, 30, 30, *[5, 3, 2, 1] * 15]
    visits = [
        (n, hotel)
        for n, size in enumerate(sizes)
        for hotel in rng.sample(range(60), size)
    ]
    guest_sets = [
        {guest for guest, visited in visits if visited == hotel} for hotel in range(60)
    ]
    expected = []
    for hotel, guests in enumerate(guest_sets):
        overlaps = (
            (n, len(guests & other), len(guests | other))
            for n, other in enumerate(guest_sets)
        )
        rivals = [
            (n, shared, shared / union)
            for n, shared, union in overlaps
            if n != hotel and shared > 1
        ]
        closest = sorted(rivals, key=lambda rival: -rival[2])[:2]
        expected += [(hotel, rank, *rival) for rank, rival in enumerate(closest, 1)]
    bookings = table("user_id int, hotel_id bigint", visits * 2)
    assert_rows(closest_rivals(bookings, 2, agency_hotels), expected)


@pytest.mark.parametrize("few_points", [64, 3], ids=["direct", "cut"])
def test_nearest_neighbor_matches_brute_force(table, few_points):
    origins = generate_points_near_towns(150, degrees=0.8, seed=4)
    targets = [
        *generate_points_near_towns(200, degrees=0.15, seed=5),
        origins[0],
        origins[0],
    ]
    nearest = (
        (origin, min((haversine_km(origin, t), t) for t in targets))
        for origin in origins
    )
    expected = [(*origin, *target, km) for origin, (km, target) in nearest if km <= 50]
    assert 0 < len(expected) < len(origins)

    schema = "lat double, lng double"
    result = nearest_within(
        table(schema, origins), table(schema, targets), 50, few_points
    )
    assert_rows(result, expected)


def test_nearest_neighbor_breaks_ties_by_lowest_latitude_then_longitude(table):
    schema = "lat double, lng double"
    targets = [(0.25, 0.0), (-0.25, 0.0), (0.0, 20.25), (0.0, 19.75)]
    result = nearest_within(
        table(schema, [(0.0, 0.0), (0.0, 20.0)]), table(schema, targets), 50
    )
    assert_rows(result.select("target_lat", "target_lng"), [(-0.25, 0.0), (0.0, 19.75)])


@pytest.mark.parametrize("few_pairs", [4096, 2], ids=["direct", "cut"])
def test_clusters_match_brute_force(table, few_pairs):
    points = generate_points_near_towns(260, degrees=0.03, seed=6)
    points += points[:20]
    ids = range(len(points))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if haversine_km(points[a], points[b]) <= 1
    ]

    points_df = table("id int, lat double, lng double", [(n, *points[n]) for n in ids])
    assert_rows(
        cluster_within(points_df, 1.0, few_pairs), reference_components(ids, edges)
    )
