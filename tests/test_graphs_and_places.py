import itertools
import math
import random
from collections import Counter

import pytest

from sparkmart import operators
from sparkmart.functions.geo import EARTH_RADIUS_KM
from tests.compare import assert_rows, rows

PLACES_SCHEMA = "id int, lat double, lon double"
DEGREES_PER_KM = 180 / math.pi / EARTH_RADIUS_KM


def distance_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def all_pairs_within(places: list[tuple], radius_km: float) -> list[tuple]:
    return [
        (a[0], b[0])
        for a, b in itertools.combinations(places, 2)
        if distance_km(a, b) <= radius_km
    ]


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def expected_clusters(places: list[tuple], radius_km: float) -> list[tuple]:
    labels = reference_connected_components(
        [place[0] for place in places], all_pairs_within(places, radius_km)
    )
    cluster_sizes = Counter(labels.values())
    return [
        (place_id, cluster_id, cluster_sizes[cluster_id])
        for place_id, cluster_id in labels.items()
    ]


@pytest.fixture(scope="module")
def awkward_places() -> list[tuple]:
    """Return points covering a sparse area, a dense cluster, duplicate coordinates, the antimeridian and a pole."""
    uniform = random.Random(3).uniform
    coordinates = [
        *[(48 + uniform(0, 0.2), 11 + uniform(0, 0.3)) for _ in range(120)],
        *[(48.1 + uniform(0, 0.004), 11.1 + uniform(0, 0.004)) for _ in range(60)],
        *[(0.0, 0.0)] * 10,
        *[
            (-17 + uniform(0, 0.05), sign * (180 - uniform(0, 0.02)))
            for sign in (1, -1) * 10
        ],
        *[(90 - uniform(0, 0.04), uniform(-180, 180)) for _ in range(20)],
    ]
    return [(place_id, *lat_lon) for place_id, lat_lon in enumerate(coordinates)]


def test_nearby_pairs(frame, awkward_places):
    pairs_df = operators.nearby_pairs(
        frame(PLACES_SCHEMA, awkward_places), 2, places_per_task=8
    )
    assert_rows(pairs_df.drop("distance_km"), all_pairs_within(awkward_places, 2))


@pytest.mark.parametrize("points_per_cell", [3, 32])
def test_proximity_clusters(frame, awkward_places, points_per_cell):
    clusters_df = operators.proximity_clusters(
        frame(PLACES_SCHEMA, awkward_places), 2, points_per_cell
    )
    assert_rows(clusters_df, expected_clusters(awkward_places, 2))


@pytest.mark.parametrize("bridge_km, cluster_count", [(1.999, 1), (2.001, 2)])
def test_dense_clusters_merge_only_when_closest_pair_is_within_radius(
    frame, bridge_km, cluster_count
):
    west_km = [0.9 - 0.002 * step for step in range(60)]
    east_km = [0.9 + bridge_km + 0.002 * step for step in range(60)]
    places = [
        (place_id, 0.0, km * DEGREES_PER_KM)
        for place_id, km in enumerate(west_km + east_km)
    ]
    expected = expected_clusters(places, 2)
    assert len({cluster_id for _, cluster_id, _ in expected}) == cluster_count
    assert_rows(
        operators.proximity_clusters(
            frame(PLACES_SCHEMA, places), 2, points_per_cell=16
        ),
        expected,
    )


def test_spatial_operators_handle_single_point_empty_input_and_zero_radius(frame):
    assert rows(
        operators.proximity_clusters(frame(PLACES_SCHEMA, [(1, 5.0, 5.0)]), 2)
    ) == [(1, 1, 1)]
    assert rows(operators.nearby_pairs(frame(PLACES_SCHEMA, []), 2)) == []
    with pytest.raises(ValueError):
        operators.nearby_pairs(frame(PLACES_SCHEMA, []), 0)


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_on_long_path_and_star_graphs(
    frame, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    path_edges = itertools.pairwise(random.Random(0).sample(range(-200, 200), 400))
    edges = [
        *path_edges,
        *[(1_000, n) for n in range(1_001, 1_250)],
        (2_001, 2_000),
        (2_000, 2_001),
    ]
    labels = dict(rows(operators.connected_components(frame("a int, b int", edges))))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    assert len(set(labels.values())) == 3
    assert all(
        expected[component] == expected[node] for node, component in labels.items()
    )


def test_follow_chains_handles_long_chains_and_cycles(frame):
    chain = [(n, n + 1) for n in range(150)]
    cycles = [(200, 200), (300, 301), (301, 302), (302, 300), (310, 311), (311, 300)]
    result_df = operators.follow_chains(
        frame("node int, successor int", [*chain, *cycles, (400, 75)])
    )
    assert_rows(
        result_df,
        [
            *[(n, 150, 150 - n) for n, _ in chain],
            *[(n, None, None) for n, _ in cycles],
            (400, 150, 76),
        ],
    )


def test_follow_chains_handles_skewed_successor(frame, as_if_huge):
    edges = [(n, 100) for n in range(40)] + [(100, 101)]
    result_df = operators.follow_chains(frame("node int, successor int", edges))
    assert_rows(result_df, [(n, 101, 2) for n in range(40)] + [(100, 101, 1)])
