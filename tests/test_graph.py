"""Test graph algorithms against brute force on small graphs with isolated nodes, dangling nodes and long chains."""

from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from farelane.graph import queries, zones
from farelane.graph.communities import refine_communities
from farelane.graph.components import connected_components, strong_components
from farelane.graph.pagerank import pagerank
from farelane.graph.paths import find_shortest_paths
from farelane.graph.resends import find_resend_clusters
from farelane.plans.expected_sql import STAGED_TRIPS
from farelane.schemas import INTEGER
from tests.builders import at, make_frame, staged_frame, make_trip
from tests.compare import duck, values


def random_edges(
    seed: int, num_nodes: int, num_edges: int
) -> list[tuple[int, int, int]]:
    rng = Random(seed)
    pairs = rng.sample(list(product(range(num_nodes), repeat=2)), num_edges)
    return [(source, target, rng.randint(1, 4)) for source, target in pairs]


def edge_frame(spark, edges, value_col="weight"):
    return make_frame(
        spark, edges, source=INTEGER, target=INTEGER, **{value_col: INTEGER}
    )


def adjacency_matrix(size: int, edges) -> np.ndarray:
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[source, target] += weight
    return weights


def reference_scc_labels(adjacency: np.ndarray) -> list[int]:
    reachable = (adjacency > 0) | np.eye(len(adjacency), dtype=bool)
    for via in range(len(adjacency)):
        reachable |= np.outer(reachable[:, via], reachable[via])
    return (reachable & reachable.T).argmax(axis=1).tolist()


def reference_pagerank(weights: np.ndarray) -> np.ndarray:
    size = len(weights)
    weights = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )


def assert_locally_optimal(
    weights: np.ndarray, final_labels: list, initial_labels: list
) -> None:
    adjacency = weights + weights.T
    modularity_matrix = (
        adjacency - np.outer(adjacency.sum(0), adjacency.sum(0)) / adjacency.sum()
    ) / adjacency.sum()
    members, initial_members = (
        np.equal.outer(ids, sorted(set(ids))) for ids in (final_labels, initial_labels)
    )
    community_matrix = members.T @ modularity_matrix @ members
    assert (
        community_matrix.trace()
        >= (initial_members.T @ modularity_matrix @ initial_members).trace() - 1e-12
    )
    assert 2 * (community_matrix - np.diag(community_matrix.diagonal())).max() <= 0.001
    node_gains = (modularity_matrix - np.diag(modularity_matrix.diagonal())) @ members
    assert 2 * (node_gains.max(axis=1) - node_gains[members]).max() <= 0.001


def test_pagerank_matches_closed_form_solution(spark):
    edges = [*random_edges(1, 16, 25), (16, 17, 1), (17, 16, 1), (0, 16, 1)]
    scores = pagerank(
        make_frame(spark, zip(range(20)), node=INTEGER), edge_frame(spark, edges)
    )
    np.testing.assert_allclose(
        [score for _, score in values(scores)],
        reference_pagerank(adjacency_matrix(20, edges)),
        0,
        1e-9,
    )


def test_strong_components(spark):
    edges = random_edges(2, 30, 45)
    result = strong_components(
        make_frame(spark, zip(range(32)), node=INTEGER), edge_frame(spark, edges)
    )
    assert values(result) == list(
        enumerate(reference_scc_labels(adjacency_matrix(32, edges)))
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(3, 3)],
        [(0, 1), (2, 0), (4, 3)],
        [(0, 1), (1, 0), (0, 1)],
        [(4, target) for target in range(9)],
    ],
    ids=["no edges", "loop", "stars", "repeated edge", "hub in the middle"],
)
def test_connected_components_on_small_graphs(spark, pairs):
    edges = [(*pair, 1) for pair in pairs]
    labels = reference_scc_labels(
        adjacency_matrix(9, edges) + adjacency_matrix(9, edges).T
    )
    expected = [
        (node, component) for node, component in enumerate(labels) if node != component
    ]
    assert values(connected_components(edge_frame(spark, edges))) == expected


def test_connected_components_on_long_chain_with_random_ids(spark):
    chain = Random(3).sample(range(40, 240), 200)
    edges = [
        *random_edges(3, 40, 25),
        *((source, target, 1) for source, target in zip(chain, chain[1:])),
    ]
    labels = reference_scc_labels(
        adjacency_matrix(240, edges) + adjacency_matrix(240, edges).T
    )
    expected = [
        (node, component) for node, component in enumerate(labels) if node != component
    ]
    assert values(connected_components(edge_frame(spark, edges))) == expected


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = [edge for edge in random_edges(4, 15, 40) if edge[0] != edge[1]]
    edges += [(node, node + 1, 1) for node in range(14, 24)]
    best = {(source, target): (cost, 1) for source, target, cost in edges}
    for via, source, target in product(range(25), repeat=3):
        if source != target and (source, via) in best and (via, target) in best:
            candidate = tuple(map(sum, zip(best[source, via], best[via, target])))
            best[source, target] = min(candidate, best.get((source, target), candidate))
    assert values(find_shortest_paths(edge_frame(spark, edges, "cost"))) == sorted(
        (*pair, *best[pair]) for pair in best
    )


@pytest.mark.parametrize(
    "start",
    [list(range(24)), [node % 3 for node in range(24)]],
    ids=["alone", "mixed up"],
)
def test_communities_converge_to_local_optimum(spark, start):
    rng = Random(5)
    pairs = [
        pair
        for pair in combinations(range(24), 2)
        if pair[0] // 6 == pair[1] // 6 or rng.random() < 0.1
    ]
    edges = [(*pair, rng.randint(1, 5)) for pair in pairs]
    initial_df = make_frame(spark, enumerate(start), node=INTEGER, community=INTEGER)
    labels = [
        community
        for _, _, community in values(
            refine_communities(edge_frame(spark, edges), initial_df)
        )
    ]
    assert_locally_optimal(adjacency_matrix(24, edges), labels, start)
    assert all(labels.index(community) == community for community in labels)


def test_resend_clusters_match_pairwise_comparison(spark):
    rng, noon = Random(6), at("2022-01-10 12:00")

    def random_offset_ms() -> int:
        return 5000 * rng.randrange(40) + rng.choice([0, 0, 1, 2500])

    points = sorted(
        {
            (random_offset_ms(), 600_000 + random_offset_ms(), rng.choice([0.0, 10.0]))
            for _ in range(260)
        }
    )
    times = np.array([point[:2] for point in points])
    fares = np.array([point[2] for point in points])
    roots = reference_scc_labels(
        (abs(times[:, None] - times).max(2) <= 10_000) & (fares[:, None] == fares)
    )

    def get_timestamps(index: int) -> list:
        return [at(noon, milliseconds=offset) for offset in points[index][:2]]

    cluster_sizes = Counter(roots)
    expected = [
        (
            *get_timestamps(index),
            1,
            2,
            fares[index],
            *get_timestamps(root),
            index == root,
            cluster_sizes[root],
        )
        for index, root in enumerate(roots)
        if cluster_sizes[root] > 1
    ]
    trips = [
        make_trip(
            get_timestamps(index)[0],
            dropoff_datetime=get_timestamps(index)[1],
            fare_amount=fare,
            do_location_id=zone,
        )
        for index, fare in enumerate(fares)
        for zone in (2, None)
    ]
    assert len(cluster_sizes) > 40
    assert values(find_resend_clusters(staged_frame(spark, trips))) == expected


def test_legs_require_two_trips_of_at_least_one_minute_and_use_lower_median(
    spark, lookups
):
    legs = {
        (1, 2): [100, 200],
        (2, 3): [60, 61, 900],
        (1, 3): [500, 501],
        (3, 4): [59, 300],
        (3, 9): [70, 80],
    }
    trips = [
        make_trip(seconds=time, pu_location_id=a, do_location_id=b)
        for (a, b), times in legs.items()
        for time in times
    ]
    result = zones.compute_travel_times(staged_frame(spark, trips), lookups.zones)
    assert values(result) == [
        (1, 2, 100, 1, 100),
        (1, 3, 161, 2, 500),
        (2, 3, 61, 1, 61),
    ]


@pytest.fixture(scope="module")
def sample_flows(data_dir):
    """Return the sample's sorted lookup zone IDs, their boroughs, and the origin-destination trip count matrix."""
    ids, boroughs = zip(
        *duck(data_dir)
        .sql("SELECT location_id, borough FROM zone_lookup ORDER BY 1")
        .fetchall()
    )
    routes = duck(data_dir).sql(
        f"SELECT pu_location_id, do_location_id, count(*) FROM ({STAGED_TRIPS}) GROUP BY ALL"
    )
    index = {zone: position for position, zone in enumerate(ids)}
    edges = [
        (index[a], index[b], trip_count)
        for a, b, trip_count in routes.fetchall()
        if a in index and b in index
    ]
    return np.array(ids), np.array(boroughs), adjacency_matrix(len(ids), edges)


def test_zone_pagerank_on_sample_data(spark, data_dir, sample_flows):
    ids, _, flows = sample_flows
    expected = np.column_stack(
        [ids, flows.sum(1), flows.sum(0), reference_pagerank(flows)]
    )
    np.testing.assert_allclose(
        values(queries.zone_pagerank(spark, data_dir)), expected, 0, 1e-9
    )


def test_zone_communities_on_sample_data(spark, data_dir, sample_flows):
    ids, boroughs, flows = sample_flows
    flows = flows - np.diag(flows.diagonal())
    trip_counts = flows.sum(0) + flows.sum(1)
    result = values(queries.zone_communities(spark, data_dir))
    active = trip_counts > 0
    assert [row[:2] for row in result] == list(zip(ids[active], trip_counts[active]))
    assert_locally_optimal(
        flows[active][:, active], [row[2] for row in result], list(boroughs[active])
    )


def test_fastest_paths_on_sample_data(spark, data_dir, sample_flows):
    ids = sample_flows[0].tolist()
    legs_sql = f"""
    SELECT pu_location_id, do_location_id, quantile_disc(seconds, 0.5)
    FROM (SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS seconds FROM ({STAGED_TRIPS}))
    WHERE seconds >= 60 AND pu_location_id <> do_location_id AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2"""
    direct_costs = {
        (ids.index(a), ids.index(b)): cost
        for a, b, cost in duck(data_dir).sql(legs_sql).fetchall()
    }
    # NumPy orders complex numbers lexicographically: by real part (cost), then by imaginary part (hop count).
    best = np.full((len(ids), len(ids)), complex(np.inf))
    for pair, cost in direct_costs.items():
        best[pair] = cost + 1j
    for via in range(len(ids)):
        best = np.minimum(best, best[:, [via]] + best[via])
    expected = [
        (ids[a], ids[b], best[a, b].real, best[a, b].imag, direct_costs.get((a, b)))
        for a, b in np.argwhere(np.isfinite(best))
        if a != b
    ]
    assert values(queries.fastest_zone_paths(spark, data_dir)) == expected
