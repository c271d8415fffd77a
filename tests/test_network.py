"""Tests for graph algorithms and network analytics against dense brute-force implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support import create_df, run_sql, get_sample_dir, table, to_sorted_tuples
from tripmart.analytics import queries
from tripmart.analytics.trips import compute_hub_layovers
from tripmart.operators.graph import shortest_paths, connected_components, page_rank

KNOWN_ROUTES = """
    FROM flight_bookings
    WHERE airport_src <> airport_dst
      AND airport_src IN (SELECT airport_id FROM airports)
      AND airport_dst IN (SELECT airport_id FROM airports)
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    if request.param == "sample":
        return get_sample_dir("sf0.001")
    return request.getfixturevalue(f"{request.param}_folder")


def reference_page_rank(nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.full(len(nodes), 0.15)
    )
    return {node: score / len(nodes) for node, score in zip(nodes, scores)}


def floyd_warshall(edges):
    """Compute all-pairs shortest paths, encoding the leg count in each cost's last three digits."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    costs = np.full((len(nodes), len(nodes)), np.inf)
    for src, dst, cost in edges:
        costs[nodes.index(src), nodes.index(dst)] = cost * 1000 + 1
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    reachable = zip(*np.isfinite(costs).nonzero())
    return [
        (nodes[i], nodes[j], *divmod(int(costs[i, j]), 1000))
        for i, j in reachable
        if i != j
    ]


def generate_random_edges(seed, nodes, count):
    rng = random.Random(seed)
    node_pairs = sorted({tuple(rng.sample(nodes, 2)) for _ in range(count)})
    return [(*pair, rng.randint(1, 4)) for pair in node_pairs]


def test_airport_rank_matches_reference_page_rank(spark, folder):
    nodes = [
        node
        for (node,) in to_sorted_tuples(
            run_sql("SELECT airport_id FROM airports", folder)
        )
    ]
    edges_sql = f"SELECT airport_src, airport_dst, count(*) {KNOWN_ROUTES} GROUP BY ALL"
    expected = reference_page_rank(nodes, to_sorted_tuples(run_sql(edges_sql, folder)))
    assert dict(to_sorted_tuples(queries.airport_rank(spark, folder))) == pytest.approx(
        expected, abs=1e-9
    )


def test_page_rank_converges_on_sparse_graph_with_dangling_nodes(
    spark, without_broadcasts
):
    nodes = [*range(14), 2**62 + 1]
    edges = generate_random_edges(1, nodes[2:], 20)
    scores = page_rank(
        create_df(spark, "id long", zip(nodes)),
        create_df(spark, "src long, dst long, weight long", edges),
        tolerance=1e-3,
    )
    assert dict(to_sorted_tuples(scores)) == pytest.approx(
        reference_page_rank(nodes, edges), abs=1e-3
    )


def test_cheapest_connections_match_floyd_warshall(spark, folder):
    fares_sql = f"""
        SELECT airport_src, airport_dst, min(price) {KNOWN_ROUTES}
        AND price > 0 AND lower(trim(travel_class, ' ')) = 'economy' GROUP BY ALL
    """
    edges = to_sorted_tuples(run_sql(fares_sql, folder))
    direct_fares = {(src, dst): cost for src, dst, cost in edges}
    expected = [(*path, direct_fares.get(path[:2])) for path in floyd_warshall(edges)]
    assert to_sorted_tuples(queries.cheapest_connections(spark, folder)) == expected


def test_shortest_paths_break_ties_by_fewest_legs(spark, without_broadcasts):
    edges = generate_random_edges(2, range(12), 40)
    paths = shortest_paths(create_df(spark, "src long, dst long, cost long", edges))
    assert to_sorted_tuples(paths) == floyd_warshall(edges)


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    ascending = range(300)
    shuffled = random.Random(3).sample(range(1000, 1300), 300)
    star = range(2000, 2300)
    edges = [
        *pairwise(ascending),
        *pairwise(shuffled),
        *[(star[-1], n) for n in star],
        (5000, 5000),
    ]
    components = connected_components(create_df(spark, "src long, dst long", edges))
    members = {}
    for node, component in components.collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(ascending),
        sorted(shuffled),
        list(star),
    ]


def test_layovers_do_not_span_unparseable_legs(spark):
    def make_leg(trip_id, src, dst, departure_time, duration="60 min"):
        route = {"trip_id": trip_id, "airport_src": src, "airport_dst": dst}
        timing = {"departure_time": departure_time, "flight_duration": duration}
        return {**route, **timing, "departure_date": "2024-05-01"}

    legs = [make_leg(trip_id, 1, 2, "08:00:00") for trip_id in range(3)]
    legs += [make_leg(trip_id, 2, 3, "15:00:00") for trip_id in range(3)]
    legs += [make_leg(1, None, 4, "11:00:00", "a while"), make_leg(2, 2, 4, "noon")]
    assert to_sorted_tuples(
        compute_hub_layovers(table(spark, "flight_bookings", legs))
    ) == [(2, 1, 0, 0, 360.0)]
