"""Tests that connected components match a breadth-first search, regardless of the number of iterations needed."""

import random
from collections import defaultdict

import pytest

from feedgauge.operators import joins
from feedgauge.operators.components import connected_components
from feedgauge.plans.experiments.circles import messenger_circles
from tests.compare import to_sorted_rows
from tests.tables import make_message


def generate_edge_case_graph():
    """Build a graph with a long chain, a hub with a third of the edges, a sparse subgraph, extreme IDs, duplicate edges and a self-loop."""
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(1_000, 1_400)]
    star = [(7_000, leaf) for leaf in range(2_000, 2_300)]
    sparse = [tuple(rng.sample(range(1, 400), 2)) for _ in range(200)]
    extreme = [(2**63 - 1, 0), (-(2**63), 0), (2**63 - 2, 2**63 - 3)]
    return [*chain, *star, *sparse, *extreme, *chain[:5], (9_000, 9_000)]


def bfs_components(edges):
    neighbours = defaultdict(set)
    for node, neighbour in edges:
        neighbours[node].add(neighbour)
        neighbours[neighbour].add(node)
    unvisited = set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        yield frozenset(component)


@pytest.mark.parametrize(
    "broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0], ids=["broadcasts", "shuffles only"]
)
def test_components_match_bfs_reference(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    labels_df = connected_components(
        spark.createDataFrame(generate_edge_case_graph(), "one long, other long")
    )
    assert to_sorted_rows(labels_df) == sorted(
        (node, min(component))
        for component in bfs_components(generate_edge_case_graph())
        for node in component
    )


def test_only_reciprocal_messages_connect_users(spark, make_data):
    pairs = [
        (5, 3),
        (3, 5),
        (3, 5),
        (3, 9),
        (9, 3),
        (9, 1),
        (7, 7),
        (8, None),
        (None, 8),
    ]
    data_dir = make_data(
        message_actions=[
            make_message(sender, receiver, "06-01 10:00") for sender, receiver in pairs
        ]
    )
    assert to_sorted_rows(messenger_circles(spark, data_dir)) == [
        (1, 1, 1, 0),
        (3, 3, 3, 2),
        (5, 3, 3, 1),
        (9, 3, 3, 1),
    ]
