"""Tests comparing graph algorithms with sequential implementations, with edges in one or many chunks."""

import random
from collections import defaultdict

import pytest

from docklake.operators import graph
from docklake.operators.frames import create_local_frame
from docklake.operators.proximity import with_point
from docklake.spatial.positions import region
from tests.builders import moved, session_settings
from tests.comparison import assert_same_rows

# Base for node IDs too large for a double to represent exactly.
LARGE_INT = 2**60


@pytest.fixture(params=[40, 100_000], ids=["small chunks", "one chunk"], autouse=True)
def chunk_size(spark, request):
    with session_settings(spark, {graph.CHUNK_ROWS_SETTING: request.param}):
        yield


def make_bigint_df(spark, rows, columns):
    names = columns.split()
    return create_local_frame(
        spark,
        (dict(zip(names, row)) for row in rows),
        ", ".join(f"{name} bigint" for name in names),
    )


@pytest.fixture(scope="module")
def links():
    """Return bidirectional edges for a sparse random graph, a self-loop and a long chain with shuffled IDs."""
    rng = random.Random(4)
    chain = rng.sample(range(LARGE_INT, LARGE_INT + 500), 70)
    edges = [(rng.randint(-30, 30), rng.randint(-30, 30), -1) for _ in range(35)] + [
        (99, 99, -1)
    ]
    edges += [(a, b, index // 5) for index, (a, b) in enumerate(zip(chain, chain[1:]))]
    return edges + [(b, a, region_id) for a, b, region_id in edges]


def breadth_first_search(edges, start_nodes):
    neighbours = defaultdict(set)
    for source, target, _ in edges:
        neighbours[source].add(target)
    visited, frontier, hops = {}, {start: start for start in start_nodes}, 0
    while frontier:
        visited |= {node: (hops, start) for node, start in frontier.items()}
        candidates = [
            (start, neighbour)
            for node, start in frontier.items()
            for neighbour in neighbours[node] - visited.keys()
        ]
        frontier, hops = {
            node: start for start, node in sorted(candidates, reverse=True)
        }, hops + 1
    return visited


def test_connected_components(spark, links):
    expected = {
        (node, min(breadth_first_search(links, [node]))) for node, _, _ in links
    }
    assert_same_rows(
        graph.connected_components(
            make_bigint_df(spark, links, "source target region")
        ),
        expected,
    )


def test_shortest_paths_break_ties_by_smallest_start_node(spark, links):
    start_nodes = {
        links[0][0],
        links[1][0],
        links[2][1],
        links[36][0],
        links[40][0],
        12345,
    }
    paths_df = graph.shortest_paths(
        make_bigint_df(spark, links, "source target region"),
        make_bigint_df(spark, zip(start_nodes), "node"),
    )
    assert_same_rows(
        paths_df,
        [
            (node, *path)
            for node, path in breadth_first_search(links, start_nodes).items()
        ],
    )


def test_iterations_scale_with_chunk_count_not_chain_length(spark, monkeypatch):
    """The 160 stations are 400 metres apart, with shuffled IDs and row order."""
    rng = random.Random(5)
    node_ids = rng.sample(range(1000), 161)
    rows = [
        {"source": a, "target": b, **moved(400 * index)}
        for index, (a, b) in enumerate(zip(node_ids, node_ids[1:]))
    ]
    edges_df = create_local_frame(
        spark,
        rng.sample(rows, 160),
        "source bigint, target bigint, lat double, lon double",
    )
    pending_counts = []
    original_filter = graph.covering_filter
    monkeypatch.setattr(
        graph,
        "covering_filter",
        lambda pending_df, *args: pending_counts.append(pending_df.count())
        or original_filter(pending_df, *args),
    )
    paths_df = graph.shortest_paths(
        with_point(edges_df).select("source", "target", region()),
        make_bigint_df(spark, [node_ids[:1]], "node"),
    )
    assert_same_rows(
        paths_df, [(node, hops, node_ids[0]) for hops, node in enumerate(node_ids)]
    )
    # There are at most four chunks, and a straight line enters each range of the space-filling curve only a few times.
    assert len(pending_counts) <= 3 * 4 and max(pending_counts) <= 2


def test_greedy_transfers_match_sequential_implementation(spark):
    rng = random.Random(6)
    remaining = {
        node: rng.randint(1, 9)
        for node in [*range(25), *range(LARGE_INT, LARGE_INT + 25)]
    }
    pairs = {(rng.randrange(25), LARGE_INT + rng.randrange(25)) for _ in range(150)}
    edges = sorted(
        (rng.randint(0, 6), a, b, remaining[a], remaining[b], rng.randint(0, 3))
        for a, b in pairs
    )
    expected = []
    for cost, source, target, *_ in edges:
        if amount := min(remaining[source], remaining[target]):
            remaining[source] -= amount
            remaining[target] -= amount
            expected.append((source, target, cost, amount))
    assert_same_rows(
        graph.greedy_transfers(
            make_bigint_df(spark, edges, "cost source target offer need region")
        ),
        expected,
    )
