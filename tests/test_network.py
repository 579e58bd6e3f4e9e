"""Compare graph algorithms with pure Python reference implementations."""

import heapq
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, get_physical_plan, run_sql, to_sorted_tuples
from tests.rows import make_df
from tripstrata.network.zones import zone_communities, zone_flow_rank, zone_travel_times
from tripstrata.operators.communities import detect_communities
from tripstrata.operators.joins import MAX_BROADCAST_BYTES
from tripstrata.operators.pagerank import pagerank
from tripstrata.operators.paths import shortest_paths
from tripstrata.sources.scratch import materialize
from tripstrata.statements import statement

ALL_DATASETS = pytest.mark.parametrize(
    "data", ["small_city", "awkward_city", "empty_city"]
)


def make_edges_df(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return make_df(spark, rows, "src int, dst int, weight bigint")


def routed_trips(data_dir):
    sql = f"SELECT pickup_location_id, dropoff_location_id, minutes FROM ({statement('routed_trips')})"
    return to_sorted_tuples(run_sql(data_dir, sql))


def reference_pagerank(weights):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(200):
        teleport_mass = sum(
            score * (0.15 if out_weights[node] else 1) for node, score in scores.items()
        )
        next_scores = {node: teleport_mass / len(nodes) for node in nodes}
        for (src, dst), weight in weights.items():
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores


def dijkstra_lengths(lengths):
    adjacency, distances = defaultdict(list), {}
    for (src, dst), length in lengths.items():
        adjacency[src].append((dst, length))
    for src in list(adjacency):
        queue = [(0.0, src)]
        while queue:
            distance, node = heapq.heappop(queue)
            if (src, node) not in distances:
                distances[src, node] = distance
                for dst, length in adjacency[node]:
                    heapq.heappush(queue, (distance + length, dst))
    return {
        (src, dst): distance for (src, dst), distance in distances.items() if src != dst
    }


def modularity(weights, labels):
    total_weight = sum(weights.values())
    internal_fraction = 0
    volumes = Counter()
    for (src, dst), weight in weights.items():
        volumes[labels[src]] += weight / total_weight
        internal_fraction += weight / total_weight * (labels[src] == labels[dst])
    return internal_fraction - sum(volume**2 for volume in volumes.values())


def assert_locally_optimal(rows, weights, initial_labels):
    labels = {node: community for node, _, community in rows}
    degrees = Counter()
    for (src, _), weight in weights.items():
        degrees[src] += weight
    assert {node: degree for node, degree, _ in rows} == degrees
    communities = set(labels.values())
    assert all(
        label == min(node for node in labels if labels[node] == label)
        for label in communities
    )

    moves = [
        labels | {node: label} for node in labels for label in [*communities, "alone"]
    ]
    merges = [
        {node: a if label == b else label for node, label in labels.items()}
        for a in communities
        for b in communities
    ]
    baseline = {
        node: (
            ("alone", node)
            if initial_labels.get(node) is None
            else initial_labels[node]
        )
        for node in labels
    }
    assert max(
        modularity(weights, candidate) for candidate in [*moves, *merges, baseline]
    ) <= (modularity(weights, labels) + 1e-6)


def test_pagerank_handles_self_loops_and_dangling_and_unreachable_nodes(spark):
    weights = {
        (1, 2): 3,
        (1, 3): 1,
        (2, 1): 1,
        (2, 2): 2,
        (2, 4): 2,
        (3, 4): 1,
        (3, 1): 1,
        (5, 1): 7,
    }
    scores = pagerank(make_edges_df(spark, weights), damping=0.85)
    assert dict(to_sorted_tuples(scores)) == pytest.approx(
        reference_pagerank(weights), abs=1e-9
    )


def test_pagerank_broadcasts_small_graph_without_coalescing(
    spark, only_measured_broadcasts, monkeypatch
):
    plans = []

    def spy_materialize(df, name):
        if name == "pagerank":
            plans.append(get_physical_plan(df))
        return materialize(df, name)

    monkeypatch.setattr("tripstrata.operators.pagerank.materialize", spy_materialize)
    weights = {(1, 2): 1, (2, 3): 1, (3, 1): 1}
    assert dict(
        to_sorted_tuples(pagerank(make_edges_df(spark, weights), damping=0.85))
    ) == pytest.approx(reference_pagerank(weights))
    assert plans
    for plan in plans:
        assert "Coalesce" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_shortest_paths_match_dijkstra(spark, only_measured_broadcasts, max_bytes):
    rng = random.Random(6)
    lengths = {tuple(rng.sample(range(25), 2)): rng.randrange(1, 30) for _ in range(60)}
    expected = [
        (*pair, distance) for pair, distance in dijkstra_lengths(lengths).items()
    ]
    edges = make_edges_df(spark, lengths).withColumnRenamed("weight", "length")
    assert_same_rows(shortest_paths(edges, max_bytes), expected)


def test_community_detection_recovers_cliques_from_poor_initial_labels(spark):
    cliques = [range(4), range(4, 8), range(8, 12)]
    weights = {
        (a, b): 5 for clique in cliques for a in clique for b in clique if a != b
    }
    weights |= {(3, 4): 1, (4, 3): 1, (7, 8): 2, (8, 7): 2}
    initial_labels = {
        0: "x",
        1: "x",
        2: "x",
        4: "x",
        3: "y",
        5: "y",
        6: "y",
        8: "z",
        9: "z",
        10: None,
        99: "z",
    }
    initial_df = make_df(
        spark, list(initial_labels.items()), "node int, community string"
    )
    rows = to_sorted_tuples(
        detect_communities(make_edges_df(spark, weights), initial_df)
    )
    assert_locally_optimal(rows, weights, initial_labels)
    assert all(community == node - node % 4 for node, _, community in rows)


def test_community_detection_converges_on_bipartite_graph(spark):
    weights = {
        (a, b): 1 + (a + b) % 3 for a in range(8) for b in range(8) if a % 2 != b % 2
    }
    initial_labels = {node: str(node % 2) for node in range(8)}
    initial_df = make_df(
        spark, list(initial_labels.items()), "node int, community string"
    )
    assert_locally_optimal(
        to_sorted_tuples(detect_communities(make_edges_df(spark, weights), initial_df)),
        weights,
        initial_labels,
    )


@ALL_DATASETS
def test_zone_flow_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    weights = Counter((src, dst) for src, dst, _ in routed_trips(data_dir))
    assert_same_rows(
        zone_flow_rank(spark, data_dir), list(reference_pagerank(weights).items())
    )


@ALL_DATASETS
def test_zone_travel_times(spark, request, data):
    data_dir = request.getfixturevalue(data)
    durations = defaultdict(list)
    for src, dst, minutes in routed_trips(data_dir):
        if src != dst and minutes > 0:
            durations[src, dst].append(minutes)
    edges = {
        pair: statistics.median_low(times)
        for pair, times in durations.items()
        if len(times) >= 3
    }
    expected = [
        (*pair, total_minutes, edges.get(pair))
        for pair, total_minutes in dijkstra_lengths(edges).items()
    ]
    assert_same_rows(zone_travel_times(spark, data_dir), expected)


@ALL_DATASETS
def test_zone_communities(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = [(src, dst) for src, dst, _ in routed_trips(data_dir) if src != dst]
    weights = Counter([*edges, *[(dst, src) for src, dst in edges]])
    borough_lookup = {
        row[0]: row[1]
        for row in to_sorted_tuples(run_sql(data_dir, statement("dim_location_scd1")))
    }
    boroughs = {src: borough_lookup.get(str(src)) for src, _ in weights}
    assert_locally_optimal(
        to_sorted_tuples(zone_communities(spark, data_dir)), weights, boroughs
    )
