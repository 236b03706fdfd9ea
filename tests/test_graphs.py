import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from arcmatch.kernels.graphs import find_connected_components
from arcmatch.operators.clusters import density_clusters, bipartite_clusters
from arcmatch.operators.graphs import connected_components, shortest_paths
from arcmatch.operators.similarity import group_near_duplicates
from tests.support import (
    around,
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    is_valid,
)

pytestmark = pytest.mark.concurrent

POINTS = list(filter(is_valid, generate_edge_case_points(11)))


def components(edges):
    """Map each node to the smallest node in its connected component, using set unions."""
    groups = {}
    for a, b in edges:
        if b not in groups.get(a, ()):
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


@settings(database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_connected_components_kernel(edges):
    nodes, roots = find_connected_components(*np.array(edges).T)
    assert dict(zip(nodes, roots)) == components(edges)


def test_connected_components_of_long_chain_star_and_isolated_pairs(any_strategy):
    edges = [(n, n + 1) for n in range(500)] + [(9000, n) for n in range(-400, -1)]
    edges += [(n, n + 1) for n in range(1000, 1100, 2)] + [(7000, 7000), (3, 4)]
    random.Random(0).shuffle(edges)
    actual = connected_components(create_df(any_strategy, edges, "a BIGINT, b BIGINT"))
    assert_same_rows(actual, list(components(edges).items()))


def test_shortest_paths_across_partitions(spark):
    rng = random.Random(1)
    edges = [
        (n, n + step, rng.choice([0.0, 1.0, 2.5]))
        for n in range(300)
        for step in (-2, 1, 3)
    ]
    edges += [(900, 0, 1.0)]
    costs = {0: 4.0, 250: 100.0}
    start_nodes = create_df(spark, costs.items(), "node BIGINT, cost DOUBLE")
    for _ in range(300):
        for source, target, length in edges:
            if source in costs:
                costs[target] = min(costs.get(target, math.inf), costs[source] + length)
    graph = create_df(spark, edges, "source BIGINT, target BIGINT, length DOUBLE")
    assert_same_rows(
        shortest_paths(graph, start_nodes, col("source")), list(costs.items())
    )


def test_density_clusters_match_brute_force(any_strategy):
    neighbors = {
        point.id: [other.id for other in around(point, POINTS, 0.4)] for point in POINTS
    }
    core_ids = {
        point_id
        for point_id, neighbor_ids in neighbors.items()
        if len(neighbor_ids) >= 4
    }
    labels = components((a, b) for a in core_ids for b in neighbors[a] if b in core_ids)

    def build_expected_row(point_id):
        cluster_id = min(
            (labels[other] for other in neighbors[point_id] if other in core_ids),
            default=None,
        )
        role = (
            "core"
            if point_id in core_ids
            else "noise" if cluster_id is None else "border"
        )
        return point_id, role, cluster_id

    actual = density_clusters(create_df(any_strategy, POINTS), "id", 0.4, 4)
    assert_same_rows(actual, list(map(build_expected_row, neighbors)))


def test_bipartite_clusters_match_brute_force(any_strategy):
    right_points = generate_edge_case_points(12)
    labels = components(
        ((1, a.id), (0, b.id)) for a in POINTS for b in around(a, right_points, 0.4)
    )
    input_dfs = create_df(any_strategy, POINTS), create_df(any_strategy, right_points)
    left, right = bipartite_clusters(*input_dfs, "id", 0.4)
    for side, actual in enumerate([right, left]):
        expected = [
            (node[1], root[1]) for node, root in labels.items() if node[0] == side
        ]
        assert_same_rows(actual, expected)


def test_near_duplicates_allow_one_edit_at_any_position(any_strategy):
    rng = random.Random(2)
    # Synthetic names built from characters of one to four bytes.
    names = {
        p.id: "".join(rng.choices("aéぽ𝒳", k=rng.choice([0, 1, 3, 4, 5, 6])))
        for p in POINTS
    }

    def is_within_one_edit(a, b):
        offsets = ((1, 1), (0, 1), (1, 0))
        return any(
            a[:i] == b[:i] and a[i + x :] == b[i + y :]
            for i in range(7)
            for x, y in offsets
        )

    named_points = [point for point in POINTS if names[point.id]]
    candidate_pairs = [
        (a.id, b.id)
        for a in named_points
        for b in around(a, named_points, 0.4)
        if a != b
    ]
    expected = components(
        (a, b) for a, b in candidate_pairs if is_within_one_edit(names[a], names[b])
    )
    rows = [(*point, names[point.id]) for point in POINTS]
    points = create_df(
        any_strategy, rows, "id BIGINT, lat DOUBLE, lon DOUBLE, name STRING"
    )
    actual = group_near_duplicates(points, "id", col("name"), 0.4)
    assert_same_rows(actual, list(expected.items()))
