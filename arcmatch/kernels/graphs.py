"""Graph algorithms that run locally on one partition of the edges."""

from __future__ import annotations

import numpy as np


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of edges ``src[i]``-``dst[i]`` and the smallest node in their component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]


def relax_edges(
    source: np.ndarray, target: np.ndarray, length: np.ndarray, source_cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes reachable from finite-cost sources and their shortest-path costs."""
    nodes, endpoints = np.unique(np.concatenate([source, target]), return_inverse=True)
    source, target = np.split(endpoints, 2)
    cost = np.full(len(nodes), np.inf)
    np.minimum.at(cost, source, source_cost)
    is_improved = np.isfinite(cost)
    while is_improved.any():
        is_active = is_improved[source]
        previous_cost = cost.copy()
        np.minimum.at(
            cost, target[is_active], cost[source[is_active]] + length[is_active]
        )
        is_improved = cost < previous_cost
    is_reachable = np.isfinite(cost)
    return nodes[is_reachable], cost[is_reachable]
