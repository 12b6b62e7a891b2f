"""Single-machine reference implementations of graph and clustering algorithms for tests."""

from collections import Counter, defaultdict

import numpy as np


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = start
                frontier += neighbours[node]
    return roots


def modularity(edges, community: dict) -> float:
    """Compute the modularity of a community assignment over undirected `(a, b, weight)` edges."""
    total_weight = sum(weight for _, _, weight in edges)
    strength = Counter()
    for a, b, weight in edges:
        strength[community[a]] += weight
        strength[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (s / (2 * total_weight)) ** 2 for s in strength.values()
    )


def louvain(edges) -> dict:
    """Assign each node to a community using the Louvain method."""
    community = {node: node for edge in sorted(edges) for node in edge[:2]}
    while True:
        graph = defaultdict(Counter)
        for a, b, weight in sorted(edges):
            graph[community[a]][community[b]] += weight
            graph[community[b]][community[a]] += weight
        labels = _move_nodes(graph)
        if len(set(labels.values())) == len(graph):
            return community
        community = {node: labels[old_label] for node, old_label in community.items()}


def _move_nodes(graph: dict) -> dict:
    strength = {node: edges.total() for node, edges in graph.items()}
    total = sum(strength.values())
    labels = {node: node for node in graph}
    community_strength = dict(strength)
    moved = True
    while moved:
        moved = False
        for node, edges in graph.items():
            weight_to = Counter({labels[node]: 0})
            for neighbour, weight in edges.items():
                weight_to[labels[neighbour]] += weight * (neighbour != node)
            community_strength[labels[node]] -= strength[node]
            gains = {
                label: weight_to[label] * total
                - community_strength[label] * strength[node]
                for label in weight_to
            }
            best_label = max(gains, key=gains.get)
            community_strength[best_label] += strength[node]
            moved |= best_label != labels[node]
            labels[node] = best_label
    return labels


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest cost of Lloyd's algorithm over `n_init` k-means++ initializations."""
    costs = []
    for seed in range(n_init):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dist = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=min_sq_dist / min_sq_dist.sum())],
                ]
            )
        for _ in range(50):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)
