"""Brute-force reference implementations used to verify the Spark algorithms."""

from collections import Counter, defaultdict
from math import asin, cos, radians, sin, sqrt

import numpy as np

Edges = list[tuple[int, int, int]]


def haversine_metres(a, b) -> float:
    sin_half_dlat = sin(radians(b[0] - a[0]) / 2)
    sin_half_dlon = sin(radians(b[1] - a[1]) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(a[0])) * cos(radians(b[0])) * sin_half_dlon**2
    )
    return 2 * 6_371_000 * asin(sqrt(min(1, haversine)))


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(labels: dict) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labels.items():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def solve_stationary_distribution(
    edges: Edges, damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    n = len(nodes)
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    out_degree = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0,
        damping * weights / np.maximum(out_degree, 1) + (1 - damping) / n,
        1 / n,
    )
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - transitions.T + 1, np.ones(n))))


def modularity(edges: Edges, labels: dict) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = 0
    degrees = Counter()
    for a, b, weight in edges:
        internal_weight += weight * (labels[a] == labels[b])
        degrees[labels[a]] += weight
        degrees[labels[b]] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def assert_good_communities(edges: Edges, labels: dict, tolerance: float) -> None:
    """Assert that communities are labelled by their smallest node, connected and locally optimal.

    No single node move or community merge may raise modularity by more than ``tolerance``.
    """
    communities = group_by_label(labels)
    assert all(
        labels[node] == min(community)
        for community in communities
        for node in community
    )
    assert (
        find_connected_components(
            labels, [(a, b) for a, b, _ in edges if labels[a] == labels[b]]
        )
        == communities
    )
    community_ids = set(labels.values())
    max_modularity = modularity(edges, labels) + tolerance
    for community_id in [*community_ids, "a new one"]:
        for node in labels:
            assert modularity(edges, labels | {node: community_id}) <= max_modularity
        for community in communities:
            assert (
                modularity(edges, labels | dict.fromkeys(community, community_id))
                <= max_modularity
            )


def assert_clusters_converged(
    vectors: dict, assignments: dict, num_clusters: int
) -> float:
    """Assert that k-means has converged and return the fraction of variance unexplained.

    ``assignments`` maps ids to (cluster, distance).
    """
    ids = sorted(vectors)
    assert sorted(assignments) == ids
    points = np.array([vectors[i] for i in ids])
    labels = np.array([assignments[i][0] for i in ids])
    assert list(dict.fromkeys(labels)) == list(range(num_clusters))
    centroids = np.array(
        [points[labels == c].mean(axis=0) for c in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(ids)), labels]
    assert np.allclose(assigned_distances, [assignments[i][1] for i in ids], atol=1e-9)
    assert np.all(assigned_distances <= distances.min(axis=1) + 1e-9)
    return (assigned_distances**2).sum() / (
        ((points - points.mean(axis=0)) ** 2).sum() or 1
    )
