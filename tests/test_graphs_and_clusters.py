import random
from itertools import combinations, pairwise

import pytest

from curbscore.operators.communities import find_communities
from curbscore.operators.graph import connected_components, pagerank
from curbscore.operators.kmeans import kmeans
from tests import brute_force
from tests.rows import make_df
from tests.support import collect_sorted_rows

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(600)),
        *[(1000, leaf) for leaf in range(1001, 1200)],
        (2000, 2000),
    ]
    nodes = [*range(600), *range(1000, 1200), 2000, 2001]
    components_df = connected_components(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        make_df(spark, "source bigint, target bigint", edges),
    )
    labels = dict(components_df.select("node", "component").collect())
    assert brute_force.group_by_label(labels) == brute_force.find_connected_components(
        nodes, edges
    )


def test_pagerank_with_cycle_self_loop_dangling_node_and_source(spark):
    edges = [
        (1, 2, 1),
        (2, 3, 4),
        (3, 1, 1),
        (4, 1, 3),
        (4, 4, 2),
        (4, 5, 1),
        (6, 4, 9),
    ]
    ranked = pagerank(make_df(spark, EDGE_SCHEMA, edges)).collect()
    shares = {row.node: row.share for row in ranked}
    assert shares == pytest.approx(
        brute_force.solve_stationary_distribution(edges), abs=1e-9
    )
    assert {row.node: row.out_weight for row in ranked} == {
        1: 1,
        2: 4,
        3: 1,
        4: 6,
        5: 0,
        6: 9,
    }


def collect_communities(spark, edges, partitions=1):
    result_df = find_communities(
        make_df(spark, EDGE_SCHEMA, edges).repartition(partitions), 0.001
    )
    return dict(result_df.select("node", "community").collect())


def test_communities_separate_bridged_cliques_and_star(spark):
    groups = [range(0, 5), range(10, 15), range(20, 25), range(30, 60)]
    edges = [(a, b, 3) for group in groups[:3] for a, b in combinations(group, 2)]
    edges += [(4, 10, 1), (14, 20, 1)] + [(30, leaf, 1) for leaf in range(31, 60)]
    assert brute_force.group_by_label(collect_communities(spark, edges)) == set(
        map(frozenset, groups)
    )


def test_communities_converge_deterministically_on_random_graph(spark):
    rng = random.Random(4)
    edges = [
        (a, b, rng.choice([1, 1, 9]))
        for a, b in rng.sample([*combinations(range(30), 2)], 70)
    ]
    labels = collect_communities(spark, edges)
    brute_force.assert_good_communities(edges, labels, 0.001)
    assert collect_communities(spark, edges[::-1], partitions=5) == labels


def collect_clusters(spark, vectors, num_clusters, partitions=1):
    df = make_df(spark, "id bigint, vector array<double>", list(vectors.items()))
    clustered_df = kmeans(df.repartition(partitions), "id", "vector", num_clusters)
    return {row[0]: row[1:] for row in collect_sorted_rows(clustered_df.drop("vector"))}


def test_kmeans_converges_and_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    vectors = {i: [rng.gauss(i % 3, 0.4), rng.random()] for i in range(90)}
    result = collect_clusters(spark, vectors, 4)
    assert brute_force.assert_clusters_converged(vectors, result, 4) < 0.3
    assert (
        collect_clusters(spark, dict(reversed(vectors.items())), 4, partitions=6)
        == result
    )


def test_kmeans_makes_no_more_clusters_than_distinct_vectors(spark):
    vectors = {9: [0.1, 0.2], 3: [1 / 3, 0.0], 5: [0.1, 0.2], 7: [1 / 3, 0.0]}
    brute_force.assert_clusters_converged(
        vectors, collect_clusters(spark, vectors, 5), 2
    )
