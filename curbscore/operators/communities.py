"""Community detection on a weighted graph by parallel modularity optimisation.

As in the Louvain and Leiden methods, the search alternates between merging whole communities and
moving single nodes, and splits a community that a move has disconnected. Simultaneous moves can
conflict, so each step applies only a subset that is guaranteed to increase modularity overall.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.operators.graph import connected_components
from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize

# Gains below this are treated as floating-point error.
_GAIN_EPSILON = 1e-15


def find_communities(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and ``community`` (smallest member id).

    ``edges`` (``source``, ``target``, integer ``weight``) are undirected and have no self-loops.
    Every resulting community is connected, no merge increases modularity, and no single-node move
    increases it by more than ``tolerance``. The result is deterministic for a given graph.
    """
    adjacency = materialize(
        edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)", "weight"
        )
    )
    members = materialize(
        adjacency.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.col("node"))
    )
    total_degree = members.agg(F.sum("degree")).first()[0] or 1
    while True:
        merged = _merge_communities(adjacency, members, total_degree)
        members = _move_nodes(adjacency, merged, total_degree, tolerance)
        if members is merged:
            break
        members = _split_disconnected(adjacency, members)
    labels = members.groupBy("community").agg(F.min("node").alias("name"))
    labelled = lookup_join(members, labels, ["community"])
    return labelled.selectExpr("node", "degree", "name AS community")


def _merge_communities(
    adjacency: DataFrame, members: DataFrame, total_degree: int
) -> DataFrame:
    """Merge communities, treating each as a single node, until no merge increases modularity."""
    for seed in count():
        volumes = _compute_community_volumes(members)
        weights = (
            _attach_communities(adjacency, members)
            .filter("home != community")
            .groupBy("home", "community")
            .agg(F.sum("weight").alias("weight"))
            .join(volumes.selectExpr("community AS home", "volume AS degree"), "home")
            .withColumn("node", F.col("home"))
        )
        candidates = materialize(
            _find_best_moves(weights, volumes, total_degree, _GAIN_EPSILON)
        )
        if candidates.isEmpty():
            return members
        moves = _select_compatible_moves(candidates, total_degree, seed)
        members = _apply_moves(
            members, moves.withColumnRenamed("node", "community"), "community"
        )


def _move_nodes(
    adjacency: DataFrame, members: DataFrame, total_degree: int, tolerance: float
) -> DataFrame:
    """Move nodes while a gain exceeds ``tolerance``. Return ``members`` itself if none moves."""
    for seed in count():
        weights = (
            _attach_communities(adjacency, members)
            .groupBy("node", "degree", "home", "community")
            .agg(F.sum("weight").alias("weight"))
        )
        candidates = materialize(
            _find_best_moves(
                weights, _compute_community_volumes(members), total_degree, tolerance
            )
        )
        if candidates.isEmpty():
            return members
        members = _apply_moves(
            members, _select_compatible_moves(candidates, total_degree, seed), "node"
        )


def _split_disconnected(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never lowers modularity."""
    internal_edges = _attach_communities(adjacency, members).filter("home = community")
    components = connected_components(
        members, internal_edges.selectExpr("node AS source", "neighbour AS target")
    )
    return materialize(
        components.selectExpr("node", "degree", "component AS community")
    )


def _compute_community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community").agg(F.sum("degree").alias("volume"))


def _attach_communities(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Add the node's ``degree`` and community (``home``), and the neighbour's ``community``."""
    neighbours = members.selectExpr("node AS neighbour", "community")
    nodes = members.withColumnRenamed("community", "home")
    return adjacency.join(neighbours, "neighbour").join(nodes, "node")


def _find_best_moves(
    weights: DataFrame, volumes: DataFrame, total_degree: int, min_gain: float
) -> DataFrame:
    """Find each node's best ``destination`` and ``gain`` from its edge weight to each community.

    A singleton is never best: without self-loops, some neighbouring community always scores higher.
    """
    affinity = f"weight - degree / {total_degree} * volume"
    current_affinity = f"home_weight - degree / {total_degree} * (volume - degree)"
    gain = f"2 * (best.affinity - ({current_affinity})) / {total_degree} AS gain"
    return (
        weights.join(volumes, "community")
        .withColumn("option", F.expr(f"struct({affinity} AS affinity, community)"))
        .groupBy("node", "degree", "home")
        .agg(
            F.expr("max(option) FILTER (WHERE community != home) AS best"),
            F.expr("sum(if(community = home, weight, 0)) AS home_weight"),
        )
        .join(volumes.withColumnRenamed("community", "home"), "home")
        .selectExpr("node", "degree", "home", "best.community AS destination", gain)
        .filter(F.col("gain") > min_gain)
    )


def _select_compatible_moves(
    candidates: DataFrame, total_degree: int, seed: int
) -> DataFrame:
    """Select a non-empty subset of the candidate moves that jointly increases modularity.

    In one step a community only loses or only gains nodes, as set by its highest-priority move.
    Nodes that leave or enter it together incur a pairwise penalty of at most the product of their
    degrees, so every move except that top one must have a gain greater than its total penalty.
    """
    ranked = candidates.withColumn(
        "priority", F.expr(f"struct(xxhash64({seed}, destination) AS draw, gain, node)")
    )
    endpoints = ranked.selectExpr(
        "*", "stack(2, home, false, destination, true) AS (community, enters)"
    )
    community_flows = endpoints.groupBy("community").agg(
        F.expr("max(struct(priority, enters)) AS first"),
        F.expr("sum(if(enters, degree, 0)) AS entering"),
        F.expr("sum(if(enters, 0, degree)) AS leaving"),
    )
    peer_degree = (
        "if(priority = first.priority, 0, if(enters, entering, leaving) - degree)"
    )
    penalty = f"2 * degree / {total_degree} * company / {total_degree}"
    return (
        endpoints.join(community_flows, "community")
        .groupBy("node", "destination", "degree", "gain")
        .agg(
            F.expr("every(enters = first.enters) AS allowed"),
            F.expr(f"sum({peer_degree}) AS company"),
        )
        .filter(f"allowed AND gain > {penalty}")
        .select("node", "destination")
    )


def _apply_moves(members: DataFrame, moves: DataFrame, join_key: str) -> DataFrame:
    joined = members.join(moves, join_key, "left")
    return materialize(
        joined.selectExpr(
            "node", "degree", "coalesce(destination, community) AS community"
        )
    )
