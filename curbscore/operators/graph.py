"""Connected components and PageRank over a DataFrame of edges (``source``, ``target``)."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.operators.joins import Lookup
from curbscore.scratch import materialize

_STEPS_PER_JOB = 8
_VISIT_COLUMNS = [f"visits_{step}" for step in range(_STEPS_PER_JOB + 1)]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by a representative node.

    Each iteration contracts every node into its lowest-hash neighbour. The graph shrinks by a
    constant factor on average, so even a long chain takes only O(log n) iterations.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    active_edges = materialize(_to_undirected(edges))
    seed = 0
    while not active_edges.isEmpty():
        leaders = Lookup.of(_find_min_hash_neighbours(active_edges, seed))
        contracted = _relabel_with_leaders(
            _relabel_with_leaders(active_edges, leaders, "source"), leaders, "target"
        )
        labelled = _relabel_with_leaders(labelled, leaders, "component")
        active_edges = materialize(_to_undirected(contracted))
        seed = seed + 1
    return labelled


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = "least(source, target) AS source", "greatest(source, target) AS target"
    return edges.filter("source != target").selectExpr(*endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint to a ``leader``: the lowest-hash node among itself and its neighbours."""
    min_hash_node = (
        f"if(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    return (
        edges.selectExpr(
            "explode(array(source, target)) AS follower", f"{min_hash_node} AS leader"
        )
        .groupBy("follower")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _relabel_with_leaders(df: DataFrame, leaders: Lookup, column: str) -> DataFrame:
    joined = leaders.renamed(follower=column).attach(df, [column], "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``out_weight`` and normalised weighted PageRank (``share``).

    The ranks are proportional to the solution of ``visits = 1 + damping * inflow(visits)``, even
    with dangling nodes, so an iteration is one join and one aggregation with no global sum.
    The L1 error of the ranks is at most ``tolerance``.
    """
    edges = materialize(edges)
    nodes = Lookup.of(
        edges.selectExpr(
            "stack(2, source, weight, target, weight * 0) AS (node, out_weight)"
        )
        .groupBy("node")
        .agg(F.sum("out_weight").alias("out_weight"))
    )
    # Zero-rate self-loops keep nodes with no incoming edges in each iteration's output.
    transitions = materialize(
        nodes.renamed(node="source")
        .attach(edges, ["source"])
        .selectExpr(
            "source AS node", "target", f"{damping}D * weight / out_weight AS rate"
        )
        .union(nodes.table.selectExpr("node", "node", "0D"))
    )
    ranks = nodes.table.selectExpr("node", f"1 / (1 - {damping}D) AS visits")
    prev_delta, extrapolating = math.inf, True
    while True:
        history = _run_iterations(ranks, transitions)
        delta, total, gram_matrix = _compute_convergence_stats(history)
        if 2 * delta * damping / (1 - damping) <= tolerance * total:
            shares = history.select(
                "node", (F.col(_VISIT_COLUMNS[-1]) / total).alias("share")
            )
            return nodes.table.join(shares, "node")
        # Plain iteration guarantees this convergence rate, so stop extrapolating once it is slower.
        extrapolating = extrapolating and delta <= prev_delta * damping**_STEPS_PER_JOB
        visits_sql = (
            _build_extrapolation_sql(gram_matrix)
            if extrapolating
            else _VISIT_COLUMNS[-1]
        )
        ranks = history.selectExpr("node", f"{visits_sql} AS visits")
        prev_delta = delta


def _run_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run several iterations in one job, keeping each node's visits before and after each one."""
    history = ranks.withColumnRenamed("visits", _VISIT_COLUMNS[0])
    for step in range(1, len(_VISIT_COLUMNS)):
        prev_visits = [
            f"max(if(node = target, {name}, NULL)) AS {name}"
            for name in _VISIT_COLUMNS[:step]
        ]
        inflow = f"1 + sum(rate * {_VISIT_COLUMNS[step - 1]}) AS {_VISIT_COLUMNS[step]}"
        # Each iteration's output is already partitioned by node, the next join key.
        history = (
            transitions.join(history.hint("shuffle_hash"), "node")
            .groupBy("target")
            .agg(*map(F.expr, [*prev_visits, inflow]))
            .withColumnRenamed("target", "node")
        )
    return materialize(history)


def _compute_convergence_stats(history: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the last delta's L1 norm, the total visits, and the Gram matrix of all deltas."""
    deltas = [f"({after} - {before})" for before, after in pairwise(_VISIT_COLUMNS)]
    terms = [
        f"abs{deltas[-1]}",
        _VISIT_COLUMNS[-1],
        *[f"{a} * {b}" for a in deltas for b in deltas],
    ]
    totals_sql = ", ".join(f"coalesce(sum({term}), 0)" for term in terms)
    delta, total, *dot_products = history.selectExpr(f"array({totals_sql})").first()[0]
    return delta, total, np.reshape(dot_products, (len(deltas), len(deltas)))


def _build_extrapolation_sql(gram_matrix: np.ndarray) -> str:
    """Build SQL for the minimum-residual combination of iterates (reduced rank extrapolation)."""
    regularised = gram_matrix / gram_matrix.max() + 1e-14 * np.eye(len(gram_matrix))
    weights = np.linalg.solve(regularised, np.ones(len(gram_matrix)))
    last = _VISIT_COLUMNS[-1]
    terms = [
        f"{w}D * ({name} - {last})"
        for w, name in zip(weights / weights.sum(), _VISIT_COLUMNS[1:])
    ]
    return " + ".join([last, *terms])
