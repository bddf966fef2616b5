"""Deterministic k-means whose result is independent of input partitioning.

MLlib's implementation samples initial centroids per partition and may leave clusters empty. Here
k-means++ sampling uses ID hashes, means use decimal sums, and empty clusters are reinitialized.
Multiple runs share each pass over the data, and only centroids are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.functions.literals import array_literal
from curbscore.scratch import materialize

Centroids = list[list[float]]

_NUM_INITS = 8
_TRIAL_STEPS = 3
_SQUARED_DISTANCES_SQL = """
    transform(_centres, centre ->
        aggregate(zip_with(centre, _vector, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b))
"""


def kmeans(
    df: DataFrame, id_column: str, vector_column: str, num_clusters: int
) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` to the cluster centroid.

    Clusters are numbered from 0 in order of their smallest ID and are never empty. Fewer than
    ``num_clusters`` are returned only if there are not enough distinct vectors.
    """
    points = materialize(
        df.withColumns({"_id": F.col(id_column), "_vector": F.col(vector_column)})
    )
    runs = _init_centroids(points, num_clusters)
    for _ in range(_TRIAL_STEPS):
        runs, costs = _run_lloyd_step(points, runs)
    best_run = [runs[costs.index(min(costs))]]
    history = []
    while best_run not in history:
        history.append(best_run)
        best_run, _ = _run_lloyd_step(points, best_run)
    assignments = _assign_clusters(points, best_run)
    min_ids = dict(assignments.groupBy("_cluster").agg(F.min("_id")).collect())
    cluster_order = array_literal(sorted(min_ids, key=min_ids.get), "bigint")
    return assignments.select(
        *df.columns,
        (F.array_position(cluster_order, F.col("_cluster")) - 1)
        .cast("int")
        .alias("cluster"),
        F.sqrt("_cost").alias("distance"),
    )


def _assign_clusters(points: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Return one row per point and run, with the nearest centroid and its squared distance."""
    all_centroids = array_literal(runs, "array<array<double>>")
    return (
        points.select("*", F.posexplode(all_centroids).alias("_start", "_centres"))
        .withColumn("_costs", F.expr(_SQUARED_DISTANCES_SQL))
        .withColumn("_cost", F.array_min("_costs"))
        .withColumn("_cluster", F.expr("array_position(_costs, _cost)"))
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Sample centroids with k-means++, weighting by squared distance to the nearest prior one."""
    runs = [[] for _ in range(_NUM_INITS)]
    for draw in range(num_clusters):
        uniform_sql = (
            f"(pmod(xxhash64(_id, _start, {draw}), 1000000007) + 1) / 1000000008"
        )
        runs = _add_centroid(
            points, runs, F.expr(f"coalesce(_cost, 1) / -ln({uniform_sql})")
        )
    return runs


def _add_centroid(
    points: DataFrame, runs: list[Centroids], priority: Column
) -> list[Centroids]:
    """Add to each run the point with the highest ``priority`` that is not already a centroid."""
    selected = dict(
        _assign_clusters(points, runs)
        .filter("coalesce(_cost, 1) > 0")
        .groupBy("_start")
        .agg(F.max_by("_vector", F.struct(priority, "_id")))
        .collect()
    )
    return [
        [*centroids, selected[i]] if i in selected else centroids
        for i, centroids in enumerate(runs)
    ]


def _run_lloyd_step(
    points: DataFrame, runs: list[Centroids]
) -> tuple[list[Centroids], list[float]]:
    """Apply one Lloyd iteration to each run; return the new centroids and pre-update costs."""
    dimensions = len(runs[0][0]) if runs[0] else 0
    mean_sql = ", ".join(
        f"{_exact_sum_sql(f'_vector[{i}]')} / count(*)" for i in range(dimensions)
    )
    cluster_stats = (
        _assign_clusters(points, runs)
        .groupBy("_start", "_cluster")
        .agg(F.expr(f"array({mean_sql})"), F.expr(_exact_sum_sql("_cost")))
    )
    updated_runs = [[] for _ in runs]
    costs = [0.0 for _ in runs]
    for run_id, _cluster, centroid, cost in sorted(cluster_stats.collect()):
        updated_runs[run_id].append(centroid)
        costs[run_id] += cost
    for run_id, centroids in enumerate(runs):
        for _empty_cluster in range(len(centroids) - len(updated_runs[run_id])):
            [updated_runs[run_id]] = _add_centroid(
                points, [updated_runs[run_id]], F.col("_cost")
            )
    return updated_runs, costs


def _exact_sum_sql(expression: str) -> str:
    return f"double(sum(CAST({expression} AS decimal(28, 16))))"
