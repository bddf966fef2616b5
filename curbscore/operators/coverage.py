"""Greedy maximum coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.scratch import materialize


def greedy_max_coverage(coverage: DataFrame, limit: int) -> list[tuple[int, int]]:
    """Greedily select up to ``limit`` candidates by marginal gain (newly covered weight).

    ``coverage`` has a row (``candidate``, ``item``, ``weight``) for each item a candidate covers.
    Returns (candidate, marginal gain) pairs in selection order. Ties go to the smaller
    candidate id, and selection stops when no candidate adds weight.

    A candidate that ranks first for all of its items keeps its gain until it is selected. Each
    iteration selects all such candidates at once, with the same result as selecting one at a time.
    """
    coverage, selected = materialize(coverage.filter(F.col("weight") > 0)), []
    while True:
        covered = coverage.filter(
            F.col("candidate").isin([candidate for candidate, _ in selected])
        )
        locally_best = _find_locally_best_candidates(
            coverage.join(covered.select("item"), "item", "left_anti")
        )
        top_candidates = map(
            tuple, locally_best.orderBy(F.desc("gain"), "candidate").take(limit)
        )
        updated = sorted(
            [*selected, *top_candidates], key=lambda pair: (-pair[1], pair[0])
        )[:limit]
        if updated == selected:
            return selected
        selected = updated


def _find_locally_best_candidates(coverage: DataFrame) -> DataFrame:
    gains = coverage.groupBy("candidate").agg(
        F.sum("weight").alias("gain"), F.count("*").alias("items")
    )
    sort_key = F.struct((-F.col("gain")).alias("order"), "candidate", "gain", "items")
    return (
        coverage.join(gains, "candidate")
        .groupBy("item")
        .agg(F.min(sort_key).alias("best"))
        .groupBy("best.candidate", "best.gain", "best.items")
        .count()
        .filter(F.col("count") == F.col("items"))
        .select("candidate", "gain")
    )
