"""Aggregation on high-cardinality keys, with task sizes bounded regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPING_ROWS_SETTING = "spark.curbscore.groupingRows"
_DEFAULT_GROUPING_ROWS = 250_000
_SAMPLED_ROWS_PER_TASK = 100


def aggregate_high_cardinality(
    df: DataFrame, key_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute ``df.groupBy(*key_cols).agg(*aggs)``, optimised for mostly single-row groups.

    Spark's partial aggregation would hold all keys of an input split in memory for no benefit, then
    shuffle them to a fixed number of partitions. Instead, rows are repartitioned first, into as
    many partitions as needed. Only hot keys, which would fill a task alone, are pre-aggregated.

    A first pass estimates the partition count from a sample, which does not affect the result.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key_cols))
    num_partitions, hot_hashes = _estimate_load(hashed)
    is_hot = F.col("_hash").isin(hot_hashes)
    regular_groups, hot_groups = (
        subset.groupBy("_hash", *key_cols).agg(*aggs).drop("_hash")
        for subset in (
            hashed.filter(~is_hot).repartition(num_partitions, "_hash"),
            hashed.filter(is_hot),
        )
    )
    return regular_groups.union(hot_groups) if hot_hashes else regular_groups


def _estimate_load(hashed: DataFrame) -> tuple[int, list[int]]:
    """Estimate the partition count and find the hot key hashes that need more than one task."""
    spark = hashed.sparkSession
    rows_per_task = int(
        spark.conf.get(GROUPING_ROWS_SETTING, str(_DEFAULT_GROUPING_ROWS))
    )
    samples_per_task = min(rows_per_task, _SAMPLED_ROWS_PER_TASK)
    tasks_by_hash = dict(
        hashed.sample(fraction=samples_per_task / rows_per_task, seed=0)
        .rollup("_hash")
        .agg(F.ceil(F.count("*") / samples_per_task).alias("tasks"))
        .filter(F.col("tasks") > 1)
        .collect()
    )
    total_tasks = tasks_by_hash.pop(None, 1)
    return max(total_tasks, spark.sparkContext.defaultParallelism), list(tasks_by_hash)
