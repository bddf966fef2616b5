"""Aggregation helpers for merging counts, computing shares and labelling subtotals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def side_by_side(key: Sequence[str], *tallies: DataFrame) -> DataFrame:
    """Union ``tallies`` and sum each non-key column per key, defaulting to 0.

    This replaces a chain of full outer joins with a single shuffle of partial sums.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tallies
    )
    measures = [name for name in unioned.columns if name not in key]
    return unioned.groupBy(*key).agg(
        *[F.zeroifnull(F.sum(m)).alias(m) for m in measures]
    )


def with_share(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Add each row's ``share`` of its group total, or null if the total is 0.

    Intended for aggregates with small groups: one row per category, such as an outcome or an hour.
    """
    total = F.sum(column).over(Window.partitionBy(*group_by))
    return df.withColumn("share", F.try_divide(F.col(column), total))


def cube_level(labels: Mapping[str, str]) -> Column:
    """Label a cube's grouping set from its column labels, using ``all`` for the grand total."""
    parts = [F.when(F.grouping(column) == 0, label) for column, label in labels.items()]
    return F.coalesce(
        F.nullif(F.concat_ws("_", *parts), F.lit("")), F.lit("all")
    ).alias("level")
