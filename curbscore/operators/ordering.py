"""Row numbers, ranks, running totals and medians, without sorting a whole group in one task.

Rows are range-partitioned into *chunks* of roughly equal size, regardless of group boundaries. Each
chunk is processed by its own task and offset by the totals of the preceding chunks.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions.literals import array_literal
from curbscore.operators.joins import Lookup
from curbscore.scratch import materialize

_VALUES_PER_CHUNK_BITS = 16


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by a unique key."""
    chunked = _range_partition(df, order_by)
    sizes = dict(chunked.groupBy("_chunk").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start - 1
    )
    offset = array_literal(list(offsets), "bigint")[F.col("_chunk")]
    row_number = F.row_number().over(Window.partitionBy("_chunk").orderBy(*order_by))
    return chunked.withColumn(output_column, offset + row_number).drop("_chunk")


def add_running_totals(
    df: DataFrame,
    sums: Mapping[str, str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add running totals per group; ``sums`` maps each output column to its input column.

    ``order_by`` must be unique within a group, and the ``group_by`` columns must be non-null.
    """
    return _compute_chunked_running_totals(
        _range_partition(df, [*group_by, *order_by]), sums, group_by, order_by
    )


def count_below(
    df: DataFrame, measures: Mapping[str, Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """For each integer measure, add the number of rows in the group with a smaller value.

    Only distinct values are sorted, so any number of ties is cheap. ``df`` is read twice.
    """
    values = [measure.cast("long") for measure in measures.values()]
    key = [*group_by, "_measure", "_value"]
    histogram = (
        df.select(*group_by, F.posexplode(F.array(*values)).alias("_measure", "_value"))
        .groupBy(*key)
        .agg(F.count("*").alias("_rows"))
    )
    # No sampling is needed: a fixed-width range holds a bounded number of distinct integers.
    chunked = histogram.withColumn(
        "_chunk", F.shiftright("_value", _VALUES_PER_CHUNK_BITS)
    )
    cumulative = _compute_chunked_running_totals(
        chunked, {"_up_to": "_rows"}, key[:-1], ["_value"]
    )
    lookup = Lookup.of(
        cumulative.select(*key, (F.col("_up_to") - F.col("_rows")).alias("_below"))
    )
    for index, (name, value) in enumerate(zip(measures, values)):
        keyed = df.withColumns({"_measure": F.lit(index), "_value": value})
        df = lookup.renamed(_below=name).attach(keyed, key).drop("_measure", "_value")
    return df


def rank_descending(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a descending ``rank`` on an integer ``column``, with SQL ``RANK`` semantics for ties."""
    ranked = count_below(df, {"rank": -F.col(column)}, group_by)
    return ranked.withColumn("rank", F.col("rank") + 1)


def weighted_median(
    histogram: DataFrame, value_column: str, weight_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact ``median`` from its distinct values and their frequencies."""
    group_sizes = histogram.groupBy(*group_by).agg(F.sum(weight_column).alias("_size"))
    cumulative = add_running_totals(
        histogram, {"_up_to": weight_column}, group_by, [value_column]
    )
    contains_midpoint = f"_size BETWEEN 2 * (_up_to - {weight_column}) AND 2 * _up_to"
    median_rows = (
        Lookup.of(group_sizes).attach(cumulative, group_by).filter(contains_midpoint)
    )
    return median_rows.groupBy(*group_by).agg(F.avg(value_column).alias("median"))


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``position``; Spark prunes before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_per_group(df, group_by, order_by, 1).drop("position")


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Partition boundaries are sampled, so materialize to keep them stable across reads.
    partitioned = df.repartitionByRange(*order_by)
    return materialize(partitioned.withColumn("_chunk", F.spark_partition_id()))


def _compute_chunked_running_totals(
    chunked: DataFrame,
    sums: Mapping[str, str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    key = [*group_by, "_chunk"]
    start = Window.unboundedPreceding
    offset_columns = {f"_carried_{name}": column for name, column in sums.items()}
    preceding_window = (
        Window.partitionBy(*group_by).orderBy("_chunk").rowsBetween(start, -1)
    )
    # Only groups that continue from a preceding chunk need an offset.
    offsets = (
        chunked.groupBy(*key)
        .agg(*[F.sum(column).alias(name) for name, column in offset_columns.items()])
        .select(
            *key,
            *[
                F.sum(name).over(preceding_window).alias(name)
                for name in offset_columns
            ],
        )
        .dropna("all", subset=list(offset_columns))
    )
    chunk_window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(start, Window.currentRow)
    )
    totals = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}") for name in sums
    }
    return (
        chunked.withColumns(
            {name: F.sum(column).over(chunk_window) for name, column in sums.items()}
        )
        .join(offsets, key, "left")
        .withColumns(totals)
        .drop("_chunk", *offset_columns)
    )
