"""Incrementally sessionize out-of-order trips into spells of continuous demand per location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.jobs.accounting import Report, job
from curbscore.plans.trip_scores import filter_complete_trips
from curbscore.scratch import materialize
from curbscore.sources.table import PartitionFilter, TableSpec
from curbscore.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_batches
from curbscore.streaming.trip_scores import read_scorable_trips

MAX_GAP_MINUTES = 15

_YEAR_MONTH_EXPR = "year(date({0})) * 100 + month(date({0}))"

# Stores spells of every size, since a new trip may merge two short spells into a long one.
SPELLS = TableSpec(
    "spells",
    """location_id bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, trips bigint,
       score bigint""",
    partitioning={
        "first_month": _YEAR_MONTH_EXPR.format("spell_start"),
        "last_month": _YEAR_MONTH_EXPR.format("spell_end"),
    },
)


@job
def stream_spells(
    spark: SparkSession, trips_path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> Report:
    """Extend and merge each location's stored spells with incoming trips."""
    table = SPELLS.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            partial_spells = materialize(build_partial_spells(batch.rows))
            partition_filter = _build_month_partition_filter(partial_spells)
            spells = merge_spells(
                table.read(partition_filter).unionByName(partial_spells)
            )
            table.replace(spells, partition_filter, batch.mark)

    return run_batches(
        read_scorable_trips(spark, trips_path, pace),
        process_batch,
        output,
        SPELLS.name,
        pace,
    )


def read_busy_spells(spark: SparkSession, output: str, min_trips: int = 3) -> DataFrame:
    return SPELLS.open(spark, output).read().filter(F.col("trips") >= min_trips)


def build_partial_spells(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips by location and time bucket.

    Buckets are ``MAX_GAP_MINUTES`` wide, so all trips in a bucket belong to the same spell. This
    reduces even the busiest location to four rows per hour before sorting.
    """
    return (
        filter_complete_trips(trips)
        .withColumn("slot", times.time_bucket_start(F.col("pickup"), MAX_GAP_MINUTES))
        .groupBy("location_id", "slot")
        .agg(
            F.min("pickup").alias("spell_start"),
            F.max("pickup").alias("spell_end"),
            F.count("*").alias("trips"),
            F.sum("points").alias("score"),
        )
        .drop("slot")
    )


def merge_spells(partial_spells: DataFrame) -> DataFrame:
    """Merge each location's spells that overlap or are at most ``MAX_GAP_MINUTES`` apart."""
    location_window = Window.partitionBy("location_id").orderBy(
        "spell_start", "spell_end"
    )
    previous_max_end = F.max("spell_end").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = F.col("spell_start") > previous_max_end + times.minutes(
        MAX_GAP_MINUTES
    )
    return (
        partial_spells.withColumn("after_gap", is_new_spell)
        .withColumn("spell", F.count_if("after_gap").over(location_window))
        .groupBy("location_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("trips").alias("trips"),
            F.sum("score").alias("score"),
        )
        .drop("spell")
    )


def _build_month_partition_filter(partial_spells: DataFrame) -> PartitionFilter:
    """Build a filter for partitions whose months overlap a partial spell padded by the maximum gap."""
    max_gap = times.minutes(MAX_GAP_MINUTES)
    bounds = F.explode(
        F.array(F.col("spell_start") - max_gap, F.col("spell_end") + max_gap)
    )
    months_df = (
        partial_spells.select(bounds.alias("edge"))
        .selectExpr(_YEAR_MONTH_EXPR.format("edge"))
        .distinct()
    )
    months = [month for (month,) in months_df.collect()]
    return lambda p: any(
        int(p["first_month"]) <= m <= int(p["last_month"]) for m in months
    )
