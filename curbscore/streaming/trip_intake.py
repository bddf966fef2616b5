"""Streaming jobs that route and deduplicate incoming trips before scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.usage import is_complete
from curbscore.jobs.accounting import Report, job
from curbscore.operators.grouping import aggregate_high_cardinality
from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize
from curbscore.sources import schemas
from curbscore.sources.partitioned import create_concurrent_write_session
from curbscore.sources.table import TableSpec
from curbscore.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_stream,
    run_stream,
    run_batches,
)

# Pickups up to this many hours before the start of the file month still count as on time.
GRACE_HOURS = 2

ROUTED_TRIPS = "routed_trips"
CLEAN_TRIPS = TableSpec(
    "clean_trips", schemas.TRIPS, partitioning={"day": "date(tpep_pickup_datetime)"}
)


def classify_trip_route() -> Column:
    """Classify a trip's route relative to its file month, which bad timestamps cannot affect."""
    pickup = F.col("tpep_pickup_datetime")
    month = F.col("file_month")
    return (
        F.when(~is_complete(), "incomplete")
        .when(pickup < times.day_start(month) - times.hours(GRACE_HOURS), "late")
        .when(pickup >= times.day_start(F.add_months(month, 1)), "future")
        .otherwise("on_time")
    )


@job
def route_trips(
    spark: SparkSession, trips_path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> Report:
    """Write incoming trips to Parquet, partitioned by route."""
    session = create_concurrent_write_session(spark)
    routed_df = read_stream(session, trips_path, schemas.TRIPS, pace).withColumn(
        "route", classify_trip_route()
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("route")
    return run_stream(
        writer.option("path", f"{output}/{ROUTED_TRIPS}"), output, ROUTED_TRIPS, pace
    )


def read_routed_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the committed output of ``route_trips``. Filtering on ``route`` prunes partitions."""
    return spark.read.schema(f"{schemas.TRIPS}, route string").parquet(
        f"{output}/{ROUTED_TRIPS}"
    )


@job
def deduplicate_trips(
    spark: SparkSession, trips_path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> Report:
    """Append trips to the clean trip table, dropping duplicates however late they arrive.

    Duplicates share a pickup time, so only the day partitions a batch touches are scanned.
    """
    table = CLEAN_TRIPS.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            existing_df = table.read(table.touched_by(batch.rows))
            if table.exists:
                existing_df = materialize(
                    _find_duplicate_candidates(existing_df, batch.rows)
                )
            table.append(deduplicate_new_trips(batch.rows, existing_df), batch.mark)

    trips_df = read_stream(spark, trips_path, schemas.TRIPS, pace)
    return run_batches(trips_df, process_batch, output, CLEAN_TRIPS.name, pace)


def deduplicate_new_trips(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct incoming trips not in ``existing_df``, each with its earliest file month."""
    combined_df = incoming_df.withColumn("seen", F.lit(False)).union(
        existing_df.withColumn("seen", F.lit(True))
    )
    aggregations = F.min("file_month").alias("file_month"), F.bool_or("seen").alias(
        "seen"
    )
    distinct_df = aggregate_high_cardinality(
        combined_df, _get_dedup_columns(incoming_df), *aggregations
    )
    return distinct_df.filter(~F.col("seen")).drop("seen")


def _find_duplicate_candidates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Prefilter ``existing_df`` by row hash to avoid comparing whole partitions on every column."""
    fingerprint = F.xxhash64(*_get_dedup_columns(incoming_df)).alias("fingerprint")
    hashed_df = existing_df.select("*", fingerprint)
    incoming_hashes_df = incoming_df.select(fingerprint).distinct()
    return lookup_join(
        hashed_df, incoming_hashes_df, ["fingerprint"], "left_semi"
    ).select(existing_df.columns)


def _get_dedup_columns(trips_df: DataFrame) -> list[str]:
    return [name for name in trips_df.columns if name != "file_month"]
