"""Queries that run a streaming job over all available input and return its final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.functions.usage import DEFAULT_USAGE_RULE
from curbscore.plans.trip_scores import SCORE_COLUMNS
from curbscore.queries.data_folder import DataFolder
from curbscore.scratch import create_scratch_dir
from curbscore.streaming import arrests, exposure, spells, trip_intake, trip_scores


def stream_trip_hourly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly scores incrementally from a stream of trips."""
    output_dir = create_scratch_dir(spark)
    trip_scores.stream_trip_scores(
        spark, DataFolder(spark, data_dir).trips_path, output_dir
    )
    return (
        trip_scores.LIVE_TRIP_SCORES.open(spark, output_dir)
        .read()
        .select(*SCORE_COLUMNS)
    )


def stream_closed_hour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly scores by ``status``: closed (written once), open or late (kept separately)."""
    output_dir = create_scratch_dir(spark)
    trip_scores.stream_closed_hours(
        spark, DataFolder(spark, data_dir).trips_path, output_dir
    )
    return trip_scores.HOUR_BOOK.open(spark, output_dir).read()


def stream_sliding_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three locations by score in each three-hour window, sliding hourly."""
    output_dir = create_scratch_dir(spark)
    trip_scores.stream_leaderboard(
        spark, DataFolder(spark, data_dir).trips_path, output_dir
    )
    return trip_scores.LEADERBOARD.open(spark, output_dir).read()


def stream_trip_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and score by file, location and route (on time, late, future, incomplete)."""
    output_dir = create_scratch_dir(spark)
    trip_intake.route_trips(spark, DataFolder(spark, data_dir).trips_path, output_dir)
    trip_score = F.when(F.col("route") != "incomplete", DEFAULT_USAGE_RULE.points())
    return (
        trip_intake.read_routed_trips(spark, output_dir)
        .groupBy("file_month", "route", F.col("pulocationid").alias("location_id"))
        .agg(F.count("*").alias("trips"), F.sum(trip_score).alias("score"))
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream and count trips per location and day."""
    output_dir = create_scratch_dir(spark)
    trip_intake.deduplicate_trips(
        spark, DataFolder(spark, data_dir).trips_path, output_dir
    )
    deduplicated = trip_intake.CLEAN_TRIPS.open(spark, output_dir).read()
    pickup_days = deduplicated.selectExpr(
        "pulocationid AS location_id", "date(tpep_pickup_datetime) AS day"
    )
    return pickup_days.groupBy("location_id", "day").agg(F.count("*").alias("trips"))


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's sessions of at least three trips with no gap over 15 minutes."""
    output_dir = create_scratch_dir(spark)
    spells.stream_spells(spark, DataFolder(spark, data_dir).trips_path, output_dir)
    return spells.read_busy_spells(spark, output_dir)


def stream_arrest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update arrest counts incrementally from a stream of new and corrected arrests."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    arrests.stream_arrest_scores(
        spark, data.updates_path, output_dir, data.locations_path
    )
    return arrests.LIVE_ARREST_SCORES.open(spark, output_dir).read()


def stream_unmapped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells seen in the arrest stream that have no matching location."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    arrests.watch_unmapped_cells(
        spark, data.updates_path, output_dir, data.locations_path
    )
    return arrests.LIVE_UNMAPPED_CELLS.open(spark, output_dir).read()


def stream_accident_trip_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accident's exposure: trips starting in its zone within 30 minutes of it."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    exposure.stream_accident_exposure(
        spark, data.accidents_path, data.trips_path, data.zones_path, output_dir
    )
    return exposure.ACCIDENT_EXPOSURE.open(spark, output_dir).read()
