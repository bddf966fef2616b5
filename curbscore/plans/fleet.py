"""Fleet planning metrics for replacing short taxi trips with light vehicles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.usage import is_short_trip
from curbscore.operators.communities import find_communities
from curbscore.operators.graph import pagerank
from curbscore.operators.ordering import add_running_totals, weighted_median
from curbscore.operators.tallies import side_by_side
from curbscore.scratch import materialize

# Short trips exceeding this duration are assumed to have had the meter left running.
MAX_RIDE_HOURS = 3

_ROUTE_KEY = ["origin_id", "destination_id"]


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Standardize trip column names and add ``duration`` as an interval."""
    renamed = trips.withColumnsRenamed(
        {
            "pulocationid": "origin_id",
            "dolocationid": "destination_id",
            "tpep_pickup_datetime": "pickup",
            "tpep_dropoff_datetime": "dropoff",
        }
    )
    return renamed.withColumn("duration", F.col("dropoff") - F.col("pickup"))


def get_valid_short_rides(trips: DataFrame) -> DataFrame:
    """Return normalized short trips with a non-null origin zone and a plausible duration."""
    has_valid_duration = _has_positive_duration() & (
        F.col("duration") <= times.hours(MAX_RIDE_HOURS)
    )
    return normalize_trips(trips).filter(
        is_short_trip() & F.col("origin_id").isNotNull() & has_valid_duration
    )


def compute_route_flows(trips: DataFrame) -> DataFrame:
    """Compute trip counts, return trip counts and median duration for routes with short trips.

    The median is exact, but is computed from a duration histogram rather than a list of trips.
    """
    short_trip_duration = F.when(
        is_short_trip() & _has_positive_duration(), F.col("duration")
    )
    histogram = materialize(
        _get_rides_with_route(trips)
        .groupBy(*_ROUTE_KEY, short_trip_duration.alias("duration"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_short_trip()).alias("short_trips"),
        )
        .withColumn("seconds", times.interval_to_seconds(F.col("duration")))
    )
    routes = side_by_side(
        _ROUTE_KEY, histogram.select(*_ROUTE_KEY, "trips", "short_trips")
    )
    reverse_routes = routes.selectExpr(
        "destination_id AS origin_id",
        "origin_id AS destination_id",
        "short_trips AS return_trips",
    )
    durations = histogram.filter(F.col("seconds").isNotNull()).select(
        *_ROUTE_KEY, "seconds", "trips"
    )
    medians = weighted_median(durations, "seconds", "trips", _ROUTE_KEY)
    return (
        routes.filter(F.col("short_trips") > 0)
        .join(reverse_routes, _ROUTE_KEY, "left")
        .fillna(0, "return_trips")
        .join(medians.withColumnRenamed("median", "median_seconds"), _ROUTE_KEY, "left")
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Count short-trip departures and arrivals per zone and hour, with net flow since midnight."""
    key = ["location_id", "hour_start"]
    short_trips = _get_rides_with_route(trips).filter(
        is_short_trip() & _has_positive_duration()
    )
    events = short_trips.selectExpr(
        """stack(2, origin_id, pickup, 1, 0, destination_id, dropoff, 0, 1)
           AS (location_id, time, departures, arrivals)"""
    ).withColumn("hour_start", times.time_bucket_start(F.col("time"), 60))
    daily_window = Window.partitionBy(
        "location_id", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    balance = F.sum(F.col("arrivals") - F.col("departures")).over(daily_window)
    return side_by_side(key, events.drop("time")).withColumn("balance", balance)


def compute_rebalancing_need(trips: DataFrame) -> DataFrame:
    """Compute the starting vehicles needed per zone and day to avoid a shortage in any hour."""
    min_balance = F.min("balance")
    hour = F.hour("hour_start")
    return (
        compute_hourly_net_flow(trips)
        .groupBy("location_id", F.col("hour_start").cast("date").alias("day"))
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.greatest(-min_balance, F.lit(0)).alias("vehicles_needed"),
            F.when(min_balance < 0, F.min_by(hour, F.col("balance") * 24 + hour)).alias(
                "lowest_hour"
            ),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent short trips per origin zone and when the peak first occurred.

    Pickups and dropoffs are netted per timestamp before taking the running total, so back-to-back
    trips do not count as overlapping.
    """
    deltas = (
        get_valid_short_rides(trips)
        .selectExpr(
            "origin_id AS location_id",
            "stack(2, pickup, 1, dropoff, -1) AS (time, change)",
        )
        .groupBy("location_id", "time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("trips"),
        )
    )
    return (
        add_running_totals(deltas, {"under_way": "change"}, ["location_id"], ["time"])
        .groupBy("location_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.max("under_way").alias("peak"),
            F.min_by("time", F.struct(-F.col("under_way"), "time")).alias("peak_time"),
        )
    )


def compute_zone_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Estimate each zone's steady-state vehicle share using PageRank on the short-trip graph."""
    edges = (
        _get_rides_with_route(trips)
        .filter(is_short_trip())
        .groupBy(
            F.col("origin_id").alias("source"), F.col("destination_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    ranks = pagerank(edges, damping)
    return ranks.selectExpr("node AS location_id", "out_weight AS departures", "share")


def find_service_areas(trips: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Find connected communities in the short-trip graph, each labelled by its smallest zone ID."""
    edges = (
        _get_rides_with_route(trips)
        .filter(is_short_trip() & (F.col("origin_id") != F.col("destination_id")))
        .groupBy(
            F.least(*_ROUTE_KEY).alias("source"),
            F.greatest(*_ROUTE_KEY).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    areas = find_communities(edges, tolerance)
    return areas.selectExpr(
        "node AS location_id", "degree AS trip_ends", "community AS area_id"
    )


def _get_rides_with_route(trips: DataFrame) -> DataFrame:
    return normalize_trips(trips).filter(
        F.col("origin_id").isNotNull() & F.col("destination_id").isNotNull()
    )


def _has_positive_duration() -> Column:
    return F.col("dropoff") > F.col("pickup")
