"""Queries for demand by location and time, and for fleet sizing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbscore.plans import demand_models, fleet, trip_scores, usage
from curbscore.queries.data_folder import DataFolder


def trip_score_floor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly scores with pickup times truncated to the hour instead of rounded."""
    return trip_scores.hourly_scores(
        DataFolder(spark, data_dir).trips(), trip_scores.HourBucketing.CLOCK
    )


def trip_score_zero_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly scores, treating zero-distance trips as short trips."""
    return trip_scores.compute_zero_distance_scores(DataFolder(spark, data_dir).trips())


def trip_score_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each hour's distances, passenger counts and amounts into arrays, with its score."""
    return trip_scores.collect_hourly_values(DataFolder(spark, data_dir).trips())


def trip_score_before_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2018, 1, 1)
) -> DataFrame:
    """Compute hourly scores for hours strictly before ``cutoff``."""
    return trip_scores.hourly_scores(DataFolder(spark, data_dir).trips(), cutoff=cutoff)


def score_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each location's score and rank vary with the distance and amount limits."""
    return usage.compute_threshold_sensitivity(DataFolder(spark, data_dir).trips())


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of distance and amount per location."""
    return usage.compute_trip_quantiles(DataFolder(spark, data_dir).trips())


def zone_hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's usage by weekday and hour."""
    return usage.compute_hour_of_week_profile(DataFolder(spark, data_dir).trips())


def zone_rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's rolling 7-day and 28-day scores, with week-on-week growth."""
    return usage.compute_rolling_usage(DataFolder(spark, data_dir).trips())


def zone_usage_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours that score far above the same hour in the surrounding weeks."""
    return usage.detect_surges(DataFolder(spark, data_dir).trips())


def borough_top_zones(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the highest-scoring zones per borough and month."""
    data = DataFolder(spark, data_dir)
    return usage.get_top_zones(data.trips(), data.zones(), count)


def borough_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by borough and month, with subtotals and a grand total."""
    data = DataFolder(spark, data_dir)
    return usage.rollup_by_borough(data.trips(), data.zones())


def zone_usage_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: datetime = datetime(2017, 1, 1),
    forecast_from: datetime = datetime(2017, 12, 1),
    weeks: int = 4,
) -> DataFrame:
    """Return each location's predicted and actual hourly scores over the forecast horizon."""
    trips = DataFolder(spark, data_dir).trips()
    return demand_models.forecast_usage(trips, train_from, forecast_from, weeks)


def zone_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster locations by their hour-of-day demand profile."""
    return demand_models.cluster_by_hourly_profile(
        DataFolder(spark, data_dir).trips(), clusters
    )


def short_trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a short-trip fare model per location: a base fare plus per-mile and per-minute rates."""
    return demand_models.fit_fare_model(DataFolder(spark, data_dir).trips())


def short_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate short trips by origin and destination zone to find routes for light vehicles."""
    return fleet.compute_route_flows(DataFolder(spark, data_dir).trips())


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hourly net vehicle flow from short trips over each day."""
    return fleet.compute_hourly_net_flow(DataFolder(spark, data_dir).trips())


def zone_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many vehicles each zone needs at midnight to serve the day's short trips."""
    return fleet.compute_rebalancing_need(DataFolder(spark, data_dir).trips())


def zone_peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent short trips per pickup zone, for fleet sizing."""
    return fleet.compute_peak_concurrency(DataFolder(spark, data_dir).trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the steady-state distribution of a free-floating fleet using PageRank."""
    return fleet.compute_zone_pagerank(DataFolder(spark, data_dir).trips())


def service_area_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas so that most short trips stay within one area."""
    return fleet.find_service_areas(DataFolder(spark, data_dir).trips())
