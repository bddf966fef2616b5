"""Site selection queries that combine demand and safety metrics."""

from pyspark.sql import DataFrame, SparkSession

from curbscore.jobs import tables
from curbscore.jobs.locations import map_locations_to_zones
from curbscore.jobs.trips import build_zone_days
from curbscore.plans import accidents, suitability
from curbscore.queries.data_folder import DataFolder
from curbscore.scratch import create_scratch_dir


def location_nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping from each stored location to its nearest zone."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    map_locations_to_zones(spark, data.zones_path, output_dir, data.locations_path)
    return tables.LOCATION_ZONES.open(spark, output_dir).read()


def zone_daily_usage_and_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of daily usage and arrests per zone."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    build_zone_days(
        spark, data.trips_path, data.arrests_path, data.zones_path, output_dir
    )
    return tables.ZONE_DAYS.open(spark, output_dir).read()


def zone_accident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accidents per thousand pickups by zone and hour, to control for traffic volume."""
    data = DataFolder(spark, data_dir)
    return accidents.compute_accident_rate(data.accidents(), data.trips(), data.zones())


def location_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by usage and safety."""
    data = DataFolder(spark, data_dir)
    return suitability.rank_locations(data.trips(), data.arrests(), data.locations())


def zone_suitability_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones as business sites by high usage, few arrests and few accidents."""
    data = DataFolder(spark, data_dir)
    return suitability.rank_zones(
        data.trips(), data.arrests(), data.accidents(), data.zones()
    )


def zone_pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's Pareto-optimal zones for usage and safety."""
    data = DataFolder(spark, data_dir)
    return suitability.compute_pareto_front(data.trips(), data.arrests(), data.zones())


def station_site_selection(
    spark: SparkSession, data_dir: str, stations: int = 20
) -> DataFrame:
    """Greedily select safe station zones to maximize coverage of short-trip demand."""
    data = DataFolder(spark, data_dir)
    return suitability.select_station_sites(
        data.trips(), data.zones(), data.arrests(), stations
    )
