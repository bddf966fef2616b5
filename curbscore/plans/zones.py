"""Map points to their nearest taxi zone so arrests and accidents can be joined to trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.functions.geo import POINT_COLUMNS, has_valid_coordinates
from curbscore.operators.ordering import first_per_group
from curbscore.operators.proximity import SiteIndex
from curbscore.plans.locations import extract_location_coordinates
from curbscore.scratch import materialize

# Points farther than this from every zone centre are not assigned a zone.
ZONE_SEARCH_RADIUS_M = 2000


def filter_valid_zones(zones: DataFrame) -> DataFrame:
    """Return zones with a non-null id and valid coordinates. Duplicate ids are retained."""
    return zones.filter(F.col("location_id").isNotNull() & has_valid_coordinates())


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Deduplicate zones by id, keeping the first row in file order."""
    return first_per_group(zones, ["location_id"], [F.col("row_id")])


def build_zone_index(zones: DataFrame) -> SiteIndex:
    """Build a spatial index of zone centres, keeping the lowest ``zone_id`` at each point."""
    centres = (
        filter_valid_zones(zones)
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("location_id").alias("zone_id"))
    )
    return SiteIndex(centres, ZONE_SEARCH_RADIUS_M)


def count_by_zone(
    events: DataFrame, zone_index: SiteIndex, count_col: str, **group_exprs: Column
) -> DataFrame:
    """Count events by nearest zone (``location_id``) and ``group_exprs``, as ``count_col``."""
    point_counts = events.groupBy(
        *POINT_COLUMNS, *[expr.alias(name) for name, expr in group_exprs.items()]
    ).count()
    return (
        zone_index.nearest(materialize(point_counts), "zone_id")
        .groupBy(F.col("zone_id").alias("location_id"), *group_exprs)
        .agg(F.sum("count").alias(count_col))
    )


def find_nearest_zones(locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each location's nearest zone and distance to it, both null if no zone is in range."""
    nearest_zones = build_zone_index(zones).nearest(
        extract_location_coordinates(locations), "zone_id", "left"
    )
    return nearest_zones.select("location_id", "zone_id", "distance_m")
