"""Site suitability analysis: rank and select locations by usage, arrests and accidents."""

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.geo import POINT_COLUMNS
from curbscore.functions.literals import array_literal
from curbscore.functions.usage import is_short_trip
from curbscore.operators.coverage import greedy_max_coverage
from curbscore.operators.joins import lookup_join
from curbscore.operators.ordering import count_below, rank_descending
from curbscore.operators.proximity import SiteIndex
from curbscore.operators.tallies import side_by_side
from curbscore.plans.arrest_scores import parse_arrest_date, count_per_cell
from curbscore.plans.locations import join_summary_to_locations
from curbscore.plans.trip_scores import aggregate_usage
from curbscore.plans.usage import compute_monthly_usage
from curbscore.plans.zones import (
    count_by_zone,
    deduplicate_zones,
    filter_valid_zones,
    build_zone_index,
)
from curbscore.scratch import materialize


def rank_locations(
    trips: DataFrame, arrests: DataFrame, locations: DataFrame
) -> DataFrame:
    """Rank locations by usage and by arrests in their grid cell, weighted equally."""
    arrest_counts = join_summary_to_locations(count_per_cell(arrests), locations)
    totals = side_by_side(["location_id"], _compute_usage_scores(trips), arrest_counts)
    return _rank_by_merit(totals, {"usage_score": 1, "arrests": -1})


def rank_zones(
    trips: DataFrame, arrests: DataFrame, accidents: DataFrame, zones: DataFrame
) -> DataFrame:
    """Rank zones, weighting usage as much as nearby arrests and accidents combined."""
    zone_index = build_zone_index(zones)
    zone_ids = filter_valid_zones(zones).select("location_id").distinct()
    totals = side_by_side(
        ["location_id"],
        zone_ids,
        _compute_usage_scores(trips).join(zone_ids, "location_id"),
        count_by_zone(arrests, zone_index, "arrests"),
        count_by_zone(
            accidents.select("accident_id", *POINT_COLUMNS).distinct(),
            zone_index,
            "accidents",
        ),
    )
    return _rank_by_merit(totals, {"usage_score": 2, "arrests": -1, "accidents": -1})


def compute_pareto_front(
    trips: DataFrame, arrests: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each month's Pareto-optimal zones for high usage and few arrests.

    Scans distinct scores in descending order to avoid pairwise comparisons. A score is on the front
    if its minimum arrest count is lower than that of every higher score.
    """
    join_keys = ["month", "location_id"]
    month = times.month_start(parse_arrest_date())
    candidates = materialize(
        compute_monthly_usage(trips)
        .join(filter_valid_zones(zones), "location_id", "left_semi")
        .join(
            count_by_zone(arrests, build_zone_index(zones), "arrests", month=month),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            F.col("score").alias("usage_score"),
            F.zeroifnull("arrests").alias("arrests"),
        )
    )
    usage_window = Window.partitionBy("month").orderBy(F.desc("usage_score"))
    preceding_min_arrests = F.min("arrests").over(
        usage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    front = (
        candidates.groupBy("month", "usage_score")
        .agg(F.min("arrests").alias("arrests"))
        .withColumn("to_beat", preceding_min_arrests)
        .filter(F.col("to_beat").isNull() | (F.col("arrests") < F.col("to_beat")))
    )
    optimal_zones = candidates.join(
        front, ["month", "usage_score", "arrests"], "left_semi"
    )
    return optimal_zones.select(candidates.columns)


def aggregate_daily_usage_and_arrests(
    trips: DataFrame, arrests: DataFrame, zones: DataFrame
) -> DataFrame:
    """Aggregate trips, usage score and arrests for each zone and day with activity."""
    usage = aggregate_usage(trips, day=F.col("pickup").cast("date"))
    arrest_counts = count_by_zone(
        arrests, build_zone_index(zones), "arrests", day=parse_arrest_date()
    )
    return side_by_side(
        ["location_id", "day"],
        usage.withColumnRenamed("score", "usage_score"),
        arrest_counts.filter(F.col("day").isNotNull()),
    )


def select_station_sites(
    trips: DataFrame,
    zones: DataFrame,
    arrests: DataFrame,
    max_stations: int = 20,
    coverage_radius_m: float = 1000,
    arrest_radius_m: float = 500,
) -> DataFrame:
    """Greedily select safe zones covering the most short-trip demand within ``coverage_radius_m``.

    A zone is safe if it has at most the average number of arrests within ``arrest_radius_m``.
    """
    sites = materialize(
        _compute_demand_and_arrests(trips, zones, arrests, arrest_radius_m)
    )
    num_sites, total_arrests = sites.agg(F.count("*"), F.sum("arrests")).first()
    # Zones with identical coordinates have the same coverage and arrest count, so merge them.
    points = sites.groupBy(*POINT_COLUMNS, "arrests").agg(
        F.min("location_id").alias("item"), F.sum("demand").alias("weight")
    )
    safe_points = points.filter(
        F.col("arrests") <= (total_arrests // num_sites if num_sites else 0)
    )
    coverage_pairs = SiteIndex(points, coverage_radius_m).pairs(
        safe_points.select(*POINT_COLUMNS, F.col("item").alias("candidate"))
    )
    selections = greedy_max_coverage(
        coverage_pairs.select("candidate", "item", "weight"), max_stations
    )

    selected_ids = [zone_id for zone_id, _ in selections]
    gains = [gain for _, gain in selections]
    position = F.array_position(
        array_literal(selected_ids, "bigint"), F.col("location_id")
    ).cast("int")
    return sites.filter(position > 0).select(
        position.alias("position"),
        "location_id",
        "arrests",
        F.get(array_literal(gains, "bigint"), position - 1).alias("gain"),
        F.get(array_literal(list(accumulate(gains)), "bigint"), position - 1).alias(
            "covered"
        ),
    )


def _compute_demand_and_arrests(
    trips: DataFrame, zones: DataFrame, arrests: DataFrame, arrest_radius_m: float
) -> DataFrame:
    """Return each zone's coordinates, short-trip pickups as ``demand`` and nearby ``arrests``."""
    centres = deduplicate_zones(filter_valid_zones(zones)).select(
        "location_id", *POINT_COLUMNS
    )
    demand = (
        trips.filter(is_short_trip())
        .groupBy(F.col("pulocationid").alias("location_id"))
        .agg(F.count("*").alias("demand"))
    )
    arrests_per_point = arrests.groupBy(*POINT_COLUMNS).agg(
        F.count("*").alias("arrests")
    )
    nearby_counts = SiteIndex(arrests_per_point, arrest_radius_m).totals(
        centres, {"arrests": F.sum}
    )
    return (
        lookup_join(centres, nearby_counts, POINT_COLUMNS, "left")
        .join(demand, "location_id", "left")
        .fillna(0, ["arrests", "demand"])
    )


def _compute_usage_scores(trips: DataFrame) -> DataFrame:
    return aggregate_usage(trips).select(
        "location_id", F.col("score").alias("usage_score")
    )


def _rank_by_merit(totals: DataFrame, weights: Mapping[str, int]) -> DataFrame:
    """Add ``merit``, the weighted count of rows with a lower value per measure, and its ``rank``.

    Using ranks instead of raw values prevents a measure with a large scale from dominating.
    """
    measure_ranks = count_below(
        materialize(totals), {f"below_{m}": F.col(m) for m in weights}
    )
    merit = reduce(add, [weight * F.col(f"below_{m}") for m, weight in weights.items()])
    scored = materialize(measure_ranks.select(*totals.columns, merit.alias("merit")))
    return rank_descending(scored, "merit")
