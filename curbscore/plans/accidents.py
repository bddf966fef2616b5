"""Match road accidents to locations and compute accident rates and trip exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.geo import CELL_COLUMNS, POINT_COLUMNS, cell_columns
from curbscore.functions.usage import is_short_trip
from curbscore.operators.joins import lookup_join
from curbscore.operators.ordering import add_running_totals
from curbscore.operators.proximity import SiteIndex
from curbscore.operators.tallies import side_by_side
from curbscore.plans.arrest_scores import MAX_DESCRIPTION_LENGTH
from curbscore.plans.locations import (
    get_location_cells,
    get_mapped_cells,
    join_counts_to_locations,
    point_rejection_reason,
    with_grid_cell,
)
from curbscore.plans.zones import count_by_zone, build_zone_index
from curbscore.scratch import materialize

EXPOSURE_MINUTES = 30
EXPOSURE_KEY = ["location_id", "event_time"]
EXPOSURE_COUNTS = ["trips", "short_trips"]


def match_accidents_to_locations(
    accidents: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the accident table by joining each timestamped report to every location in its cell."""
    reports = with_grid_cell(accidents.filter(F.col("event_time").isNotNull())).select(
        *CELL_COLUMNS,
        "event_time",
        "accident_type",
        F.substring("accident_description", 1, MAX_DESCRIPTION_LENGTH).alias(
            "accident_description"
        ),
    )
    matched = lookup_join(reports, get_location_cells(locations), CELL_COLUMNS)
    return matched.select(
        "location_id", "event_time", "accident_type", "accident_description"
    )


def compute_daily_accident_scores(
    accidents: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count timestamped reports as ``score`` per location, day and type, pre-aggregated by cell."""
    day = times.day_start(F.col("event_time")).alias("event_time")
    reports = with_grid_cell(accidents.filter(F.col("event_time").isNotNull()))
    cell_counts = reports.groupBy(*CELL_COLUMNS, day, "accident_type").agg(
        F.count("*").alias("score")
    )
    return join_counts_to_locations(cell_counts, locations)


def find_unmatched_accidents(accidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the reports dropped by ``match_accidents_to_locations``, with the ``reason``."""
    reason = F.coalesce(
        F.when(F.col("event_time").isNull(), "no_time"),
        point_rejection_reason(),
        F.when(F.col("mapped").isNull(), "unmapped"),
    )
    return (
        lookup_join(
            accidents.withColumns(cell_columns()),
            get_mapped_cells(locations),
            CELL_COLUMNS,
            "left",
        )
        .select(*accidents.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def get_timestamped_accidents(accidents: DataFrame) -> DataFrame:
    """Return deduplicated accidents that have a timestamp, with their coordinates."""
    timestamped = accidents.filter(F.col("event_time").isNotNull())
    return timestamped.select("accident_id", "event_time", *POINT_COLUMNS).distinct()


def assign_accident_zones(accidents: DataFrame, zone_index: SiteIndex) -> DataFrame:
    """Assign each distinct timestamped accident to its nearest zone, dropping unmatched ones."""
    matched = zone_index.nearest(get_timestamped_accidents(accidents), "zone_id")
    return matched.select(
        "accident_id", F.col("zone_id").alias("location_id"), "event_time"
    )


def compute_accident_rate(
    accidents: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute accidents per thousand pickups, by zone and hour of day."""
    accident_counts = count_by_zone(
        get_timestamped_accidents(accidents),
        build_zone_index(zones),
        "accidents",
        hour=F.hour("event_time"),
    )
    pickups = _get_valid_pickups(trips).select(
        "location_id", F.hour("pickup").alias("hour"), F.lit(1).alias("pickups")
    )
    rate = F.try_divide(1000 * F.col("accidents"), F.col("pickups"))
    return side_by_side(["location_id", "hour"], accident_counts, pickups).withColumn(
        "rate", rate
    )


def count_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` and ``short_trips`` per location and exact ``pickup`` time."""
    return (
        _get_valid_pickups(trips)
        .groupBy("location_id", "pickup")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_short_trip()).alias("short_trips"),
        )
    )


def compute_exposure(accidents: DataFrame, pickups: DataFrame) -> DataFrame:
    """Sum ``count_pickups`` output within 30 minutes, inclusive, per accident location and time.

    To avoid a range join, window boundaries and pickups are unioned into one timeline per location.
    A window's pickup count is the running total at its end minus the running total at its start.
    """
    half_window = times.minutes(EXPOSURE_MINUTES)
    # Sort order for equal timestamps: window start (-1), pickups (0), window end (1).
    bounds = [
        F.struct(
            (F.col("event_time") + half_window * side).alias("time"),
            F.lit(side).alias("side"),
        )
        for side in (-1, 1)
    ]
    boundary_events = (
        accidents.select(*EXPOSURE_KEY)
        .distinct()
        .select("*", F.inline(F.array(*bounds)))
    )
    # A window only overlaps the time buckets of its two boundaries, so skip all other pickups.
    bucket = times.time_bucket_start(F.col("time"), 2 * EXPOSURE_MINUTES).alias("slot")
    candidate_pickups = lookup_join(
        pickups.withColumnRenamed("pickup", "time").select(
            "*", bucket, F.lit(0).alias("side")
        ),
        boundary_events.select("location_id", bucket).distinct(),
        ["location_id", "slot"],
        "left_semi",
    )
    timeline = add_running_totals(
        boundary_events.unionByName(
            candidate_pickups.drop("slot"), allowMissingColumns=True
        ),
        {f"{name}_so_far": name for name in EXPOSURE_COUNTS},
        ["location_id"],
        ["time", "side"],
    )
    window_counts = [
        F.expr(f"sum(side * {name}_so_far) AS {name}") for name in EXPOSURE_COUNTS
    ]
    return (
        timeline.filter(F.col("side") != 0).groupBy(*EXPOSURE_KEY).agg(*window_counts)
    )


def with_exposure(accidents: DataFrame, pickups: DataFrame) -> DataFrame:
    """Add the counts from ``compute_exposure`` to each accident."""
    joined = lookup_join(accidents, compute_exposure(accidents, pickups), EXPOSURE_KEY)
    return joined.select(*accidents.columns, *EXPOSURE_COUNTS)


def compute_exposure_deltas(accidents: DataFrame, pickups: DataFrame) -> DataFrame:
    """Apply ``with_exposure`` only to accidents with a pickup in their exposure window."""
    to_hour = times.clock_hour
    half_window = times.minutes(EXPOSURE_MINUTES)
    boundary_hours = F.explode(
        F.array(
            to_hour(F.col("pickup") - half_window),
            to_hour(F.col("pickup") + half_window),
        )
    )
    candidates = lookup_join(
        accidents.withColumn("hour", to_hour(F.col("event_time"))),
        pickups.select("location_id", boundary_hours.alias("hour")).distinct(),
        ["location_id", "hour"],
        "left_semi",
    )
    return with_exposure(
        materialize(candidates.select(accidents.columns)), pickups
    ).filter("trips > 0")


def _get_valid_pickups(trips: DataFrame) -> DataFrame:
    renamed = trips.withColumnsRenamed(
        {"pulocationid": "location_id", "tpep_pickup_datetime": "pickup"}
    )
    return renamed.filter(
        F.col("location_id").isNotNull() & F.col("pickup").isNotNull()
    )
