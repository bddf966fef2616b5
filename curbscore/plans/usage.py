"""Usage score aggregations by week, month and borough.

Trips are always pre-aggregated by location and period. Window functions then run over one row per
period, so partition size depends on the date range rather than the number of trips.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.numbers import is_finite
from curbscore.functions.usage import DEFAULT_USAGE_RULE, UsageRule
from curbscore.operators.ordering import rank_descending, top_per_group
from curbscore.operators.tallies import cube_level
from curbscore.plans.trip_scores import (
    SCORE_KEY,
    filter_complete_trips,
    compute_hourly_points,
    aggregate_usage,
)
from curbscore.plans.zones import deduplicate_zones
from curbscore.scratch import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_monthly_usage(trips: DataFrame) -> DataFrame:
    return aggregate_usage(trips, month=times.month_start(F.col("pickup")))


def build_hour_of_week_grid(hourly_scores: DataFrame) -> DataFrame:
    """Aggregate ``compute_hourly_points`` output into 168 hour-of-week slots per location.

    Each ``slot`` has ``trips`` and ``score`` (0 if empty) and the location's ``total`` score.
    """
    slot_totals = F.struct(F.sum("count").alias("trips"), F.sum("score").alias("score"))
    return (
        hourly_scores.groupBy(
            "location_id", times.hour_of_week(F.col("event_time")).alias("slot")
        )
        .agg(slot_totals.alias("used"))
        .groupBy("location_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "used"))).alias("week"),
            F.sum("used.score").alias("total"),
        )
        .withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(times.HOURS_PER_WEEK - 1)))
        )
        .withColumn("used", F.try_element_at("week", "slot"))
        .select("location_id", "slot", "used.trips", "used.score", "total")
        .fillna(0, ["trips", "score"])
    )


def compute_hour_of_week_profile(trips: DataFrame) -> DataFrame:
    """Compute each location's trip count, score and share of total score by weekday and hour."""
    return build_hour_of_week_grid(compute_hourly_points(trips)).select(
        "location_id",
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).alias("hour"),
        "trips",
        "score",
        F.try_divide("score", "total").alias("share"),
    )


def compute_rolling_usage(trips: DataFrame) -> DataFrame:
    """Compute each location's daily score, rolling 7- and 28-day sums and week-on-week growth."""
    daily_window = Window.partitionBy("location_id").orderBy(F.unix_date("day"))

    def rolling_score(start_offset: int, end_offset: int) -> Column:
        return F.sum("score").over(daily_window.rangeBetween(start_offset, end_offset))

    totals = {
        "score_7d": rolling_score(-6, 0),
        "score_28d": rolling_score(-27, 0),
        "earlier": rolling_score(-13, -7),
    }
    return (
        aggregate_usage(trips, day=F.col("pickup").cast("date"))
        .withColumns(totals)
        .withColumn("growth", F.try_divide("score_7d", "earlier") - 1)
        .drop("trips", "earlier")
    )


def detect_surges(
    trips: DataFrame, min_score: int = 10, factor: float = 3
) -> DataFrame:
    """Return hours scoring at least ``min_score`` and at least ``factor`` times their baseline.

    The baseline is the mean score for the same hour of the week in the two weeks before and after.
    """
    hour_of_week_window = Window.partitionBy(
        "location_id", times.hour_of_week(F.col("event_time"))
    )
    baseline_window = hour_of_week_window.orderBy(
        F.unix_date(F.col("event_time").cast("date"))
    )
    score = F.col("score")
    return (
        compute_hourly_points(trips)
        .withColumn(
            "baseline",
            (F.sum(score).over(baseline_window.rangeBetween(-14, 14)) - score) / 4,
        )
        .filter((score >= min_score) & (score >= factor * F.col("baseline")))
        .select(*SCORE_KEY, "score", "baseline")
    )


def get_top_zones(trips: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top zones by score per borough and month, with their share of the group total."""
    group_cols = ["borough", "month"]
    usage = materialize(
        compute_monthly_usage(trips).join(
            _get_zone_boroughs(zones).dropna(), "location_id"
        )
    )
    top_zones = top_per_group(
        usage, group_cols, [F.desc("score"), F.col("location_id")], top_n
    )
    totals = usage.groupBy(*group_cols).agg(F.sum("score").alias("total"))
    share = F.try_divide("score", "total").alias("share")
    return top_zones.join(totals, group_cols).select(
        *group_cols, "position", "location_id", "score", share
    )


def rollup_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate usage by borough and month, with subtotals for each dimension and a grand total."""
    return (
        compute_monthly_usage(trips)
        .join(_get_zone_boroughs(zones), "location_id", "left")
        .cube("borough", "month")
        .agg(
            cube_level({"borough": "borough", "month": "month"}),
            F.sum("trips").alias("trips"),
            F.sum("score").alias("score"),
            F.count_distinct("location_id").alias("locations"),
        )
        .select("level", "borough", "month", "trips", "score", "locations")
        .withColumn("score_per_trip", F.col("score") / F.col("trips"))
    )


def compute_threshold_sensitivity(
    trips: DataFrame,
    distance_limits: Sequence[int] = (1, 2, 3),
    amount_limits: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Compute each location's score and rank for every pair of limits in a single pass over trips.

    ``rank_shift`` is relative to the default limits, and is null if they are not among those given.
    """
    limit_cols = ["distance_limit", "amount_limit"]
    score_exprs = [
        F.struct(
            F.lit(distance).alias("distance_limit"),
            F.lit(amount).alias("amount_limit"),
            F.sum(UsageRule(distance, amount).points()).alias("score"),
        )
        for distance, amount in product(distance_limits, amount_limits)
    ]
    scores = materialize(
        filter_complete_trips(trips)
        .groupBy("location_id")
        .agg(F.array(*score_exprs).alias("scores"))
        .select("location_id", F.inline("scores"))
    )
    is_default = (F.col("distance_limit") == DEFAULT_USAGE_RULE.distance_limit) & (
        F.col("amount_limit") == DEFAULT_USAGE_RULE.amount_limit
    )
    location_window = Window.partitionBy("location_id")
    default_rank = F.max(F.when(is_default, F.col("rank"))).over(location_window)
    return (
        rank_descending(scores, "score", limit_cols)
        .select(*limit_cols, "location_id", "score", "rank")
        .withColumn("rank_shift", F.col("rank") - default_rank)
    )


def compute_trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate distance and amount percentiles per location using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]

    def summarize_measure(measure: str) -> Column:
        finite_value = F.when(is_finite(F.col(measure)), F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_value).alias("n"),
            F.percentile_approx(finite_value, fractions, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )

    return (
        trips.filter(F.col("pulocationid").isNotNull())
        .groupBy(F.col("pulocationid").alias("location_id"))
        .agg(
            F.array(
                summarize_measure("trip_distance"), summarize_measure("total_amount")
            ).alias("summaries")
        )
        .select("location_id", F.inline("summaries"))
        .select("*", F.posexplode("values").alias("index", "value"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("location_id", "measure", "percentile", "n", "value")
    )


def _get_zone_boroughs(zones: DataFrame) -> DataFrame:
    return deduplicate_zones(zones).select("location_id", "borough")
