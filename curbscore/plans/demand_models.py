"""Per-location demand models, fitted from aggregates to avoid collecting a location's trips."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.literals import array_literal
from curbscore.functions.times import HOURS_PER_WEEK
from curbscore.operators.kmeans import kmeans
from curbscore.plans.fleet import get_valid_short_rides
from curbscore.plans.trip_scores import SCORE_KEY, compute_hourly_points
from curbscore.plans.usage import build_hour_of_week_grid
from curbscore.scratch import materialize

# Prior weights: the points at which a location's own profile weighs as much as its baseline.
_HOUR_OF_DAY_PRIOR = 20
_HOUR_OF_WEEK_PRIOR = 60

_MAX_PLAUSIBLE_FARE = 200
# Distance and duration are treated as collinear if 1 - r^2 does not exceed this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


def forecast_usage(
    trips: DataFrame, train_from: datetime, forecast_from: datetime, weeks: int
) -> DataFrame:
    """Forecast hourly usage for ``weeks`` from ``forecast_from``, training on the preceding hours.

    A location's points are distributed using the citywide weekly profile, then adjusted by its own
    hour-of-day and hour-of-week seasonality. The adjustments shrink toward 1 when data is sparse.
    """
    if train_from >= forecast_from:
        raise ValueError("the training period must begin before the forecast does")
    start = times.timestamp_ntz_literal(forecast_from)
    event_time = F.col("event_time")
    end = times.timestamp_ntz_literal(forecast_from + timedelta(weeks=weeks))
    train_start = times.timestamp_ntz_literal(train_from)
    margin = times.hours(1)
    # Pre-filter the raw pickup time with wider bounds to allow predicate pushdown to the file scan.
    filtered_trips = trips.filter(
        F.col("tpep_pickup_datetime").between(train_start - margin, end + margin)
    )
    hourly = materialize(
        compute_hourly_points(filtered_trips).filter(
            (event_time >= train_start) & (event_time < end)
        )
    )
    training = hourly.filter(event_time < start)
    training_hours = array_literal(
        _count_hours_per_slot(train_from, forecast_from), "int"
    )[F.col("slot")]
    first_offset = F.pmod(
        F.col("slot") - _to_hour_of_week(forecast_from), HOURS_PER_WEEK
    )
    hour_offsets = F.sequence(
        first_offset, F.lit(weeks * HOURS_PER_WEEK - 1), F.lit(HOURS_PER_WEEK)
    )
    return (
        _compute_expected_points(training)
        .withColumn(
            "forecast", F.col("expected") / F.greatest(training_hours, F.lit(1))
        )
        .withColumn("hour", F.explode(hour_offsets))
        .select(
            "location_id",
            (start + times.hours(F.col("hour"))).alias("event_time"),
            "forecast",
        )
        .join(hourly.filter(event_time >= start), SCORE_KEY, "left")
        .select(*SCORE_KEY, F.zeroifnull("score").alias("actual"), "forecast")
    )


def _compute_expected_points(training: DataFrame) -> DataFrame:
    """Compute smoothed training points per location and hour of week."""
    slot = times.hour_of_week(F.col("event_time"))
    city_totals = dict(training.groupBy(slot).agg(F.sum("score")).collect())
    weekly_profile = [
        city_totals.get(s, 0) / (sum(city_totals.values()) or 1)
        for s in range(HOURS_PER_WEEK)
    ]
    daily_profile = [sum(weekly_profile[hour::24]) for hour in range(24)]

    def smooth_ratio(observed: Column, expected: Column, prior: int) -> Column:
        return (observed + prior) / (expected + prior)

    hour, total = F.col("slot") % 24, F.col("total")
    observed_by_hour = F.sum(F.col("score")).over(
        Window.partitionBy("location_id", hour)
    )
    city_baseline = total * array_literal(weekly_profile, "double")[F.col("slot")]
    hour_of_day_estimate = city_baseline * smooth_ratio(
        observed_by_hour,
        total * array_literal(daily_profile, "double")[hour],
        _HOUR_OF_DAY_PRIOR,
    )
    hour_of_week_factor = smooth_ratio(
        F.col("score"), F.col("own_day"), _HOUR_OF_WEEK_PRIOR
    )
    return (
        build_hour_of_week_grid(training)
        .withColumn("own_day", hour_of_day_estimate)
        .select(
            "location_id",
            "slot",
            (F.col("own_day") * hour_of_week_factor).alias("expected"),
        )
    )


def _to_hour_of_week(timestamp: datetime) -> int:
    return timestamp.weekday() * 24 + timestamp.hour


def _count_hours_per_slot(start: datetime, end: datetime) -> list[int]:
    weeks, extra_hours = divmod((end - start) // timedelta(hours=1), HOURS_PER_WEEK)
    return [
        weeks + ((s - _to_hour_of_week(start)) % HOURS_PER_WEEK < extra_hours)
        for s in range(HOURS_PER_WEEK)
    ]


def cluster_by_hourly_profile(
    trips: DataFrame, num_clusters: int = 5, min_trips: int = 20
) -> DataFrame:
    """Cluster locations by their hour-of-day pickup distribution."""
    hour = F.hour("tpep_pickup_datetime")
    shares_sql = ", ".join(
        f"sum(if(hour = {h}, count, 0)) / sum(count)" for h in range(24)
    )
    profiles = (
        trips.filter(
            F.col("pulocationid").isNotNull()
            & F.col("tpep_pickup_datetime").isNotNull()
        )
        .groupBy(F.col("pulocationid").alias("location_id"), hour.alias("hour"))
        .count()
        .groupBy("location_id")
        .agg(F.sum("count").alias("trips"), F.expr(f"array({shares_sql}) AS profile"))
        .filter(F.col("trips") >= min_trips)
    )
    return kmeans(profiles, "location_id", "profile", num_clusters).drop("profile")


def fit_fare_model(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit a least-squares regression of short-trip fares on miles and minutes for each location.

    The normal equations need only means and covariances, computed in one pass. The fit is null
    when there is no unique solution: miles or minutes are constant, or the two are collinear.
    """
    fare = F.col("total_amount")
    moments = (
        get_valid_short_rides(trips)
        .filter((fare > 0) & (fare <= _MAX_PLAUSIBLE_FARE))
        .select(
            F.col("origin_id").alias("location_id"),
            F.col("trip_distance").alias("d"),
            (times.interval_to_seconds(F.col("duration")) / 60).alias("t"),
            fare.alias("y"),
        )
        .groupBy("location_id")
        .agg(
            F.count("*").alias("trips"),
            F.expr("min(d) < max(d) AND min(t) < max(t) AS varies"),
            *[F.avg(name).alias(f"mean_{name}") for name in "dty"],
            *[
                F.covar_pop(a, b).alias(a + b)
                for a, b in ["dd", "dt", "tt", "dy", "ty", "yy"]
            ],
        )
        .filter(F.col("trips") >= min_trips)
    )
    is_solvable = f"varies AND dd * tt - dt * dt > {_COLLINEARITY_TOLERANCE}D * dd * tt"
    return moments.selectExpr(
        "location_id",
        "trips",
        f"if({is_solvable}, dd * tt - dt * dt, NULL) AS determinant",
        "(dy * tt - ty * dt) / determinant AS per_mile",
        "(ty * dd - dy * dt) / determinant AS per_minute",
        "mean_y - per_mile * mean_d - per_minute * mean_t AS base",
        "sqrt(abs(yy - per_mile * dy - per_minute * ty)) AS rmse",
    ).select("location_id", "trips", "base", "per_mile", "per_minute", "rmse")
