"""Usage scores per pickup location and hour.

Trips are aggregated into *totals*: counts and exact sums that can be added and subtracted. Partial
aggregation before the shuffle avoids skew from high-volume locations, and stored hours can be
updated incrementally without rereading their trips.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.numbers import (
    negate_total,
    sum_totals,
    exact_sum,
    truncated_mean,
)
from curbscore.functions.usage import (
    DEFAULT_USAGE_RULE,
    UsageRule,
    is_complete,
    required_field_checks,
)

SCORE_KEY = ["location_id", "event_time"]

# Maps the column prefix of each stored mean and total to its source trip column.
_MEASURES = {
    "distance": "trip_distance",
    "psg_count": "passenger_count",
    "amount": "total_amount",
}
_TOTALS = [f"{prefix}_total" for prefix in _MEASURES]

SCORE_COLUMNS = [
    *SCORE_KEY,
    *[f"{prefix}_avg" for prefix in _MEASURES],
    "count",
    "score",
]


class HourBucketing(Enum):
    """Pickup bucketing mode. The value is how many minutes before the hour a bucket starts."""

    NEAREST = 30
    CLOCK = 0


def filter_complete_trips(
    trips: DataFrame, rule: UsageRule = DEFAULT_USAGE_RULE
) -> DataFrame:
    """Filter to trips that can be scored and add ``location_id``, ``pickup`` and ``points``."""
    return _with_points(trips.filter(is_complete()), rule)


def aggregate_usage(trips: DataFrame, **periods: Column) -> DataFrame:
    """Aggregate ``trips`` and ``score`` by location and named expressions over ``pickup``."""
    period_columns = [period.alias(name) for name, period in periods.items()]
    return (
        filter_complete_trips(trips)
        .groupBy("location_id", *period_columns)
        .agg(F.count("*").alias("trips"), F.sum("points").alias("score"))
    )


def aggregate_by_hour(
    scored: DataFrame,
    measures: Mapping[str, Column],
    hour: HourBucketing = HourBucketing.NEAREST,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows by ``location_id`` and hourly ``event_time``, derived from ``pickup``."""
    bucket_start = times.time_bucket_start(F.col("pickup"), 60, hour.value)
    return (
        scored.withColumn("event_time", bucket_start)
        .groupBy(*SCORE_KEY, *by)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumn("event_time", F.col("event_time") + times.minutes(hour.value))
    )


def compute_hourly_points(
    trips: DataFrame,
    hour: HourBucketing = HourBucketing.NEAREST,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute only ``count`` and ``score``, grouped by location, hour and the ``by`` columns."""
    return aggregate_by_hour(
        filter_complete_trips(trips), _count_and_score_aggs(), hour, by
    )


def compute_hourly_totals(
    trips: DataFrame,
    hour: HourBucketing = HourBucketing.NEAREST,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute totals grouped by location, hour and the trip columns in ``by``."""
    return aggregate_by_hour(filter_complete_trips(trips), _total_aggs(), hour, by)


def add_totals(totals: DataFrame, counters: Sequence[str] = ()) -> DataFrame:
    """Sum totals and ``counters`` by score key and recompute the means."""
    summed = totals.groupBy(*SCORE_KEY).agg(
        *[F.sum(name).alias(name) for name in ["count", "score", *counters]],
        *[sum_totals(name).alias(name) for name in _TOTALS],
    )
    return with_means(summed)


def negate_totals(totals: DataFrame, counters: Sequence[str] = ()) -> DataFrame:
    """Negate totals and ``counters`` so that adding them retracts the originals."""
    negated_counts = {name: -F.col(name) for name in ["count", "score", *counters]}
    return totals.withColumns(
        negated_counts | {name: negate_total(name) for name in _TOTALS}
    )


def with_means(totals: DataFrame) -> DataFrame:
    means = {
        f"{prefix}_avg": truncated_mean(f"{prefix}_total", "count")
        for prefix in _MEASURES
    }
    return totals.withColumns(means)


def hourly_scores(
    trips: DataFrame,
    hour: HourBucketing = HourBucketing.NEAREST,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Compute trip score table rows, limited to hours strictly before ``cutoff`` if given."""
    if cutoff is None:
        return with_means(compute_hourly_totals(trips, hour)).select(*SCORE_COLUMNS)
    prefiltered = trips.filter(_cutoff_pushdown_filter(cutoff))
    return hourly_scores(prefiltered, hour).filter(
        F.col("event_time") < times.timestamp_ntz_literal(cutoff)
    )


def filter_before_cutoff(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep trips whose pickup time is null or rounds to an hour before ``cutoff``."""
    pickup = F.col("tpep_pickup_datetime")
    is_before_cutoff = times.nearest_hour(pickup) < times.timestamp_ntz_literal(cutoff)
    return trips.filter(
        (pickup.isNull() | _cutoff_pushdown_filter(cutoff))
        & F.coalesce(is_before_cutoff, F.lit(True))
    )


def hourly_scores_and_drops(trips: DataFrame) -> DataFrame:
    """Compute ``hourly_scores`` plus a null-location row that counts the incomplete trips.

    This lets a job reconcile row counts in a single pass over the trips.
    """
    placeholders = dict.fromkeys(_MEASURES.values(), 0) | {
        "tpep_pickup_datetime": times.epoch()
    }
    fields = [
        F.when(F.col("complete"), F.col(name))
        .otherwise(placeholders.get(name))
        .alias(name)
        for name in required_field_checks()
    ]
    scored = _with_points(trips.withColumn("complete", is_complete()).select(*fields))
    return with_means(aggregate_by_hour(scored, _total_aggs())).select(*SCORE_COLUMNS)


def compute_zero_distance_scores(trips: DataFrame) -> DataFrame:
    """Compute hourly scores treating zero-distance trips as short, and count those trips."""
    scored = filter_complete_trips(trips, UsageRule(zero_is_short=True))
    zero_distance_count = F.count_if(F.col("trip_distance") == 0)
    return aggregate_by_hour(
        scored, {**_count_and_score_aggs(), "zero_trips": zero_distance_count}
    )


def collect_hourly_values(trips: DataFrame) -> DataFrame:
    """Collect hourly distances, passenger counts and amounts into sorted arrays and score them.

    Trips with identical values are counted before the shuffle and only expanded at the end. Row
    size still grows with the hour's trip count, so use ``hourly_scores`` for the score alone.
    """
    array_columns = dict(
        zip(["distances", "passengers", "amounts"], _MEASURES.values())
    )
    expand_template = "sort_array(flatten(transform(runs, run -> array_repeat(run.{1}, run.n)))) AS {0}"
    collected = (
        aggregate_by_hour(
            filter_complete_trips(trips),
            {"n": F.count("*").cast("int")},
            by=list(array_columns.values()),
        )
        .repartition(*SCORE_KEY)
        .groupBy(*SCORE_KEY)
        .agg(F.collect_list(F.struct("n", *array_columns.values())).alias("runs"))
        .selectExpr(
            *SCORE_KEY,
            *[expand_template.format(*names) for names in array_columns.items()],
        )
    )
    return collected.withColumn(
        "score", DEFAULT_USAGE_RULE.score_lists(*map(F.col, array_columns))
    )


def flag_key_conflicts(
    incoming_scores: DataFrame, existing_scores: DataFrame
) -> DataFrame:
    """Flag scores as ``refused`` if their key is already stored or in an earlier ``file_month``."""
    first_file_month = F.min("file_month").over(Window.partitionBy(*SCORE_KEY))
    existing_keys = existing_scores.select(*SCORE_KEY, F.lit(True).alias("taken"))
    has_conflict = F.col("taken").isNotNull() | (F.col("file_month") > first_file_month)
    joined = incoming_scores.join(existing_keys, SCORE_KEY, "left")
    return joined.select(*SCORE_COLUMNS, "file_month", has_conflict.alias("refused"))


def get_scores_after_withdrawal(
    scores: DataFrame, withdrawn_trips: DataFrame
) -> DataFrame:
    """Return the current score and ``action`` for each key affected by the withdrawn trips."""
    affected_scores = (
        compute_hourly_points(withdrawn_trips)
        .select(*SCORE_KEY)
        .join(scores, SCORE_KEY, "left")
    )
    action = F.when(F.col("count").isNull(), "delete").otherwise("update")
    return affected_scores.select(*SCORE_COLUMNS, action.alias("action")).fillna(
        0, ["count", "score"]
    )


def preview_trips(trips: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the scoring fields and hour bucket of up to ``num_rows`` trips."""
    event_time = times.nearest_hour(F.col("tpep_pickup_datetime"))
    return trips.select(*required_field_checks(), event_time.alias("event_time")).limit(
        num_rows
    )


def _cutoff_pushdown_filter(cutoff: datetime) -> Column:
    """Return a loose upper bound on the raw pickup time for predicate pushdown."""
    return F.col("tpep_pickup_datetime") < times.timestamp_ntz_literal(
        cutoff
    ) + times.hours(1)


def _with_points(trips: DataFrame, rule: UsageRule = DEFAULT_USAGE_RULE) -> DataFrame:
    return trips.withColumns(
        {
            "location_id": F.col("pulocationid"),
            "pickup": F.col("tpep_pickup_datetime"),
            "points": rule.points(),
        }
    )


def _total_aggs() -> dict[str, Column]:
    sums = {
        f"{prefix}_total": exact_sum(column) for prefix, column in _MEASURES.items()
    }
    return _count_and_score_aggs() | sums


def _count_and_score_aggs() -> dict[str, Column]:
    return {"count": F.count("*"), "score": F.sum("points")}
