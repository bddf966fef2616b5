"""Streaming jobs that incrementally update hourly scores and leaderboards."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.usage import is_complete, required_field_checks
from curbscore.jobs.accounting import Report, job
from curbscore.jobs.tables import (
    HOUR_BOOK,
    LIVE_TRIP_SCORES,
    partition_by_month,
    partition_by_year,
)
from curbscore.operators.ordering import top_per_group
from curbscore.operators.tallies import side_by_side
from curbscore.plans import trip_scores as plans
from curbscore.plans.trip_scores import SCORE_KEY, HourBucketing
from curbscore.scratch import materialize
from curbscore.sources import schemas
from curbscore.sources.table import CommitMarkers, Table, TableSpec
from curbscore.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_stream,
    run_batches,
)

_POINTS_SCHEMA = (
    "location_id bigint, event_time timestamp_ntz, count bigint, score bigint"
)

CLOCK_HOUR_POINTS = TableSpec(
    "clock_hour_points", _POINTS_SCHEMA, partitioning=partition_by_month("event_time")
)
LEADERBOARD = TableSpec(
    "leaderboard",
    "window_end timestamp_ntz, position int, location_id bigint, score bigint",
    key=["window_end"],
    partitioning=partition_by_year("window_end"),
)

WINDOW_HOURS = 3
LEADERBOARD_SIZE = 3


def read_scorable_trips(
    spark: SparkSession, path: str, pace: Pace, *extra_columns: str
) -> DataFrame:
    """Read a stream of complete trips, selecting only the scoring columns and ``extra_columns``."""
    trips_df = read_stream(spark, path, schemas.TRIPS, pace)
    return trips_df.select(*required_field_checks(), *extra_columns).filter(
        is_complete()
    )


@job
def stream_trip_scores(
    spark: SparkSession, trips_path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> Report:
    """Add incoming trips to the hourly scores, with no cutoff for late data."""
    table = LIVE_TRIP_SCORES.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.add(
                plans.with_means(plans.compute_hourly_totals(batch.rows)), batch.mark
            )

    trips_df = read_scorable_trips(spark, trips_path, pace)
    return run_batches(trips_df, process_batch, output, LIVE_TRIP_SCORES.name, pace)


@job
def stream_leaderboard(
    spark: SparkSession, trips_path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> Report:
    """Upsert the top three locations by score per three-hour sliding window as trips arrive."""
    hourly_table = CLOCK_HOUR_POINTS.open(spark, output)
    leaderboard = LEADERBOARD.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = materialize(
            plans.compute_hourly_points(batch.rows, HourBucketing.CLOCK)
        )
        if batch.is_new_to(hourly_table):
            hourly_table.merge(
                incoming_df, partial(side_by_side, SCORE_KEY), batch.mark
            )
        if batch.is_new_to(leaderboard):
            affected_windows_df = materialize(
                _assign_sliding_windows(incoming_df).select("window_end").distinct()
            )
            window_hours_df = affected_windows_df.select(
                _explode_hour_offsets("window_end", -1).alias("event_time")
            )
            windowed_df = _assign_sliding_windows(
                hourly_table.read(hourly_table.touched_by(window_hours_df))
            )
            leaderboard.upsert(
                materialize(
                    _get_top_locations(
                        windowed_df.join(affected_windows_df, "window_end")
                    )
                ),
                batch.mark,
            )

    trips_df = read_scorable_trips(spark, trips_path, pace)
    return run_batches(trips_df, process_batch, output, LEADERBOARD.name, pace)


def _explode_hour_offsets(column: str, direction: int) -> Column:
    offsets = range(1, WINDOW_HOURS + 1)
    return F.explode(
        F.array(
            *[F.col(column) + times.hours(direction * offset) for offset in offsets]
        )
    )


def _assign_sliding_windows(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn("window_end", _explode_hour_offsets("event_time", 1))


def _get_top_locations(windowed_df: DataFrame) -> DataFrame:
    scores_df = windowed_df.groupBy("window_end", "location_id").agg(
        F.sum("score").alias("score")
    )
    return top_per_group(
        scores_df,
        ["window_end"],
        [F.desc("score"), F.col("location_id")],
        LEADERBOARD_SIZE,
    )


@job
def stream_closed_hours(
    spark: SparkSession, trips_path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> Report:
    """Write each hour's final count and score once, for consumers that cannot handle updates.

    A month's hours stay *open* until a later month's file arrives or ``close_hours`` is run, so
    bad timestamps cannot close them. Once *closed*, they are immutable. Trips for those hours in
    later files are stored separately as *late*. If files arrive in month order, the output is
    independent of batch boundaries.
    """
    hourly_table = HOUR_BOOK.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(hourly_table):
            incoming_df = materialize(
                plans.compute_hourly_points(batch.rows, by=["file_month"])
            )
            file_month_index = _month_index("file_month")
            first_open_month = F.greatest(
                file_month_index, F.lit(hourly_table.marks.get("first_open", 0))
            )
            status = F.when(
                _month_index("event_time") < first_open_month, "late"
            ).otherwise("open")
            latest_month = incoming_df.agg(F.max(file_month_index)).first()[0] or 0
            _close_hours_before(
                hourly_table,
                latest_month,
                [incoming_df.withColumn("status", status)],
                batch.mark,
            )

    trips_df = read_scorable_trips(spark, trips_path, pace, "file_month")
    return run_batches(
        trips_df, process_batch, output, HOUR_BOOK.name, pace
    ) | _count_trips_by_status(hourly_table)


@job
def close_hours(spark: SparkSession, output: str, file_month: date) -> Report:
    """Close all hours through the end of a fully delivered month. Run between streaming runs."""
    hourly_table = HOUR_BOOK.open(spark, output).published()
    _close_hours_before(
        hourly_table, 12 * file_month.year + file_month.month + 1, [], {}
    )
    return _count_trips_by_status(hourly_table)


def read_hours(hourly_table: Table, status: str) -> DataFrame:
    """Read the closed, open or late hourly rows, pruning all other partitions."""
    return hourly_table.read(lambda partition: partition["section"] == status)


def _month_index(column: str) -> Column:
    return 12 * F.year(F.col(column).cast("date")) + F.month(F.col(column).cast("date"))


def _close_hours_before(
    hourly_table: Table,
    month: int,
    incoming_dfs: list[DataFrame],
    markers: CommitMarkers,
) -> None:
    """Merge incoming rows and close the hours before ``month``, rewriting only open partitions."""
    first_open_month = max(month, hourly_table.marks.get("first_open", 0))
    status = F.col("status")
    open_df = read_hours(hourly_table, "open")
    aligned_dfs = [df.select(open_df.columns) for df in incoming_dfs]
    should_close = (status == "open") & (_month_index("event_time") < first_open_month)
    merged_df = side_by_side([*SCORE_KEY, "status"], open_df, *aligned_dfs)
    hourly_table.replace(
        merged_df.withColumn(
            "status", F.when(should_close, "closed").otherwise(status)
        ),
        lambda partition: partition["section"] == "open",
        {**markers, "first_open": first_open_month},
    )


def _count_trips_by_status(hourly_table: Table) -> Report:
    trip_counts = dict(hourly_table.read().groupBy("status").sum("count").collect())
    return {
        f"trips_{status}": trip_counts.get(status, 0)
        for status in ("closed", "open", "late")
    }
