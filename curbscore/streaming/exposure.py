"""Stream-stream join of accidents and trips, where either side may arrive first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.geo import POINT_COLUMNS
from curbscore.jobs.accounting import Report, job
from curbscore.jobs.tables import ACCIDENT_EXPOSURE, partition_by_month
from curbscore.plans import accidents as plans
from curbscore.plans.zones import build_zone_index
from curbscore.scratch import materialize
from curbscore.sources import inputs, schemas
from curbscore.sources.table import TableSpec
from curbscore.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_stream,
    run_batches,
)

PICKUP_COUNTS = TableSpec(
    "pickup_counts",
    "location_id bigint, pickup timestamp_ntz, trips bigint, short_trips bigint",
    partitioning=partition_by_month("pickup"),
)


@job
def stream_accident_exposure(
    spark: SparkSession,
    accidents_path: str,
    trips_path: str,
    zones_path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> Report:
    """Maintain a count of pickups in each accident's zone within 30 minutes of the accident.

    Each batch's pickups are stored first. New accidents are then joined to the pickup history,
    while existing accidents are updated incrementally with only the current batch's pickups.
    """
    zone_index = build_zone_index(inputs.read_points(spark, zones_path))
    exposure_table = ACCIDENT_EXPOSURE.open(spark, output)
    pickup_table = PICKUP_COUNTS.open(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(exposure_table):
            return
        pickups = plans.count_pickups(batch.rows)
        if batch.is_new_to(pickup_table):
            pickups = pickup_table.append(pickups, batch.mark)
        batch_accidents = materialize(
            plans.assign_accident_zones(batch.rows, zone_index)
        )
        affected_times = _compute_join_time_bounds(
            pickups, "pickup", "event_time"
        ).union(batch_accidents.select("event_time"))
        existing_accidents = exposure_table.read(
            exposure_table.touched_by(affected_times)
        ).select(batch_accidents.columns)
        new_accidents = materialize(
            batch_accidents.join(existing_accidents, "accident_id", "left_anti")
        )
        candidate_pickups = pickup_table.read(
            pickup_table.touched_by(
                _compute_join_time_bounds(new_accidents, "event_time", "pickup")
            )
        )
        changes = plans.with_exposure(new_accidents, candidate_pickups)
        if exposure_table.exists:
            changes = changes.union(
                plans.compute_exposure_deltas(existing_accidents, pickups)
            )
        exposure_table.add(changes, batch.mark)

    # Read both streams in one query so that their offsets are committed together.
    accidents = read_stream(spark, accidents_path, schemas.ACCIDENTS, pace)
    trips = read_stream(spark, trips_path, schemas.TRIPS, pace)
    combined_stream = accidents.select(
        "accident_id", "event_time", *POINT_COLUMNS
    ).unionByName(
        trips.select("pulocationid", "tpep_pickup_datetime", "trip_distance"),
        allowMissingColumns=True,
    )
    return run_batches(
        combined_stream, process_batch, output, ACCIDENT_EXPOSURE.name, pace
    )


def _compute_join_time_bounds(
    df: DataFrame, time_col: str, output_col: str
) -> DataFrame:
    """Return the lower and upper bounds of each row's join window as separate rows."""
    interval = times.minutes(plans.EXPOSURE_MINUTES)
    return df.select(
        F.explode(
            F.array(F.col(time_col) - interval, F.col(time_col) + interval)
        ).alias(output_col)
    )
