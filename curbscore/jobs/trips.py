"""Jobs that aggregate typed trips into hourly scores, in bulk or incrementally by delivery.

A *delivery* is one monthly file, identified by its ``file_month``.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.jobs import tables
from curbscore.jobs.accounting import (
    Report,
    append_or_quarantine,
    job,
    make_malformed_record_handler,
)
from curbscore.plans import trip_scores as plans
from curbscore.plans.suitability import aggregate_daily_usage_and_arrests
from curbscore.scratch import materialize
from curbscore.sources import inputs
from curbscore.sources.table import Table


@job
def load_trip_scores(
    spark: SparkSession, trips_path: str, output: str, cutoff: datetime | None = None
) -> Report:
    """Append hourly trip scores to the table, limited to hours before ``cutoff`` if given."""
    report: Report = {}
    on_malformed = make_malformed_record_handler(report, output, "trip", trips_path)
    trips = inputs.read_trips(spark, trips_path, on_malformed)
    filtered_trips = (
        trips if cutoff is None else plans.filter_before_cutoff(trips, cutoff)
    )
    return report | append_trip_scores(filtered_trips, output, trips_path)


def append_trip_scores(trips: DataFrame, output: str, source: str) -> Report:
    """Score ``trips`` in a single pass and append the hours not yet in the table.

    Each trip is reported exactly once: as scored, dropped (incomplete), or refused (its hour is
    already stored with different values). Conflicting hourly rows are quarantined.
    """
    hourly_scores = materialize(plans.hourly_scores_and_drops(trips))
    is_complete = F.col("location_id").isNotNull()
    table = tables.TRIP_SCORES.open(trips.sparkSession, output)
    rows_added, rows_refused, trips_refused = append_or_quarantine(
        table, hourly_scores.filter(is_complete), output, source, "count"
    )
    trip_counts = [
        F.zeroifnull(F.sum(F.when(condition, F.col("count"))))
        for condition in (is_complete, ~is_complete)
    ]
    rows_complete, trips_complete, trips_dropped = hourly_scores.agg(
        F.count_if(is_complete), *trip_counts
    ).first()
    return {
        "trips_scored": trips_complete - trips_refused,
        "trips_dropped": trips_dropped,
        "trips_refused": trips_refused,
        "rows_added": rows_added,
        "rows_already_stored": rows_complete - rows_added - rows_refused,
        "rows_refused": rows_refused,
    }


@job
def merge_deliveries(
    spark: SparkSession, trips_path: str, output: str, together: bool = False
) -> Report:
    """Merge pending deliveries into the stored hourly totals, oldest first.

    Each delivery is committed along with the mark that records it as processed. Set ``together``
    to merge them all in a single commit, which is faster for an initial load.
    """
    trips = inputs.read_trips(spark, trips_path)
    table = tables.MERGED_TRIP_SCORES.open(spark, output)
    pending = _find_pending_deliveries(trips, table)
    if pending and together:
        table.add(
            table.spec.fold(_aggregate_delivery_totals(trips, pending)), marks=pending
        )
    elif pending:
        totals = materialize(
            plans.with_means(_aggregate_delivery_totals(trips, pending)), "file_month"
        )
        for month, row_count in pending.items():
            table.add(_filter_by_file_month(totals, [month]), marks={month: row_count})
    return {"deliveries_merged": len(pending), "deliveries_stored": len(table.marks)}


@job
def withdraw_delivery(
    spark: SparkSession, trips_path: str, output: str, file_month: date
) -> Report:
    """Subtract a merged delivery from the hourly totals so that a corrected one can be merged."""
    table = tables.MERGED_TRIP_SCORES.open(spark, output)
    month = file_month.isoformat()
    if month not in table.marks:
        return {"hours_changed": 0}
    trips = _filter_by_file_month(inputs.read_trips(spark, trips_path), [month])
    if (row_count := trips.count()) != table.marks[month]:
        raise ValueError(
            f"delivery {month} was merged with {table.marks[month]} rows, not {row_count}"
        )
    retractions = materialize(
        plans.negate_totals(_aggregate_delivery_totals(trips, [month]), ["files"])
    )
    table.add(plans.with_means(retractions), marks={month: None})
    return {"hours_changed": retractions.count()}


@job
def append_deliveries(spark: SparkSession, trips_path: str, output: str) -> Report:
    """Score and append each new delivery independently, routing key conflicts to a reject table."""
    trips = inputs.read_trips(spark, trips_path)
    table = tables.FIRST_TRIP_SCORES.open(spark, output)
    refused_table = tables.REFUSED_TRIP_SCORES.open(spark, output)
    pending = _find_pending_deliveries(trips, table)
    incoming_scores = plans.with_means(_aggregate_delivery_totals(trips, pending))
    flagged_scores = materialize(
        plans.flag_key_conflicts(incoming_scores, table.read()), "file_month"
    )
    for month, row_count in pending.items():
        delivery_scores = _filter_by_file_month(flagged_scores, [month])
        # Commit refused rows first, because the second commit marks the delivery as processed.
        if month not in refused_table.marks:
            refused_table.append(
                delivery_scores.filter(F.col("refused")), {month: row_count}
            )
        table.append(delivery_scores.filter(~F.col("refused")), {month: row_count})
    return {
        "deliveries_appended": len(pending),
        "rows_refused_in_all": refused_table.read().count(),
    }


@job
def build_zone_days(
    spark: SparkSession,
    trips_path: str,
    arrests_path: str,
    zones_path: str,
    output: str,
) -> Report:
    """Overwrite the table of daily usage and arrests per zone that feeds maps and dashboards."""
    zone_days = aggregate_daily_usage_and_arrests(
        inputs.read_trips(spark, trips_path),
        inputs.read_arrests(spark, arrests_path),
        inputs.read_points(spark, zones_path),
    )
    return {"rows": tables.ZONE_DAYS.open(spark, output).replace(zone_days).count()}


def _find_pending_deliveries(trips: DataFrame, table: Table) -> dict[str, int]:
    """Return the row count of each delivery not yet marked in ``table``, oldest first.

    Raises if a delivery's row count has changed since ingestion, as its new rows would be lost.
    """
    counts = dict(trips.groupBy("file_month").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} trips have no file_month to name their delivery"
        )
    counts_by_month = {
        file_month.isoformat(): row_count
        for file_month, row_count in sorted(counts.items())
    }
    for month, row_count in counts_by_month.items():
        if table.marks.get(month, row_count) != row_count:
            raise ValueError(
                f"delivery {month} was taken in with {table.marks[month]} rows but now has {row_count}; "
                "withdraw it as it was before offering it again"
            )
    return {
        month: row_count
        for month, row_count in counts_by_month.items()
        if month not in table.marks
    }


def _filter_by_file_month(df: DataFrame, months: Iterable[str]) -> DataFrame:
    return df.filter(
        F.col("file_month").isin([F.lit(month).cast("date") for month in months])
    )


def _aggregate_delivery_totals(trips: DataFrame, months: Iterable[str]) -> DataFrame:
    totals = plans.compute_hourly_totals(
        _filter_by_file_month(trips, months), by=["file_month"]
    )
    return totals.withColumn("files", F.lit(1))
