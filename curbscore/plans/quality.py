"""Data quality checks for dropped, double-counted or unmatched input rows and key violations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.geo import (
    CELL_COLUMNS,
    CELLS_PER_DEGREE,
    cell_columns,
    cell_index,
)
from curbscore.functions.usage import required_field_checks
from curbscore.operators.joins import lookup_join
from curbscore.operators.tallies import side_by_side, with_share
from curbscore.plans.arrest_scores import (
    MAX_DESCRIPTION_LENGTH,
    SCORE_KEY,
    parse_arrest_date,
    get_valid_arrests,
)
from curbscore.plans.locations import (
    get_location_cells,
    point_rejection_reason,
    with_grid_cell,
)


def audit_trip_files(trips: DataFrame) -> DataFrame:
    """Count each file's rows by outcome: first invalid field, outside the file's month, or ok."""
    field_errors = [
        F.when(~is_valid, name) for name, is_valid in required_field_checks().items()
    ]
    pickup_month = times.month_start(F.col("tpep_pickup_datetime"))
    file_month = times.month_start(F.col("file_month"))
    month_status = (
        F.when(pickup_month < file_month, "before_month")
        .when(pickup_month > file_month, "after_month")
        .otherwise("ok")
    )
    outcome = F.coalesce(*field_errors, month_status).alias("outcome")
    counts = trips.groupBy("file_month", outcome).agg(F.count("*").alias("trips"))
    return with_share(counts, "trips", ["file_month"])


def find_unknown_trip_locations(
    trips: DataFrame, locations: DataFrame, zones: DataFrame
) -> DataFrame:
    """Find pickup and dropoff zone ids that are missing from the location table."""
    unpivot_expr = "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (role, location_id)"
    zone_ids = zones.select("location_id", F.lit(True).alias("in_zone_file")).distinct()
    return (
        trips.selectExpr(unpivot_expr, "file_month")
        .filter(F.col("location_id").isNotNull())
        .groupBy("role", "location_id")
        .agg(
            F.count("*").alias("trips"),
            F.min("file_month").alias("first_file"),
            F.max("file_month").alias("last_file"),
        )
        .join(locations, "location_id", "left_anti")
        .join(zone_ids, "location_id", "left")
        .fillna(False, "in_zone_file")
        .select(
            "role", "location_id", "trips", "first_file", "last_file", "in_zone_file"
        )
    )


def find_zone_key_violations(zones: DataFrame, locations: DataFrame) -> DataFrame:
    """Find zone rows that would violate the location table's primary key on a plain insert."""
    zone_ids = (
        zones.groupBy("location_id")
        .agg(F.min("row_id").alias("first_row_id"))
        .join(
            locations.select("location_id", F.lit(True).alias("stored")),
            "location_id",
            "left",
        )
    )
    reason = (
        F.when(F.col("location_id").isNull(), "null_id")
        .when(F.col("row_id") > F.col("first_row_id"), "repeated_id")
        .when(F.col("stored"), "already_stored")
    )
    return (
        lookup_join(zones, zone_ids, ["location_id"], "left")
        .select("row_id", "location_id", reason.alias("reason"), "first_row_id")
        .filter(F.col("reason").isNotNull())
    )


def find_score_key_violations(
    arrests: DataFrame, updates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find arrest score keys that more than one load (historical or incremental) would insert."""
    key_columns = [*CELL_COLUMNS, "event_time", "crime_ky_cd"]
    all_arrests = arrests.unionByName(updates, allowMissingColumns=True)
    return (
        get_valid_arrests(all_arrests.filter(F.col("ky_cd").isNotNull()))
        .groupBy(*key_columns, "published_at")
        .count()
        .groupBy(*key_columns)
        .agg(F.count("*").alias("loads"), F.sum("count").alias("score"))
        .filter(F.col("loads") > 1)
        .join(get_location_cells(locations), CELL_COLUMNS)
        .select(*SCORE_KEY, "loads", "score")
    )


def find_overlong_descriptions(arrests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Find records whose description the score tables would truncate, with the overflow text."""
    descriptions = [
        arrests.select(F.lit("arrests"), "arrest_key", "ofns_desc"),
        accidents.select(F.lit("accidents"), "accident_id", "accident_description"),
    ]
    return (
        reduce(DataFrame.union, descriptions)
        .toDF("source", "record_id", "text")
        .filter(F.char_length("text") > MAX_DESCRIPTION_LENGTH)
        .groupBy("source", "record_id", "text")
        .count()
        .select(
            "source",
            "record_id",
            F.char_length("text").alias("n_chars"),
            F.substr("text", F.lit(MAX_DESCRIPTION_LENGTH + 1)).alias("overflow"),
            F.col("count").alias("copies"),
        )
    )


def parse_distinct_arrest_dates(arrests: DataFrame) -> DataFrame:
    """Parse each distinct arrest date string once; ``event_time`` is null if parsing fails."""
    event_time = times.day_start(parse_arrest_date())
    return (
        arrests.groupBy("arrest_date")
        .count()
        .select(
            "arrest_date",
            event_time.alias("event_time"),
            event_time.cast("string").alias("event_text"),
            F.col("count").alias("arrests"),
        )
    )


def audit_arrest_matches(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Count all arrests by year and by validation or location match outcome."""
    cell_counts = (
        arrests.withColumns(cell_columns())
        .groupBy(
            *CELL_COLUMNS,
            F.year(parse_arrest_date()).alias("year"),
            point_rejection_reason().alias("problem")
        )
        .count()
    )
    locations_per_cell = (
        get_location_cells(locations)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("locations"))
    )
    outcome = F.coalesce(
        F.when(F.col("year").isNull(), "bad_date"),
        "problem",
        F.when(F.col("locations") == 1, "mapped").when(
            F.col("locations") > 1, "multiple"
        ),
        F.lit("unmapped"),
    )
    match_count = F.when(F.col("year").isNotNull(), F.col("count") * F.col("locations"))
    return (
        cell_counts.join(locations_per_cell, CELL_COLUMNS, "left")
        .groupBy("year", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("arrests"),
            F.zeroifnull(F.sum(match_count)).alias("matches"),
        )
    )


def find_shared_cells(locations: DataFrame, arrests: DataFrame) -> DataFrame:
    """Find cells with multiple locations and the ``excess`` arrest matches from join fan-out."""
    shared_cells = (
        get_location_cells(locations)
        .groupBy(*CELL_COLUMNS)
        .agg(F.sort_array(F.collect_list("location_id")).alias("location_ids"))
        .filter(F.array_size("location_ids") > 1)
    )
    return (
        shared_cells.join(_count_arrests_per_cell(arrests), CELL_COLUMNS, "left")
        .fillna(0, "arrests")
        .withColumn("excess", F.col("arrests") * (F.array_size("location_ids") - 1))
    )


def compute_truncation_drift(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Count matches per location, truncating arrest coordinates to four decimals once and twice."""
    truncated_once = F.struct(*CELL_COLUMNS)
    truncated_twice = F.struct(
        *[
            cell_index(F.col(name) / CELLS_PER_DEGREE).alias(name)
            for name in CELL_COLUMNS
        ]
    )
    match_conditions = {
        "matched_once": F.col("lands") == truncated_once,
        "matched_twice": F.col("lands") == truncated_twice,
        "matched_both": truncated_once == truncated_twice,
    }
    cell_matches = (
        _count_arrests_per_cell(arrests)
        .withColumn(
            "lands",
            F.explode(F.array_distinct(F.array(truncated_once, truncated_twice))),
        )
        .select(
            "lands.*",
            *[
                F.when(condition, F.col("arrests")).alias(name)
                for name, condition in match_conditions.items()
            ]
        )
    )
    location_matches = lookup_join(
        get_location_cells(locations),
        side_by_side(CELL_COLUMNS, cell_matches),
        CELL_COLUMNS,
        "left",
    )
    return location_matches.select("location_id", *match_conditions).fillna(
        0, list(match_conditions)
    )


def _count_arrests_per_cell(arrests: DataFrame) -> DataFrame:
    return (
        with_grid_cell(arrests)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("arrests"))
    )
