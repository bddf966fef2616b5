"""Arrest counts per location, day and offence class.

An arrest belongs to every location in its grid cell. Arrests are aggregated per cell before joining
locations to limit skew and fan-out: a police station with a third of all arrests enters the join
with one row per day and code, and a cell with many locations only multiplies aggregated rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.functions import times
from curbscore.functions.geo import CELL_COLUMNS
from curbscore.functions.parsing import parse_month_day_year
from curbscore.operators.joins import Lookup, lookup_join, null_safe_anti_join
from curbscore.operators.tallies import side_by_side
from curbscore.plans.arrest_history import Corrections
from curbscore.plans.locations import (
    get_mapped_cells,
    join_counts_to_locations,
    point_rejection_reason,
    with_grid_cell,
)
from curbscore.scratch import materialize

SCORE_KEY = ["location_id", "event_time", "crime_ky_cd"]
SCORE_COLUMNS = [*SCORE_KEY, "crime_description", "score"]
MAX_DESCRIPTION_LENGTH = 200

_CELL_DAY_KEY = [*CELL_COLUMNS, "event_time"]
_CELL_KEY = [*_CELL_DAY_KEY, "crime_ky_cd"]


def parse_arrest_date() -> Column:
    return parse_month_day_year(F.col("arrest_date"))


def arrest_rejection_reason() -> Column:
    """Return the reason an arrest cannot be scored, or null if it is valid."""
    return F.when(parse_arrest_date().isNull(), "bad_date").otherwise(
        point_rejection_reason()
    )


def get_invalid_arrests(arrests: DataFrame) -> DataFrame:
    """Return the arrests that cannot be scored, with the rejection ``reason``."""
    return arrests.withColumn("reason", arrest_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_valid_arrests(arrests: DataFrame) -> DataFrame:
    """Return valid arrests with their grid cell, ``day``, ``event_time`` and ``crime_ky_cd``."""
    return (
        with_grid_cell(arrests)
        # The explode blocks pushdown of the filter below, which would parse every date twice.
        .withColumn("day", F.explode(F.array(parse_arrest_date())))
        .filter(F.col("day").isNotNull())
        .withColumns(
            {"event_time": times.day_start(F.col("day")), "crime_ky_cd": F.col("ky_cd")}
        )
    )


def count_per_cell(arrests: DataFrame, *keys: str | Column) -> DataFrame:
    """Count valid ``arrests`` by cell and ``keys``, resolved against ``get_valid_arrests``."""
    return (
        get_valid_arrests(arrests)
        .groupBy(*CELL_COLUMNS, *keys)
        .agg(F.count("*").alias("arrests"))
    )


def aggregate_arrests(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Count valid ``arrests`` per cell, day, code and description, and flag ``mapped`` cells.

    The result is materialized because scores, descriptions and reports all reuse it.
    """
    # Truncation preserves code point order, so it is safe to apply before the shuffle.
    description = F.substring("ofns_desc", 1, MAX_DESCRIPTION_LENGTH).alias(
        "crime_description"
    )
    counts = count_per_cell(arrests, "event_time", "crime_ky_cd", description)
    return materialize(
        counts.join(get_mapped_cells(locations), CELL_COLUMNS, "left").fillna(
            False, "mapped"
        )
    )


def compute_daily_scores(
    arrest_counts: DataFrame,
    locations: DataFrame,
    stored_scores: DataFrame | None = None,
) -> DataFrame:
    """Build the arrest score table. See ``add_crime_descriptions`` for ``stored_scores``."""
    scores = (
        arrest_counts.filter("mapped")
        .groupBy(*_CELL_KEY)
        .agg(F.sum("arrests").alias("score"))
    )
    return join_counts_to_locations(
        add_crime_descriptions(scores, arrest_counts, stored_scores), locations
    ).select(*SCORE_COLUMNS)


def add_crime_descriptions(
    scores: DataFrame, arrest_counts: DataFrame, stored_scores: DataFrame | None = None
) -> DataFrame:
    """Add one description per code from ``stored_scores``, falling back to its mapped arrests.

    If a code has several, the lexicographically smallest is used so row order does not matter.
    """
    descriptions = _deduplicate_descriptions(arrest_counts.filter("mapped"))
    if stored_scores is not None:
        existing = _deduplicate_descriptions(stored_scores)
        descriptions = existing.union(
            descriptions.join(existing, "crime_ky_cd", "left_anti")
        )
    return lookup_join(scores, descriptions, ["crime_ky_cd"], "left")


def compute_score_deltas(
    added: DataFrame, removed: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute non-zero ``score`` deltas per key from added and removed arrests."""
    deltas = [
        get_valid_arrests(arrests).select(*_CELL_KEY, F.lit(sign).alias("score"))
        for arrests, sign in [(added, 1), (removed, -1)]
    ]
    return join_counts_to_locations(
        side_by_side(_CELL_KEY, *deltas).filter(F.col("score") != 0), locations
    )


def find_affected_cell_days(corrections: Corrections) -> Lookup:
    """Return the distinct (cell, day) pairs across all valid versions of the updated arrests."""
    return Lookup.of(
        get_valid_arrests(corrections.all_versions()).select(*_CELL_DAY_KEY).distinct()
    )


def reconcile_scores(
    stored_scores: DataFrame,
    current_arrests: DataFrame,
    cell_days: Lookup,
    locations: DataFrame,
) -> DataFrame:
    """Compare ``stored_scores`` with ``current_arrests`` for the given cells and days only.

    Returns the keys that differ, with ``old_score``, ``new_score`` and ``action``. Scores are
    recomputed rather than incremented, which makes reconciliation idempotent.
    """
    new_cell_scores = (
        cell_days.attach(get_valid_arrests(current_arrests), _CELL_DAY_KEY, "left_semi")
        .groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("new_score"))
    )
    location_days = join_counts_to_locations(cell_days.table, locations)
    old_scores = stored_scores.join(
        location_days, ["location_id", "event_time"], "left_semi"
    )
    comparison = side_by_side(
        SCORE_KEY,
        old_scores.select(*SCORE_KEY, F.col("score").alias("old_score")),
        join_counts_to_locations(new_cell_scores, locations),
    )
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    action = (
        F.when(old_score == 0, "insert")
        .when(new_score == 0, "delete")
        .otherwise("update")
    )
    return comparison.filter(old_score != new_score).withColumn("action", action)


def apply_score_changes(stored_scores: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to stored scores; ``changes`` must have ``crime_description``."""
    upserts = changes.filter(F.col("new_score") > 0).withColumnRenamed(
        "new_score", "score"
    )
    return null_safe_anti_join(stored_scores, changes, SCORE_KEY).unionByName(
        upserts.select(*SCORE_COLUMNS)
    )


def _deduplicate_descriptions(df: DataFrame) -> DataFrame:
    descriptions = df.select("crime_ky_cd", "crime_description").dropna().distinct()
    min_description = F.min("crime_description").alias("crime_description")
    return descriptions.groupBy("crime_ky_cd").agg(min_description)
