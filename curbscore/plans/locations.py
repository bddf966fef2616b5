"""Build and query the location table. Taxi zones keep their ids; arrest points get higher ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.functions.geo import (
    CELL_COLUMNS,
    POINT_COLUMNS,
    cell_columns,
    cut,
    make_point,
    has_valid_coordinates,
)
from curbscore.operators.joins import lookup_join
from curbscore.operators.ordering import add_row_numbers

# Ids up to MAX_ZONE_ID are reserved for zones. Arrest points use POINT_DETAIL as their detail.
MAX_ZONE_ID = 500
POINT_DETAIL = "location name"


def extract_location_coordinates(locations: DataFrame) -> DataFrame:
    """Replace the ``geometry`` column with ``longitude`` and ``latitude``."""
    coordinates = {"longitude": F.col("geometry.x"), "latitude": F.col("geometry.y")}
    return locations.withColumns(coordinates).drop("geometry")


def with_grid_cell(points: DataFrame) -> DataFrame:
    """Filter to points with valid coordinates and add the two grid cell index columns."""
    return points.filter(has_valid_coordinates()).withColumns(cell_columns())


def get_location_cells(locations: DataFrame) -> DataFrame:
    """Return the grid cell of each location with valid coordinates."""
    return with_grid_cell(extract_location_coordinates(locations)).select(
        "location_id", *CELL_COLUMNS
    )


def get_mapped_cells(locations: DataFrame) -> DataFrame:
    """Return distinct cells containing a location, with a ``mapped`` flag for left joins."""
    return (
        get_location_cells(locations)
        .select(*CELL_COLUMNS)
        .distinct()
        .withColumn("mapped", F.lit(True))
    )


def join_counts_to_locations(cell_counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Join daily cell counts to locations, replacing the cell key with each ``location_id``."""
    return (
        get_location_cells(locations)
        .join(cell_counts, CELL_COLUMNS)
        .drop(*CELL_COLUMNS)
    )


def join_summary_to_locations(
    summary: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like ``join_counts_to_locations``, for few rows per cell and possibly skewed locations."""
    return lookup_join(get_location_cells(locations), summary, CELL_COLUMNS, how).drop(
        *CELL_COLUMNS
    )


def to_location_schema(points: DataFrame) -> DataFrame:
    """Convert rows with an id, detail and coordinates to the location table schema."""
    geometry = make_point(F.col("longitude"), F.col("latitude"))
    return points.select("location_id", "detail", geometry.alias("geometry"))


def point_rejection_reason() -> Column:
    """Return the rejection reason for a point, or null if its coordinates are valid."""
    is_missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    return F.when(is_missing, "no_point").when(~has_valid_coordinates(), "bad_point")


def validate_zones(zones: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each zone row, null for valid rows."""
    zones_with_coordinates = zones.filter(has_valid_coordinates())
    first_row_ids = zones_with_coordinates.groupBy("location_id").agg(
        F.min("row_id").alias("first_row_id")
    )
    reason = F.coalesce(
        point_rejection_reason(),
        F.when(F.col("location_id").isNull(), "null_id"),
        F.when(F.col("row_id") != F.col("first_row_id"), "repeated_id"),
    )
    joined = lookup_join(zones, first_row_ids, ["location_id"], "left")
    return joined.select(*zones.columns, reason.alias("reason"))


def zones_to_locations(validated_zones: DataFrame) -> DataFrame:
    """Convert valid zones to locations, truncating coordinates to four decimal places."""
    valid_zones = validated_zones.filter(F.col("reason").isNull())
    columns = {"detail": F.col("borough")} | {
        axis: cut(F.col(axis)) for axis in POINT_COLUMNS
    }
    return to_location_schema(valid_zones.withColumns(columns))


def get_next_point_id(locations: DataFrame) -> int:
    """Return the next id above both the existing ids and the range reserved for zones."""
    return max(locations.agg(F.max("location_id")).first()[0] or 0, MAX_ZONE_ID) + 1


def points_to_locations(
    points: DataFrame, order_by: list[str], first_id: int
) -> DataFrame:
    """Convert valid arrest points to locations, assigning consecutive ids in the given order."""
    valid_points = points.filter(has_valid_coordinates()).select(
        *order_by, *POINT_COLUMNS
    )
    numbered = add_row_numbers(valid_points, order_by, "location_id", first_id)
    return to_location_schema(numbered.withColumn("detail", F.lit(POINT_DETAIL)))


def find_unmapped_cells(arrests: DataFrame, locations: DataFrame) -> DataFrame:
    """Find cells with arrests but no location, each with a representative point inside it."""
    return (
        with_grid_cell(arrests)
        .groupBy(*CELL_COLUMNS)
        .agg(
            *[F.min(axis).alias(axis) for axis in POINT_COLUMNS],
            F.count("*").alias("arrests"),
        )
        .join(get_mapped_cells(locations), CELL_COLUMNS, "left_anti")
    )


def find_duplicate_points(locations: DataFrame) -> DataFrame:
    """Find arrest points that share a cell with a lower id; ``kept_id`` is the cell's lowest id."""
    cells = get_location_cells(locations)
    location_id = F.col("location_id")
    shared_cells = (
        cells.groupBy(*CELL_COLUMNS)
        .agg(F.min(location_id).alias("kept_id"), F.count("*").alias("locations"))
        .filter(F.col("locations") > 1)
    )
    points = lookup_join(
        cells.filter(location_id > MAX_ZONE_ID), shared_cells, CELL_COLUMNS
    )
    return points.filter(location_id > F.col("kept_id")).select(
        "location_id", "kept_id"
    )


def upsert_zones(existing_locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Upsert zones into existing locations, setting ``action`` to insert, update or keep."""

    def nest_attributes(locations: DataFrame, name: str) -> DataFrame:
        return locations.select(
            "location_id", F.struct("detail", "geometry").alias(name)
        )

    def build_comparison_key(name: str) -> Column:
        return F.struct(f"{name}.detail", f"{name}.geometry.x", f"{name}.geometry.y")

    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(
            F.col("new").isNull()
            | build_comparison_key("old").eqNullSafe(build_comparison_key("new")),
            "keep",
        )
        .otherwise("update")
    )
    return (
        nest_attributes(existing_locations, "old")
        .join(nest_attributes(zones, "new"), "location_id", "full")
        .withColumn("action", action)
        .withColumn(
            "row",
            F.when(F.col("action") == "keep", F.col("old")).otherwise(F.col("new")),
        )
        .select("location_id", "row.detail", "row.geometry", "action")
    )
