"""Coordinates, grid cells and distances, for rows with ``latitude`` and ``longitude`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
WGS84_SRID = 4326

POINT_COLUMNS = ["latitude", "longitude"]

# A grid cell is 0.0001 degrees wide (about 10 m); a street block is 0.001 degrees wide.
CELL_COLUMNS = ["lat_e4", "lon_e4"]
CELLS_PER_DEGREE = 10_000.0
BLOCK_COLUMNS = ["lat_e3", "lon_e3"]
BLOCKS_PER_DEGREE = 1_000.0


def has_valid_coordinates() -> Column:
    """Check that both coordinates are non-null, not NaN and in range. Never returns null."""
    # Parquet statistics exclude NaN, so without isnan, pushing down the negated predicate could
    # skip NaN rows.
    predicate = "{0} IS NOT NULL AND NOT isnan({0}) AND {0} >= -{1} AND {0} <= {1}"
    return F.expr(
        f"{predicate.format('latitude', 90)} AND {predicate.format('longitude', 180)}"
    )


def cell_index(degrees: Column) -> Column:
    """Convert a coordinate to ten-thousandths of a degree, truncated toward zero."""
    return (degrees * CELLS_PER_DEGREE).try_cast("int")


def cut(degrees: Column, decimals: int = 4) -> Column:
    """Truncate a coordinate toward zero to the given number of decimal places.

    Not idempotent: the floating-point result may fall just below the exact decimal, so truncating
    again can lose another step. Cells are therefore joined on integer indices truncated only once.
    """
    scale = 10.0**decimals
    return (degrees * scale).try_cast("long") / scale


def cell_columns() -> dict[str, Column]:
    """Return a point's two grid cell indices; both are null if its coordinates are invalid."""
    return {
        name: F.when(has_valid_coordinates(), cell_index(F.col(axis)))
        for name, axis in zip(CELL_COLUMNS, POINT_COLUMNS)
    }


def block_columns() -> dict[str, Column]:
    """Return a point's two street block indices, rounded down."""
    return {
        name: F.when(
            has_valid_coordinates(),
            F.floor(F.col(axis) * BLOCKS_PER_DEGREE).cast("int"),
        )
        for name, axis in zip(BLOCK_COLUMNS, POINT_COLUMNS)
    }


def pack_int_pair(high: Column, low: Column) -> Column:
    """Pack two 32-bit integers into one bigint that preserves the pair's sort order."""
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long") + 2**31)


def unpack_int_pair(packed: Column) -> tuple[Column, Column]:
    """Unpack a bigint produced by ``pack_int_pair`` into its two integers."""
    return F.shiftright(packed, 32).cast("int"), (
        packed.bitwiseAND(2**32 - 1) - 2**31
    ).cast("int")


def make_point(longitude: Column, latitude: Column) -> Column:
    """Build the WGS 84 point geometry struct stored in the location table."""
    return F.struct(
        longitude.alias("x"), latitude.alias("y"), F.lit(WGS84_SRID).alias("srid")
    )


def haversine_distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance in metres between two latitude/longitude column pairs."""
    haversine = f"""pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
            * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return F.expr(f"2 * {EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1)))")
