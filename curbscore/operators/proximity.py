"""Exact spatial queries on the sphere: nearest neighbour, radius join and radius aggregation.

The earth is divided into *tiles* as wide as the search radius, so a point needs an equi-join with
only the nine tiles around it. In dense areas, that would still pair every point with every site in
those tiles. Dense tiles are therefore recursively subdivided into *patches*, and a point is first
tested against a patch's bounding box. A patch is expanded only if that test is inconclusive.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.functions.geo import (
    EARTH_RADIUS_M,
    POINT_COLUMNS,
    haversine_distance_m,
    has_valid_coordinates,
)
from curbscore.operators.joins import Lookup, lookup_join

SITES_PER_PATCH = 256

# Factor by which the patch side length shrinks at each level.
_REFINEMENT_FACTOR = 4
# Tolerance for bounding box tests; cases within it fall back to the exact distance formula.
_MARGIN_M = 1e-3

# Euclidean distance in metres from a point to a site, and its min and max to a bounding box.
_CHORD_DISTANCE_SQL = "sqrt({})".format(
    "+".join(f"pow(_{a} - _site_{a}, 2)" for a in "xyz")
)
_MIN_BOX_DISTANCE_SQL = "sqrt({})".format(
    "+".join(f"pow(greatest(_low_{a} - _{a}, _{a} - _high_{a}, 0), 2)" for a in "xyz")
)
_MAX_BOX_DISTANCE_SQL = "sqrt({})".format(
    "+".join(f"pow(greatest(_{a} - _low_{a}, _high_{a} - _{a}), 2)" for a in "xyz")
)


class SiteIndex:
    """Spatial index of sites for searches within ``radius_m``, inclusive.

    Sites and points need ``latitude`` and ``longitude``; rows with invalid coordinates are ignored.
    Sites that share a position should be aggregated first. Each distinct position is searched once.
    """

    def __init__(
        self, sites: DataFrame, radius_m: float, sites_per_patch: int = SITES_PER_PATCH
    ):
        if radius_m <= 0:
            raise ValueError("the search radius must be positive")
        self.radius_m = radius_m
        self._angle = radius_m / EARTH_RADIUS_M
        self._chord_m = 2 * EARTH_RADIUS_M * math.sin(self._angle / 2)
        banded_sites = sites.filter(has_valid_coordinates()).withColumn(
            "_band", self._band()
        )
        self._sites = Lookup.of(
            self._tiled(banded_sites, steps=F.lit(0))
            .withColumns(_cartesian_columns("_site_"))
            .withColumnsRenamed({axis: f"site_{axis}" for axis in POINT_COLUMNS})
        )
        self._levels = self._levels_needed(sites_per_patch)

    def pairs(self, points: DataFrame) -> DataFrame:
        """Join each point to every site in range, for callers that need the individual pairs.

        Adds ``site_latitude``, ``site_longitude``, the site's other columns and ``distance_m``.
        """
        pairs = self._sites_in_range(self._reach(points), 0)
        return pairs.select(
            *[name for name in pairs.columns if not name.startswith("_")]
        )

    def nearest(self, df: DataFrame, id_column: str, how: str = "inner") -> DataFrame:
        """Add the nearest site's ID and ``distance_m`` to each row, breaking ties by smallest ID.

        ``df`` is read twice. Rows with no site in range are kept only by a left join.
        """
        candidates = self._reach(df.select(*POINT_COLUMNS).distinct())
        for level in range(self._levels):
            # At least one site is within this distance, so patches beyond it can be pruned.
            upper_bound = F.min("_far").over(Window.partitionBy(*POINT_COLUMNS))
            candidates = (
                self._patches_in_range(candidates, level)
                .withColumn("_bound", upper_bound + _MARGIN_M)
                .filter(F.col("_near") <= F.col("_bound"))
                .select(
                    *POINT_COLUMNS, "_x", "_y", "_z", F.col("_child").alias("_patch")
                )
            )
        nearest_sites = (
            self._sites_in_range(candidates, self._levels)
            .groupBy(*POINT_COLUMNS)
            .agg(F.min(F.struct("distance_m", id_column)).alias("_best"))
            .select(*POINT_COLUMNS, f"_best.{id_column}", "_best.distance_m")
        )
        return lookup_join(df, nearest_sites, POINT_COLUMNS, how)

    def totals(
        self,
        points: DataFrame,
        measures: Mapping[str, Callable[[str], Column]],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate site columns over the sites in range of each distinct position in ``points``.

        ``measures`` maps a column to an aggregate that can merge its own partial results, such as
        ``F.sum``. ``by`` lists additional site columns to group by, which must be non-null.
        """
        aggregates = [agg_func(name).alias(name) for name, agg_func in measures.items()]
        fully_in_range = F.col("_far") <= self._chord_m - _MARGIN_M
        candidates = self._reach(points.select(*POINT_COLUMNS).distinct())
        matches = []
        for level in range(self._levels):
            patches = self._patches_in_range(candidates, level, aggregates, by)
            matches.append(patches.filter(fully_in_range))
            candidates = patches.filter(~fully_in_range).select(
                *POINT_COLUMNS, *by, "_x", "_y", "_z", F.col("_child").alias("_patch")
            )
        matches.append(self._sites_in_range(candidates, self._levels, by))
        partials = [df.select(*POINT_COLUMNS, *by, *measures) for df in matches]
        return (
            reduce(DataFrame.union, partials)
            .groupBy(*POINT_COLUMNS, *by)
            .agg(*aggregates)
        )

    def _levels_needed(self, sites_per_patch: int) -> int:
        """Return the depth where patches fit ``sites_per_patch`` or are finer than the margin."""
        max_level = math.ceil(math.log(self.radius_m / _MARGIN_M, _REFINEMENT_FACTOR))
        level, max_count = 0, self._sites.rows
        while max_count > sites_per_patch and level < max_level:
            patch_counts = self._sites.table.groupBy(self._patch(level)).count()
            max_count = patch_counts.agg(F.max("count")).first()[0]
            # Skip ahead: even uniformly distributed sites would need this many more levels.
            level += max(
                0,
                math.ceil(math.log(max_count / sites_per_patch, _REFINEMENT_FACTOR**2)),
            )
        return level

    def _band(self) -> Column:
        return F.expr(f"floor(radians(latitude) / {self._angle}D)")

    def _tiled(self, df: DataFrame, steps: Column) -> DataFrame:
        """Add the ``_tile`` in each row's ``_band``, offset ``steps`` tiles east of its longitude.

        Latitude bands have fewer tiles toward the poles, so no tile is narrower than the radius.
        """
        max_lat = f"least((abs(_band) + 2) * {self._angle}D, pi() / 2)"
        num_tiles = f"floor(pi() / asin(least({math.sin(self._angle / 2)}D / cos({max_lat}), 1)))"
        tile_index = "pmod(floor((longitude + 180) / 360 * _tiles) + _step, _tiles)"
        return (
            df.select("*", F.expr(num_tiles).alias("_tiles"))
            .select("*", steps.alias("_step"))
            # Avoid duplicates in two-tile bands, where the east and west neighbours are the same.
            .filter("_step < 1 OR _tiles > 2")
            .selectExpr("*", f"shiftleft(_band, 32) + {tile_index} AS _tile")
            .drop("_band", "_tiles", "_step")
        )

    def _reach(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per tile that may contain a site in range."""
        offsets = F.expr("explode(array(-1, 0, 1))")
        banded_points = (
            points.filter(has_valid_coordinates())
            .withColumns({**_cartesian_columns("_"), "_own_band": self._band()})
            .select("*", offsets.alias("_north"))
            .selectExpr("*", "_own_band + _north AS _band")
        )
        return self._tiled(banded_points, offsets).withColumnRenamed("_tile", "_patch")

    def _patch(self, level: int) -> Column:
        """Return a site's patch ID: its tile at level 0, else a hash of tile and 3D grid cell."""
        if level == 0:
            return F.col("_tile")
        side_m = self.radius_m / _REFINEMENT_FACTOR**level
        return F.xxhash64(
            "_tile", *[F.floor(F.col(f"_site_{axis}") / side_m) for axis in "xyz"]
        )

    def _patches_in_range(
        self,
        candidates: DataFrame,
        level: int,
        aggregates: Sequence[Column] = (),
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Expand candidate patches into the children whose bounding box is within range."""
        box_min = [F.min(f"_site_{axis}").alias(f"_low_{axis}") for axis in "xyz"]
        box_max = [F.max(f"_site_{axis}").alias(f"_high_{axis}") for axis in "xyz"]
        children = self._sites.table.groupBy(
            self._patch(level).alias("_patch"),
            self._patch(level + 1).alias("_child"),
            *by,
        ).agg(*box_min, *box_max, *aggregates)
        return (
            lookup_join(candidates, children, _join_key(level, by))
            .withColumns(
                {
                    "_near": F.expr(_MIN_BOX_DISTANCE_SQL),
                    "_far": F.expr(_MAX_BOX_DISTANCE_SQL),
                }
            )
            .filter(F.col("_near") <= self._chord_m + _MARGIN_M)
        )

    def _sites_in_range(
        self, candidates: DataFrame, level: int, by: Sequence[str] = ()
    ) -> DataFrame:
        sites_with_patch = self._sites.table.withColumn("_patch", self._patch(level))
        distance = haversine_distance_m(
            *POINT_COLUMNS, "site_latitude", "site_longitude"
        )
        return (
            replace(self._sites, table=sites_with_patch)
            .attach(candidates, _join_key(level, by))
            .filter(F.expr(_CHORD_DISTANCE_SQL) <= self._chord_m + _MARGIN_M)
            .filter(
                (F.expr(_CHORD_DISTANCE_SQL) <= self._chord_m - _MARGIN_M)
                | (distance <= self.radius_m)
            )
            .withColumn("distance_m", distance)
        )


def _join_key(level: int, by: Sequence[str]) -> list[str]:
    """Return the join key for a level; candidates only have the ``by`` columns after level 0."""
    return ["_patch", *by] if level else ["_patch"]


def _cartesian_columns(prefix: str) -> dict[str, Column]:
    """Return geocentric Cartesian coordinates in metres, so distances need no trigonometry."""
    xy_radius = f"{EARTH_RADIUS_M}D * cos(radians(latitude))"
    return {
        f"{prefix}x": F.expr(f"{xy_radius} * cos(radians(longitude))"),
        f"{prefix}y": F.expr(f"{xy_radius} * sin(radians(longitude))"),
        f"{prefix}z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians(latitude))"),
    }
