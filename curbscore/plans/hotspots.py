"""Arrest hotspot analysis by street block and grid cell, independent of the location table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.functions.geo import (
    BLOCK_COLUMNS,
    CELL_COLUMNS,
    block_columns,
    has_valid_coordinates,
    pack_int_pair,
    unpack_int_pair,
)
from curbscore.operators.graph import connected_components
from curbscore.operators.joins import lookup_join
from curbscore.operators.tallies import cube_level
from curbscore.plans.arrest_scores import get_valid_arrests
from curbscore.plans.locations import with_grid_cell
from curbscore.scratch import materialize

SIGNIFICANT_Z = 1.96

# Offsets from a packed block key to the block itself and its eight neighbours.
_NEIGHBOURHOOD_OFFSETS = [
    (north << 32) + east for north in (-1, 0, 1) for east in (-1, 0, 1)
]
# Per-task sketches are merged into this many intermediate groups before the final merge.
_SKETCH_GROUPS = 256


def compute_hotspots(arrests: DataFrame) -> DataFrame:
    """Compute the Getis-Ord statistic for each block with arrests over its 3x3 neighbourhood."""
    blocks = _count_arrests_per_block(arrests)
    decimal_count = F.col("arrests").cast("decimal(18, 0)")
    n, total, sum_squares = blocks.agg(
        F.count("*"), F.sum("arrests"), F.sum(decimal_count * decimal_count)
    ).first()
    mean = total / n if n else 0.0
    stddev = math.sqrt(n * int(sum_squares) - total * total) / n if n else 0.0

    # Explode each block's count across its neighbourhood to avoid a self-join.
    neighbourhoods = (
        blocks.withColumn("step", F.explode(F.lit(_NEIGHBOURHOOD_OFFSETS)))
        .groupBy((F.col("node") + F.col("step")).alias("node"))
        .agg(
            F.max(F.when(F.col("step") == 0, F.col("arrests"))).alias("arrests"),
            F.sum("arrests").alias("nearby"),
            F.count("*").alias("k"),
        )
        .filter(F.col("arrests").isNotNull())
    )
    k = F.col("k")
    standard_error = stddev * F.sqrt(F.try_divide(n * k - k * k, F.lit(n - 1)))
    z_score = F.try_divide(F.col("nearby") - mean * k, standard_error)
    return neighbourhoods.select(
        *_unpack_columns("node", BLOCK_COLUMNS),
        "arrests",
        "nearby",
        z_score.alias("z_score"),
        F.coalesce(z_score > SIGNIFICANT_Z, F.lit(False)).alias("hot"),
    )


def find_hot_areas(arrests: DataFrame) -> DataFrame:
    """Group adjacent blocks with at least the mean arrest count into connected areas."""
    blocks = _count_arrests_per_block(arrests)
    n, total = blocks.agg(F.count("*"), F.sum("arrests")).first()
    hot_blocks = blocks.filter(F.col("arrests") >= ((total + n - 1) // n if n else 0))
    forward_offset = F.explode(
        F.lit([offset for offset in _NEIGHBOURHOOD_OFFSETS if offset > 0])
    )
    edges = (
        hot_blocks.select(F.col("node").alias("source"), forward_offset.alias("step"))
        .withColumn("target", F.col("source") + F.col("step"))
        .join(hot_blocks.select(F.col("node").alias("target")), "target", "left_semi")
    )
    block_components = materialize(connected_components(hot_blocks, edges))
    areas = block_components.groupBy("component").agg(
        F.min("node").alias("first_block"),
        F.count("*").alias("area_blocks"),
        F.sum("arrests").alias("area_arrests"),
    )
    return lookup_join(block_components, areas, ["component"]).select(
        *_unpack_columns("node", BLOCK_COLUMNS),
        "arrests",
        *_unpack_columns("first_block", [f"area_{name}" for name in BLOCK_COLUMNS]),
        "area_blocks",
        "area_arrests",
    )


def estimate_distinct_cells(
    arrests: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct arrest cells by offence class and year with subtotals (HyperLogLog)."""
    cell = pack_int_pair(*map(F.col, CELL_COLUMNS))
    return (
        get_valid_arrests(arrests)
        .select("crime_ky_cd", F.year("day").alias("year"), cell.alias("cell"))
        .cube("crime_ky_cd", "year")
        .agg(
            cube_level({"crime_ky_cd": "code", "year": "year"}),
            F.count("*").alias("arrests"),
            F.approx_count_distinct("cell", relative_error).alias("cells"),
        )
        .select("level", "crime_ky_cd", "year", "arrests", "cells")
    )


def find_frequent_cells(arrests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the cells with at least ``min_share`` of all arrests in a single pass.

    Only frequent-item sketches are shuffled. They are sized for an error below a quarter of
    ``min_share``, so a threshold of ``0.75 * min_share`` returns every qualifying cell and no cell
    below ``min_share / 2``.
    """
    max_items_tracked = math.ceil(12 / min_share)
    cells = with_grid_cell(arrests).select(
        pack_int_pair(*map(F.col, CELL_COLUMNS)).alias("cell"),
        (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"),
    )
    return (
        cells.groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(cell, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant: a global aggregate over empty input would yield an unreadable sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total",
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .select(
            *_unpack_columns("item", CELL_COLUMNS),
            F.col("count").alias("estimate"),
            "total",
        )
    )


def _count_arrests_per_block(arrests: DataFrame) -> DataFrame:
    """Count arrests per street block, with the packed block key in ``node``."""
    node = pack_int_pair(*block_columns().values()).alias("node")
    return materialize(
        arrests.filter(has_valid_coordinates())
        .groupBy(node)
        .agg(F.count("*").alias("arrests"))
    )


def _unpack_columns(column: str, names: list[str]) -> list:
    return [
        value.alias(name) for value, name in zip(unpack_int_pair(F.col(column)), names)
    ]
