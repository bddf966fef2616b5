"""Jobs that build, extend and correct the location table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.functions.geo import CELL_COLUMNS, has_valid_coordinates
from curbscore.jobs import tables
from curbscore.jobs.accounting import (
    Report,
    count_by,
    job,
    make_malformed_record_handler,
    quarantine,
)
from curbscore.operators.joins import Lookup
from curbscore.plans import locations as plans
from curbscore.plans.zones import find_nearest_zones
from curbscore.scratch import materialize
from curbscore.sources import inputs
from curbscore.sources.text_files import write_csv


def read_locations(
    spark: SparkSession, output: str, locations_path: str | None = None
) -> DataFrame:
    """Read locations from ``locations_path``, defaulting to the location table under ``output``."""
    if locations_path:
        return inputs.read_locations(spark, locations_path)
    return tables.LOCATIONS.open(spark, output).published().read()


@job
def load_locations(
    spark: SparkSession, zones_path: str, points_path: str, output: str
) -> Report:
    """Overwrite the location table from the zone file and the arrest points file."""
    report: Report = {}
    raw_zones_df, points_df = (
        inputs.read_points(
            spark,
            path,
            make_malformed_record_handler(report, output, record_type, path),
        )
        for record_type, path in [("zone", zones_path), ("point", points_path)]
    )
    validated_df = plans.validate_zones(raw_zones_df)
    zone_locations_df = plans.zones_to_locations(validated_df)
    invalid_points_df = points_df.filter(~has_valid_coordinates()).withColumn(
        "reason", plans.point_rejection_reason()
    )
    point_locations_df = plans.points_to_locations(
        points_df, ["row_id"], plans.get_next_point_id(zone_locations_df)
    )
    return report | {
        "zones_rejected": _quarantine_zones(validated_df, output, zones_path),
        "points_rejected": quarantine(invalid_points_df, output, "points", points_path),
        "locations": tables.LOCATIONS.open(spark, output)
        .replace(zone_locations_df.union(point_locations_df))
        .count(),
    }


@job
def upsert_zones(
    spark: SparkSession, zones_path: str, output: str, locations_path: str | None = None
) -> Report:
    """Upsert the zone file into the location table; existing rows are never deleted.

    ``locations_path`` seeds the table if it does not exist under ``output`` yet.
    """
    table = tables.LOCATIONS.open(spark, output)
    existing_df = read_locations(
        spark, output, None if table.exists else locations_path
    )
    validated_df = plans.validate_zones(inputs.read_points(spark, zones_path))
    rejected_count = _quarantine_zones(validated_df, output, zones_path)
    merged_df = materialize(
        plans.upsert_zones(existing_df, plans.zones_to_locations(validated_df))
    )
    report = count_by(merged_df, "action", "insert", "update", "keep")
    if report["insert"] or report["update"] or not table.exists:
        tables.ZONE_CHANGES.open(spark, output).replace(
            merged_df.filter(F.col("action") != "keep")
        )
        table.replace(merged_df)
    return report | {"zones_rejected": rejected_count}


@job
def extend_locations(
    spark: SparkSession,
    arrests_path: str,
    output: str,
    locations_path: str | None = None,
) -> Report:
    """Add a location with a new id for every cell that has arrests but no location.

    ``locations_path`` seeds the table if it does not exist under ``output`` yet.
    """
    table = tables.LOCATIONS.open(spark, output)
    existing_df = read_locations(
        spark, output, None if table.exists else locations_path
    )
    unmapped_df = plans.find_unmapped_cells(
        inputs.read_arrests(spark, arrests_path), existing_df
    )
    retired_df = tables.RETIRED_LOCATIONS.open(spark, output).read()
    all_locations_df = existing_df.unionByName(retired_df, allowMissingColumns=True)
    new_locations_df = plans.points_to_locations(
        unmapped_df, CELL_COLUMNS, plans.get_next_point_id(all_locations_df)
    )
    added_count = new_locations_df.count()
    if added_count or not table.exists:
        table.replace(existing_df.unionByName(new_locations_df))
    return {"locations_added": added_count}


@job
def retire_duplicate_locations(
    spark: SparkSession, output: str, locations_path: str | None = None
) -> Report:
    """Deduplicate arrest points by cell, keeping the smallest location id.

    The duplicates' scores and accidents are deleted too, as the retained location already has the
    same incidents. Locations are deleted last, so an interrupted run leaves no orphaned incidents
    and a restart finds the same duplicates. Retired ids are never reused.
    """
    table = tables.LOCATIONS.open(spark, output)
    existing_df = read_locations(
        spark, output, None if table.exists else locations_path
    )
    duplicates = Lookup.of(plans.find_duplicate_points(existing_df))
    if duplicates.rows:
        tables.RETIRED_LOCATIONS.open(spark, output).append_new(duplicates.table)
        for spec in (tables.ARREST_SCORES, tables.ACCIDENTS, tables.ACCIDENT_SCORES):
            if (incident_table := spec.open(spark, output)).exists:
                incident_table.replace(
                    duplicates.attach(
                        incident_table.read(), ["location_id"], "left_anti"
                    )
                )
    if duplicates.rows or not table.exists:
        table.replace(duplicates.attach(existing_df, ["location_id"], "left_anti"))
    return {"locations_retired": duplicates.rows}


@job
def export_unmapped_cells(
    spark: SparkSession,
    arrests_path: str,
    output: str,
    locations_path: str | None = None,
    files: int = 1,
) -> Report:
    """Export the cells that have arrests but no location, as CSV for ``load_locations``.

    Each run writes one new file with a header and reports its path. Set ``files`` above 1 to
    write a directory of part files in parallel, which the loader also accepts.
    """
    arrests_df = inputs.read_arrests(spark, arrests_path)
    locations_df = read_locations(spark, output, locations_path)
    table = tables.UNMAPPED_CELLS.open(spark, output)
    unmapped_df = table.replace(plans.find_unmapped_cells(arrests_df, locations_df))
    null_cols = [
        F.lit(None).cast("string").alias(name) for name in ("location_id", "borough")
    ]
    export_path = f"{output}/exports/unmapped_cells_{table.version:06d}.csv"
    write_csv(
        unmapped_df,
        ["longitude", "latitude", *null_cols],
        export_path,
        CELL_COLUMNS,
        files,
    )
    invalid_count = arrests_df.filter(~has_valid_coordinates()).count()
    return {
        "export": export_path,
        "cells": unmapped_df.count(),
        "arrests_without_cell": invalid_count,
    }


@job
def map_locations_to_zones(
    spark: SparkSession, zones_path: str, output: str, locations_path: str | None = None
) -> Report:
    """Write each location's nearest zone, the join key between arrest scores and trip scores."""
    locations_df = read_locations(spark, output, locations_path)
    mapping_df = find_nearest_zones(locations_df, inputs.read_points(spark, zones_path))
    written_df = tables.LOCATION_ZONES.open(spark, output).replace(mapping_df)
    location_count, mapped_count = written_df.agg(
        F.count("*"), F.count("zone_id")
    ).first()
    return {"locations": location_count, "without_zone": location_count - mapped_count}


def _quarantine_zones(validated_df: DataFrame, output: str, source: str) -> int:
    return quarantine(
        validated_df.filter(F.col("reason").isNotNull()), output, "zones", source
    )
