"""Queries that run a load job and return its output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.jobs import (
    full_run,
    incidents,
    locations,
    publish,
    raw_files,
    tables,
    trips,
)
from curbscore.operators.tallies import side_by_side
from curbscore.plans.locations import extract_location_coordinates
from curbscore.plans.trip_scores import (
    SCORE_COLUMNS,
    SCORE_KEY,
    get_scores_after_withdrawal,
)
from curbscore.queries.data_folder import DataFolder
from curbscore.scratch import materialize, create_scratch_dir
from curbscore.sources import inputs
from curbscore.sources.csv_files import write_csv_files
from curbscore.sources.database import Database, embedded_database
from curbscore.sources.database_tables import ARREST_SCORE_TABLE


def location_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location table from the zone and arrest point files."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    locations.load_locations(spark, data.zones_path, data.points_path, output_dir)
    stored_locations = tables.LOCATIONS.open(spark, output_dir).read()
    points = extract_location_coordinates(
        stored_locations.withColumn("srid", F.col("geometry.srid"))
    )
    return points.select("location_id", "detail", "longitude", "latitude", "srid")


def location_table_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the location table with one row per unmapped cell, flagged as ``added``."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    locations.extend_locations(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    extended = extract_location_coordinates(
        tables.LOCATIONS.open(spark, output_dir).read()
    )
    existing = data.locations().select("location_id", F.lit(False).alias("added"))
    return extended.join(existing, "location_id", "left").fillna(True, "added")


def zone_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone file into the location table and return each row with its ``action``."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    locations.upsert_zones(spark, data.zones_path, output_dir, data.locations_path)
    merged = extract_location_coordinates(
        tables.LOCATIONS.open(spark, output_dir).read()
    )
    changes = (
        tables.ZONE_CHANGES.open(spark, output_dir)
        .read()
        .select("location_id", "action")
    )
    return merged.join(changes, "location_id", "left").fillna("keep", "action")


def unmapped_cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cells with arrests but no location for the location loader, and return them."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    locations.export_unmapped_cells(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    return tables.UNMAPPED_CELLS.open(spark, output_dir).read()


def unmapped_cells_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location table from the zone file and the exported unmapped cells."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    report = locations.export_unmapped_cells(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    locations.load_locations(spark, data.zones_path, report["export"], output_dir)
    return extract_location_coordinates(tables.LOCATIONS.open(spark, output_dir).read())


def trip_score_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip score table: usage per pickup location and nearest hour."""
    output_dir = create_scratch_dir(spark)
    trips.load_trip_scores(spark, DataFolder(spark, data_dir).trips_path, output_dir)
    return tables.TRIP_SCORES.open(spark, output_dir).read()


def trip_score_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly files incrementally and return hourly scores with their source ``files``."""
    output_dir = create_scratch_dir(spark)
    trips.merge_deliveries(spark, DataFolder(spark, data_dir).trips_path, output_dir)
    return (
        tables.MERGED_TRIP_SCORES.open(spark, output_dir)
        .read()
        .select(*SCORE_COLUMNS, "files")
    )


def trip_score_append_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each key's score from its first monthly file and count trips rejected in later files."""
    output_dir = create_scratch_dir(spark)
    trips.append_deliveries(spark, DataFolder(spark, data_dir).trips_path, output_dir)
    rejected_scores = tables.REFUSED_TRIP_SCORES.open(spark, output_dir).read()
    rejected_counts = rejected_scores.groupBy(*SCORE_KEY).agg(
        F.sum("count").alias("refused_trips")
    )
    stored_scores = tables.FIRST_TRIP_SCORES.open(spark, output_dir).read()
    return stored_scores.join(rejected_counts, SCORE_KEY, "left").fillna(
        0, "refused_trips"
    )


def trip_score_withdraw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest monthly file and return the hourly scores updated or deleted."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    trips.merge_deliveries(spark, data.trips_path, output_dir, together=True)
    latest_month = data.trips().agg(F.max("file_month")).first()[0]
    if latest_month is not None:
        trips.withdraw_delivery(spark, data.trips_path, output_dir, latest_month)
    remaining_scores = tables.MERGED_TRIP_SCORES.open(spark, output_dir).read()
    return get_scores_after_withdrawal(
        remaining_scores, data.trips().filter(F.col("file_month") == latest_month)
    )


def arrest_score_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the arrest score table: arrest counts per stored location, day and offence class."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    incidents.load_arrest_scores(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    return tables.ARREST_SCORES.open(spark, output_dir).read()


def arrest_score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh loaded arrest scores and return the resulting inserts, updates and deletes."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    incidents.load_arrest_scores(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    incidents.refresh_arrest_scores(
        spark, data.arrests_path, data.updates_path, output_dir, data.locations_path
    )
    return tables.ARREST_SCORE_CHANGES.open(spark, output_dir).read()


def arrest_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill arrest scores for previously unmapped cells and return the added rows."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    incidents.load_arrest_scores(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    incidents.backfill_arrest_scores(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    scores = (
        tables.ARREST_SCORES.open(spark, output_dir).read().drop("crime_description")
    )
    return scores.join(data.locations(), "location_id", "left_anti")


def arrest_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates into the arrest history and return the current version of each arrest."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    incidents.merge_arrest_updates(
        spark, data.arrests_path, data.updates_path, output_dir
    )
    return tables.ARREST_HISTORY.open(spark, output_dir).read().drop("update_id")


def accident_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accident table, joining each report to every stored location in its cell."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    incidents.load_accidents(
        spark, data.accidents_path, output_dir, data.locations_path
    )
    return tables.ACCIDENTS.open(spark, output_dir).read()


def accident_score_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accident score table: report counts per stored location, day and type."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    incidents.load_accident_scores(
        spark, data.accidents_path, output_dir, data.locations_path
    )
    return tables.ACCIDENT_SCORES.open(spark, output_dir).read()


def location_duplicates_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's arrest and accident totals before and after deduplicating points."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)

    def read_metrics(prefix: str) -> tuple[DataFrame, DataFrame]:
        scores = tables.ARREST_SCORES.open(spark, output_dir).read()
        accidents = tables.ACCIDENTS.open(spark, output_dir).read()
        return (
            scores.selectExpr("location_id", f"score AS {prefix}_score"),
            accidents.selectExpr("location_id", f"1 AS {prefix}_accidents"),
        )

    incidents.load_arrest_scores(
        spark, data.arrests_path, output_dir, data.locations_path
    )
    incidents.load_accidents(
        spark, data.accidents_path, output_dir, data.locations_path
    )
    old_scores, old_accidents = read_metrics("old")
    locations.retire_duplicate_locations(spark, output_dir, data.locations_path)
    new_scores, new_accidents = read_metrics("new")
    location_ids = data.locations().select("location_id")
    totals = side_by_side(
        ["location_id"],
        location_ids,
        old_scores,
        new_scores,
        old_accidents,
        new_accidents,
    )
    retired_locations = tables.RETIRED_LOCATIONS.open(spark, output_dir).read()
    joined = retired_locations.join(totals, "location_id", "right")
    return joined.withColumn("kept_id", F.coalesce("kept_id", "location_id"))


def full_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load locations, arrest scores and trip scores; return row counts and totals per location."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    full_run.run_all(
        spark,
        data.zones_path,
        data.points_path,
        data.arrests_path,
        data.trips_path,
        output_dir,
    )
    return full_run.reconcile(spark, output_dir)


def csv_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``full_scoring_run`` pipeline, plus accidents, on CSV exports of the five inputs."""
    data = DataFolder(spark, data_dir)
    csv_dir = create_scratch_dir(spark)
    output_dir = create_scratch_dir(spark)
    write_csv_files(data.zones(), f"{csv_dir}/zones")
    write_csv_files(inputs.read_points(spark, data.points_path), f"{csv_dir}/points")
    write_csv_files(data.arrests(), f"{csv_dir}/arrests")
    write_csv_files(data.trips(), f"{csv_dir}/trips.csv", by="file_month")
    write_csv_files(data.accidents(), f"{csv_dir}/accidents")
    full_run.run_all(
        spark,
        zones_path=f"{csv_dir}/zones",
        points_path=f"{csv_dir}/points",
        arrests_path=f"{csv_dir}/arrests/*.csv",
        trips_path=f"{csv_dir}/trips*.csv",
        accidents_path=f"{csv_dir}/accidents/part-*",
        output=output_dir,
    )
    return full_run.reconcile(spark, output_dir)


def stored_table_database_append(
    spark: SparkSession, data_dir: str, name: str = "arrest_score_refreshed"
) -> DataFrame:
    """Publish fully updated arrest scores to embedded database table ``name`` and read them back.

    The embedded database requires a local session. On a cluster, run ``publish_stored_table``.
    """
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    incidents.load_arrest_scores(
        spark, data.arrests_path, output_dir, data.locations_path, data.updates_path
    )
    with embedded_database(spark) as db_settings:
        publish.publish_stored_table(
            spark, f"{output_dir}/{tables.ARREST_SCORES.name}", name, db_settings
        )
        database = Database(spark, db_settings)
        database.define_table(name, like=ARREST_SCORE_TABLE)
        return materialize(database.read_events(name))


def score_database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish arrest and trip scores to an embedded database and read back monthly totals.

    The embedded database requires a local session. On a cluster, run the ``publish`` jobs instead.
    """
    data = DataFolder(spark, data_dir)
    with embedded_database(spark) as db_settings:
        publish.publish_locations(spark, data.locations_path, db_settings)
        publish.publish_arrest_scores(spark, data.arrests_path, db_settings)
        publish.publish_trip_scores(spark, data.trips_path, db_settings)
        return materialize(publish.reconcile(spark, db_settings))


def trip_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw trip files into one typed table, excluding malformed lines."""
    output_dir = create_scratch_dir(spark)
    raw_files.ingest_trip_files(
        spark, DataFolder(spark, data_dir).trip_lines_path, output_dir
    )
    return tables.TYPED_TRIPS.open(spark, output_dir).read()


def trip_files_positional_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse six integer columns from raw trip files by field position."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    raw_files.ingest_trip_files_by_position(spark, data.trip_lines_path, output_dir)
    return tables.WHOLE_NUMBER_TRIPS.open(spark, output_dir).read()


def trip_files_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip score table directly from raw trip files."""
    output_dir = create_scratch_dir(spark)
    raw_files.score_trip_files(
        spark, DataFolder(spark, data_dir).trip_lines_path, output_dir
    )
    return tables.TRIP_SCORES.open(spark, output_dir).read()


def trip_files_by_pattern(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = ("trips_2019*.csv", "trips_2018-12*.csv"),
    lines_per_piece: int = 250_000,
) -> DataFrame:
    """Restore raw trip files to disk and report the shape of each one matching a glob pattern."""
    raw_dir = create_scratch_dir(spark)
    output_dir = create_scratch_dir(spark)
    lines_path = DataFolder(spark, data_dir).trip_lines_path
    raw_files.restore_files(spark, lines_path, raw_dir, lines_per_piece)
    raw_files.list_trip_files(spark, raw_dir, patterns, output_dir)
    return tables.TRIP_FILES.open(spark, output_dir).read()


def arrest_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw arrest files into one typed table, excluding malformed lines."""
    output_dir = create_scratch_dir(spark)
    raw_files.ingest_arrest_files(
        spark, DataFolder(spark, data_dir).arrest_lines_path, output_dir
    )
    return tables.TYPED_ARRESTS.open(spark, output_dir).read()


def arrest_files_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrest score table directly from raw arrest files."""
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    raw_files.score_arrest_files(
        spark, data.arrest_lines_path, output_dir, data.locations_path
    )
    return tables.ARREST_SCORES.open(spark, output_dir).read()
