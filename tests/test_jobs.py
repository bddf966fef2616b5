"""Tests for batch job reporting, quarantine, idempotency and crash recovery."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.csv
import pytest

from curbscore.jobs import full_run, locations, tables, trips
from curbscore.jobs.accounting import read_quarantine
from curbscore.plans import arrest_scores
from curbscore.plans.locations import find_unmapped_cells
from curbscore.plans.trip_scores import SCORE_COLUMNS, hourly_scores
from curbscore.queries import loads, load_sql_statements
from curbscore.queries.data_folder import DataFolder
from curbscore.sources import schemas
from tests import awkward_city
from tests.rows import (
    make_arrow_table,
    parse_timestamp,
    make_trip,
    write_parquet,
    make_zone,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    return lambda spec: spec.open(spark, output).read()


def count_quarantine_reasons(spark, output, name) -> Counter:
    return Counter(row.reason for row in read_quarantine(spark, output, name).collect())


def test_location_load_reconciles_row_counts_and_overwrites(
    spark, data, output, stored
):
    for _ in range(2):
        report = locations.load_locations(
            spark, data.zones_path, data.points_path, output
        )
    inputs = awkward_city.generate_tables()
    assert sum(report.values()) == len(inputs["taxi_zones"]) + len(
        inputs["crime_points"]
    )
    assert stored(tables.LOCATIONS).count() == report["locations"]
    expected = {"bad_point": 2, "no_point": 1, "null_id": 1, "repeated_id": 1}
    assert count_quarantine_reasons(spark, output, "zones") == expected
    assert count_quarantine_reasons(spark, output, "points") == {
        "bad_point": 4,
        "no_point": 2,
    }


def test_nan_missing_from_parquet_statistics_is_quarantined(spark, output, tmp_path):
    rows = [make_zone(1, 1), make_zone(2, 2, (float("nan"), -62.2))]
    path = write_parquet(tmp_path / "points.parquet", schemas.POINTS, rows)
    report = locations.load_locations(spark, path, path, output)
    assert report == {"zones_rejected": 1, "points_rejected": 1, "locations": 2}


def test_upsert_zones_is_idempotent(spark, data, output):
    args = spark, data.zones_path, output, data.locations_path
    first, second = (locations.upsert_zones(*args) for _ in range(2))
    assert first["insert"] and first["update"] and first["zones_rejected"] == 5
    assert (second["insert"], second["update"]) == (0, 0)


def test_extend_locations_recovers_from_crash_and_is_idempotent(
    spark, data, output, stored, stopping_at_commit
):
    extend = partial(
        locations.extend_locations,
        spark,
        data.arrests_path,
        output,
        data.locations_path,
    )
    with stopping_at_commit(1):
        extend()
    unmapped_count = find_unmapped_cells(data.arrests(), data.locations()).count()
    assert extend()["locations_added"] == unmapped_count > 0
    assert extend() == {"locations_added": 0}
    assert find_unmapped_cells(data.arrests(), stored(tables.LOCATIONS)).isEmpty()


def test_exported_cells_can_be_loaded_as_locations(spark, data, output, stored):
    args = spark, data.arrests_path, output, data.locations_path
    previous_report, report = (locations.export_unmapped_cells(*args) for _ in range(2))
    export_path = Path(report["export"])
    assert export_path.read_text() == Path(previous_report["export"]).read_text()
    header, *rows = export_path.read_text().splitlines()
    assert header == "longitude,latitude,location_id,borough"
    assert len(rows) == report["cells"] and all(row.endswith(",,") for row in rows)
    assert report["arrests_without_cell"] > 0
    locations.load_locations(spark, data.zones_path, str(export_path), output)
    all_locations_df = data.locations().union(stored(tables.LOCATIONS))
    assert find_unmapped_cells(data.arrests(), all_locations_df).isEmpty()


def test_trip_load_reports_drops_and_appends_only_new_hours(
    spark, output, stored, tmp_path
):
    march_trips = [make_trip(), make_trip(passenger_count=4), make_trip(vendorid=None)]
    march_path = write_parquet(tmp_path / "first.parquet", schemas.TRIPS, march_trips)
    combined_path = write_parquet(
        tmp_path / "both.parquet",
        schemas.TRIPS,
        [*march_trips, make_trip("2017-04-01 08:00")],
    )
    assert trips.load_trip_scores(spark, march_path, output)["trips_dropped"] == 1
    report = trips.load_trip_scores(spark, combined_path, output)
    assert (report["rows_added"], report["rows_already_stored"]) == (1, 1)
    assert collect_sorted_rows(stored(tables.TRIP_SCORES)) == [
        (1, parse_timestamp("2017-03-06 10:00"), 1, 2, 9, 2, 5),
        (1, parse_timestamp("2017-04-01 08:00"), 1, 1, 9, 1, 2),
    ]


def test_deliveries_merge_exactly_once_and_can_be_withdrawn(
    spark, data, output, stored, stopping_at_commit
):
    def assert_scores_match(expected_trips_df):
        merged_df = stored(tables.MERGED_TRIP_SCORES).select(*SCORE_COLUMNS)
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            hourly_scores(expected_trips_df)
        )

    merge = partial(trips.merge_deliveries, spark, data.trips_path, output)
    withdraw = partial(
        trips.withdraw_delivery, spark, data.trips_path, output, date(2017, 3, 1)
    )
    with stopping_at_commit(2):
        merge()
    assert_scores_match(data.trips().filter("file_month = '2017-03-01'"))
    assert [merge()["deliveries_merged"] for _ in range(2)] == [2, 0]
    assert withdraw()["hours_changed"] > 0 == withdraw()["hours_changed"]
    assert_scores_match(data.trips().filter("file_month != '2017-03-01'"))
    assert merge()["deliveries_merged"] == 1
    assert_scores_match(data.trips())


@pytest.mark.parametrize("together", [False, True])
def test_delivery_month_is_derived_from_csv_file_name(
    spark, output, stored, tmp_path, together
):
    for month in ("2017-03", "2017-04"):
        arrow_table = make_arrow_table(
            schemas.TRIP_FIELDS, [make_trip(), make_trip(vendorid=None)]
        )
        pyarrow.csv.write_csv(arrow_table, tmp_path / f"trips {month}.csv")
    report = trips.merge_deliveries(spark, f"{tmp_path}/trips*.csv", output, together)
    assert report["deliveries_merged"] == 2
    assert collect_sorted_rows(
        stored(tables.MERGED_TRIP_SCORES).select("count", "files")
    ) == [(2, 2)]


def test_merge_and_withdraw_fail_when_delivery_row_count_changes(
    spark, output, tmp_path
):
    trips.merge_deliveries(
        spark,
        write_parquet(tmp_path / "a.parquet", schemas.TRIPS, [make_trip()]),
        output,
    )
    changed_path = write_parquet(
        tmp_path / "b.parquet", schemas.TRIPS, [make_trip(), make_trip()]
    )
    with pytest.raises(ValueError, match="merged with 1 rows, not 2"):
        trips.withdraw_delivery(spark, changed_path, output, date(2017, 3, 1))
    with pytest.raises(ValueError, match="with 1 rows but now has 2"):
        trips.merge_deliveries(spark, changed_path, output)


def test_append_deliveries_recovers_from_crash_between_table_commits(
    spark, output, stored, tmp_path, stopping_at_commit
):
    late_trip = make_trip(file_month=date(2017, 4, 1))
    rows = [make_trip(), late_trip, late_trip, make_trip("2017-04-02 10:00")]
    path = write_parquet(tmp_path / "trips.parquet", schemas.TRIPS, rows)
    with stopping_at_commit(4):
        trips.append_deliveries(spark, path, output)
    appended_counts = [
        trips.append_deliveries(spark, path, output)["deliveries_appended"]
        for _ in range(2)
    ]
    assert appended_counts == [1, 0]
    assert collect_sorted_rows(stored(tables.FIRST_TRIP_SCORES).select("count")) == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(stored(tables.REFUSED_TRIP_SCORES).select("count")) == [
        (2,)
    ]


def test_full_run_skips_completed_stages(
    spark, data, awkward_dir, output, stopping_at_commit
):
    paths = data.zones_path, data.points_path, data.arrests_path, data.trips_path
    run = partial(full_run.run_all, spark, *paths, output)
    with pytest.raises(RuntimeError, match="locations"):
        run(stage="arrest_scores")
    assert run(stage="locations") == {"stages_run": 1, "stages_skipped": 0}
    # Crash after the arrest scores are committed but before their stage is marked complete.
    with stopping_at_commit(3):
        run()
    assert run() == {"stages_run": 2, "stages_skipped": 1}
    assert run() == {"stages_run": 0, "stages_skipped": 3}
    with pytest.raises(ValueError, match="belongs to a run"):
        full_run.run_all(spark, *reversed(paths), output)
    reference_sql = load_sql_statements()["full_scoring_run"]
    assert_matches_sql(
        full_run.reconcile(spark, output), connect_duckdb(awkward_dir), reference_sql
    )


def test_large_file_is_split_into_parts_and_listed_once(spark, tmp_path, monkeypatch):
    spark.range(1, 250_003).selectExpr(
        "'trips_2019-01.csv' AS file_name",
        "id AS line_no",
        "if(id = 250001, 'x', 'a,b') AS line",
    ).write.parquet(f"{tmp_path}/trip_lines.parquet")
    monkeypatch.setattr(
        "curbscore.scratch.shared_folder", lambda _: f"{tmp_path}/shared"
    )
    listed_files = collect_sorted_rows(
        loads.trip_files_by_pattern(spark, str(tmp_path))
    )
    assert listed_files == [("trips_2019-01.csv", 2, 250_001, 1)]
    assert len(list(tmp_path.glob("shared/**/trips_2019-01.csv/piece-*"))) == 2


def test_concatenated_and_truncated_csv_records_are_quarantined(
    spark, output, stored, tmp_path
):
    path = tmp_path / "trips_2017-03.csv"
    pyarrow.csv.write_csv(make_arrow_table(schemas.TRIP_FIELDS, [make_trip()]), path)
    header, line = path.read_text().splitlines()
    path.write_text("\n".join([header, line, line + line, line[:9], line]))
    report = trips.load_trip_scores(spark, f"{tmp_path}/trips_2017*.csv", output)
    assert (report["trips_scored"], report["trip_records_misshapen"]) == (2, 2)
    quarantined_df = read_quarantine(spark, output, "trip_records").select(
        "file_name", "record"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (path.name, line[:9]),
        (path.name, line + line),
    ]


def test_export_writes_single_file_unless_multiple_are_requested(spark, data, output):
    export = partial(
        locations.export_unmapped_cells,
        spark,
        data.arrests_path,
        output,
        data.locations_path,
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        single_file = Path(export()["export"])
        parts_dir = Path(export(files=3)["export"])
    parts = [
        part.read_text().splitlines()[1:] for part in sorted(parts_dir.glob("part-*"))
    ]
    assert [
        line for part in parts for line in part
    ] == single_file.read_text().splitlines()[1:]
