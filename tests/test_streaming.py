"""Streaming results must match batch results when shuffled files arrive one by one across a restart."""

import os
import random
from datetime import date
from functools import partial
from itertools import product
from pathlib import Path

import pytest

from curbscore.jobs.tables import read_published_table
from curbscore.plans.trip_scores import SCORE_COLUMNS
from curbscore.queries import load_sql_statements
from curbscore.queries.data_folder import DataFolder
from curbscore.sources import schemas
from curbscore.streaming import arrests, exposure, spells, trip_intake, trip_scores
from curbscore.streaming.runner import MicroBatch, Pace
from tests import awkward_city
from tests.rows import parse_timestamp, make_trip, write_parquet
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def arriving(spark, tmp_path):
    """Provide a helper that randomly splits a table into three files and returns their directory."""

    def write_shuffled_files(table: str) -> str:
        rows = awkward_city.generate_tables()[table]
        random.Random(11).shuffle(rows)
        for i in range(3):
            write_parquet(
                tmp_path / table / f"{i}.parquet",
                awkward_city.SCHEMAS[table],
                rows[i::3],
            )
        return str(tmp_path / table)

    return write_shuffled_files


@pytest.fixture
def with_a_stop(stopping_at_commit):
    def run_with_restart(job, stop_at_commit: int) -> None:
        with stopping_at_commit(stop_at_commit):
            job(pace=ONE_FILE_PER_BATCH)
        job(pace=ONE_FILE_PER_BATCH)

    return run_with_restart


@pytest.fixture
def assert_result(awkward_dir):
    return lambda df, query_name: assert_matches_sql(
        df, connect_duckdb(awkward_dir), load_sql_statements()[query_name]
    )


def test_hourly_scores(spark, arriving, output, with_a_stop, assert_result):
    with_a_stop(
        partial(trip_scores.stream_trip_scores, spark, arriving("taxi_trips"), output),
        2,
    )
    scores_df = trip_scores.LIVE_TRIP_SCORES.open(spark, output).read()
    assert_result(scores_df.select(*SCORE_COLUMNS), "stream_trip_hourly_score")


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, tmp_path, output
):
    write_parquet(tmp_path / "in" / "0.parquet", schemas.TRIPS, [make_trip()])
    trip_scores.stream_trip_scores(spark, f"{tmp_path}/in", output)
    for commit_file in Path(output, "_checkpoints/live_trip_scores/commits").glob(
        "*0*"
    ):
        commit_file.unlink()
    trip_scores.stream_trip_scores(spark, f"{tmp_path}/in", output)
    scores_df = trip_scores.LIVE_TRIP_SCORES.open(spark, output).read()
    assert collect_sorted_rows(scores_df.select("count")) == [(1,)]


def test_mismatched_table_and_checkpoint_raises(spark, output):
    with pytest.raises(RuntimeError, match="do not belong together"):
        MicroBatch(spark.range(0), 5).is_new_to(
            trip_scores.LIVE_TRIP_SCORES.open(spark, output)
        )


def test_leaderboard(spark, arriving, output, with_a_stop, assert_result):
    with_a_stop(
        partial(trip_scores.stream_leaderboard, spark, arriving("taxi_trips"), output),
        4,
    )
    assert_result(
        trip_scores.LEADERBOARD.open(spark, output).read(), "stream_sliding_top_zones"
    )


def test_spells(spark, arriving, output, with_a_stop, assert_result):
    with_a_stop(partial(spells.stream_spells, spark, arriving("taxi_trips"), output), 2)
    assert_result(spells.read_busy_spells(spark, output), "stream_zone_busy_spells")


def test_late_trip_merges_spells_across_month_boundary(spark, tmp_path, output):
    pickup_batches = [
        ["2017-03-31 23:35", "2017-04-01 00:05", "2017-04-01 00:20:01"],
        ["2017-03-31 23:50"],
    ]
    for i, pickups in enumerate(pickup_batches):
        write_parquet(
            tmp_path / "in" / f"{i}.parquet",
            schemas.TRIPS,
            [make_trip(p) for p in pickups],
        )
        spells.stream_spells(spark, f"{tmp_path}/in", output)
    merged_spell = (
        1,
        parse_timestamp("2017-03-31 23:35"),
        parse_timestamp("2017-04-01 00:05"),
        3,
        6,
    )
    assert collect_sorted_rows(spells.read_busy_spells(spark, output)) == [merged_spell]


def test_deduplicates_trips_including_redelivered_file(
    spark, data, arriving, output, with_a_stop
):
    input_dir = arriving("taxi_trips")
    Path(input_dir, "again.parquet").write_bytes(
        Path(input_dir, "0.parquet").read_bytes()
    )
    with_a_stop(partial(trip_intake.deduplicate_trips, spark, input_dir, output), 2)
    clean_df = trip_intake.CLEAN_TRIPS.open(spark, output).read().drop("file_month")
    assert_same_rows(
        collect_sorted_rows(clean_df),
        collect_sorted_rows(data.trips().drop("file_month").distinct()),
    )


def test_routing_resumes_with_new_files_only(spark, data, arriving, output):
    input_dir = arriving("taxi_trips")
    trip_intake.route_trips(spark, input_dir, output, ONE_FILE_PER_BATCH)
    write_parquet(
        Path(input_dir, "more.parquet"), schemas.TRIPS, [make_trip(pulocationid=99)]
    )
    trip_intake.route_trips(spark, input_dir, output, ONE_FILE_PER_BATCH)
    assert (
        trip_intake.read_routed_trips(spark, output).count() == data.trips().count() + 1
    )
    partition_dirs = {
        path.name for path in Path(output, trip_intake.ROUTED_TRIPS).glob("route=*")
    }
    assert partition_dirs == {
        f"route={name}" for name in ("incomplete", "late", "future", "on_time")
    }


def test_closed_hours_with_multiple_files_per_month(
    spark, tmp_path, output, assert_result
):
    trips = awkward_city.generate_tables()["taxi_trips"]
    months = sorted({row["file_month"] for row in trips})
    for file_index, (month, part) in enumerate(product(months, range(2))):
        file_rows = [row for row in trips if row["file_month"] == month][part::2]
        path = write_parquet(
            tmp_path / "in" / f"{file_index}.parquet", schemas.TRIPS, file_rows
        )
        os.utime(path, (1000 + file_index, 1000 + file_index))
    trip_scores.stream_closed_hours(spark, f"{tmp_path}/in", output, ONE_FILE_PER_BATCH)
    assert_result(
        trip_scores.HOUR_BOOK.open(spark, output).read(), "stream_closed_hour_scores"
    )


def test_closed_hour_is_immutable_and_late_trips_are_tracked_separately(
    spark, tmp_path, output
):
    def ingest_file(name: str, *trips: dict) -> dict:
        write_parquet(tmp_path / "in" / f"{name}.parquet", schemas.TRIPS, list(trips))
        return trip_scores.stream_closed_hours(spark, f"{tmp_path}/in", output)

    assert (
        ingest_file("march", make_trip(), make_trip(), make_trip("2017-03-31 23:30"))[
            "trips_open"
        ]
        == 3
    )
    trip_scores.close_hours(spark, output, date(2017, 3, 1))
    report = ingest_file("stragglers", make_trip(), make_trip("2017-03-31 23:45"))
    assert [report[f"trips_{status}"] for status in ("closed", "open", "late")] == [
        2,
        2,
        1,
    ]
    closed_df = trip_scores.read_hours(
        trip_scores.HOUR_BOOK.open(spark, output), "closed"
    )
    assert collect_sorted_rows(closed_df) == [
        (1, parse_timestamp("2017-03-06 10:00"), 2, 4, "closed")
    ]


def test_late_trip_does_not_rewrite_existing_files(spark, tmp_path, output):
    files_by_run = []
    for i, trips in enumerate(
        [[make_trip(), make_trip("2017-03-09 08:00")], [make_trip(total_amount=20.5)]]
    ):
        write_parquet(tmp_path / "in" / f"{i}.parquet", schemas.TRIPS, trips)
        trip_scores.stream_trip_scores(spark, f"{tmp_path}/in", output)
        scores_df = read_published_table(spark, f"{output}/live_trip_scores")
        files_by_run.append(set(scores_df.inputFiles()))
    assert (
        files_by_run[0] < files_by_run[1]
        and spark.read.parquet(*files_by_run[1] - files_by_run[0]).count() == 1
    )
    assert collect_sorted_rows(scores_df.select("count", "amount_avg")) == [
        (1, 9),
        (2, 15),
    ]


def test_arrest_scores(spark, data, arriving, output, with_a_stop, assert_result):
    updates_dir = arriving("arrest_updates")
    with_a_stop(
        partial(
            arrests.stream_arrest_scores,
            spark,
            updates_dir,
            output,
            data.locations_path,
        ),
        4,
    )
    assert_result(
        arrests.LIVE_ARREST_SCORES.open(spark, output).read(), "stream_arrest_score"
    )


def test_unmapped_cells(spark, data, arriving, output, with_a_stop, assert_result):
    updates_dir = arriving("arrest_updates")
    with_a_stop(
        partial(
            arrests.watch_unmapped_cells,
            spark,
            updates_dir,
            output,
            data.locations_path,
        ),
        4,
    )
    assert_result(
        arrests.LIVE_UNMAPPED_CELLS.open(spark, output).read(), "stream_unmapped_cells"
    )


def test_accident_exposure(spark, data, arriving, output, with_a_stop, assert_result):
    input_paths = arriving("accidents"), arriving("taxi_trips"), data.zones_path
    with_a_stop(
        partial(exposure.stream_accident_exposure, spark, *input_paths, output), 4
    )
    exposure_df = exposure.ACCIDENT_EXPOSURE.open(spark, output).read()
    assert_result(exposure_df, "stream_accident_trip_exposure")
