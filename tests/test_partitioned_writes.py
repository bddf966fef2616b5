"""Test that partition files are written concurrently, so tasks need not buffer and sort rows."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from curbscore.scratch import materialize
from curbscore.sources import schemas
from curbscore.sources.csv_files import write_csv_files
from curbscore.sources.table import TableSpec
from curbscore.streaming.trip_intake import ROUTED_TRIPS, route_trips
from tests.rows import make_trip, write_parquet
from tests.support import settings

TURNS = 8


@pytest.fixture
def alternating_trips(spark, tmp_path):
    """Yield a Parquet path of trips interleaving two file months. Spark writes one row per file."""
    rows = [make_trip(file_month=date(2017, month, 1)) for month in (3, 4)] * TURNS
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        yield write_parquet(tmp_path / "trips.parquet", schemas.TRIPS, rows)


def assert_written_concurrently(output_dir: Path) -> None:
    first_mtimes, second_mtimes = (
        [file.stat().st_mtime_ns for file in partition.glob("part-*")]
        for partition in output_dir.rglob("*=*")
    )
    assert len(first_mtimes) == len(second_mtimes) == TURNS
    assert min(first_mtimes) < max(second_mtimes) and min(second_mtimes) < max(
        first_mtimes
    )


def test_routed_trip_partitions_are_written_concurrently(
    spark, alternating_trips, tmp_path
):
    original_conf = spark.conf.getAll
    route_trips(spark, alternating_trips, str(tmp_path))
    assert_written_concurrently(tmp_path / ROUTED_TRIPS)
    assert spark.conf.getAll == original_conf


def test_monthly_csv_files_are_written_concurrently(spark, alternating_trips, tmp_path):
    write_csv_files(
        spark.read.parquet(alternating_trips), f"{tmp_path}/csv", by="file_month"
    )
    assert_written_concurrently(tmp_path / "csv")


def test_unshuffled_table_partitions_are_written_concurrently(
    spark, alternating_trips, tmp_path
):
    spec = TableSpec(
        "t", schemas.TRIPS, partitioning={"month": "file_month"}, arrive_grouped=True
    )
    spec.open(spark, str(tmp_path)).append(spark.read.parquet(alternating_trips))
    assert_written_concurrently(tmp_path / spec.name)


def test_materialized_partitions_are_written_concurrently(
    spark, alternating_trips, tmp_path
):
    materialized_df = materialize(spark.read.parquet(alternating_trips), "file_month")
    assert_written_concurrently(
        Path(urlparse(materialized_df.inputFiles()[0]).path).parents[1]
    )


def test_large_csv_export_limits_records_per_file(spark, tmp_path):
    write_csv_files(spark.range(300_000, numPartitions=1), f"{tmp_path}/csv")
    row_counts = [
        len(file.read_text().splitlines()) - 1 for file in tmp_path.glob("csv/part-*")
    ]
    assert sorted(row_counts) == [50_000, 250_000]
