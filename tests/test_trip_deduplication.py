"""Trip deduplication keeps the number of rows per task bounded regardless of batch size."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from curbscore.sources import schemas
from curbscore.streaming.trip_intake import deduplicate_new_trips
from tests.rows import make_trip, write_parquet
from tests.support import collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def small_portions(spark):
    with settings(spark, {"spark.curbscore.groupingRows": "200"}):
        yield


@pytest.fixture
def trips_of(spark, tmp_path):
    def write_and_read_trips(name: str, rows: list[dict]):
        return spark.read.parquet(
            write_parquet(tmp_path / f"{name}.parquet", schemas.TRIPS, rows)
        )

    return write_and_read_trips


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_partition_size_stays_bounded_as_batch_grows(trips_of, capsys, size):
    batch_df = trips_of(
        "arrived", [make_trip(pulocationid=zone_id) for zone_id in range(size)]
    )
    new_trips_df = deduplicate_new_trips(batch_df, batch_df.limit(0))
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            new_trips_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 300
    new_trips_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )


def test_heavily_duplicated_trip_is_aggregated_before_shuffle(trips_of, capsys):
    march, april = date(2017, 3, 1), date(2017, 4, 1)

    def make_duplicates(zone_id: int, num_pairs: int) -> list[dict]:
        edge_case_fields = {
            "pulocationid": zone_id,
            "vendorid": None,
            "total_amount": float("nan"),
        }
        return num_pairs * [
            make_trip(**edge_case_fields, trip_distance=0.0, file_month=april),
            make_trip(**edge_case_fields, trip_distance=-0.0, file_month=march),
        ]

    batch_df = trips_of(
        "arrived",
        make_duplicates(1, 500)
        + make_duplicates(2, 500)
        + make_duplicates(3, 1)
        + make_duplicates(4, 1),
    )
    new_trips_df = deduplicate_new_trips(
        batch_df,
        trips_of("seen", make_duplicates(2, 1)[:1] + make_duplicates(4, 1)[:1]),
    )
    assert collect_sorted_rows(new_trips_df.select("pulocationid", "file_month")) == [
        (1, march),
        (3, march),
    ]
    new_trips_df.explain()
    assert "partial_min" in capsys.readouterr().out.rpartition("Exchange")[2]
