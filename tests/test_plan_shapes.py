"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re
from datetime import datetime

import pytest

from curbscore.plans import arrest_scores, demand_models, trip_scores
from curbscore.plans.locations import join_counts_to_locations
from curbscore.queries.data_folder import DataFolder
from tests.support import settings


@pytest.fixture
def data(spark, tiny_dir):
    return DataFolder(spark, tiny_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "score", [trip_scores.hourly_scores, trip_scores.hourly_scores_and_drops]
)
def test_trip_scores_use_single_shuffle_with_partial_aggregation(data, plan_of, score):
    plan = plan_of(score(data.trips()))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert re.findall(r"\w*Aggregate\(", plan) == ["HashAggregate("] * 2
    assert "Python" not in plan and "collect_list" not in plan


def test_trip_scores_prune_columns_and_push_down_cutoff(data, plan_of):
    plan = plan_of(trip_scores.hourly_scores(data.trips(), cutoff=datetime(2018, 1, 1)))
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 6
    assert "IsNotNull(vendorid)" in plan and "LessThan(tpep_pickup_datetime" in plan


def test_load_job_pushes_down_cutoff(data, plan_of):
    filtered_df = trip_scores.filter_before_cutoff(data.trips(), datetime(2018, 1, 1))
    assert "LessThan(tpep_pickup_datetime" in plan_of(
        trip_scores.hourly_scores_and_drops(filtered_df)
    )


def test_forecast_pushes_down_date_range(data, plan_of, monkeypatch):
    monkeypatch.setattr(demand_models, "materialize", lambda df: df)
    period = datetime(2017, 3, 1), datetime(2017, 6, 1)
    plan = plan_of(demand_models.forecast_usage(data.trips(), *period, weeks=1))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2017-02-28" in plan
    assert "LessThanOrEqual(tpep_pickup_datetime,2017-06-08" in plan


def test_arrests_are_aggregated_before_join_and_dates_parsed_once(data, plan_of):
    plan = plan_of(
        join_counts_to_locations(
            arrest_scores.count_per_cell(data.arrests()), data.locations()
        )
    )
    assert plan.index("Join") < plan.index("HashAggregate")
    assert plan.count("RLIKE") == 1
