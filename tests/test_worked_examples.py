"""Check queries against hand-computed results on small datasets, including ties and boundary cases."""

from collections import Counter
from datetime import date
from math import sqrt

import pytest

from curbscore.queries import demand, safety, siting
from tests import awkward_city
from tests.rows import (
    make_accident,
    make_arrest,
    parse_timestamp,
    make_location,
    make_trip,
    make_zone,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Spaced far enough apart that no point falls within the match radius of two zones.
ZONE_POINTS = {zone_id: (41.05005 + zone_id / 10, -62.20005) for zone_id in range(1, 6)}
ZONES = [make_zone(zone_id, zone_id, point) for zone_id, point in ZONE_POINTS.items()]
LOCATIONS = [
    make_location(location_id, point) for location_id, point in ZONE_POINTS.items()
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, awkward_city.write(tmp_path, tables))
    )


def make_trips_from_zones(*zone_ids: int, **overrides) -> list[dict]:
    """Build one trip for each given pickup zone ID. A default trip scores two points."""
    return [make_trip(pulocationid=zone_id, **overrides) for zone_id in zone_ids]


def make_arrests_at_zones(*zone_ids: int) -> list[dict]:
    return [
        make_arrest(key, ZONE_POINTS[zone_id]) for key, zone_id in enumerate(zone_ids)
    ]


def test_locations_with_equal_suitability_share_rank(run):
    trips = make_trips_from_zones(1, 1, 2, 2, 3, 9)
    arrests = make_arrests_at_zones(2, 4, 4)
    rows = run(
        siting.location_suitability,
        taxi_trips=trips,
        arrests=arrests,
        locations=LOCATIONS,
    )
    assert rows == [
        (1, 4, 0, 3, 1),
        (2, 4, 1, 0, 4),
        (3, 2, 0, 1, 2),
        (4, 0, 2, -4, 5),
        (9, 2, 0, 1, 2),
    ]


def test_zone_suitability_double_weights_usage_and_deduplicates_accidents(run):
    accidents = [
        make_accident(1, point=ZONE_POINTS[1]),
        make_accident(1, point=ZONE_POINTS[1]),
    ]
    tables = {
        "taxi_trips": make_trips_from_zones(1, 1, 2, 9),
        "arrests": make_arrests_at_zones(1, 3, 3),
    }
    assert run(
        siting.zone_suitability_rank, taxi_zones=ZONES, accidents=accidents, **tables
    ) == [
        (1, 4, 1, 1, 8 - 3 - 4, 2),
        (2, 2, 0, 0, 6, 1),
        (3, 0, 2, 0, -4, 5),
        (4, 0, 0, 0, 0, 3),
        (5, 0, 0, 0, 0, 3),
    ]


def test_pareto_front_keeps_equal_zones_and_drops_dominated_zones_tied_on_one_metric(
    run,
):
    trips = make_trips_from_zones(1, 1, 2, 2, 3, 3, 4, 5) + make_trips_from_zones(
        3, pickup="2017-04-01 00:00"
    )
    arrests = make_arrests_at_zones(1, 2, 3, 3, 5)
    march = date(2017, 3, 1)
    assert run(
        siting.zone_pareto_front, taxi_trips=trips, arrests=arrests, taxi_zones=ZONES
    ) == [
        (march, 1, 4, 1),
        (march, 2, 4, 1),
        (march, 4, 2, 0),
        (date(2017, 4, 1), 3, 2, 0),
    ]


def test_rolling_windows_cover_7_14_and_28_calendar_days(run):
    trips = [make_trip(f"2017-03-{day:02} 23:50") for day in (1, 7, 8, 14, 15, 28, 29)]
    assert run(demand.zone_rolling_usage, taxi_trips=trips) == [
        (1, date(2017, 3, 1), 2, 2, 2, None),
        (1, date(2017, 3, 7), 2, 4, 4, None),
        (1, date(2017, 3, 8), 2, 4, 6, 1.0),
        (1, date(2017, 3, 14), 2, 4, 8, 0.0),
        (1, date(2017, 3, 15), 2, 4, 10, 0.0),
        (1, date(2017, 3, 28), 2, 2, 12, 0.0),
        (1, date(2017, 3, 29), 2, 4, 12, None),
    ]


def test_surge_requires_ten_points_and_three_times_baseline(run):
    trips = make_trips_from_zones(
        *[1] * 5, *[2] * 4, *[3] * 6, *[4] * 6, pickup="2017-03-15 09:30"
    )
    for day in (1, 8, 22, 29):
        trips += make_trips_from_zones(3, 3, 4, 4, pickup=f"2017-03-{day:02} 10:00")
    trips += make_trips_from_zones(
        4, pickup="2017-03-01 10:29:59"
    ) + make_trips_from_zones(3, pickup="2017-03-01 10:30")
    surge_hour = parse_timestamp("2017-03-15 10:00")
    assert run(demand.zone_usage_surges, taxi_trips=trips) == [
        (1, surge_hour, 10, 0),
        (3, surge_hour, 12, 4),
    ]


def test_arrest_trend_compares_to_previous_calendar_year_and_gaps_span_years(run):
    arrest_dates = [
        "12/31/2015",
        "12/31/2015",
        "01/01/2016",
        "01/01/2018",
        "01/03/2018",
        "2018-01-09",
    ]
    arrests = [
        make_arrest(key, ZONE_POINTS[1], arrest_date=day)
        for key, day in enumerate(arrest_dates)
    ]
    assert run(safety.location_arrest_trend, arrests=arrests, locations=LOCATIONS) == [
        (1, 2015, 2, 2, 1, None),
        (1, 2016, 1, -1, 1, 1),
        (1, 2018, 2, 2, 2, 731),
    ]


def test_diagonally_adjacent_blocks_form_hotspot(run):
    arrests_per_block = {(0, 0): 6, (-1, -1): 6, (0, 2): 1, (5, 5): 1, (9, 9): 1}
    points = [
        ((y + 0.5) / 1000, (x + 0.5) / 1000)
        for y, x in Counter(arrests_per_block).elements()
    ]
    # The mean is 3 and the variance 6, so both adjacent blocks score (12 - 6) / sqrt(6 * (10 - 4) / 4).
    expected = [(0, 0, 6, 12, 2.0, True), (-1, -1, 6, 12, 2.0, True)]
    expected += [
        (*block, 1, 1, -2 / sqrt(6), False) for block in [(0, 2), (5, 5), (9, 9)]
    ]
    arrests = [make_arrest(key, point) for key, point in enumerate(points)]
    assert_same_rows(run(safety.arrest_hotspots, arrests=arrests), expected)


def test_rebalancing_need_uses_earliest_hour_of_peak_deficit(run):
    return_route = {"pulocationid": 2, "dolocationid": 1}
    trips = [
        make_trip("2017-03-06 08:00"),
        make_trip("2017-03-06 08:40"),
        make_trip("2017-03-06 09:00", **return_route),
    ]
    trips.append(make_trip("2017-03-06 23:55"))
    assert run(demand.zone_rebalancing_need, taxi_trips=trips) == [
        (1, date(2017, 3, 6), 3, 1, 2, 8),
        (2, date(2017, 3, 6), 1, 2, 0, None),
        (2, date(2017, 3, 7), 0, 1, 0, None),
    ]


def test_old_and_recent_arrests_both_increase_predicted_risk(run):
    old_arrests = [
        make_arrest(month, ZONE_POINTS[1], arrest_date=f"{month:02}/01/2005")
        for month in range(1, 13)
    ]
    recent_arrests = [make_arrest(20, ZONE_POINTS[2], arrest_date="11/01/2018")]
    rows = run(
        safety.location_arrest_risk_model,
        arrests=old_arrests + recent_arrests,
        locations=LOCATIONS,
    )
    probabilities = [probability for _, _, probability in rows]
    assert (
        1
        > probabilities[0]
        > probabilities[1]
        > probabilities[2]
        == probabilities[3]
        > 0
    )
