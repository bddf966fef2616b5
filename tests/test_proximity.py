"""Test proximity searches against brute force, including at the poles and the antimeridian."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from curbscore.operators.joins import Lookup
from curbscore.operators.proximity import SiteIndex
from tests.brute_force import haversine_metres
from tests.rows import make_df
from tests.support import assert_same_rows, collect_sorted_rows

RADIUS_M = 100
POINT_SCHEMA = "latitude double, longitude double"


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    samplers = [
        lambda: (41.35 + rng.gauss(0, 0.001), -62.2 + rng.gauss(0, 0.001)),
        lambda: (41.35 + rng.gauss(0, 0.00001), -62.2 + rng.gauss(0, 0.00001)),
        lambda: (rng.gauss(0, 0.001), (rng.gauss(0, 0.001) % 360) - 180),
        lambda: (90 - abs(rng.gauss(0, 0.002)), rng.uniform(-180, 180)),
        lambda: (-80 + rng.gauss(0, 0.001), rng.gauss(0, 0.006)),
    ]
    return [rng.choice(samplers)() for _ in range(count)] + [(90.0, 0.0), (0.0, 180.0)]


SITES = [(*point, i, i % 3) for i, point in enumerate(generate_points(1, 900))]
POINTS = generate_points(2, 250) + [(10.0, 10.0)]
SITES_IN_RANGE = {
    point: [
        (d, site) for site in SITES if (d := haversine_metres(point, site)) <= RADIUS_M
    ]
    for point in POINTS
}


@pytest.fixture(params=[10_000, 2], ids=["tiles only", "with patches"])
def index(spark, request):
    invalid_sites = [(None, 1.0, -1, 0), (91.0, 0.0, -2, 0)]
    sites_df = make_df(
        spark, f"{POINT_SCHEMA}, site bigint, kind int", SITES + invalid_sites
    )
    return SiteIndex(sites_df, RADIUS_M, sites_per_patch=request.param)


@pytest.fixture
def points(spark):
    return make_df(
        spark, POINT_SCHEMA, POINTS + [(None, None), (float("nan"), 0.0), (1e12, 1e12)]
    )


def test_nearest_matches_brute_force(index, points):
    nearest_by_point = {
        point: min(matches) for point, matches in SITES_IN_RANGE.items() if matches
    }
    expected = [
        (site[2], *point, distance)
        for point, (distance, site) in nearest_by_point.items()
    ]
    nearest_df = index.nearest(points, "site").select(
        "site", "latitude", "longitude", "distance_m"
    )
    actual = sorted(map(tuple, nearest_df.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in sorted(expected)], abs=1e-6
    )


def test_totals_match_brute_force(index, points):
    expected = {}
    for point, matches in SITES_IN_RANGE.items():
        for _, (_, _, site_id, kind) in matches:
            expected[(*point, kind)] = expected.get((*point, kind), 0) + site_id
    totals_df = index.totals(points.union(points), {"site": F.sum}, by=["kind"])
    assert {tuple(row[:3]): row[3] for row in totals_df.collect()} == expected


def test_pairs_match_brute_force(index, points):
    expected = sorted(
        (*point, site[2])
        for point, matches in SITES_IN_RANGE.items()
        for _, site in matches
    )
    pairs_df = index.pairs(points).select("latitude", "longitude", "site")
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_nearest_breaks_ties_by_smallest_id(spark):
    sites_df = make_df(
        spark, f"{POINT_SCHEMA}, site bigint", [(0.0, 0.0005, 2), (0.0, -0.0005, 1)]
    )
    nearest_df = SiteIndex(sites_df, RADIUS_M).nearest(
        make_df(spark, POINT_SCHEMA, [(0.0, 0.0)]), "site"
    )
    assert_same_rows(
        collect_sorted_rows(nearest_df),
        [(0.0, 0.0, 1, haversine_metres((0, 0), (0, 0.0005)))],
    )


def test_dense_cluster_is_subdivided_to_limit_candidate_pairs(spark, monkeypatch):
    original_attach = Lookup.attach
    observations = []
    pair_counts = []

    def attach_and_observe(lookup, rows, on, how="inner"):
        joined_df = original_attach(lookup, rows, on, how)
        if "_patch" in on:
            observations.append(Observation())
            return joined_df.observe(observations[-1], F.count("*").alias("pairs"))
        return joined_df

    def generate_cluster(
        seed: int, count: int, latitude: float
    ) -> list[tuple[float, float]]:
        rng = random.Random(seed)
        return [
            (rng.gauss(latitude, 3e-6), rng.gauss(-62.2, 3e-6)) for _ in range(count)
        ]

    monkeypatch.setattr(Lookup, "attach", attach_and_observe)
    for count in (4000, 16_000):
        sites, points = generate_cluster(1, count, 41.35), generate_cluster(
            2, count, 41.3502
        )
        sites_with_ids = [(*site, i) for i, site in enumerate(sites)]
        index = SiteIndex(
            make_df(spark, f"{POINT_SCHEMA}, site bigint", sites_with_ids), 50
        )
        nearest = collect_sorted_rows(
            index.nearest(make_df(spark, POINT_SCHEMA, points), "site")
        )
        assert len(nearest) == count
        for *point, site_id, _ in nearest[:: count // 20]:
            assert (
                site_id
                == min(sites_with_ids, key=lambda site: haversine_metres(point, site))[
                    2
                ]
            )
        pair_counts.append(
            sum(observation.get["pairs"] for observation in observations)
        )
        observations.clear()
    assert pair_counts[1] < 8 * pair_counts[0] and pair_counts[1] < 16_000**2 / 50
