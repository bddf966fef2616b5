"""Test join, ordering and constraint operators against plain Python reference results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbscore.operators import ordering
from curbscore.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    max_length,
    not_null,
    unique,
)
from curbscore.operators.coverage import greedy_max_coverage
from curbscore.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    lookup_join,
    null_safe_anti_join,
)
from tests.rows import make_df
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, nothing_is_small, how):
    keys = [1] * 60 + [None] * 30 + [2, 3, 4] + [5] * 20
    df = make_df(spark, "key int", [(key,) for key in keys]).repartition(7)
    lookup_df = make_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    spark, nothing_is_small
):
    skewed_df = spark.range(0, 3200, 1, 32).select((F.col("id") * 0).alias("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed_df, spark.range(3).toDF("key"), ["key"])
        partition_sizes = Counter(
            pid for (pid,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 3200
    assert max(partition_sizes.values()) < 3200 / 3


def test_lookup_size_estimate_includes_string_length(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert Lookup.of(make_df(spark, "text string", [("x",)])).is_small
        assert not Lookup.of(make_df(spark, "text string", [("x" * 2000,)])).is_small


def test_null_safe_anti_join_matches_null_keys(spark):
    incoming_df = make_df(spark, "a int, b int", [(1, None), (1, 0), (None, None)])
    existing_df = make_df(spark, "a int, b int", [(1, None), (None, None)])
    assert collect_sorted_rows(
        null_safe_anti_join(incoming_df, existing_df, ["a", "b"])
    ) == [(1, 0)]


@pytest.fixture
def many_chunks(spark):
    """Prevent AQE from coalescing a small input into a single partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_are_consecutive_across_partitions(spark, many_chunks):
    keys = random.Random(1).sample(range(-(10**6), 10**6), 3000)
    df = make_df(spark, "key int", [(key,) for key in keys])
    numbered_df = ordering.add_row_numbers(df, ["key"], "n", start=2**40)
    assert collect_sorted_rows(numbered_df) == [
        (key, n) for n, key in enumerate(sorted(keys), 2**40)
    ]


def test_rank_descending_handles_ties_and_multiple_partitions(spark):
    rng = random.Random(2)
    rows = [
        (i % 2, rng.choice([0, 0, 5, rng.randint(-(10**6), 10**6)])) for i in range(300)
    ]
    ranked_df = ordering.rank_descending(
        make_df(spark, "g int, value int", rows), "value", ["g"]
    )
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows]
    assert collect_sorted_rows(ranked_df) == sorted(expected)


def test_running_totals_accumulate_across_partitions(spark, many_chunks):
    rng = random.Random(7)
    rows = [
        (rng.choice([0, 0, 0, 1, 2]), i, rng.choice([None, -1, 5])) for i in range(400)
    ]
    totals_df = ordering.add_running_totals(
        make_df(spark, "g int, i int, n int", rows), {"so_far": "n"}, ["g"], ["i"]
    )
    expected = [
        (g, i, sum(n or 0 for h, j, n in rows if h == g and j <= i)) for g, i, _ in rows
    ]
    assert collect_sorted_rows(totals_df.select("g", "i", "so_far")) == sorted(expected)


def test_weighted_median_is_exact(spark, many_chunks):
    rng = random.Random(3)
    groups = {g: [float(rng.randint(0, 50)) for _ in range(g)] for g in range(1, 30)}
    counts = [
        (g, v, n) for g, values in groups.items() for v, n in Counter(values).items()
    ]
    histogram_df = make_df(spark, "g int, value double, n bigint", counts)
    medians_df = ordering.weighted_median(histogram_df, "value", "n", ["g"])
    assert collect_sorted_rows(medians_df) == [
        (g, statistics.median(values)) for g, values in groups.items()
    ]


def test_greedy_max_coverage_breaks_ties_and_stops_at_zero_gain(spark):
    weights = {"a": 5, "b": 5, "c": 1, "d": 0}
    sets = {3: "ab", 2: "ab", 1: "bc", 4: "c", 5: "d"}
    rows = [(c, item, weights[item]) for c, items in sets.items() for item in items]
    selected = greedy_max_coverage(
        make_df(spark, "candidate bigint, item string, weight bigint", rows), 5
    )
    assert selected == [(2, 10), (1, 1)]


@pytest.mark.parametrize("most", [3, 100])
def test_greedy_max_coverage_matches_sequential_reference(spark, most):
    rng = random.Random(6)
    weights = [rng.randint(1, 4) for _ in range(80)]
    sets = {candidate: set(rng.sample(range(80), 4)) for candidate in range(50)}
    expected, uncovered = [], set().union(*sets.values())
    while uncovered and len(expected) < most:
        gains = {
            c: sum(weights[item] for item in items & uncovered)
            for c, items in sets.items()
        }
        expected.append(max(gains.items(), key=lambda entry: entry[1]))
        uncovered -= sets[expected[-1][0]]
    rows = [(c, item, weights[item]) for c, items in sets.items() for item in items]
    selected = greedy_max_coverage(
        make_df(spark, "candidate int, item int, weight int", rows), most
    )
    assert selected == expected


def test_enforce_constraints_raises_only_on_violation(spark):
    df = make_df(
        spark, "a int, b int, text string", [(1, None, "🚧🚧"), (1, None, None)]
    )
    enforce_constraints(
        df, [not_null("a"), unique("a", "b"), max_length("text", 2)], "things"
    )
    for violated_constraint in (not_null("b"), unique("a"), max_length("text", 1)):
        with pytest.raises(ConstraintError, match="things breaks"):
            enforce_constraints(df, [not_null("a"), violated_constraint], "things")
