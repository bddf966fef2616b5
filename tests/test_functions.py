from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from curbscore.functions import geo, numbers, parsing, times
from curbscore.functions.usage import DEFAULT_USAGE_RULE, UsageRule
from tests.rows import parse_timestamp, make_df


def evaluate(spark, column_fn, sql_type, values):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, sql_type, cases: dict):
    assert dict(zip(cases, evaluate(spark, column_fn, sql_type, cases))) == cases


def test_nearest_hour_rounds_half_up(spark):
    cases = {
        "2017-05-01 00:29:59.999999": "2017-05-01 00:00",
        "2017-05-01 00:30:00": "2017-05-01 01:00",
        "2017-12-31 23:45": "2018-01-01 00:00",
        "1969-12-31 22:30": "1969-12-31 23:00",
        None: None,
    }
    check(
        spark,
        times.nearest_hour,
        "timestamp_ntz",
        {parse_timestamp(a): parse_timestamp(b) for a, b in cases.items()},
    )


def test_clock_hour_preserves_hour_in_dst_gap(spark):
    check(
        spark,
        times.clock_hour,
        "timestamp_ntz",
        {parse_timestamp("2017-03-12 02:40"): parse_timestamp("2017-03-12 02:00")},
    )


def test_cell_index_truncates_toward_zero(spark):
    cases = {-73.98765: -739876, 40.4907: 404906, -0.00005: 0, 1e12: None, None: None}
    check(spark, geo.cell_index, "double", cases)


def test_coordinate_truncation_is_not_idempotent(spark):
    assert evaluate(spark, geo.cut, "double", [40.49075]) == [40.4907]
    assert evaluate(spark, lambda x: geo.cut(geo.cut(x)), "double", [40.49075]) == [
        40.4906
    ]


def test_pack_int_pair_preserves_order_and_round_trips(spark):
    boundary_values = [-(2**31), -1, 0, 1, 2**31 - 1]
    pairs = [(high, low) for high in boundary_values for low in boundary_values]
    packed = geo.pack_int_pair(F.col("high"), F.col("low"))
    df = make_df(spark, "high int, low int", pairs[::-1]).orderBy(packed)
    assert [
        tuple(row) for row in df.select(*geo.unpack_int_pair(packed)).collect()
    ] == pairs


def test_haversine_distance_along_equator(spark):
    df = make_df(spark, "zero double, east double", [(0.0, 1.0), (0.0, 180.0)])
    distance_col = geo.haversine_distance_m("zero", "zero", "zero", "east")
    distances = [row[0] for row in df.select(distance_col).collect()]
    assert distances == pytest.approx([111_194.927, 20_015_086.796])


def test_date_parsing_is_strict(spark):
    invalid = [
        "2019-11-25",
        "02/30/2017",
        "11/25/19",
        "1/5/2019",
        "11/25/2019\n",
        "01/01/0000",
        "",
    ]
    cases = {
        "11/25/2019": date(2019, 11, 25),
        "01/01/0001": date(1, 1, 1),
    } | dict.fromkeys(invalid)
    check(spark, parsing.parse_month_day_year, "string", cases)


def test_number_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        ["", " 1", "+1", "1e3", "NaN", "1.", ".5", "1\n", "9" * 400]
    )
    check(spark, parsing.parse_double, "string", {"-1.50": -1.5, "007": 7.0} | invalid)
    integers = {"-12": -12, "1.0": None, str(2**63): None}
    check(spark, parsing.parse_integer, "string", integers | invalid)
    check(
        spark,
        parsing.parse_whole_part,
        "string",
        {"-1.9": -1, "1." + "9" * 30: 1} | invalid,
    )


def test_splits_and_unquotes_csv_fields(spark):
    cases = {
        'a,"b,""c""",,""': ["a", 'b,"c"', "", ""],
        "a,": ["a", ""],
        'a"b,c': None,
        '"a"b,c': None,
        'a,"b': None,
    }

    def parse_fields(line):
        return F.transform(parsing.split_quoted(line), parsing.unquote)

    check(spark, parse_fields, "string", cases)


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.9], 1),
        ([-1.9], -1),
        ([0.1] * 9 + [9.1], 1),
        ([0.996], 1),
        ([1e18, 12.5, -1e18], 4),
        ([1e25, 5e7, 1e18, -1e25, -1e18], 10_000_000),
        ([2147483647.99], 2147483647),
        ([2147483648.0], None),
        ([1.7e308, 1.7e308], None),
        ([5e26, -1e26], None),
        ([1e300, -1e299], None),
        ([2.0**89, 2.0**89, -(2.0**90), 9.0], 2),
        ([1.7e308, 7.5, -1.7e308], 2),
        ([2.0**58, 64 - 2.0**58], 32),
        ([2e9] * 99_999 + [2e9 - 0.01], 1_999_999_999),
    ],
)
def test_means_are_exact_and_truncated(spark, values, mean):
    df = make_df(spark, "value double", [(value,) for value in values])
    total_df = df.agg(
        numbers.exact_sum("value").alias("total"), F.count("*").alias("n")
    )
    assert total_df.select(numbers.truncated_mean("total", "n")).first()[0] == mean


def test_is_finite_is_never_null(spark):
    assert evaluate(spark, numbers.is_finite, "double", [0.0, None, nan, -inf]) == [
        1,
        0,
        0,
        0,
    ]


def test_usage_points_use_exclusive_thresholds(spark):
    trips = [(0.0, 0, 5.0), (1.9, 1, 5.01), (2.0, 2, -3.0), (-1.0, 6, 100.0)]
    df = make_df(
        spark, "trip_distance double, passenger_count int, total_amount double", trips
    )
    points_df = df.select(
        DEFAULT_USAGE_RULE.points(), UsageRule(zero_is_short=True).points()
    )
    assert [tuple(row) for row in points_df.collect()] == [
        (0, 1),
        (2, 2),
        (1, 1),
        (3, 3),
    ]


def test_score_lists_handles_nulls_nans_and_unequal_lengths(spark):
    rows = [
        ([0.0, 1.9, 2.0, -1.0], [0.0, 1.0, 2.0, 6.0], [5.0, 5.01, -3.0, 100.0]),
        ([None, nan, 1.0], [None, nan, 1.5], [None, nan]),
        (None, [], [6.0]),
    ]
    df = make_df(spark, "d array<double>, p array<double>, a array<double>", rows)
    scores_df = df.select(DEFAULT_USAGE_RULE.score_lists(*map(F.col, "dpa")))
    assert [row[0] for row in scores_df.collect()] == [6, 1, 1]
