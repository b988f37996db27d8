"""Test column expressions against Python's exact arithmetic and datetime handling."""

import math
import random
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import BAD_DATES, BAD_NUMBERS, EXTREME_DATES, INT_MAX
from tillwatch import ControlChart, Limits
from tillwatch.functions.control import exceeds_limit, floored_limit, square
from tillwatch.functions.geo import KM_PER_DEGREE, great_circle_km
from tillwatch.functions.text import parse_decimal, parse_integer
from tillwatch.functions.times import floor_time, parse_event_time, utc_date, utc_hour


def evaluate_expression(spark, expression, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


def test_parse_integer_is_strict(spark):
    valid = {
        "0": 0,
        "-0": 0,
        "+12": 12,
        "0" * 30 + "7": 7,
        "2147483647": INT_MAX,
        "-2147483648": -INT_MAX - 1,
    }
    assert evaluate_expression(spark, parse_integer, valid) == list(valid.values())
    assert set(
        evaluate_expression(
            spark, parse_integer, [*BAD_NUMBERS, "2147483648", "+", None]
        )
    ) == {None}


def test_parse_decimal_is_strict(spark):
    assert evaluate_expression(spark, parse_decimal, ["+1", "-01.50"]) == [1.0, -1.5]
    assert set(
        evaluate_expression(
            spark, parse_decimal, ["NaN", "Infinity", "1e1", ".5", "5.", "1d", " 1", ""]
        )
    ) == {None}


def test_parse_event_time_returns_null_for_invalid_dates(spark):
    assert set(evaluate_expression(spark, parse_event_time, [*BAD_DATES, None])) == {
        None
    }


def test_time_functions_use_utc_regardless_of_session_time_zone(strained):
    inputs = [*EXTREME_DATES, "29-02-2024 00:00:00", "10-03-2024 02:30:00"]
    datetimes = [
        datetime.strptime(text, "%d-%m-%Y %H:%M:%S").replace(tzinfo=UTC)
        for text in inputs
    ]

    def extract_time_parts(text):
        event_ts = parse_event_time(text)
        hour_start = floor_time(event_ts, 3600)
        return F.struct(
            F.unix_seconds(event_ts),
            utc_date(event_ts),
            utc_hour(event_ts),
            F.unix_seconds(hour_start),
        )

    expected = [
        (dt.timestamp(), dt.date(), dt.hour, dt.replace(minute=0, second=0).timestamp())
        for dt in datetimes
    ]
    assert [
        tuple(row) for row in evaluate_expression(strained, extract_time_parts, inputs)
    ] == expected


def test_distance_is_zero_for_identical_points_and_finite_for_antipodes(spark):
    lat, lon = F.col("id") / 25, F.col("id") / 13
    to_itself = great_circle_km(lat, lon, lat, lon)
    to_antipode = great_circle_km(lat, lon, -lat, lon + 180)
    distances_df = spark.range(-2250, 2251).select(to_itself, to_antipode)
    self_distances, antipode_distances = zip(*distances_df.collect())
    assert set(self_distances) == {0.0}
    assert antipode_distances == pytest.approx(
        [180 * KM_PER_DEGREE] * len(antipode_distances)
    )


def test_distance_crosses_antimeridian_and_propagates_nulls(spark):
    pairs = [(0.0, 179.5, 0.0, -179.5), (None, 0.0, 0.0, 0.0)]
    points_df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    distances = [
        row[0]
        for row in points_df.select(great_circle_km(*map(F.col, "abcd"))).collect()
    ]
    assert distances == [pytest.approx(KM_PER_DEGREE), None]


def test_control_limit_is_floor_of_exact_value(spark):
    rng = random.Random(0)
    values = [0, 1, 7, -3, 1001, INT_MAX // 7, INT_MAX, -INT_MAX - 1]
    # Boundary case: with nine equal amounts and one larger amount, the limit is exactly the larger amount.
    windows = [[low] * 9 + [high] for low in values for high in values]
    windows += [
        rng.choices(rng.sample(values, 2), k=rng.randint(1, 10)) for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(n, a) for n, window in enumerate(windows) for a in window],
        "n int, amount int",
    )
    count = F.count("amount")
    total = F.sum("amount")
    sum_squares = F.sum(square(F.col("amount")))
    result_df = df.groupBy("n").agg(
        floored_limit(count, total, sum_squares, 3),
        exceeds_limit(F.max("amount"), count, total, sum_squares, 3),
    )

    def exceeds_exact_limit(amount, window):
        mean = Fraction(sum(window), len(window))
        return amount > mean and (amount - mean) ** 2 > 9 * sum(
            (a - mean) ** 2 for a in window
        ) / len(window)

    for n, limit, max_exceeds_limit in result_df.collect():
        assert not exceeds_exact_limit(limit, windows[n])
        assert limit == INT_MAX or exceeds_exact_limit(limit + 1, windows[n])
        assert max_exceeds_limit == exceeds_exact_limit(max(windows[n]), windows[n])


@pytest.mark.parametrize(
    "make",
    [
        lambda: Limits(200, -1),
        lambda: Limits(200, math.nan),
        lambda: ControlChart(0),
        lambda: ControlChart(10, 2.5),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
