from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bursar.functions import numbers, times
from tests.builders import at


def evaluate(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "1.5": 1.5,
        " +2 ": 2.0,
        "-1.25e2": -125.0,
        "5.": 5.0,
        ".5": 0.5,
        "1E-2": 0.01,
    }
    # The malformed strings are synthetic test data.
    invalid_inputs = [
        "",
        " ",
        "x",
        "NaN",
        "Infinity",
        "inf",
        "12,5",
        "7.5d",
        "7f",
        "0x10",
        "1e999",
        "1 2",
        "5\n",
        "٥",
        None,
    ]
    assert evaluate(spark, numbers.parse_number, "string", valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate(spark, numbers.parse_number, "string", invalid_inputs)) == {
        None
    }


def test_non_finite_numbers_become_null(spark):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, "double", values) == [
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_round_cents_rounds_half_to_even_and_normalizes_negative_zero(spark):
    rounded = evaluate(
        spark, numbers.round_cents, "double", [0.125, 0.375, -0.125, 1.015, -0.001]
    )
    assert list(map(str, rounded)) == ["0.12", "0.38", "-0.12", "1.01", "0.0"]


def test_exact_amount_sum_avoids_floating_point_error(spark):
    values = [1e9 + 0.1, 0.2, 0.3, -(1e9 + 0.1), -0.2]
    amount = numbers.ExactAmount("amount")
    df = spark.createDataFrame([(value,) for value in values], "x double").withColumns(
        amount.split(col("x"))
    )
    sums_df = df.agg(*(F.sum(name).alias(name) for name in df.columns))
    double_sum, exact_sum = sums_df.select("x", amount.joined()).first()
    assert exact_sum == 0.3 != double_sum


def test_parse_time_accepts_only_supported_formats(spark):
    valid_cases = {
        "2025-03-09": at(9),
        " 2025-03-09T02:30:05 ": at(9, 2, 30, 5),
        "2025-03-09 23:59:59": at(9, 23, 59, 59),
    }
    invalid_inputs = [
        "2025-02-30",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00",
        "2025-3-9",
        "2025-03-09 10:00:00Z",
        "",
        None,
    ]
    assert evaluate(spark, times.parse_time, "string", valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate(spark, times.parse_time, "string", invalid_inputs)) == {None}


def test_marks_and_closes_ignore_daylight_saving_gap(spark):
    timestamps = [at(9, 2, 30), at(9, 2, 30, 0.000001), at(9, 22), at(9, 23, 59, 59)]

    def map_timestamps(column_fn):
        return evaluate(spark, column_fn, "timestamp_ntz", timestamps)

    assert map_timestamps(times.mark_at_or_before) == [
        at(9, 2, 30),
        at(9, 2, 30),
        at(9, 22),
        at(9, 23, 55),
    ]
    assert map_timestamps(times.mark_at_or_after) == [
        at(9, 2, 30),
        at(9, 2, 35),
        at(9, 22),
        at(10),
    ]
    assert map_timestamps(lambda x: times.close_at_or_before(x, 22)) == [
        at(8, 22),
        at(8, 22),
        at(9, 22),
        at(9, 22),
    ]
    assert map_timestamps(lambda x: times.close_at_or_after(x, 22)) == [
        at(9, 22),
        at(9, 22),
        at(9, 22),
        at(10, 22),
    ]
    start_ts = times.timestamp_literal(datetime(2025, 3, 9))
    assert map_timestamps(lambda x: times.seconds_between(start_ts, x)) == [
        9000,
        9000.000001,
        79200,
        86399,
    ]
