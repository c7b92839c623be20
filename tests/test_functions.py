"""Tests for the timestamp, number and speed column functions. Malformed inputs are synthetic."""

from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws

from flowcast.functions import clock, speed, text
from flowcast.functions.clock import TimeRange
from tests.comparison import evaluate_expression, to_sorted_tuples
from tests.made_up import at


def test_parse_numeric_minute_accepts_only_valid_timestamps(spark):
    def expected_timestamp(*fields):
        try:
            return datetime(*fields) if 1970 <= fields[0] <= 2099 else None
        except ValueError:
            return None

    years = 1969, 1970, 2000, 2023, 2099, 2100
    cases = list(
        product(years, range(14), (0, 1, 29, 30, 31, 32), (0, 23, 24), (59, 60))
    )
    numeric_minutes = [int("{}{:02}{:02}{:02}{:02}".format(*parts)) for parts in cases]
    actual = evaluate_expression(
        spark,
        clock.parse_numeric_minute("value"),
        [*numeric_minutes, None, -20240515120],
        "bigint",
    )
    assert actual == [*[expected_timestamp(*parts) for parts in cases], None, None]


def test_parse_timestamp_is_strict(spark):
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2024-05-15 24:00:00",
        "2024-5-15 19:00:00",
        "2024-05-15 19:00:00\n",
    ]
    actual = evaluate_expression(
        spark, clock.parse_timestamp("value"), ["2024-02-29 23:59:59", *invalid]
    )
    assert actual == [datetime(2024, 2, 29, 23, 59, 59), *[None] * len(invalid)]


def test_minute_window_is_labelled_by_utc_end_time(spark):
    window_end = clock.period_end(clock.parse_timestamp("value"), clock.MINUTE)
    label = concat_ws(
        " ", clock.format_date(window_end), clock.format_time_of_day(window_end)
    )
    timestamps = [
        "2024-12-31 23:58:59",
        "2024-12-31 23:59:00",
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
    ]
    assert evaluate_expression(spark, label, timestamps) == [
        "20241231 2359",
        "20250101 0000",
        "20250101 0000",
        "20250101 0001",
    ]


def test_period_starts_returns_boundaries_within_time_range():
    assert TimeRange(at("15 22:59"), at("16 00:00")).period_starts(60) == TimeRange(
        at("15 23:00"), at("16 00:00")
    )
    assert TimeRange(at("15 23:01"), at("15 23:59")).period_starts(60) is None


def test_parse_integer_accepts_only_sign_and_digits(spark):
    cases = {
        "050": 50,
        "+5": 5,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 5": None,
        "5\n": None,
        "5.0": None,
    }
    assert evaluate_expression(
        spark, text.parse_integer(col("value")), list(cases)
    ) == list(cases.values())


def test_zero_pad_keeps_leading_sign_and_never_truncates(spark):
    cases = {0: "000", 47: "047", -5: "-005", 12345: "12345", -(2**63): str(-(2**63))}
    assert evaluate_expression(
        spark, text.zero_pad(col("value"), 3), list(cases), "bigint"
    ) == list(cases.values())


@pytest.mark.parametrize(
    "speed_sum, car_count",
    [(100, 3), (16777217, 3), (2147483600, 16777217), (-7, 2), (2**40 + 1, 7)],
)
def test_cell_speed_uses_single_precision_division(spark, speed_sum, car_count):
    cell_df = spark.range(1).selectExpr(
        f"id + {speed_sum} AS speed_sum", f"id + {car_count} AS car_count"
    )
    assert to_sorted_tuples(cell_df.select(speed.cell_speed())) == [
        (float(np.float32(speed_sum) / np.float32(car_count)),)
    ]


def test_speed_class_and_road_status_boundaries(spark):
    cases = {
        -5.0: 0,
        9.99: 0,
        10.0: 1,
        39.999: 3,
        40.0: 4,
        99.9: 9,
        100.0: 10,
        1e12: 10,
        None: None,
    }
    class_col = speed.speed_class(col("value"))
    assert evaluate_expression(spark, class_col, list(cases), "double") == list(
        cases.values()
    )
    assert evaluate_expression(
        spark, speed.road_status(class_col), [39.999, 40.0, None], "double"
    ) == ["congested", "clear", None]
