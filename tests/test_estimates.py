"""Tests that compare approximate aggregates with exact counts and ranks."""

from collections import Counter

import pytest

from flowcast.operators.heavy_hitters import heavy_hitters
from flowcast.plans import estimates
from tests.brute_force import group_rows, view
from tests.comparison import records, to_sorted_tuples
from tests.made_up import SECOND

pytestmark = pytest.mark.side_by_side


def _assert_rank(estimate, values, quantile, relative_error):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (
        quantile - relative_error
    ) * len(values)
    assert sum(value < estimate for value in values) <= (
        quantile + relative_error
    ) * len(values)


def _truncate_to_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_speed_percentiles_are_within_rank_error(spark, data_dir):
    readings = [
        reading | {"hour": _truncate_to_hour(reading["logged_at"])}
        for reading in view("readings", data_dir)
    ]
    groups = group_rows(readings, "monitor_id", "hour")
    actual = records(estimates.approx_speed_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        speeds = [
            reading["speed"] for reading in groups[row["monitor_id"], row["hour_start"]]
        ]
        assert row["vehicles"] == len(speeds)
        for percentile in (15, 50, 85):
            _assert_rank(row[f"p{percentile}"], speeds, percentile / 100, 0.01)


def test_delay_percentiles_are_within_rank_error(spark, data_dir):
    groups = group_rows(
        [row for row in view("sensor_messages", data_dir) if row["sent_at"]],
        "partition_no",
    )
    actual = records(estimates.approx_delay_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        delays = [
            (msg["logged_at"] - msg["sent_at"]) * 10**6 // SECOND
            for msg in groups[row["partition_no"]]
        ]
        assert (row["messages"], row["max_micros"]) == (len(delays), max(delays))
        for percentile in (50, 95, 99):
            _assert_rank(row[f"p{percentile}_micros"], delays, percentile / 100, 0.002)


def test_distinct_monitors_are_estimated_within_five_percent(spark, data_dir):
    cells = view("cells", data_dir)
    hourly_rows = [
        cell | {"period": ("hour", _truncate_to_hour(cell["cell_minute"]))}
        for cell in cells
    ]
    daily_rows = [
        cell
        | {"period": ("day", _truncate_to_hour(cell["cell_minute"]).replace(hour=0))}
        for cell in cells
    ]
    cells_by_period = group_rows(hourly_rows + daily_rows, "period")
    actual = to_sorted_tuples(estimates.approx_active_monitors(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*period, len(group)) for period, group in cells_by_period.items()
    )
    for grain, start, _, active, congested in actual:
        for estimate, threshold in ((active, float("inf")), (congested, 40)):
            exact = len(
                {
                    cell["monitor_id"]
                    for cell in cells_by_period[grain, start]
                    if cell["speed"] < threshold
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_detects_all_heavy_hitter_monitors(spark, data_dir):
    counts = Counter(reading["monitor_id"] for reading in view("readings", data_dir))
    actual = to_sorted_tuples(estimates.approx_heavy_monitors(spark, data_dir))
    assert {row[0] for row in actual} >= {
        monitor for monitor, n in counts.items() if n >= 0.002 * counts.total()
    }
    for monitor, estimate, total in actual:
        assert total == counts.total()
        assert counts[monitor] >= 0.001 * total >= abs(estimate - counts[monitor])


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 30 = 1 THEN 'thirtieth' ELSE string(id) END AS value"
    actual = to_sorted_tuples(
        heavy_hitters(
            spark.range(90_000, numPartitions=2).selectExpr(value_expr),
            "value",
            0.03,
            0.01,
        )
    )
    assert [(row[0], row[2]) for row in actual] == [
        ("third", 90_000),
        ("thirtieth", 90_000),
    ]
    assert abs(actual[0][1] - 30_000) <= 450 and abs(actual[1][1] - 3_000) <= 450
