"""Tests for model and monitor audits on datasets small enough to verify by hand."""

import math

import pytest

from flowcast.plans import model_audit, topic
from tests.comparison import records, to_sorted_tuples
from tests.made_up import MINUTE, at, make_cell_write, message, payload

pytestmark = pytest.mark.side_by_side


def _write_road_dataset(folder_with):
    """Write a dataset whose model for target ``t`` predicts class 5 if upstream ``u``'s last speed exceeds 40, else 0.

    ``s`` has no readings, so its feature always defaults to 60 and acts as the model's intercept.
    """
    weights = [0.0] * 150
    for class_index in range(10):
        weights[15 * class_index + 12] = -1.0
    weights[15 * 4 + 10], weights[15 * 4 + 12] = 3 / 64, -2 / 64
    upstream = [20, 60, 20, 20, 20, 60]
    target = [55, 5, 55, 5, 5, 55]
    speeds = [
        (monitor, n, speed)
        for monitor, series in (("u", upstream), ("t", target))
        for n, speed in enumerate(series)
    ]
    return folder_with(
        monitor_relations=[("t", ["u", "t", "s", "s", "s"])],
        saved_models=[("m", 15, 11, weights, at("15 19:01"))],
        model_registry=[(1, "t", "m", at("15 19:01"))],
        cell_writes=[
            make_cell_write(i, m, at("15 19:00") + n * MINUTE, f"{v}_1")
            for i, (m, n, v) in enumerate(speeds)
        ],
    )


def test_calibration_counts_only_minutes_after_model_is_published(spark, folder_with):
    confidence = 1 / (1 + math.exp(-60 / 64))
    congested_row, clear_row = to_sorted_tuples(
        model_audit.forecast_calibration(spark, _write_road_dataset(folder_with))
    )
    assert congested_row == pytest.approx((0, 3, confidence, 2 / 3, confidence - 2 / 3))
    assert clear_row == pytest.approx((5, 1, confidence, 1, confidence - 1))


def test_recall_counts_only_status_changes_after_model_is_published(spark, folder_with):
    actual = to_sorted_tuples(
        model_audit.status_change_recall(spark, _write_road_dataset(folder_with))
    )
    assert actual == [("t", "clear", 2, 1, 0.5), ("t", "congested", 1, 1, 1.0)]


def test_only_upstream_outage_causes_missed_congestion(spark, folder_with):
    actual = to_sorted_tuples(
        model_audit.outage_sensitivity(spark, _write_road_dataset(folder_with))
    )
    assert actual == [("t", "s", 6, 0, 0), ("t", "t", 6, 0, 0), ("t", "u", 6, 4, 3)]


def test_counts_faults_per_monitor(spark, folder_with):
    now = at("16 00:00")
    events = [
        (payload("a", 300), now - 30 * MINUTE),
        (payload("b", 301), now),
        (payload("b", -1), now + 31 * MINUTE),
    ]
    events += [('{"monitor_id":"b","speed":"fast"}', None), ("{", None)]
    data_dir = folder_with(
        sensor_messages=[
            message(n, text, now, sent_at) for n, (text, sent_at) in enumerate(events)
        ]
    )
    faults = {
        "unreadable_speeds": 1,
        "impossible_speeds": 2,
        "wrong_clocks": 1,
        "last_fault_at": now,
    }
    assert records(topic.faulty_monitors(spark, data_dir)) == [
        {"monitor_id": "b", "messages": 3} | faults
    ]
