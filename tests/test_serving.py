"""Test forecasts that have no reference SQL against pure-Python implementations."""

import pytest

from flowcast.inputs import Inputs
from flowcast.operators.scoring import score
from flowcast.plans import serving
from tests import brute_force
from tests.brute_force import view
from tests.comparison import records, to_sorted_tuples
from tests.made_up import MINUTE, at, make_edge_case_tables

pytestmark = pytest.mark.side_by_side


def _expected_rolling_forecasts(data_dir, start, horizon_minutes):
    speeds = {
        (cell["monitor_id"], cell["cell_minute"]): cell["speed"]
        for cell in view("cells", data_dir)
    }
    neighbours = {
        target["target_id"]: target["neighbours"]
        for target in view("usable_targets", data_dir)
    }
    models = {
        model["target_id"]: sum(model["by_class"][1:], [])
        for model in view("served_models", data_dir)
    }
    classes = {}

    def get_speed(monitor, step):
        if step > 0 and monitor in models:
            return 10 * classes[monitor, step] + 5
        return speeds.get((monitor, start + min(step, 0) * MINUTE), 60)

    for step in range(1, horizon_minutes + 1):
        for target, weights in models.items():
            features = [
                get_speed(monitor, step - lag)
                for lag in (3, 2, 1)
                for monitor in neighbours[target]
            ]
            classes[target, step] = brute_force.forecast(weights, features)
    return sorted(
        (*key, speed_class, "clear" if speed_class > 3 else "congested")
        for key, speed_class in classes.items()
    )


def test_recursive_forecast_feeds_back_predictions(spark, data_dir):
    assert to_sorted_tuples(
        serving.recursive_forecast(spark, data_dir)
    ) == _expected_rolling_forecasts(data_dir, at("15 19:00"), 10)


def test_longer_horizon_forecast_crosses_midnight_without_broadcasts(
    shuffling_spark, awkward_dir
):
    actual = serving.recursive_forecast(
        shuffling_spark, awkward_dir, at("16 00:00:30"), minutes=12
    )
    assert to_sorted_tuples(actual) == _expected_rolling_forecasts(
        awkward_dir, at("16 00:00"), 12
    )


def test_requests_can_be_scored_with_training_feature_layout(spark, awkward_dir):
    forecasts = serving.forecast_congestion(spark, awkward_dir, as_trained=True).select(
        "request_id", "forecast_class"
    )
    expected = [
        row
        for row in view("request_classes", awkward_dir)
        if row["layout"] == "training"
    ]
    assert to_sorted_tuples(forecasts.dropna()) == sorted(
        (row["request_id"], row["forecast_class"]) for row in expected
    )


@pytest.mark.parametrize("unrolled", [True, False])
def test_score_breaks_ties_by_lowest_class_and_handles_extreme_speeds(spark, unrolled):
    tied = [0.0] * 30 + [1.0] * 30 + [0.0] * 90
    rows = [
        (0, [0.0] * 150, [60.0] * 15),
        (1, tied, [2e9] * 15),
        (2, tied, [-2e9] * 15),
        (3, None, [60.0] * 15),
    ]
    vectors = spark.createDataFrame(
        rows, "place int, weights array<double>, features array<double>"
    )
    actual = to_sorted_tuples(
        score(vectors, unrolled).select("place", "forecast_class", "probability")
    )
    assert actual == [(0, 0, 1 / 11), (1, 3, 1 / 2), (2, 0, 1 / 9), (3, None, None)]


def test_requests_days_apart_read_only_relevant_hours_and_monitors(
    spark, shuffling_spark, folder_with
):
    requests = [(1, "2024-05-14 00:03:10", "0003"), (2, "2024-05-16 00:01:00", "0003")]
    data_dir = folder_with(**make_edge_case_tables() | {"forecast_requests": requests})
    expected_hours = {at("14 00:00"), at("15 23:00"), at("16 00:00")}
    for session in (shuffling_spark, spark):
        inputs = Inputs(session, data_dir)
        writes = records(inputs.asked_writes(inputs.questions()))
        assert {
            write["cell_minute"].replace(minute=0) for write in writes
        } == expected_hours
    assert {write["monitor_id"] for write in writes} == {
        "0001",
        "0002",
        "0003",
        "0004",
        "0005",
    }
