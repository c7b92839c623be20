"""Tests that compare feature vectors and training examples with a Python reference on synthetic cells."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from flowcast.functions.clock import TimeRange
from flowcast.inputs import Inputs
from flowcast.operators import features
from flowcast.operators.features import ANY_LAYOUT, FeatureLayout, Timing
from flowcast.operators.forecasts import build_all_target_vectors
from flowcast.plans import training_sets
from flowcast.sources.labelled_points import read_labelled_points
from tests import brute_force, made_up
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    records,
    to_sorted_tuples,
)
from tests.made_up import MINUTE, at, make_cell_write, minutes

pytestmark = pytest.mark.side_by_side

NEIGHBOUR_IDS = ["b", "a", "c", "c", "silent"]
TIMESTAMPS = [*minutes("15 22:50", "16 00:10"), *minutes("16 23:55", "17 00:01")]
SPEEDS = {
    key: n
    for n, key in enumerate(
        random.Random(2).sample([(m, t) for m in "abc" for t in TIMESTAMPS], 230)
    )
}


def _make_inputs(spark, folder_with):
    writes = [
        make_cell_write(speed, *key, f"{speed}_1") for key, speed in SPEEDS.items()
    ]
    return Inputs(
        spark, folder_with(cell_writes=writes, monitor_relations=[("a", NEIGHBOUR_IDS)])
    )


def _expected_vector(
    latest_minute: datetime, layout: FeatureLayout = features.TRAINING_LAYOUT
) -> list[float]:
    timestamps = [
        latest_minute - lag * MINUTE
        for lag in ((0, 1, 2) if layout.newest_first else (2, 1, 0))
    ]
    if layout.same_day:
        timestamps = [datetime.combine(latest_minute, ts.time()) for ts in timestamps]
    return [
        SPEEDS.get((monitor, ts), 60) for ts in timestamps for monitor in NEIGHBOUR_IDS
    ]


@pytest.mark.parametrize("horizon", [1, 5, 70])
def test_features_lag_label_by_horizon(spark, folder_with, horizon):
    inputs = _make_inputs(spark, folder_with)
    timing = Timing(horizon_minutes=horizon)
    examples_df = features.build_examples(inputs.blocks(timing=timing), timing).select(
        "label_minute", "label_speed", "features"
    )
    label_minutes = [ts for ts in TIMESTAMPS if ("a", ts) in SPEEDS]
    assert to_sorted_tuples(examples_df) == [
        (ts, SPEEDS["a", ts], _expected_vector(ts - horizon * MINUTE))
        for ts in label_minutes
    ]


def test_builds_all_layouts_from_same_blocks(spark, folder_with):
    inputs = _make_inputs(spark, folder_with)
    layouts = {
        f"v{n}": FeatureLayout(newest_first=n > 1, same_day=n % 2 == 1)
        for n in range(4)
    }
    requests_df = (
        inputs.cells()
        .select(lit("a").alias("target_id"), col("cell_minute").alias("minute"))
        .distinct()
    )
    actual = to_sorted_tuples(
        features.lookup_feature_vectors(
            requests_df, inputs.blocks(timing=ANY_LAYOUT), layouts
        )
    )
    timestamps = sorted({ts for _, ts in SPEEDS})
    assert actual == [
        ("a", ts, *[_expected_vector(ts, layout) for layout in layouts.values()])
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    "time", ["16 00:00:00", "16 00:01:59", "16 00:02:00", "16 12:00:00"]
)
def test_layout_time_range_covers_required_cells(spark, folder_with, time):
    inputs = _make_inputs(spark, folder_with)
    layout = features.LEGACY_SERVING_LAYOUT
    request_time = at(time)
    blocks = inputs.blocks(
        layout.needs(TimeRange(request_time, request_time)), ANY_LAYOUT
    )
    vectors_df = build_all_target_vectors(
        inputs.targets(), blocks, request_time, layout
    ).select("features")
    assert to_sorted_tuples(vectors_df) == [
        (_expected_vector(request_time.replace(second=0), layout),)
    ]


def test_time_range_filter_is_pushed_down_to_scan(spark, awkward_dir):
    cells_df = Inputs(spark, awkward_dir).cells(
        TimeRange(at("15 23:00"), at("16 00:30"))
    )
    scan_metadata = (
        cells_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .toString()
    )
    assert (
        "GreaterThan(cell_key,20240515)" in scan_metadata
        and "LessThanOrEqual(cell_field,0030)" in scan_metadata
    )
    assert "written_at" not in scan_metadata


def test_90_minute_lookback_has_88_labels():
    assert features.get_lookback_label_range(at("15 19:30:45"), 90) == TimeRange(
        at("15 18:03"), at("15 19:30")
    )
    with pytest.raises(ValueError):
        features.get_lookback_label_range(at("15 19:30"), 2)


def test_horizon_must_be_multiple_of_step():
    with pytest.raises(ValueError):
        Timing(step_minutes=5, horizon_minutes=12)


def test_train_test_split_is_independent_of_input_order(
    spark, awkward_dir, folder_with
):
    reversed_dir = folder_with(
        **{name: rows[::-1] for name, rows in made_up.make_edge_case_tables().items()}
    )
    assert_same_rows(
        training_sets.split_examples(spark, awkward_dir),
        training_sets.split_examples(spark, reversed_dir),
    )


def test_training_log_round_trips(spark, data_dir, output_dir):
    lines_df = training_sets.export_training_log(spark, data_dir, output_dir)
    examples = brute_force.between(
        brute_force.view("examples", data_dir), at("15 18:03"), at("15 19:30")
    )
    expected = sorted(
        (example["target_id"], example["label"], example["features"])
        for example in examples
    )
    assert (
        to_sorted_tuples(read_labelled_points(spark, f"{output_dir}/training_log"))
        == expected
    )
    assert_same_rows(
        lines_df.select("line"),
        spark.read.text(f"{output_dir}/training_log").select("value"),
    )


def test_training_log_supports_arbitrary_target_ids(spark, folder_with, output_dir):
    ids = ["x" * 300, "临" * 18, "a/b=%41 ", "_", "A", "a"]
    data_dir = folder_with(
        monitor_relations=[(target, [target, *"wxyz"]) for target in ids],
        cell_writes=[
            make_cell_write(n, target, at("15 19:00"), "45_1")
            for n, target in enumerate(ids)
        ],
    )
    training_sets.export_training_log(spark, data_dir, output_dir)
    assert to_sorted_tuples(
        read_labelled_points(spark, f"{output_dir}/training_log")
    ) == [(t, 4, [60] * 15) for t in sorted(ids)]
