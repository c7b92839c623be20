"""Tests for job runs at the current time and in local time zones."""

from datetime import UTC, datetime

import pytest

from flowcast.inputs import Inputs
from flowcast.plans import cell_store, chains, training
from flowcast.sources.stores import FORECAST_STORE
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    list_data_files,
    records,
    to_sorted_tuples,
)
from tests.made_up import MINUTE, at, make_cell_write, message, minutes, payload

pytestmark = pytest.mark.side_by_side

ROAD_TABLES = {
    "monitor_relations": [
        ("a", ["v", "w", "a", "x", "y"]),
        ("b", ["a", "b", "x", "y", "z"]),
        ("c", list("cwxyz")),
    ],
    "saved_models": [("old", 15, 11, [0.0] * 150, at("01 00:00"))],
    "model_registry": [
        (1, "a", "old", at("01 00:00")),
        (2, "b", "old", at("01 00:00")),
    ],
}


def _make_cell_writes(timestamps):
    return [
        make_cell_write(n, "a", ts, f"{20 + 70 * (n % 2)}_1")
        for n, ts in enumerate(timestamps)
    ]


def test_scheduled_run_serves_new_model_or_falls_back_to_previous(
    spark, folder_with, output_dir
):
    data_dir = folder_with(
        **ROAD_TABLES, cell_writes=_make_cell_writes(minutes("15 22:00", "16 00:30"))
    )
    result_df = chains.scheduled_run(spark, data_dir, output_dir)
    assert to_sorted_tuples(result_df.drop("test_examples", "weights")) == [
        ("a", at("16 00:30:20"), 88, True, "models/a_20240516003020", 9, "clear"),
        ("b", at("16 00:30:20"), 0, False, "old", 0, "congested"),
        ("c", at("16 00:30:20"), 0, False, None, None, "no_model"),
    ]
    assert FORECAST_STORE.open(spark, output_dir).read().count() == 2
    files_before_rerun = list_data_files(output_dir)
    assert_same_rows(chains.scheduled_run(spark, data_dir, output_dir), result_df)
    assert list_data_files(output_dir) == files_before_rerun


def test_scheduled_run_models_beat_majority_class_baseline(spark, sample_dir):
    rows = records(chains.scheduled_run(spark, sample_dir).filter("published"))
    latest_minute = max(
        cell["cell_minute"] for cell in brute_force.view("cells", sample_dir)
    )
    examples_by_target = brute_force.examples_by_target(
        sample_dir, latest_minute - 87 * MINUTE, latest_minute
    )
    model_examples = [(row, examples_by_target[row["target_id"]]) for row in rows]
    assert all(
        0 < row["test_examples"] < row["examples"] == len(examples)
        for row, examples in model_examples
    )
    assert (
        sum(
            brute_force.correct(row["weights"], examples)
            - brute_force.majority_label_count(examples)
            for row, examples in model_examples
        )
        > 0
    )


def test_current_time_is_converted_to_store_time_zone(spark, folder_with):
    data_dir = folder_with(
        **ROAD_TABLES, cell_writes=_make_cell_writes(minutes("15 22:01", "15 22:30"))
    )
    result_df = chains.train_and_forecast(
        spark, data_dir, zone="Europe/Berlin", now=lambda: at("15 20:30:05.5")
    )
    assert to_sorted_tuples(result_df.filter("published")["run_at", "examples"]) == [
        (at("15 22:30:05"), 30)
    ]


def test_training_without_run_time_uses_most_recent_window(spark, folder_with):
    now = datetime.now(UTC).replace(tzinfo=None)
    data_dir = folder_with(
        **ROAD_TABLES,
        cell_writes=_make_cell_writes([now - n * MINUTE for n in (1, 2, 3, 500)]),
    )
    assert (
        dict(
            to_sorted_tuples(
                training.train_target_models(spark, data_dir, run_time=None)[
                    "target_id", "examples"
                ]
            )
        )["a"]
        == 3
    )


def test_backfill_and_reconciliation_use_store_time_zone(spark, folder_with):
    data_dir = folder_with(
        cell_writes=[
            make_cell_write(1, "a", at("16 00:00"), "10_1"),
            make_cell_write(2, "a", at("15 22:00"), "20_1"),
        ],
        sensor_messages=[message(1, payload("a", 50), at("15 21:59:30"))],
    )
    assert to_sorted_tuples(
        cell_store.backfill_cell_store(spark, data_dir, zone="Europe/Berlin")
    ) == [
        ("a", at("15 22:00"), 20, 1, "kept"),
        ("a", at("16 00:00"), 50, 1, "replaced"),
    ]
    audit_df = cell_store.reconcile_store_with_topic(
        spark, data_dir, zone="Europe/Berlin"
    )
    assert to_sorted_tuples(audit_df) == [("a", 0, 1, 0, 0, 0)]


def test_local_forecasts_handle_dst_start_and_are_idempotent(
    spark, folder_with, output_dir
):
    dst_start = datetime(2024, 3, 31, 1, 0)
    data_dir = folder_with(
        **ROAD_TABLES,
        sensor_messages=[
            message(n, payload("a", 50), dst_start + n * MINUTE) for n in (-1, 0)
        ],
        forecast_requests=[
            (1, "2024-03-31 03:01:30", "a"),
            (2, "2024-03-31 03:01:30", "c"),
        ],
    )
    result_df = chains.local_time_forecasts(
        spark, data_dir, output_dir, zone="Europe/Berlin"
    )
    assert to_sorted_tuples(result_df) == [
        (1, "a", dst_start + 2 * MINUTE, 2, 0, "congested")
    ]
    cell_minutes_df = (
        Inputs(spark, data_dir, cells_dir=output_dir).cells().select("cell_minute")
    )
    assert to_sorted_tuples(cell_minutes_df) == [
        (datetime(2024, 3, 31, 3, 0),),
        (datetime(2024, 3, 31, 3, 1),),
    ]
    files_before_rerun = list_data_files(output_dir)
    chains.local_time_forecasts(spark, data_dir, output_dir, zone="Europe/Berlin")
    assert list_data_files(output_dir) == files_before_rerun
