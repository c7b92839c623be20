"""Test streaming jobs across micro-batches, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from flowcast import statements
from flowcast.cli import discover_jobs
from flowcast.inputs import Inputs
from flowcast.sources.stores import CELL_STORE, FORECAST_STORE
from flowcast.sources.tables import (
    CELL_WRITES,
    FORECAST_REQUESTS,
    FORECAST_WRITES,
    SAVED_MODELS,
    SENSOR_MESSAGES,
)
from flowcast.streaming import archive, forecasting, ingest, monitoring
from flowcast.streaming.feed import StreamSource
from flowcast.streaming.online_learning import stream_online_learning
from tests import brute_force, made_up
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    records,
    to_sorted_tuples,
)
from tests.made_up import MINUTE, add_file, at, message, payload

pytestmark = pytest.mark.side_by_side

OTHER_STREAM_SOURCES = {
    "stream_hourly_totals": [CELL_WRITES],
    "stream_forecast_outcomes": [CELL_WRITES, FORECAST_WRITES],
    "stream_request_forecasts": [FORECAST_REQUESTS],
}
STATEMENT_BY_JOB = {
    job: job
    for job in statements.list_sql_jobs()
    if job.startswith(("stream_", "ingest_"))
}
STATEMENT_BY_JOB["archive_topic"] = STATEMENT_BY_JOB.pop("stream_archive_restart")
ORDER_INDEPENDENT_JOBS = sorted(set(STATEMENT_BY_JOB) - {"stream_closed_minutes"})


def _delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _write_static_tables(data_dir, stream_tables=(SENSOR_MESSAGES,)):
    return made_up.write_data_dir(
        data_dir,
        **made_up.make_edge_case_tables() | {table.name: [] for table in stream_tables},
    )


def _split_messages_by_time(*cutoffs):
    messages = made_up.make_edge_case_tables()["sensor_messages"]
    bounds = [at("01 00:00"), *map(at, cutoffs), at("31 00:00")]
    return [
        [row for row in messages if start <= row[-1] < end]
        for start, end in zip(bounds, bounds[1:])
    ]


def _arrival_vectors(data_dir):
    cells = brute_force.view("arrival_cells", data_dir)
    speeds = {
        (cell["monitor_id"], cell["cell_minute"]): cell["speed"] for cell in cells
    }
    neighbours = {
        target["target_id"]: target["neighbours"]
        for target in brute_force.view("usable_targets", data_dir)
    }
    classes = {
        key: min(max(int(speed // 10), 0), 10)
        for key, speed in speeds.items()
        if key[0] in neighbours
    }
    return classes, lambda t, now: [
        speeds.get((m, now - lag * MINUTE), 60)
        for lag in (2, 1, 0)
        for m in neighbours[t]
    ]


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_batches_match_sql_after_crash_recovery(spark, tmp_path, job):
    tables = made_up.make_edge_case_tables()
    stream_tables = OTHER_STREAM_SOURCES.get(job, [SENSOR_MESSAGES])
    data_dir = _write_static_tables(tmp_path / job, stream_tables)
    output_dir = tmp_path / f"{job}_out"
    for parts in ((0, 1), (2,)):
        for part in parts:
            for table in stream_tables:
                add_file(data_dir, table, tables[table.name][part::3])
        result = discover_jobs()[job](
            spark, data_dir, output_dir, StreamSource(files_per_batch=1)
        )
        _delete_last_commit(output_dir)
    assert_matches_sql(result, STATEMENT_BY_JOB[job], data_dir)


def test_late_message_corrects_alerts_older_than_snapshot(
    spark, folder_with, output_dir
):
    data_dir = folder_with()
    for offset, (speed, arrival) in enumerate(
        [(5, "15 10:00"), (6, "15 14:00"), (90, "15 11:00"), (80, "15 14:05")]
    ):
        add_file(
            data_dir,
            SENSOR_MESSAGES,
            [message(offset, payload("0001", speed), at(arrival))],
        )
        alerts = monitoring.stream_congestion_alerts(spark, data_dir, output_dir)
    assert [row[2:] for row in to_sorted_tuples(alerts)] == [
        ("congested", 5, None),
        ("clear", 90, 60),
        ("congested", 6, 180),
        ("clear", 80, 5),
    ]


def test_closed_window_is_written_once_and_excludes_late_messages(
    spark, folder_with, output_dir
):
    data_dir = folder_with()
    for arrivals in (["00:00:10", "00:01:20"], ["00:00:20", "00:01:30", "00:05:00"]):
        add_file(
            data_dir,
            SENSOR_MESSAGES,
            [message(0, payload("a", 50), at(f"16 {arrival}")) for arrival in arrivals],
        )
        cells = ingest.stream_closed_minutes(spark, data_dir, output_dir)
    assert to_sorted_tuples(cells) == [
        ("a", at("16 00:01"), 50, 1),
        ("a", at("16 00:02"), 100, 2),
    ]
    assert to_sorted_tuples(
        ingest.LATE_MESSAGES.open(spark, output_dir).read().select("logged_at")
    ) == [(at("16 00:00:20"),)]


@pytest.mark.parametrize("files", [1, 3])
def test_archive_restart_copies_only_single_file_input_and_is_idempotent(
    spark, tmp_path, output_dir, files
):
    for part in range(files):
        add_file(
            tmp_path,
            SENSOR_MESSAGES,
            made_up.make_edge_case_tables()["sensor_messages"][part::files],
        )
    for _ in range(2):
        report = archive.stream_archive_restart(spark, tmp_path, output_dir)
        assert_matches_sql(report, "stream_archive_restart", tmp_path)
    assert Path(output_dir, "topic").exists() == (files == 1)
    assert len(list(Path(output_dir, "checkpoint", "commits").glob("[0-9]*"))) == 2


def test_bounded_run_starts_from_earliest_offsets():
    assert [
        StreamSource(follow=follow).first_offsets() for follow in (False, True)
    ] == ["earliest", "latest"]


def test_cell_keys_use_configured_time_zone(spark, folder_with):
    data_dir = folder_with(
        sensor_messages=[message(1, payload("0001", 50), at("15 21:59:30"))]
    )
    cells = ingest.ingest_minute_cells(
        spark, data_dir, feed=StreamSource(zone="Europe/Berlin")
    )
    assert to_sorted_tuples(cells) == [("20240516_0001", "0000", "50_1")]


def test_follow_mode_processes_new_files_until_stopped(spark, folder_with, output_dir):
    session = spark.newSession()
    data_dir = folder_with()
    source = StreamSource(follow=True, batch_seconds=1)
    future = ThreadPoolExecutor(1).submit(
        ingest.ingest_minute_cells, session, data_dir, output_dir, source
    )
    try:
        for car_count in (1, 2):
            add_file(
                data_dir,
                SENSOR_MESSAGES,
                [message(car_count, payload("0001", 50), at("15 23:59:30"))],
            )
            deadline = time.monotonic() + 120
            while to_sorted_tuples(
                CELL_STORE.open(spark, output_dir).read().select("car_count")
            ) != [(car_count,)]:
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.5)
        session.streams.active[0].processAllAvailable()
    finally:
        for query in session.streams.active:
            query.stop()
    assert to_sorted_tuples(future.result(timeout=60)) == [
        ("20240516_0001", "0000", "100_2")
    ]


def test_every_message_is_aggregated_or_routed_to_side_output(
    spark, awkward_dir, tmp_path
):
    ingest.ingest_minute_cells(spark, awkward_dir, tmp_path / "ingest")
    quarantine = ingest.QUARANTINE.open(spark, tmp_path / "ingest").read()
    exploded = quarantine.selectExpr(
        "partition_no", "offset_no", "payload", "reason", "explode(sequence(1, copies))"
    )
    assert_matches_sql(exploded.drop("col"), "quarantine_messages", awkward_dir)

    on_time_count = sum(
        row["car_count"]
        for row in records(ingest.stream_late_messages(spark, awkward_dir, tmp_path))
    )
    rejected = records(ingest.UNTIMELY_MESSAGES.open(spark, tmp_path).read())
    assert {row["reason"] for row in rejected} == {"late", "early", "no_clock"}
    assert on_time_count + sum(row["copies"] for row in rejected) == len(
        brute_force.view("readings", awkward_dir)
    )


def test_end_to_end_pipeline_uses_newly_trained_models_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    result = forecasting.messages_to_forecasts(spark, awkward_dir, output_dir)
    (classes, get_features), now, rows, gain_over_baseline = (
        _arrival_vectors(awkward_dir),
        at("16 01:30"),
        records(result),
        0,
    )
    assert len(rows) == len(brute_force.view("usable_targets", awkward_dir))
    for row in rows:
        target = row["target_id"]
        minutes = [
            minute
            for minute in made_up.minutes("16 00:03", "16 01:30")
            if (target, minute) in classes
        ]
        examples = [
            {
                "label": classes[target, minute],
                "features": get_features(target, minute - MINUTE),
            }
            for minute in minutes
        ]
        assert (row["examples"], row["actual_class"]) == (
            len(examples),
            classes.get((target, now + MINUTE)),
        )
        if row["weights"] is None:
            assert (row["forecast_class"], row["status"]) == (None, "no_model")
        else:
            assert row["forecast_class"] == brute_force.forecast(
                row["weights"], get_features(target, now)
            )
            gain_over_baseline += brute_force.correct(
                row["weights"], examples
            ) - brute_force.majority_label_count(examples)
    assert gain_over_baseline > 0
    assert FORECAST_STORE.open(spark, output_dir).read().count() == sum(
        row["weights"] is not None for row in rows
    )

    files_before = list_data_files(output_dir)
    assert_same_rows(
        forecasting.messages_to_forecasts(spark, awkward_dir, output_dir), result
    )
    assert list_data_files(output_dir) == files_before


def test_each_forecast_uses_point_in_time_model(spark, tmp_path, output_dir):
    data_dir = _write_static_tables(tmp_path / "data")
    for batch in _split_messages_by_time("16 00:59:20"):
        add_file(data_dir, SENSOR_MESSAGES, batch)
        rows = records(forecasting.stream_model_refresh(spark, data_dir, output_dir))

    inputs, (_, get_features) = Inputs(
        spark, data_dir, models_dir=output_dir
    ), _arrival_vectors(data_dir)
    entries = brute_force.group_rows(
        records(inputs.registry().orderBy("publish_id")), "target_id"
    )
    weights = {
        model["model_path"]: model["weights"]
        for model in records(inputs.saved_models())
    }
    for row in rows:
        target, now = row["target_id"], row["forecast_minute"] - MINUTE
        published_paths = [
            entry["model_path"]
            for entry in entries[target]
            if entry["published_at"] <= now
        ]
        assert row["model_path"] == published_paths[-1]
        assert row["forecast_class"] == brute_force.forecast(
            weights[row["model_path"]], get_features(target, now)
        )
    used_paths = {row["model_path"] for row in rows if row["target_id"] == "0004"}
    assert used_paths >= {"models/d", "models/0004_20240516010000"}


def test_retraining_scheduled_during_data_gap_is_not_skipped(spark, tmp_path):
    before, _, after = _split_messages_by_time("16 01:00", "16 01:03")
    outcomes = []
    scenarios = {
        "one batch": [[before + after]],
        "two batches": [[before, after]],
        "restart": [[before], [after]],
    }
    for name, runs in scenarios.items():
        data_dir = _write_static_tables(tmp_path / name)
        for batches in runs:
            for batch in batches:
                add_file(data_dir, SENSOR_MESSAGES, batch)
                time.sleep(0.01)
            result = forecasting.stream_model_refresh(
                spark, data_dir, f"{data_dir}/out", StreamSource(files_per_batch=1)
            )
        outcomes.append(
            (
                to_sorted_tuples(result),
                to_sorted_tuples(SAVED_MODELS.read(spark, f"{data_dir}/out")),
            )
        )
    assert outcomes[0] == outcomes[1] == outcomes[2]
    assert "models/0004_20240516010000" in {row[2] for row in outcomes[0][0]}


def test_online_models_beat_majority_class_baseline(spark, sample_dir, output_dir):
    rows = records(
        stream_online_learning(spark, sample_dir, output_dir).orderBy("forecast_minute")
    )
    classes, _ = _arrival_vectors(sample_dir)
    assert {
        (row["target_id"], row["forecast_minute"]): row["actual_class"] for row in rows
    } == classes

    by_target = brute_force.group_rows(rows, "target_id")
    model_correct = 0
    baseline_correct = 0
    for history in by_target.values():
        assert [row["examples_learned"] for row in history] == list(range(len(history)))
        assert history[0]["actual_probability"] == pytest.approx(1 / 11)
        for n, row in enumerate(history[30:], start=30):
            model_correct += row["forecast_class"] == row["actual_class"]
            baseline_correct += (
                np.bincount([r["actual_class"] for r in history[:n]]).argmax()
                == row["actual_class"]
            )
    assert model_correct > baseline_correct
    assert SAVED_MODELS.read(spark, output_dir).count() == len(by_target)


def test_online_learning_resumes_after_restart(
    spark, awkward_dir, tmp_path, output_dir
):
    data_dir = _write_static_tables(tmp_path / "data")
    for batch in _split_messages_by_time("16 01:00:20"):
        add_file(data_dir, SENSOR_MESSAGES, batch)
        resumed = stream_online_learning(spark, data_dir, output_dir)
    assert_same_rows(resumed, stream_online_learning(spark, awkward_dir))


def test_online_learning_handles_interleaved_and_late_files_across_crashes(
    spark, awkward_dir, tmp_path, output_dir
):
    data_dir, (early, middle, late) = _write_static_tables(
        tmp_path / "data"
    ), _split_messages_by_time("16 00:55", "16 01:20")
    for batch in (
        early[::2],
        middle[::2],
        early[1::2] + late[::2],
        late[1::2],
        middle[1::2],
    ):
        add_file(data_dir, SENSOR_MESSAGES, batch)
        result = stream_online_learning(spark, data_dir, output_dir)
        _delete_last_commit(output_dir)
    assert_same_rows(result, stream_online_learning(spark, awkward_dir))
