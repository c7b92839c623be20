"""Tests for the command-line interface."""

import pytest

from flowcast import cli
from flowcast.streaming.feed import StreamSource
from tests.comparison import to_sorted_tuples
from tests.made_up import at, message, payload


def _parse_arguments(command):
    options = cli.build_parser().parse_args(command.split())
    return cli.build_arguments(cli.discover_jobs()[options.job], options)


def test_parses_options_into_typed_arguments():
    args = _parse_arguments(
        "tune_lookback_default --data-dir in --run-time 2024-05-14T08:00 --lookbacks 20 40"
    )
    assert (args["data_dir"], args["run_time"], args["lookbacks"]) == (
        "in",
        at("14 08:00"),
        [20, 40],
    )
    assert (args["output_dir"], args["default_speeds"]) == (None, (40, 60))


def test_time_is_optional_for_jobs_that_default_to_now():
    assert _parse_arguments("train_target_models --data-dir in")["run_time"] is None
    args = _parse_arguments(
        "forecast_all_targets --data-dir in --request-time 2024-05-14T08:00"
    )
    assert args["request_time"] == at("14 08:00")
    assert "now" not in _parse_arguments(
        "train_and_forecast --data-dir in --zone Europe/Berlin"
    )


def test_builds_stream_source_from_options():
    args = _parse_arguments(
        "ingest_minute_cells --data-dir in --follow --kafka localhost:9092/speeds"
    )
    assert args["feed"] == StreamSource(
        follow=True, batch_seconds=5, kafka="localhost:9092/speeds"
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job in help_text for job in cli.discover_jobs())


def test_result_option_writes_parquet_table(spark, folder_with, output_dir):
    data_dir = folder_with(
        sensor_messages=[message(1, payload("0001", 50), at("15 23:59:30"))]
    )
    command = f"recount_window_cells --data-dir {data_dir} --window-seconds 3600 --result {output_dir}"
    cli.run(spark, cli.build_parser().parse_args(command.split()))
    assert to_sorted_tuples(spark.read.parquet(output_dir)) == [
        ("0001", at("15 23:00"), at("16 00:00"), 50, 1, 50.0, "clear")
    ]
