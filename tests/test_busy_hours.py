"""Tests that streaming jobs distribute a high-volume hour across tasks, verified by output file row counts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from flowcast.sources.stores import CELL_STORE
from flowcast.sources.tables import SENSOR_MESSAGES
from flowcast.streaming import archive, ingest, monitoring
from tests.comparison import assert_matches_sql, assert_same_rows, to_sorted_tuples
from tests.made_up import MINUTE, add_file, at, message, payload
from tests.plans import run_with_plans

pytestmark = pytest.mark.side_by_side

NUM_MESSAGES = 6000


def _make_busy_hour_messages():
    """Build synthetic messages, each from a distinct monitor."""
    return [
        message(n, payload(f"{n:04d}", n % 120), at("16 00:00:30") + n % 30 * MINUTE)
        for n in range(NUM_MESSAGES)
    ]


def _session_without_coalescing(spark):
    """Create a session with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _session_with_small_tasks(spark):
    """Create a session in which keyed tables target 200 rows per task."""
    session = spark.newSession()
    session.conf.set("spark.flowcast.rowsPerTask", "200")
    return session


def _rows_per_file(output_dir, table):
    return [
        pq.read_metadata(path).num_rows
        for path in Path(output_dir, table).rglob("*.parquet")
    ]


def test_busy_hour_senders_are_distributed_across_tasks(spark, folder_with, output_dir):
    data_dir = folder_with(sensor_messages=_make_busy_hour_messages())
    health_df = monitoring.stream_ingest_health(
        _session_without_coalescing(spark), data_dir, output_dir
    )
    assert_matches_sql(health_df, "stream_ingest_health", data_dir)
    assert max(_rows_per_file(output_dir, "sender_minutes")) < NUM_MESSAGES / 3


def test_low_volume_hour_is_coalesced_into_one_file(spark, folder_with, output_dir):
    monitoring.stream_ingest_health(
        spark, folder_with(sensor_messages=_make_busy_hour_messages()), output_dir
    )
    assert _rows_per_file(output_dir, "sender_minutes") == [NUM_MESSAGES]


def test_busy_hour_cells_are_distributed_across_tasks(spark, folder_with, output_dir):
    data_dir = folder_with(sensor_messages=_make_busy_hour_messages())
    cells_df = ingest.stream_closed_minutes(
        _session_without_coalescing(spark), data_dir, output_dir
    )
    assert_matches_sql(cells_df, "stream_closed_minutes", data_dir)
    for table in ("cells", "closed_cells"):
        assert max(_rows_per_file(output_dir, table)) < NUM_MESSAGES / 3


def test_archive_scales_tasks_with_record_count_and_deduplicates(
    spark, folder_with, output_dir
):
    messages_df = SENSOR_MESSAGES.read(
        spark,
        folder_with(
            sensor_messages=_make_busy_hour_messages()
            + _make_busy_hour_messages()[::10]
        ),
    )
    table = archive.ARCHIVE.open(spark, output_dir)
    for batch_df in (
        messages_df.filter("offset_no < 100"),
        messages_df,
        messages_df.limit(0),
        messages_df,
    ):
        table.insert_distinct(batch_df, rows_per_task=200)
    assert_same_rows(table.versions(), messages_df.distinct().select(*table.columns))
    assert max(_rows_per_file(output_dir, "archive")) < 300


def test_closed_minutes_stream_bounds_task_size_in_every_batch(
    spark, folder_with, output_dir
):
    session = _session_with_small_tasks(spark)
    data_dir = folder_with()
    # Two synthetic batches around midnight whose cells overlap by one minute.
    for base_offset, start in ((0, "15 23:50:30"), (NUM_MESSAGES, "16 00:19:30")):
        batch = [
            message(
                base_offset + n,
                payload(f"{n // 30:04d}", n),
                at(start) + n % 30 * MINUTE,
            )
            for n in range(NUM_MESSAGES)
        ]
        add_file(data_dir, SENSOR_MESSAGES, batch)
        cells_df = ingest.stream_closed_minutes(session, data_dir, output_dir)
    assert_matches_sql(cells_df, "stream_closed_minutes", data_dir)
    for table in ("cells", "closed_cells"):
        file_row_counts = _rows_per_file(output_dir, table)
        assert max(file_row_counts) < 300 and len(file_row_counts) < 70


def test_reading_latest_versions_bounds_task_size(spark, output_dir):
    session = _session_with_small_tasks(spark)
    table = CELL_STORE.open(session, output_dir)
    for speed_expr in ("id", "id + id % 2"):
        columns = "string(id)", "timestamp_seconds(id % 90 * 60)", speed_expr, "1L"
        cells_df = session.range(NUM_MESSAGES).selectExpr(*columns).toDF(*table.columns)
        table.upsert(cells_df)
    latest_df = table.read()
    assert_same_rows(latest_df, cells_df)
    assert (
        max(
            row_count
            for _, row_count in to_sorted_tuples(
                latest_df.groupBy(spark_partition_id()).count()
            )
        )
        < 300
    )
    _, (plan,) = run_with_plans(table.read)
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
