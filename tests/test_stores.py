"""Test the outputs written by the cell, forecast and model registry jobs."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from flowcast.inputs import Inputs
from flowcast.plans import cell_store, model_audit, relations, serving
from flowcast.sources import folders
from flowcast.sources.stores import CELL_STORE, FORECAST_STORE, long_term_cells
from flowcast.sources.tables import CELL_WRITES, MODEL_REGISTRY, SENSOR_MESSAGES
from flowcast.streaming.ingest import ingest_minute_cells
from tests import brute_force, made_up
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    records,
    to_sorted_tuples,
)
from tests.made_up import add_file, at, message, payload

pytestmark = pytest.mark.side_by_side


def test_default_output_dir_is_under_session_checkpoint_dir(spark):
    assert folders.resolve_output_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_scratch_dir(cluster_session)


def test_write_table_does_not_overwrite_existing_table(spark, output_dir):
    folders.write_table(spark.range(3), output_dir)
    with pytest.raises(AnalysisException):
        folders.write_table(spark.range(5), output_dir)


def test_compaction_partitions_by_date_and_retains_malformed_writes(
    spark, awkward_dir, output_dir
):
    cells = cell_store.compact_cell_store(spark, awkward_dir, output_dir)
    day_partition = spark.read.parquet(f"{output_dir}/typed_cells/cell_date=20240516")
    assert_same_rows(
        day_partition, cells.filter("cell_date = '20240516'").drop("cell_date")
    )
    malformed_count = CELL_WRITES.read(spark, awkward_dir).count() - len(
        brute_force.view("well_formed_writes", awkward_dir)
    )
    assert (
        spark.read.parquet(f"{output_dir}/malformed_writes").count() == malformed_count
    )


def test_backfill_resumes_partial_run_and_is_idempotent(spark, awkward_dir, output_dir):
    CELL_STORE.open(spark, output_dir).insert(
        Inputs(spark, awkward_dir).cells().filter("monitor_id < '0005'")
    )
    cell_store.backfill_cell_store(spark, awkward_dir, output_dir)
    files_before = list_data_files(output_dir)
    assert_matches_sql(
        cell_store.backfill_cell_store(spark, awkward_dir, output_dir),
        "backfill_cell_store",
        awkward_dir,
    )
    assert list_data_files(output_dir) == files_before


def test_forecasts_are_stored_once_keyed_by_request_time_string(
    spark, awkward_dir, output_dir
):
    forecasts = records(
        serving.forecast_congestion(spark, awkward_dir, output_dir).dropna()
    )
    files_before = list_data_files(output_dir)
    serving.forecast_congestion(spark, awkward_dir, output_dir)
    expected = {
        (row["request_time"], row["target_id"], f"{row['forecast_class']}.0")
        for row in forecasts
    }
    assert to_sorted_tuples(
        FORECAST_STORE.open(spark, output_dir).read().drop("minute")
    ) == sorted(expected)
    assert list_data_files(output_dir) == files_before


def test_forecast_merge_is_idempotent(spark, awkward_dir, output_dir):
    serving.merge_forecast_store(spark, awkward_dir, output_dir)
    files_before = list_data_files(output_dir)
    assert_matches_sql(
        serving.merge_forecast_store(spark, awkward_dir, output_dir),
        "merge_forecast_store",
        awkward_dir,
    )
    assert list_data_files(output_dir) == files_before


def test_promotion_appends_to_registry_copy(spark, awkward_dir, output_dir):
    results = model_audit.promote_best_model(spark, awkward_dir, output_dir)
    before = MODEL_REGISTRY.read(spark, awkward_dir)
    after = MODEL_REGISTRY.read(spark, output_dir)
    assert before.exceptAll(after).isEmpty()
    assert after.count() - before.count() == results.filter("promoted").count() > 0
    current = (
        Inputs(spark, awkward_dir, models_dir=output_dir)
        .models()
        .select("target_id", "model_path")
    )
    assert set(to_sorted_tuples(results.select("target_id", "best_path"))) <= set(
        to_sorted_tuples(current)
    )


def test_only_superseded_and_orphan_models_are_listed_for_removal(
    spark, sample_dir, output_dir
):
    states = model_audit.model_retention(spark, sample_dir, output_dir).select(
        "model_path", "state"
    )
    removable = spark.read.parquet(f"{output_dir}/removable_models")
    assert_same_rows(
        removable, states.filter(~col("state").isin("current", "previous"))
    )


def test_derived_relations_load_as_usable_targets(spark, awkward_dir, output_dir):
    relations.derive_relations(spark, awkward_dir, output_dir)
    assert ("9999", ["9997", "9998", "9999", "10000", "10001"], 2) in to_sorted_tuples(
        Inputs(spark, output_dir).targets()
    )


def test_reports_can_read_ingest_output(spark, output_dir):
    add_file(
        output_dir,
        SENSOR_MESSAGES,
        [message(n, payload("0001", 30 + n), at("15 23:59:30")) for n in range(3)],
    )
    ingest_minute_cells(spark, output_dir, output_dir)
    assert to_sorted_tuples(cell_store.cell_speed_classes(spark, output_dir)) == [
        ("0001", at("16 00:00"), 31.0, 3, "congested")
    ]


def test_consolidation_keeps_latest_version_of_each_recent_cell(
    spark, awkward_dir, tmp_path
):
    cells = Inputs(spark, awkward_dir).cells()
    live_store = CELL_STORE.open(spark, tmp_path / "live")
    live_store.upsert(cells.withColumn("speed_sum", col("speed_sum") - 1))
    live_store.upsert(cells)
    files_before = list_data_files(tmp_path / "live")
    cell_store.consolidate_cells(
        spark, tmp_path, tmp_path / "kept", tmp_path / "live", since=at("16 00:00")
    )
    recent = cells.filter("cell_minute >= TIMESTAMP '2024-05-16 00:00:00Z'")
    assert_same_rows(
        Inputs(spark, awkward_dir, cells_dir=tmp_path / "kept")
        .cells()
        .drop("versions"),
        recent,
    )
    assert list_data_files(tmp_path / "live") == files_before


def test_incremental_consolidation_matches_full_run_and_rewrites_only_changed_days(
    spark, folder_with, output_dir
):
    tables = made_up.make_edge_case_tables()
    initial_dir = folder_with(
        **tables
        | {"cell_versions": [row for row in tables["cell_versions"] if row[0] < 2000]}
    )
    cell_store.consolidate_cells(spark, initial_dir, output_dir)
    table = long_term_cells(spark, output_dir)
    data_dir = folder_with(**tables)
    days_before = table.days()
    # Simulate an orphaned partition directory left by an interrupted run.
    Path(table.path, "00000002-ffffffff", "day=2024-05-14").mkdir(parents=True)
    assert_matches_sql(
        cell_store.consolidate_cells(spark, data_dir, output_dir),
        "consolidate_cells",
        data_dir,
    )
    assert {day for day, _ in table.days().items() - days_before.items()} == {
        "2024-05-15",
        "2024-05-16",
        "2024-05-20",
    }
    files_before = list_data_files(output_dir)
    cell_store.consolidate_cells(spark, data_dir, output_dir)
    assert list_data_files(output_dir) == files_before


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with folders.scratch_tables(spark) as materialise:
        (file,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file) and folders.exists(
        spark, folders.get_scratch_dir(spark)
    )


def test_missing_cell_store_raises_instead_of_assuming_free_flow(
    spark, awkward_dir, output_dir
):
    with pytest.raises(FileNotFoundError):
        serving.forecast_all_targets(spark, awkward_dir, cells_dir=output_dir)
