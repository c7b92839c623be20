"""Tables shared by several jobs."""

from pyspark.sql import SparkSession

from flowcast.sources.day_table import DatePartitionedTable
from flowcast.sources.keyed_table import TableSpec

CELL_STORE = TableSpec(
    "cells",
    keys="monitor_id string, cell_minute timestamp",
    values="speed_sum bigint, car_count bigint",
    time="cell_minute",
)

FORECAST_STORE = TableSpec(
    "forecasts",
    keys="request_time string, target_id string",
    values="minute timestamp, class_text string",
    time="minute",
)


def long_term_cells(spark: SparkSession, directory: str) -> DatePartitionedTable:
    """Return the consolidated cell table in ``directory``: one row per monitor and minute, with its version count."""
    schema = f"{CELL_STORE.keys}, {CELL_STORE.values}, versions bigint"
    return DatePartitionedTable(
        spark, f"{directory}/long_term_cells", schema, CELL_STORE.time
    )
