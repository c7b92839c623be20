"""Streaming jobs over the store's change logs, where later writes supersede earlier ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from flowcast.functions import clock
from flowcast.functions.speed import cell_speed, parse_class, speed_class
from flowcast.operators.cells import (
    CELL_KEYS,
    latest_write_aggs,
    sums,
    well_formed_writes,
)
from flowcast.operators.forecasts import with_request_minute
from flowcast.sources.folders import cached, resolve_output_dir
from flowcast.sources.keyed_table import TableSpec
from flowcast.sources.stores import CELL_STORE
from flowcast.sources.tables import CELL_WRITES, FORECAST_WRITES
from flowcast.streaming.feed import REPLAY, MicroBatch, StreamSource

CURRENT_CELLS = TableSpec(
    "current_cells",
    keys=CELL_STORE.keys,
    values=f"{CELL_STORE.values}, write_id bigint, first_write_id bigint",
    time="cell_minute",
)
HOURLY_TOTALS = TableSpec(
    "hourly_totals",
    keys="monitor_id string, hour_start timestamp",
    values="cells bigint, speed_sum bigint, car_count bigint, rewritten_cells bigint",
    time="hour_start",
)
# Each forecast is keyed by the cell it will be evaluated against.
OUTCOMES = TableSpec(
    "outcomes",
    keys=f"{CELL_STORE.keys}, request_time string",
    values="forecast_class int, forecast_write_id bigint, actual_class int, actual_write_id bigint",
    time="cell_minute",
)


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
) -> DataFrame:
    """Incrementally update ``current_cells`` and ``hourly_totals`` from the stream of cell writes.

    The delta between each written cell's new and old value is added to its hourly total. This retracts an
    overwritten value without reading the other cells in that hour.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cells_table = CURRENT_CELLS.open(spark, output_path)
    hourly_table = HOURLY_TOTALS.open(spark, output_path)
    hour_start = clock.period_start("cell_minute", clock.HOUR).alias("hour_start")
    delta_aggs = [
        expr("count_if(old_write_id IS NULL) AS cells"),
        expr("sum(speed_sum - zeroifnull(old_speed_sum)) AS speed_sum"),
        expr("sum(car_count - zeroifnull(old_car_count)) AS car_count"),
        expr(
            "count_if(write_id > first_write_id) - count_if(old_write_id > old_first_write_id) AS rewritten_cells"
        ),
    ]

    def process_batch(writes: DataFrame, batch: MicroBatch) -> None:
        with cells_table.folded(
            _get_latest_cell_writes(writes), _cell_history_aggs(), batch.stamp
        ) as merged_cells:
            hourly_table.fold(
                merged_cells.groupBy("monitor_id", hour_start).agg(*delta_aggs),
                sums(*hourly_table.values),
                batch.stamp,
            )

    feed.for_each_batch(
        feed.table(spark, data_dir, CELL_WRITES), output_path, process_batch
    )
    return hourly_table.read()


def stream_forecast_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
) -> DataFrame:
    """Join the stream of stored forecasts to the stream of cells to compare forecasts with actuals.

    Either side can be overwritten at any time, and a stream-stream join cannot retract its output. Instead,
    ``outcomes`` stores the latest write from each side per forecast, and a row is matched while both classes are
    non-null. New forecasts look up their cell in ``current_cells``; new cells look up their stored forecasts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cells_table = CURRENT_CELLS.open(spark, output_path)
    outcomes_table = OUTCOMES.open(spark, output_path)
    outcome_aggs = [*_latest_class_aggs("forecast"), *_latest_class_aggs("actual")]
    actual_cols = speed_class(cell_speed()).alias("actual_class"), col(
        "write_id"
    ).alias("actual_write_id")

    def process_batch(writes: DataFrame, batch: MicroBatch) -> None:
        with (
            cached(
                _get_latest_forecast_writes(writes.filter("is_forecast"))
            ) as new_forecasts,
            cached(
                _get_latest_cell_writes(writes.filter("NOT is_forecast"))
            ) as new_cells,
        ):
            stored_forecasts = outcomes_table.matching(new_cells, CELL_KEYS).select(
                *new_forecasts.columns
            )
            actuals = new_cells.unionByName(
                cells_table.matching(new_forecasts, CELL_KEYS)
            ).select(*CELL_KEYS, *actual_cols)
            joined = new_forecasts.union(stored_forecasts).join(
                actuals, CELL_KEYS, "left"
            )
            outcomes_table.fold(
                joined.groupBy(*outcomes_table.keys).agg(*outcome_aggs),
                outcome_aggs,
                batch.stamp,
            )
            cells_table.fold(new_cells, _cell_history_aggs(), batch.stamp)

    forecast_log = feed.table(spark, data_dir, FORECAST_WRITES).withColumn(
        "is_forecast", lit(True)
    )
    cell_log = feed.table(spark, data_dir, CELL_WRITES).withColumn(
        "is_forecast", lit(False)
    )
    feed.for_each_batch(
        forecast_log.unionByName(cell_log, allowMissingColumns=True),
        output_path,
        process_batch,
    )
    matches = (
        outcomes_table.read()
        .dropna()
        .withColumn("hit", col("forecast_class") == col("actual_class"))
    )
    return matches.selectExpr(
        "request_time",
        "monitor_id AS target_id",
        "forecast_class",
        "actual_class",
        "hit",
    )


def _cell_history_aggs() -> list[Column]:
    return [*latest_write_aggs(), F.min("first_write_id").alias("first_write_id")]


def _get_latest_cell_writes(writes: DataFrame) -> DataFrame:
    unpacked = well_formed_writes(writes).withColumn("first_write_id", col("write_id"))
    return unpacked.groupBy(*CELL_KEYS).agg(*_cell_history_aggs())


def _latest_class_aggs(prefix: str) -> list[Column]:
    class_col = f"{prefix}_class"
    write_id_col = f"{prefix}_write_id"
    return [
        max_by(class_col, write_id_col).alias(class_col),
        F.max(write_id_col).alias(write_id_col),
    ]


def _get_latest_forecast_writes(writes: DataFrame) -> DataFrame:
    outcome_cols = {
        "monitor_id": col("target_id"),
        "cell_minute": clock.add_minutes("minute", 1),
        "forecast_class": parse_class(col("class_text")),
        "forecast_write_id": col("write_id"),
    }
    timestamped_writes = with_request_minute(writes).filter(col("minute").isNotNull())
    return (
        timestamped_writes.withColumns(outcome_cols)
        .groupBy(*CELL_KEYS, "request_time")
        .agg(*_latest_class_aggs("forecast"))
    )
