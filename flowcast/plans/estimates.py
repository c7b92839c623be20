"""Approximate aggregations using mergeable sketches, whose size does not grow with the input row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
)

from flowcast.functions import clock
from flowcast.functions.speed import is_congested
from flowcast.inputs import Inputs
from flowcast.operators.heavy_hitters import heavy_hitters
from flowcast.sources.tables import SENSOR_MESSAGES

# 2^14 registers give distinct counts a standard error below one percent.
_SKETCH_BITS = 14


def approx_speed_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile of vehicle speeds per monitor and hour."""
    return (
        Inputs(spark, data_dir)
        .readings()
        .groupBy(
            "monitor_id",
            clock.period_start("logged_at", clock.HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("vehicles"),
            *_approx_percentiles(col("speed"), (15, 50, 85), rank_error),
        )
    )


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate message delay percentiles per topic partition, to help choose a watermark delay."""
    delay = clock.micros_between("sent_at", "logged_at")
    return (
        SENSOR_MESSAGES.read(spark, data_dir)
        .filter(col("sent_at").isNotNull())
        .groupBy("partition_no")
        .agg(
            count("*").alias("messages"),
            *_approx_percentiles(delay, (50, 95, 99), rank_error, suffix="_micros"),
            F.max(delay).alias("max_micros"),
        )
    )


def approx_active_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and congested monitors per hour and per day.

    Daily estimates are computed by merging the hourly HyperLogLog sketches.
    """
    ids_by_metric = {
        "active_monitors": col("monitor_id"),
        "congested_monitors": when(is_congested(col("speed")), col("monitor_id")),
    }
    hourly_sketches = (
        Inputs(spark, data_dir)
        .cells()
        .groupBy(clock.period_start("cell_minute", clock.HOUR).alias("hour"))
        .agg(
            count("*").alias("cells"),
            *[
                hll_sketch_agg(ids, _SKETCH_BITS).alias(name)
                for name, ids in ids_by_metric.items()
            ],
        )
    )
    return (
        hourly_sketches.select(
            "*",
            inline(
                clock.enclosing_periods("hour", {"hour": clock.HOUR, "day": clock.DAY})
            ),
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("cells").alias("cells"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ids_by_metric
            ],
        )
    )


def approx_heavy_monitors(
    spark: SparkSession, data_dir: str, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find monitors sending at least ``share`` of valid messages. Counts are accurate to ``error`` times the total."""
    heavy_monitors = heavy_hitters(
        Inputs(spark, data_dir).readings(), "monitor_id", share, error
    )
    return heavy_monitors.toDF("monitor_id", "estimated_messages", "total_messages")


def _approx_percentiles(
    value: Column, percentiles: tuple[int, ...], rank_error: float, suffix: str = ""
) -> list[Column]:
    # Spark's error bound loosens as sketches are merged, so request half the allowed error.
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], round(2 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percentile}{suffix}")
        for index, percentile in enumerate(percentiles)
    ]
