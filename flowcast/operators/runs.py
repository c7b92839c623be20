"""Sessionization: group each monitor's closely spaced events into sessions (runs)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from flowcast.functions import clock


def merge_spans(
    spans: DataFrame,
    gap_seconds: int,
    aggs: Sequence[Column],
    partition_key: Column | None = None,
) -> DataFrame:
    """Merge a monitor's spans (``first_at`` to ``last_at``) that overlap or are at most ``gap_seconds`` apart.

    Spans are merged only within the same ``partition_key``. ``aggs`` aggregates any additional columns.
    """
    window = Window.partitionBy("monitor_id", "_part").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_part", lit(0) if partition_key is None else partition_key)
        .withColumn(
            "_opens",
            clock.micros_between(prev_max_end, "first_at")
            > gap_seconds * clock.MICROS_PER_SECOND,
        )
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy("monitor_id", "_part", "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggs
        )
        .drop("_part", "_run")
    )


def sessionize_by_day(
    spans: DataFrame, gap_seconds: int, aggs: Sequence[Column]
) -> DataFrame:
    """Build sessions split at midnight, partitioning by monitor and day. Input spans must not cross midnight."""
    return merge_spans(
        spans, gap_seconds, aggs, clock.period_start("first_at", clock.DAY)
    )


def sessionize(spans: DataFrame, gap_seconds: int, aggs: Sequence[Column]) -> DataFrame:
    """Build sessions that may cover multiple days. Input spans must not cross midnight.

    Only daily sessions near midnight, at most two per monitor and day, share a partition in the final merge.
    """
    day = clock.period_start("first_at", clock.DAY)
    is_interior = (clock.add_seconds("first_at", -gap_seconds) >= day) & (
        clock.add_seconds("last_at", gap_seconds) < clock.add_seconds(day, clock.DAY)
    )
    daily_sessions = sessionize_by_day(spans, gap_seconds, aggs)
    return merge_spans(
        daily_sessions, gap_seconds, aggs, when(is_interior, col("first_at"))
    )
