"""Approximate the most frequent values of a column using fixed-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from flowcast.sources.folders import materialize

# Per-task sketches are merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 1024
# With n counters, a sketch's count error for any value, even an omitted one, is below this factor * rows / n.
_ERROR_PER_COUNTER = 8


def heavy_hitters(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return ``value``, ``estimate`` and the exact ``total`` for values in at least ``min_share`` of the rows.

    An estimate is off by at most half of ``error`` times the total, so a value less than ``error`` below
    ``min_share`` may also be reported. Each task emits one sketch, regardless of the column's cardinality.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must be positive and below the share")
    num_counters = ceil(2 * _ERROR_PER_COUNTER / error)
    groups = df.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    top_k = expr(f"approx_top_k({column}, {num_counters}, {num_counters})")
    summaries = materialize(
        groups.agg(count("*").alias("rows"), top_k.alias("frequent"))
    )
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    return (
        summaries.select(inline("frequent").alias("value", "count"))
        .groupBy("value")
        .agg(F.sum("count").alias("estimate"), lit(total).cast("bigint").alias("total"))
        .filter(col("estimate") >= (min_share - error / 2) * total)
    )
