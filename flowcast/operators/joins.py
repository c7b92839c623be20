"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowcast.functions import clock

SALT_BUCKETS = 1024
ROWS_PER_SALT_BUCKET = 128
MAX_HOT_KEYS = 10_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the file-based size estimate is within the session's broadcast threshold. Runs no job."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return execution.optimizedPlan().stats().sizeInBytes() <= threshold


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup that has no hot keys itself, salting to spread each key over many tasks.

    Rows are assigned to salt buckets by a hash of ``salt_by``. A lookup row is replicated only to the buckets
    in which its key occurs, so rare keys cost nothing extra and hot keys need not be known in advance.
    """
    salted = df.withColumn("_lane", pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    replicated = salted.select(*on, "_lane").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_lane"], how).drop("_lane")


def skew_join_by_count(
    df: DataFrame,
    aggregates: DataFrame,
    key: str,
    count_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` back to a materialized aggregate of itself, using ``count_col`` to identify hot keys.

    Only the ``MAX_HOT_KEYS`` largest groups are broadcast and salted, so each side is shuffled once. Any
    other key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    hot_keys = (
        aggregates.filter(col(count_col) > ROWS_PER_SALT_BUCKET)
        .orderBy(desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )
    required_buckets = least(
        ceil(col(count_col) / ROWS_PER_SALT_BUCKET), lit(SALT_BUCKETS)
    )
    hot_key_buckets = broadcast(hot_keys.select(key, required_buckets.alias("_lanes")))
    num_buckets = coalesce("_lanes", lit(1))
    salted = df.join(hot_key_buckets, key, "left").withColumn(
        "_lane", pmod(xxhash64(salt_by), num_buckets)
    )
    replicated = aggregates.join(hot_key_buckets, key, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, using a salted join if the table is too large to broadcast."""
    return (
        df.join(lookup, list(on), how)
        if is_broadcastable(lookup)
        else salted_join(df, lookup, on, salt_by, how)
    )


def fan_out_join(df: DataFrame, links: DataFrame, on: str, salt_by: str) -> DataFrame:
    """Join each row to every link with its key, salting against hot keys if ``links`` is too large to broadcast."""
    return (
        df.join(links, on)
        if is_broadcastable(links)
        else salted_join(links, df, [on], salt_by)
    )


def with_max_as_of(
    df: DataFrame, events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add to each row the maximum ``value_col`` among its key's events at or before its ``time_col``.

    Rows and events are unioned and sorted instead of joined. The window is partitioned by key and day, with
    earlier days carried forward as a single event. Timestamps in ``df`` must be whole seconds.
    """
    day = clock.period_start(time_col, clock.DAY)
    max_per_second = events.groupBy(
        key, clock.period_ceiling(time_col, 1).alias(time_col)
    ).agg(F.max(value_col).alias(value_col))
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = (
        max_per_second.unionByName(df.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, day.alias(time_col))
        .agg(F.max(value_col).alias(value_col))
        .withColumn(value_col, F.max(value_col).over(prior_days_window))
    )
    running_window = (
        Window.partitionBy(key, day)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_asked", lit(True))
        .unionByName(
            max_per_second.unionByName(prior_days_max), allowMissingColumns=True
        )
        .withColumn(value_col, F.max(value_col).over(running_window))
        .filter("_asked")
        .drop("_asked")
    )
