"""Targets and their ordered lists of neighbour monitors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from flowcast.functions import clock
from flowcast.operators.joins import fan_out_join, is_broadcastable
from flowcast.settings import NUM_NEIGHBOURS


def verdict() -> Column:
    """Return ``usable`` for a list of five ids that contains its target exactly once, else the failure reason."""
    return expr(f"""
        CASE WHEN neighbours IS NULL THEN 'no_list'
             WHEN size(neighbours) != {NUM_NEIGHBOURS} THEN 'wrong_size'
             WHEN exists(neighbours, id -> id IS NULL) THEN 'null_neighbour'
             WHEN NOT array_contains(neighbours, target_id) THEN 'self_missing'
             WHEN size(array_remove(neighbours, target_id)) < {NUM_NEIGHBOURS - 1} THEN 'self_repeated'
             ELSE 'usable' END""")


def self_position() -> Column:
    """Return the target's first zero-based position in its own neighbour list, or null if it is absent."""
    return expr("int(nullif(array_position(neighbours, target_id), 0)) - 1")


def usable_targets(relations: DataFrame) -> DataFrame:
    """Return ``target_id``, ``neighbours`` and ``self_pos`` for the targets that can be modelled."""
    return relations.filter(verdict() == "usable").select(
        "target_id", "neighbours", self_position().alias("self_pos")
    )


def explode_neighbours(targets: DataFrame) -> DataFrame:
    """Explode each target's neighbour list into one row per entry, with its ``pos`` and ``monitor_id``."""
    return targets.selectExpr("*", "posexplode(neighbours) AS (pos, monitor_id)").drop(
        "neighbours"
    )


def join_to_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each monitor's rows to every matching neighbour entry, adding ``pos`` and the target's columns."""
    return fan_out_join(df, explode_neighbours(targets), "monitor_id", "target_id")


def prefilter_by_monitors(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter ``df`` to the targets' monitors, or return it unfiltered if that would require a shuffle."""
    neighbours = explode_neighbours(targets)
    return (
        df.join(neighbours, "monitor_id", "left_semi")
        if is_broadcastable(neighbours)
        else df
    )


def prefilter_by_hours(df: DataFrame, required_hours: DataFrame) -> DataFrame:
    """Filter ``df``, without a shuffle, to rows whose ``cell_minute`` is in a required ``hour`` for their monitor.

    If the materialized table ``required_hours`` is too large to broadcast, filter on its distinct hours
    only, whose number is bounded by the date range.
    """
    join_keys = ["monitor_id", "hour"] if is_broadcastable(required_hours) else ["hour"]
    with_hour = df.withColumn("hour", clock.period_start("cell_minute", clock.HOUR))
    return with_hour.join(
        broadcast(required_hours.select(*join_keys).distinct()), join_keys, "left_semi"
    ).select(*df.columns)
