"""Reports on historical traffic conditions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lead,
    lit,
    median,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from flowcast.functions import clock
from flowcast.functions.speed import is_congested, speed_class
from flowcast.inputs import Inputs
from flowcast.operators.cells import CELL_KEYS, sums
from flowcast.operators.components import connected_components
from flowcast.operators.features import (
    get_road_segment_values,
    pair_consecutive_values,
    build_target_blocks,
)
from flowcast.operators.joins import fan_out_join, lookup_join
from flowcast.operators.runs import sessionize_by_day, sessionize
from flowcast.settings import NUM_NEIGHBOURS
from flowcast.sources.folders import materialize


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's congestion episodes, which end at an uncongested or missing minute but not at midnight."""
    aggs = [*sums("minutes", "car_count"), F.min("lowest_speed").alias("lowest_speed")]
    episodes = sessionize(
        _get_congested_spans(Inputs(spark, data_dir)), clock.MINUTE, aggs
    )
    return episodes.withColumnsRenamed(
        {"first_at": "start_minute", "last_at": "end_minute"}
    )


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congestion across adjacent monitors and consecutive minutes into jams using connected components.

    Nodes are per-monitor congestion episodes, split at midnight, rather than individual cells. Episodes of
    adjacent monitors overlap if and only if one starts during the other, so an equi-join finds the edges.
    """
    inputs = Inputs(spark, data_dir)
    episodes = sessionize_by_day(
        _get_congested_spans(inputs), clock.MINUTE, sums("minutes", "car_count")
    )
    episodes = materialize(
        episodes.withColumn(
            "node", concat_ws("@", "monitor_id", unix_seconds("first_at"))
        )
    )

    index_pairs = [
        (pos + offset, pos + 1 - offset)
        for pos in range(NUM_NEIGHBOURS - 1)
        for offset in (0, 1)
    ]
    monitor_pairs = array(
        *[
            struct(col("neighbours")[src], col("neighbours")[dst])
            for src, dst in index_pairs
        ]
    )
    adjacency = (
        inputs.targets()
        .select(inline(monitor_pairs).alias("monitor_id", "beside"))
        .distinct()
    )
    neighbour_probes = fan_out_join(episodes, adjacency, "monitor_id", "beside").select(
        "node", "beside", "first_at"
    )
    previous_day_probes = episodes.filter(
        clock.is_period_start("first_at", clock.DAY)
    ).select("node", "monitor_id", clock.add_minutes("first_at", -1))
    episode_cells = episodes.withColumn(
        "age", explode(sequence(lit(0), col("minutes") - 1))
    ).select("node", "monitor_id", clock.add_minutes("first_at", col("age")))
    edges = (
        neighbour_probes.union(previous_day_probes)
        .toDF("a", *CELL_KEYS)
        .join(episode_cells.toDF("b", *CELL_KEYS), CELL_KEYS)
    )

    return (
        episodes.join(connected_components(edges.select("a", "b")), "node", "left")
        .groupBy(coalesce("component", "node").alias("jam"))
        .agg(
            F.min(struct("first_at", "monitor_id"))["monitor_id"].alias(
                "origin_monitor"
            ),
            F.min("first_at").alias("start_minute"),
            F.max("last_at").alias("end_minute"),
            F.sum("minutes").alias("cells"),
            count_distinct("monitor_id").alias("monitors"),
            *sums("car_count"),
        )
        .drop("jam")
    )


def monitor_outages(
    spark: SparkSession, data_dir: str, min_missed_minutes: int = 10
) -> DataFrame:
    """Find long reporting gaps for individual monitors, which the models would treat as free-flowing traffic.

    A minute only counts as missed if some monitor reported in it, so a store-wide gap is not an outage.
    Those minutes are numbered sequentially, so the count follows from the difference of two sequence numbers.
    """
    day = clock.period_start("cell_minute", clock.DAY).alias("day")
    sorted_minutes = sort_array(collect_set("cell_minute")).alias("minutes")
    monitor_days = materialize(
        Inputs(spark, data_dir)
        .reported_minutes()
        .groupBy("monitor_id", day)
        .agg(sorted_minutes)
    )

    next_seen = lead(col("minutes")[0]).over(
        Window.partitionBy("monitor_id").orderBy("day")
    )
    cross_day_pairs = monitor_days.select(
        "monitor_id", element_at("minutes", -1), next_seen
    )
    consecutive_pairs = arrays_zip("minutes", F.slice("minutes", 2, size("minutes")))
    gaps = (
        monitor_days.select(
            "monitor_id", inline(consecutive_pairs).alias("last_seen", "next_seen")
        )
        .union(cross_day_pairs)
        .filter(clock.minutes_between("last_seen", "next_seen") > min_missed_minutes)
    )
    minute_numbers = materialize(
        _assign_minute_numbers(
            monitor_days.select("day", explode("minutes").alias("minute")).distinct()
        )
    )
    # The join key can be skewed: a store-wide gap gives every monitor the same two endpoints.
    endpoints = gaps.selectExpr(
        "*", "stack(2, last_seen, -1, next_seen, 1) AS (minute, sign)"
    )
    return (
        lookup_join(endpoints, minute_numbers, ["minute"], "monitor_id")
        .groupBy(*gaps.columns)
        .agg(expr("sum(sign * number) - 1 AS missed_minutes"))
        .filter(col("missed_minutes") >= min_missed_minutes)
    )


def worst_monitors_per_hour(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most congested monitors per hour. Each task shuffles only its local top N for ranking."""
    sort_order = desc("congested_minutes"), desc("delayed_cars"), "monitor_id"
    rank_window = Window.partitionBy("hour_start").orderBy(*sort_order)
    return (
        Inputs(spark, data_dir)
        .cells()
        .filter(is_congested(col("speed")))
        .groupBy(
            clock.period_start("cell_minute", clock.HOUR).alias("hour_start"),
            "monitor_id",
        )
        .agg(
            count("*").alias("congested_minutes"),
            F.sum("car_count").alias("delayed_cars"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "hour_start", "place", "monitor_id", "congested_minutes", "delayed_cars"
        )
    )


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's typical speed and congestion rate per quarter hour of the day."""
    quarter_start = clock.format_time_of_day(
        clock.period_start("cell_minute", clock.QUARTER_HOUR)
    )
    return (
        Inputs(spark, data_dir)
        .cells()
        .groupBy("monitor_id", quarter_start.alias("quarter_start"))
        .agg(
            size(collect_set(clock.utc_date("cell_minute")))
            .cast("bigint")
            .alias("days"),
            count("*").alias("cells"),
            (F.sum("speed_sum") / F.sum("car_count")).alias("mean_speed"),
            median("speed").alias("median_speed"),
            avg(is_congested(col("speed")).cast("int")).alias("congested_share"),
        )
    )


def neighbourhood_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the road segment around each target per minute and identify its slowest monitor."""
    inputs = Inputs(spark, data_dir)
    segments = inputs.targets().withColumn("neighbours", array_distinct("neighbours"))
    cell_metrics = struct("speed", "speed_sum", "car_count")
    blocks = build_target_blocks(
        inputs.cells(needed_by=segments), segments, value=cell_metrics
    )
    cells = [col("values")[pos] for pos in range(NUM_NEIGHBOURS)]
    speed_sum, car_count = (
        sum(zeroifnull(cell[name]) for cell in cells)
        for name in ("speed_sum", "car_count")
    )
    slowest_pos = array_position("values.speed", array_min("values.speed")).cast("int")
    return get_road_segment_values(
        blocks.join(segments.drop("self_pos"), "target_id")
    ).select(
        "target_id",
        "cell_minute",
        sum(cell.isNotNull().cast("int") for cell in cells).alias("reporting"),
        sum(when(is_congested(cell["speed"]), 1).otherwise(0) for cell in cells).alias(
            "congested"
        ),
        (speed_sum / car_count).alias("mean_speed"),
        element_at("neighbours", slowest_pos).alias("slowest_monitor"),
    )


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each monitor's minute-to-minute speed class transition table, usable as a simple forecast."""
    from_class_window = Window.partitionBy("monitor_id", "from_class")
    return (
        pair_consecutive_values(
            Inputs(spark, data_dir).cells(), speed_class(col("speed"))
        )
        .groupBy(
            "monitor_id",
            col("earlier").alias("from_class"),
            col("later").alias("to_class"),
        )
        .agg(count("*").alias("transitions"))
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(from_class_window)
        )
        .withColumn(
            "likeliest",
            row_number().over(
                from_class_window.orderBy(desc("transitions"), "to_class")
            )
            == 1,
        )
    )


def _get_congested_spans(inputs: Inputs) -> DataFrame:
    """Return the congested cells as one-minute spans."""
    return (
        inputs.cells()
        .filter(is_congested(col("speed")))
        .withColumns(
            {
                "first_at": col("cell_minute"),
                "last_at": col("cell_minute"),
                "minutes": lit(1),
            }
        )
        .withColumnRenamed("speed", "lowest_speed")
    )


def _assign_minute_numbers(minutes: DataFrame) -> DataFrame:
    """Assign sequence numbers to distinct minutes. The unpartitioned window processes only one row per day."""
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = (
        minutes.groupBy("day")
        .count()
        .withColumn("before", zeroifnull(F.sum("count").over(prior_days_window)))
    )
    ranked_minutes = minutes.withColumn(
        "place", row_number().over(Window.partitionBy("day").orderBy("minute"))
    )
    return ranked_minutes.join(day_offsets, "day").selectExpr(
        "minute", "before + place AS number"
    )
