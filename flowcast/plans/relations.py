"""Jobs that validate, derive and analyse each target's list of neighbouring monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from flowcast.functions.text import MONITOR_DIGITS, zero_pad
from flowcast.inputs import Inputs
from flowcast.operators.components import connected_components
from flowcast.operators.joins import lookup_join
from flowcast.operators.joins import lookup_join
from flowcast.operators.relations import explode_neighbours, self_position, verdict
from flowcast.settings import HISTORY_LENGTH, NUM_NEIGHBOURS
from flowcast.sources.folders import materialize, resolve_output_dir, write_table
from flowcast.sources.tables import MONITOR_RELATIONS

# A numeric id of at most 18 digits, zero-padded to four digits with no extra leading zeros.
_NUMERIC_ID_PATTERN = r"\A(?:[0-9]{4}|[1-9][0-9]{4,17})\z"


def validate_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each target's neighbour list before training, and count the listed monitors that never reported."""
    relations = MONITOR_RELATIONS.read(spark, data_dir)
    reporting_ids = materialize(
        Inputs(spark, data_dir).reported_minutes().select("monitor_id").distinct()
    )
    non_reporting_counts = (
        lookup_join(
            explode_neighbours(relations).dropna(),
            reporting_ids,
            ["monitor_id"],
            "target_id",
            "left_anti",
        )
        .groupBy("target_id")
        .agg(count_distinct("monitor_id").alias("silent"))
    )
    return relations.join(non_reporting_counts, "target_id", "left").select(
        "target_id",
        verdict().alias("verdict"),
        self_position().alias("self_pos"),
        zeroifnull("silent").alias("silent_neighbours"),
    )


def derive_relations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a target for every monitor with a numeric id whose two neighbours on each side also report.

    Writes the neighbour lists to ``monitor_relations`` and returns one row per entry. Each monitor is exploded
    into the five candidate targets that would list it, so a target is complete when its row count is five.
    """
    radius = NUM_NEIGHBOURS // 2
    monitors = (
        Inputs(spark, data_dir).reported_minutes().select("monitor_id").distinct()
    )
    numeric_ids = monitors.filter(col("monitor_id").rlike(_NUMERIC_ID_PATTERN)).select(
        col("monitor_id").try_cast("bigint")
    )
    candidate_targets = sequence(col("monitor_id") - radius, col("monitor_id") + radius)
    centre = col("centre")
    relations = (
        numeric_ids.select(explode(candidate_targets).alias("centre"))
        .groupBy(centre)
        .count()
        .filter(col("count") == NUM_NEIGHBOURS)
        .select(
            zero_pad(centre, MONITOR_DIGITS).alias("target_id"),
            array(
                *[
                    zero_pad(centre + n, MONITOR_DIGITS)
                    for n in range(-radius, radius + 1)
                ]
            ).alias("neighbours"),
        )
    )
    return explode_neighbours(
        write_table(
            relations, MONITOR_RELATIONS.path(resolve_output_dir(spark, output_dir))
        )
    )


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each target's speed with each listed monitor's speed at lags of one, two and three minutes.

    Only observed cells are paired. The correlation is null when either series is constant.
    """
    inputs = Inputs(spark, data_dir)
    has_variance = (F.min("earlier") < F.max("earlier")) & (
        F.min("label_speed") < F.max("label_speed")
    )
    pearson = try_divide(
        covar_pop("earlier", "label_speed"),
        stddev_pop("earlier") * stddev_pop("label_speed"),
    )
    correlations = (
        inputs.examples()
        .select(
            "target_id", "label_speed", posexplode("observed").alias("slot", "earlier")
        )
        .filter(col("earlier").isNotNull())
        .groupBy("target_id", "slot")
        .agg(
            count("*").alias("pairs"), when(has_variance, pearson).alias("correlation")
        )
    )
    return (
        explode_neighbours(inputs.targets())
        .withColumn("lag_minutes", explode(sequence(lit(1), lit(HISTORY_LENGTH))))
        .withColumn(
            "slot", (HISTORY_LENGTH - col("lag_minutes")) * NUM_NEIGHBOURS + col("pos")
        )
        .join(correlations, ["target_id", "slot"], "left")
        .select(
            "target_id",
            "pos",
            "lag_minutes",
            "monitor_id",
            zeroifnull("pairs").alias("pairs"),
            "correlation",
        )
    )


def monitor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group monitors into networks: connected components of the neighbour graph, identified by their lowest id.

    Each network can be trained and served independently.
    """
    relations = MONITOR_RELATIONS.read(spark, data_dir)
    adjacent_ids = array_append(coalesce("neighbours", array()), col("target_id"))
    edges = relations.select(
        col("target_id").alias("a"), explode(adjacent_ids).alias("b")
    ).dropna()
    members = connected_components(edges).withColumnRenamed("node", "monitor_id")
    networks = (
        members.join(relations, col("monitor_id") == col("target_id"), "left")
        .groupBy("component")
        .agg(
            F.min("monitor_id").alias("network_id"),
            count("*").alias("monitors"),
            count("target_id").alias("targets"),
        )
    )
    return lookup_join(members, networks, ["component"], "monitor_id").drop("component")
