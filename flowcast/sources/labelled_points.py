"""Training examples as text, one labelled point like ``(4.0,[52.0,60.0,...])`` per line, partitioned by target.

IDs can be too long or otherwise invalid as directory names, so partitions are named ``target=<SHA-256 of the ID>``.
The lookup table ``<path>_targets`` maps each ``target`` back to its ``target_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    sha2,
    size,
    split,
    translate,
)

from flowcast.sources.folders import repartition_evenly


def format_labelled_point() -> Column:
    """Format an example as a line of text. Every double round-trips exactly."""
    features = array_join(col("features").cast("array<string>"), ",")
    return concat(
        lit("("),
        col("label").cast("double").cast("string"),
        lit(",["),
        features,
        lit("])"),
    )


def write_labelled_points(lines: DataFrame, path: str) -> None:
    """Write rows of ``target_id`` and ``line`` as text partitioned by target, along with the lookup table."""
    hashed_df = lines.withColumn("target", sha2("target_id", 256))
    hashed_df.select("target", "target_id").distinct().write.parquet(f"{path}_targets")
    repartition_evenly(hashed_df.select("target", "line"), "target").write.partitionBy(
        "target"
    ).text(path)


def read_labelled_points(spark: SparkSession, path: str) -> DataFrame:
    """Parse the labelled points under ``path`` into ``target_id``, ``label`` and ``features``."""
    numbers = split(translate("value", "()[]", ""), ",").cast("array<double>")
    lines = (
        spark.read.schema("value string, target string")
        .text(path)
        .withColumn("numbers", numbers)
    )
    targets = spark.read.schema("target string, target_id string").parquet(
        f"{path}_targets"
    )
    return lines.join(targets, "target").select(
        "target_id",
        col("numbers")[0].cast("int").alias("label"),
        F.slice("numbers", 2, size("numbers")).alias("features"),
    )
