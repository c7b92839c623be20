"""Cluster rows using the edges between their representative nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from flowcast.operators.components import connected_components
from flowcast.operators.joins import skew_join_by_count, lookup_join
from flowcast.sources.folders import Materializer


def with_cluster_representative(
    members_df: DataFrame,
    edges_df: DataFrame,
    order_column: str,
    checkpoint: Materializer,
) -> DataFrame:
    """Add a ``leader`` column holding the minimum of ``order_column`` in each row's cluster.

    Rows belong to the same cluster if they share a ``node`` or their nodes are connected by ``a``-``b`` edges.
    Both joins that a large cluster could skew are salted.
    """
    nodes_df = members_df.groupBy("node").agg(
        F.min(order_column).alias("leader"), count("*").alias("members")
    )
    clustered_nodes_df = checkpoint(
        nodes_df.join(connected_components(edges_df), "node", "left")
        .filter(col("component").isNotNull() | (col("members") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    representatives_df = clustered_nodes_df.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    node_representatives_df = lookup_join(
        clustered_nodes_df.drop("leader"), representatives_df, ["component"], "node"
    ).drop("component")
    joined_df = skew_join_by_count(
        members_df,
        checkpoint(node_representatives_df),
        "node",
        "members",
        order_column,
        "left",
    )
    return joined_df.withColumn("leader", coalesce("leader", order_column)).drop(
        "members"
    )
