"""Connected components for graphs of any size and diameter."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from flowcast.operators.joins import lookup_join
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.sources.folders import Materializer, materialize, scratch_tables

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges ``a``-``b``.

    Each iteration sorts the edges to co-locate nearby IDs, then contracts each connected subgraph within a
    bounded chunk to one representative node. Nodes that appear in several chunks link those chunks'
    representatives, forming the smaller graph for the next iteration. Representatives are chosen by a hash
    that is reseeded per iteration, so even a path graph with scattered IDs shrinks by a steady fraction each
    time. The edges of a high-degree node are distributed across chunks like any others.

    The component ID is an arbitrary member node. The result is materialized, and intermediate tables are deleted.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        return materialize(
            _compute_components(
                checkpoint(edges.select("a", "b")), edges_per_chunk, checkpoint, seed=0
            )
        )


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``a``-``b`` into the union-find array ``root``, which maps each node to its lowest connected node."""
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _compute_components(
    edges: DataFrame, edges_per_chunk: int, checkpoint: Materializer, seed: int
) -> DataFrame:
    num_chunks = math.ceil(edges.count() / edges_per_chunk)
    id_type = edges.schema["a"].dataType.simpleString()

    def contract(partitioned_edges: DataFrame) -> DataFrame:
        hashed = partitioned_edges.withColumns(
            {f"{column}_draw": xxhash64(lit(seed), column) for column in "ab"}
        )
        return hashed.mapInPandas(
            partial(_contract_chunks, edges_per_chunk),
            f"node {id_type}, survivor {id_type}",
        )

    if num_chunks <= 1:
        return contract(edges.coalesce(1)).withColumnRenamed("survivor", "component")
    roots = checkpoint(
        contract(
            edges.repartitionByRange(num_chunks, "a", "b").sortWithinPartitions(
                "a", "b"
            )
        )
    )
    labels = roots.groupBy("node").agg(
        min_by("survivor", xxhash64(lit(seed), "survivor")).alias("component")
    )
    cross_chunk_links = roots.join(labels, "node").where(
        col("survivor") != col("component")
    )
    next_edges = checkpoint(
        cross_chunk_links.selectExpr("component AS a", "survivor AS b").distinct()
    )
    resolved = checkpoint(
        _compute_components(next_edges, edges_per_chunk, checkpoint, seed + 1).toDF(
            "component", "final"
        )
    )
    merged = lookup_join(labels, resolved, ["component"], "node", "left")
    return merged.select("node", coalesce("final", "component").alias("component"))


def _contract_chunks(
    edges_per_chunk: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch])
        while len(buffer) >= edges_per_chunk:
            yield _contract_edges(buffer.iloc[:edges_per_chunk])
            buffer = buffer.iloc[edges_per_chunk:]
    if buffer is not None and len(buffer):
        yield _contract_edges(buffer)


def _contract_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to its representative: the connected node with the lowest hash within the chunk."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    nodes = pd.Index(
        pd.unique(
            endpoints[np.argsort(np.concatenate([edges["a_draw"], edges["b_draw"]]))]
        )
    )
    root = merge_roots(
        np.arange(len(nodes)), *nodes.get_indexer(endpoints).reshape(2, -1)
    )
    return pd.DataFrame({"node": nodes, "survivor": nodes[root]})
