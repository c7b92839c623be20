"""Find near-duplicate vectors with spherical-cap filters: list-decode, join on filter id, then verify.

Enumerating individual pairs would be quadratic within a group of duplicates. Instead, each vector is assigned
to its largest filter bucket, where vectors near the centroid form one ball and the rest form another. Two balls
are a candidate pair if any of their members share a filter. The triangle inequality then accepts or prunes
whole pairs of balls, regardless of their size, and only the unresolved pairs are verified in bounded-size tiles.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from flowcast.functions.binding import with_column_no_pushdown
from flowcast.llm import batches
from flowcast.llm.cap_filters import ProductCode, build_product_code, l2_normalise
from flowcast.llm.classes import with_cluster_representative
from flowcast.operators.components import merge_roots
from flowcast.operators.joins import skew_join_by_count
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.sources.folders import Materializer, materialize, scratch_tables

register_pickle_by_value(__name__)

THRESHOLD = 0.9
RECALL = 0.995
TILE_ROWS = 512

# Safety margin for angular bounds, in radians. Pairs closer to the threshold are compared exactly.
_MARGIN = 1e-6
_MAX_NORM = 1e150
_SMALL_BUCKET_SIZE = 8
_VECTORS_PER_BATCH = 2048


def find_embedding_duplicates(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Rows match only if their double-precision cosine similarity is at least ``threshold``; ``n_links`` counts
    a row's matches. A pair exactly at the threshold is found with probability ``recall``, more similar pairs
    with higher probability, and exact duplicates always.

    A vector matches nothing if it is null, empty or zero, has a null or non-finite component, or cannot be squared
    in double precision. Vectors of different lengths never match. Duplicate rows match each other. ``kept`` is
    true if the row's id equals its ``component_id``, and is always false for a null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    valid_vector = when(
        _norm(vector_column).between(1 / _MAX_NORM, _MAX_NORM), col(vector_column)
    )
    max_angle = math.acos(threshold)
    with scratch_tables(rows.sparkSession) as checkpoint:
        input_df = rows.select(col(id_column).alias("id"), valid_vector.alias("vector"))
        vectors_df = checkpoint(
            input_df.withColumn("row", monotonically_increasing_id())
        )
        members_df, balls_df = _build_balls(
            vectors_df,
            checkpoint(_assign_filters(vectors_df, threshold, recall)),
            max_angle,
            checkpoint,
        )
        pairs_df = checkpoint(
            _find_candidate_ball_pairs(members_df, balls_df, max_angle)
        )
        verified_df = checkpoint(
            _verify_candidates(
                members_df, pairs_df.filter("NOT settled"), threshold, tile_rows
            )
        )

        accepted_pairs_df = pairs_df.filter("settled")
        bidirectional_df = accepted_pairs_df.selectExpr(
            "stack(2, a, b_size - int(a = b), b, a_size * int(a != b)) AS (ball, links)"
        )
        ball_match_counts_df = bidirectional_df.groupBy("ball").agg(
            F.sum("links").alias("ball_links")
        )
        row_match_counts_df = verified_df.groupBy("row").agg(
            F.sum("links").alias("row_links")
        )
        ball_stats_df = balls_df.select("ball", "size").join(
            ball_match_counts_df, "ball"
        )
        member_stats_df = skew_join_by_count(
            members_df.select("row", "ball", "node"),
            ball_stats_df,
            "ball",
            "size",
            "row",
            "left",
        )
        nodes_df = checkpoint(
            vectors_df.join(member_stats_df, "row", "left")
            .join(row_match_counts_df, "row", "left")
            .select(
                "id",
                coalesce("node", _singleton_node_id()).alias("node"),
                (zeroifnull("ball_links") + zeroifnull("row_links")).alias("n_links"),
            )
        )
        edges_df = (
            accepted_pairs_df.select("a", "b")
            .union(verified_df.select("root", "node"))
            .filter("a != b")
            .distinct()
        )
        clusters_df = with_cluster_representative(nodes_df, edges_df, "id", checkpoint)
        is_representative = coalesce(col("id") == col("leader"), lit(False))
        result_df = clusters_df.select(
            "id", "n_links", "leader", is_representative
        ).toDF(id_column, "n_links", "component_id", "kept")
        return materialize(result_df)


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _norm(vector_column: str) -> Column:
    return sqrt(_dot(col(vector_column), col(vector_column)))


def _angle(left_column: str, right_column: str) -> Column:
    cosine = (
        _dot(col(left_column), col(right_column))
        / _norm(left_column)
        / _norm(right_column)
    )
    return acos(greatest(lit(-1.0), least(lit(1.0), cosine)))


def _singleton_node_id() -> Column:
    """Return a negative ball or graph node id for a single row. Group ids are non-negative, so they cannot collide."""
    return -1 - col("row")


def _assign_filters(
    vectors_df: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Pair each valid ``row`` with every ``filter`` it passes. Each vector length has its own code and id range."""
    valid_df = vectors_df.filter(col("vector").isNotNull())
    codes, filter_offset = {}, 0
    for length, count in sorted(
        valid_df.groupBy(size("vector")).count().filter("count > 1").collect()
    ):
        code = build_product_code(length, count, threshold, recall)
        codes[length] = code, filter_offset
        filter_offset += code.directions()
    return valid_df.select("row", "vector").mapInArrow(
        partial(_list_decode, codes), "row long, filter long"
    )


def _build_balls(
    vectors_df: DataFrame,
    memberships_df: DataFrame,
    max_angle: float,
    checkpoint: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``ball`` and ``node`` to each vector that shares a filter, and return the members and the balls.

    A ball is ``tight`` if all its members are within half of ``max_angle`` of its centroid, so they all match.
    Chance collisions would create a ball too wide to prune, so outliers in small buckets become singleton balls.
    """
    bucket_sizes_df = checkpoint(
        memberships_df.groupBy("filter").count().filter("count > 1")
    )
    assignments_df = (
        skew_join_by_count(memberships_df, bucket_sizes_df, "filter", "count", "row")
        .groupBy("row")
        .agg(
            F.max(struct("count", "filter"))["filter"].alias("home"),
            collect_list("filter").alias("filters"),
        )
    )
    bucketed_df = checkpoint(
        vectors_df.select("row", "vector").join(assignments_df, "row")
    )
    centroid = vector_to_array(
        Summarizer.sum(array_to_vector("vector"), weightCol=1 / _norm("vector")),
        "float32",
    )
    centroids_df = checkpoint(
        bucketed_df.groupBy("home").agg(
            centroid.alias("centre"), F.count("*").alias("count")
        )
    )
    angles_df = with_column_no_pushdown(
        skew_join_by_count(bucketed_df, centroids_df, "home", "count", "row"),
        "angle",
        _angle("vector", "centre"),
    )
    is_tight = 2 * col("angle") <= max_angle - _MARGIN
    is_singleton = ~is_tight & (col("count") <= _SMALL_BUCKET_SIZE)
    ball_id = when(is_singleton, _singleton_node_id()).otherwise(
        2 * col("home") + is_tight.cast("long")
    )
    node_id = when(is_tight, ball_id).otherwise(_singleton_node_id())
    members_df = checkpoint(
        angles_df.withColumns(
            {"tight": is_tight, "ball": ball_id, "node": node_id}
        ).drop("centre", "count")
    )
    singletons_df = members_df.filter("ball < 0").selectExpr(
        "ball", "true", "1L", "0D", "vector"
    )
    groups_df = (
        members_df.filter("ball >= 0")
        .groupBy("home", "ball", "tight")
        .agg(F.count("*").alias("size"), F.max("angle").alias("radius"))
        .join(centroids_df, "home")
    )
    return members_df, checkpoint(
        groups_df.select("ball", "tight", "size", "radius", "centre").union(
            singletons_df
        )
    )


def _find_candidate_ball_pairs(
    members_df: DataFrame, balls_df: DataFrame, max_angle: float
) -> DataFrame:
    """Find ball pairs ``a <= b`` that share a filter and may match. ``settled`` means all members provably match."""
    ball_filters_df = members_df.select(
        "ball", explode("filters").alias("filter")
    ).distinct()
    pairs_df = (
        ball_filters_df.toDF("a", "filter")
        .join(ball_filters_df.toDF("b", "filter"), "filter")
        .filter("a <= b")
        .select("a", "b")
    )
    pairs_df = pairs_df.distinct()
    for side in "ab":
        side_columns = (
            col(name).alias(f"{side}_{name}")
            for name in ("tight", "size", "radius", "centre")
        )
        pairs_df = pairs_df.join(
            balls_df.select(col("ball").alias(side), *side_columns), side
        )
    centroid_angle = col("apart")
    radius_sum = col("a_radius") + col("b_radius")
    all_members_match = (
        col("a_tight")
        & col("b_tight")
        & (
            (col("a") == col("b"))
            | (centroid_angle + radius_sum <= max_angle - _MARGIN)
        )
    )
    return (
        with_column_no_pushdown(
            pairs_df.filter("a != b OR a_size > 1"),
            "apart",
            _angle("a_centre", "b_centre"),
        )
        .filter(centroid_angle - radius_sum <= max_angle + _MARGIN)
        .select("a", "b", "a_size", "b_size", all_members_match.alias("settled"))
    )


def _verify_candidates(
    members_df: DataFrame, pairs_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare the members of each ball pair in tiles, returning a match count (``links``) per tile and ``row``.

    Instead of emitting every edge, pair each row's ``node`` with the ``root`` of its component within the tile.
    """
    balls_df = pairs_df.selectExpr(
        "stack(2, a, a_size, b, b_size) AS (ball, size)"
    ).distinct()
    members_with_size_df = skew_join_by_count(
        members_df, balls_df, "ball", "size", "row"
    )
    block_id = pmod(xxhash64("row"), ceil(col("size") / tile_rows))
    blocks_df = members_with_size_df.groupBy("ball", block_id).agg(
        collect_list(struct("row", "node", "vector"))
    )
    tiles_df = pairs_df
    for side in "ab":
        block_ids = sequence(lit(0), ceil(col(f"{side}_size") / tile_rows) - 1)
        tiles_df = tiles_df.withColumn(f"{side}_block", explode(block_ids))
    tiles_df = tiles_df.filter("a != b OR a_block <= b_block")
    for side in "ab":
        tiles_df = tiles_df.join(
            blocks_df.toDF(side, f"{side}_block", f"{side}_members"),
            [side, f"{side}_block"],
        )
    compare = partial(_compare_tiles, threshold)
    return tiles_df.select("a_members", "b_members").mapInArrow(
        compare, "row long, links long, node long, root long"
    )


def _list_decode(
    codes: dict[int, tuple[ProductCode, int]], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            chunk = batch.slice(start, _VECTORS_PER_BATCH)
            lengths = np.diff(batches.get_offsets(chunk["vector"]))
            for length in codes.keys() & set(lengths.tolist()):
                code, filter_offset = codes[length]
                same_length_rows = chunk.filter(lengths == length)
                matrix = (
                    batches.flatten_lists(same_length_rows["vector"])[0]
                    .reshape(-1, length)
                    .astype(np.float64)
                )
                row_indices, filter_ids = code.decode(l2_normalise(matrix))
                yield pa.record_batch(
                    {
                        "row": same_length_rows["row"].take(row_indices),
                        "filter": filter_offset + filter_ids,
                    }
                )


def _compare_tiles(
    threshold: float, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        tile_results = [
            _compare_tile(a_block, b_block, threshold)
            for a_block, b_block in zip(*map(_iter_member_arrays, batch.columns))
        ]
        yield pa.record_batch(
            list(np.concatenate(tile_results, axis=1)),
            names=["row", "links", "node", "root"],
        )


def _iter_member_arrays(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row ids, node ids and vector matrix for each list of members."""
    members = column.values
    offsets = batches.get_offsets(column)
    rows = members.field("row").to_numpy()
    nodes = members.field("node").to_numpy()
    values, vector_offsets = batches.flatten_lists(members.field("vector"))
    for start, stop in zip(offsets, offsets[1:]):
        matrix = (
            values[vector_offsets[start] : vector_offsets[stop]]
            .reshape(stop - start, -1)
            .astype(np.float64)
        )
        yield rows[start:stop], nodes[start:stop], matrix


def _compare_tile(a_block: tuple, b_block: tuple, threshold: float) -> np.ndarray:
    (a_rows, a_nodes, a), (b_rows, b_nodes, b) = a_block, b_block
    is_match = (
        a @ b.T / np.outer(np.sqrt(np.vecdot(a, a)), np.sqrt(np.vecdot(b, b)))
        >= threshold
    )
    if a_rows.min() == b_rows.min():
        is_match &= a_rows[:, None] < b_rows
    i, j = np.nonzero(is_match)
    if not len(i):
        return np.zeros((4, 0), np.int64)
    rows = np.concatenate([a_rows, b_rows])
    nodes = np.concatenate([a_nodes, b_nodes])
    match_counts = np.concatenate([is_match.sum(1), is_match.sum(0)])
    roots = merge_roots(np.arange(len(rows)), i, len(a_rows) + j)
    return np.array([rows, match_counts, nodes, nodes[roots]])[:, match_counts > 0]
