"""SimHash near-duplicate detection using exact search over a Gray-order hierarchical index.

Sorting fingerprints by Gray rank places similar ones next to each other. Neighbours are then merged pairwise,
level by level, into nodes that store only the bits common to all their fingerprints, as a mask and a pattern.
Deeper nodes fix more bits, tightening the lower bound on the Hamming distance between two subtrees; once it
exceeds the threshold, the pair is pruned. This follows Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

Similar fingerprints must match exactly on some bit blocks, so there is one index per value of those blocks.
Its top level is a table of bounded-size pages. Spark prunes page pairs with a join, and tasks traverse the
lower levels.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from flowcast.llm import batches
from flowcast.llm.classes import with_cluster_representative
from flowcast.llm.documents import clean_text, document_key, unique_column_name
from flowcast.operators.components import merge_roots
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.sources.folders import Materializer, materialize, scratch_tables

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PAGE_SIZE = 8192
SEED = 42

_SHINGLES_PER_BATCH = 50_000
_FINGERPRINTS_PER_BATCH = 1 << 15
_NODE_PAIRS_PER_BATCH = 1 << 16


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. For a node with a single child, ``left`` equals ``right``."""

    mask: np.ndarray
    pattern: np.ndarray
    left: np.ndarray | None = None
    right: np.ndarray | None = None


def simhash(text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's 64-bit fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lower-cased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words get fingerprint 0.
    """
    return batches.batched_udf(partial(_compute_fingerprints, shingle_words), "long")(
        clean_text(text_column).cast("binary")
    )


def gray_rank(bits: Column) -> Column:
    """Return the rank of a 64-bit value in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits


def cluster_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts share
    fingerprint 0, which is treated like any other. Duplicate rows are preserved, and ``component_id`` is null
    only if every id in the cluster is null.
    """
    return _cluster_documents(
        documents, id_column, text_column, shingle_words, max_distance
    ).select(
        col("order.key.id").alias(id_column),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("leader.key.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`, choosing one with the smallest id."""
    key_column = unique_column_name(documents, "key")
    clusters = _cluster_documents(
        documents, id_column, text_column, shingle_words, max_distance
    )
    representatives = (
        clusters.filter(col("order") == col("leader"))
        .select(col("order.key").alias(key_column))
        .distinct()
    )
    keyed = documents.withColumn(key_column, document_key(id_column, text_column))
    return (
        keyed.dropDuplicates([key_column])
        .join(representatives, key_column)
        .drop(key_column)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    materializer: Materializer,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all ``fingerprint`` values within Hamming distance ``max_distance``.

    Tasks emit spanning trees instead of all pairs, so a dense group produces no more edges than it has members.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    masks = _build_key_masks(max_distance, fingerprints.count(), page_size)
    fingerprint = col("fingerprint")
    index_keys = array(
        *(xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    entries = fingerprints.distinct().select(
        explode(index_keys).alias("index"), gray_rank(fingerprint).alias("rank")
    )
    pages = materializer(
        entries.repartitionByRange("index", "rank")
        .sortWithinPartitions("index", "rank")
        .mapInArrow(
            partial(_split_into_pages, page_size),
            "index long, page long, mask long, pattern long, bits array<long>",
        )
    )

    def select_with_prefix(prefix: str, *columns: str) -> DataFrame:
        return pages.select(
            "index",
            *(col(column).alias(f"{prefix}_{column}") for column in ("page", *columns)),
        )

    candidate_pairs = (
        select_with_prefix("a", "mask", "pattern")
        .join(select_with_prefix("b", "mask", "pattern"), "index")
        .filter(
            f"a_page < b_page AND bit_count((a_pattern ^ b_pattern) & a_mask & b_mask) <= {max_distance}"
        )
        .join(select_with_prefix("a", "bits"), ["index", "a_page"])
        .join(select_with_prefix("b", "bits"), ["index", "b_page"])
        .repartition("index", "a_page", "b_page")
    )
    within_page_searches = pages.filter(size("bits") > 1).select(
        "bits", array().cast("array<long>")
    )
    searches = candidate_pairs.select("a_bits", "b_bits").union(within_page_searches)
    return searches.mapInArrow(
        partial(_search_pages, max_distance), "a long, b long"
    ).distinct()


def _cluster_documents(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    sort_key = struct(
        col(id_column).isNull().alias("unnamed"),
        document_key(id_column, text_column).alias("key"),
    )
    with scratch_tables(documents.sparkSession) as materializer:
        members = materializer(
            documents.select(
                sort_key.alias("order"),
                simhash(text_column, shingle_words).alias("node"),
            )
        )
        edges = link_similar_fingerprints(
            members.select(col("node").alias("fingerprint")), materializer, max_distance
        )
        return materialize(
            with_cluster_representative(members, edges, "order", materializer)
        )


def _build_key_masks(
    max_distance: int, num_fingerprints: int, page_size: int
) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    By the pigeonhole principle, at least ``n`` of ``max_distance + n`` blocks match exactly. More blocks mean
    more masks but fewer pages to pair per index, so ``n`` increases while that reduces the estimated number of
    shuffled rows. The choice of ``n`` never affects which fingerprints are connected.
    """
    best_masks, best_cost = [], float("inf")
    for num_matching in count(1):
        blocks = [
            sum(1 << int(bit) for bit in block)
            for block in np.array_split(range(64), max_distance + num_matching)
        ]
        masks = [sum(subset) for subset in combinations(blocks, num_matching)]
        shuffle_cost = sum(
            1 + num_fingerprints / 2 ** mask.bit_count() / page_size for mask in masks
        )
        if shuffle_cost >= best_cost or best_cost < 2:
            return np.array(best_masks, np.uint64).view(np.int64).tolist()
        best_masks, best_cost = masks, shuffle_cost


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(bits, texts.to_numpy(zero_copy_only=False)):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            hash_batch = hashes[start : start + _SHINGLES_PER_BATCH]
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
        row_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))


def _split_into_pages(
    page_size: int, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into per-index pages, each identified by its first rank and storing its common bits."""
    for batch in entries:
        index = batch["index"].to_numpy()
        rank = batch["rank"].to_numpy()
        fingerprints = rank ^ (rank.view(np.uint64) >> 1).view(np.int64)
        starts = np.flatnonzero(
            np.r_[True, index[1:] != index[:-1]]
            | (np.arange(len(index)) % page_size == 0)
        )
        pattern = np.bitwise_and.reduceat(fingerprints, starts)
        mask = pattern | ~np.bitwise_or.reduceat(fingerprints, starts)
        page_members = batches.as_lists(fingerprints, np.r_[starts, len(fingerprints)])
        yield pa.record_batch(
            {
                "index": index[starts],
                "page": rank[starts],
                "mask": mask,
                "pattern": pattern,
                "bits": page_members,
            }
        )


def _search_pages(
    max_distance: int, searches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting similar fingerprints across each page pair, or within the first if the second is empty."""
    for batch in searches:
        sizes = np.array(
            [np.diff(batches.get_offsets(pages)) for pages in batch.columns]
        )
        for start, stop in batches.iter_batch_bounds(
            sizes.sum(0), _FINGERPRINTS_PER_BATCH
        ):
            fingerprints = np.concatenate(
                [batches.flatten_lists(pages[start:stop])[0] for pages in batch.columns]
            )
            sizes_a, sizes_b = sizes[:, start:stop]
            pages_a = np.arange(stop - start)
            pages_b = np.where(
                sizes_b > 0, pages_a[-1] + np.cumsum(sizes_b > 0), pages_a
            )
            levels = _build_tree_levels(
                fingerprints.view(np.uint64), np.r_[sizes_a, sizes_b[sizes_b > 0]]
            )
            unique_fingerprints, vertex_ids = np.unique(
                fingerprints, return_inverse=True
            )
            roots = np.arange(len(unique_fingerprints))
            for a, b in _find_close_leaf_pairs(levels, pages_a, pages_b, max_distance):
                roots = merge_roots(roots, vertex_ids[a], vertex_ids[b])
            has_parent = roots != np.arange(len(unique_fingerprints))
            yield pa.record_batch(
                {
                    "a": unique_fingerprints[roots[has_parent]],
                    "b": unique_fingerprints[has_parent],
                }
            )


def _build_tree_levels(fingerprints: np.ndarray, sizes: np.ndarray) -> list[_TreeLevel]:
    """Build the tree levels for concatenated pages, from the leaves up to one root per page."""
    levels = [_TreeLevel(~np.zeros_like(fingerprints), fingerprints)]
    while sizes.max() > 1:
        children = levels[-1]
        offsets = batches.sizes_to_offsets(sizes)
        sizes = (sizes + 1) // 2
        left = np.repeat(offsets[:-1], sizes) + 2 * batches.concat_ranges(0, sizes)
        right = np.minimum(left + 1, np.repeat(offsets[1:] - 1, sizes))
        mask = (
            children.mask[left]
            & children.mask[right]
            & ~(children.pattern[left] ^ children.pattern[right])
        )
        levels.append(_TreeLevel(mask, children.pattern[left] & mask, left, right))
    return levels


def _find_close_leaf_pairs(
    levels: list[_TreeLevel], a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf pairs within ``max_distance``, descending depth-first from top-level node pairs to limit memory use."""
    *lower_levels, level = levels
    min_distances = np.bitwise_count(
        (level.pattern[a] ^ level.pattern[b]) & level.mask[a] & level.mask[b]
    )
    a = a[min_distances <= max_distance]
    b = b[min_distances <= max_distance]
    if not lower_levels:
        yield a, b
        return
    for start in range(0, len(a), _NODE_PAIRS_PER_BATCH):
        batch_a = a[start : start + _NODE_PAIRS_PER_BATCH]
        batch_b = b[start : start + _NODE_PAIRS_PER_BATCH]
        child_a = level.left[batch_a] + [[0], [0], [1], [1]]
        child_b = level.left[batch_b] + [[0], [1], [0], [1]]
        is_valid = (
            (child_a <= level.right[batch_a])
            & (child_b <= level.right[batch_b])
            & (child_a <= child_b)
        )
        yield from _find_close_leaf_pairs(
            lower_levels, child_a[is_valid], child_b[is_valid], max_distance
        )
