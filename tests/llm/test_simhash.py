"""Tests for SimHash clustering against brute-force pairwise Hamming distances."""

import random
import re

import numpy as np
import pytest
import xxhash

from flowcast.llm import jobs, simhash
from flowcast.sources.folders import materialize
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.llm import corpus
from tests.plans import run_with_plans

pytestmark = pytest.mark.side_by_side


def _fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest()
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _find_close_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def _brute_force_duplicates(documents):
    ids, fingerprints = zip(
        *((doc_id, _fingerprint(text)) for doc_id, text in documents)
    )
    cluster_ids = corpus.min_id_by_component(
        ids, [(ids[a], ids[b]) for a, b in _find_close_pairs(fingerprints, 4)]
    )
    return sorted(
        (doc_id, f"{bits:016x}", cluster_ids[doc_id])
        for doc_id, bits in zip(ids, fingerprints)
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in corpus.stored(sample_dir, "documents")
    ]
    assert to_sorted_tuples(
        jobs.simhash_classes(spark, sample_dir)
    ) == _brute_force_duplicates(documents)


def test_clustering_handles_edge_case_texts_and_skew(shuffling_spark):
    rng = random.Random(12)
    repeated_text = corpus.generate_text(rng, 400)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        corpus.very_long_text(),
        *[repeated_text] * 400,
    ]
    texts += [
        f"{repeated_text} {corpus.generate_text(rng, n % 20)}" for n in range(200)
    ]
    documents = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    clusters_df = simhash.cluster_near_duplicates(
        corpus.table(shuffling_spark, "documents", documents + documents[:5])
    )
    assert to_sorted_tuples(clusters_df) == _brute_force_duplicates(
        documents + documents[:5]
    )


@pytest.mark.parametrize(
    "max_distance, page_size", [(0, 50), (4, 8192), (4, 23), (12, 40)]
)
def test_index_yields_same_connected_components_as_brute_force(
    spark, max_distance, page_size
):
    rng = random.Random(13)
    fingerprints = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(300)),
        *(rng.getrandbits(24) for _ in range(300)),
    ]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
            )
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long")
    edges = to_sorted_tuples(
        simhash.link_similar_fingerprints(
            fingerprints_df, materialize, max_distance, page_size
        )
    )
    expected_edges = [
        (signed[a], signed[b]) for a, b in _find_close_pairs(fingerprints, max_distance)
    ]
    assert corpus.min_id_by_component(signed, edges) == corpus.min_id_by_component(
        signed, expected_edges
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    expected = [
        (1, "first text"),
        (1, "another text under the same id"),
        (2, None),
        (None, "a text without an id"),
    ]
    duplicates = [
        (1, "first text"),
        (3, "FIRST  text"),
        (None, "first text"),
        (4, ""),
        (None, "a text without an id"),
    ]
    result_df = simhash.drop_near_duplicates(
        corpus.table(spark, "documents", duplicates + expected)
    )
    assert_same_rows(result_df, corpus.table(spark, "documents", expected))


def test_deduplication_shuffles_texts_only_once(shuffling_spark, sample_dir):
    _, plans = run_with_plans(
        simhash.drop_near_duplicates,
        jobs.read_table(shuffling_spark, sample_dir, "documents"),
    )
    assert plans[-1].count("Exchange") == 2
