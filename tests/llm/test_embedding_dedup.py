"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from itertools import product

import numpy as np
import pytest

from flowcast.llm.cap_filters import build_product_code, l2_normalise
from flowcast.llm.embedding_dedup import find_embedding_duplicates
from tests.comparison import to_sorted_tuples
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side


def _make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalise(
        noise - vectors * np.vecdot(noise, vectors)[:, None]
    )


def _find_duplicates(spark, vectors, **options):
    df = corpus.table(
        spark, "embeddings", list(enumerate(vectors.astype(np.float32).tolist()))
    )
    return to_sorted_tuples(find_embedding_duplicates(df, **options))


def _brute_force_duplicates(vectors):
    unit_vectors = l2_normalise(vectors.astype(np.float32).astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    min_ids = corpus.min_id_by_component(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, num_matches - 1, min_ids[n], min_ids[n] == n)
        for n, num_matches in enumerate(adjacency.sum(1).tolist())
    ]


def test_list_decoding_finds_every_codeword_above_threshold():
    code = build_product_code(length=10, vectors=5, threshold=0.8, recall=0.999)
    unit_vectors = l2_normalise(np.random.default_rng(1).standard_normal((200, 10)))
    cosines = (
        unit_vectors
        @ code.rotations
        @ np.array([np.concatenate(codewords) for codewords in product(*code.words)]).T
    )
    thresholds = np.minimum(
        code.height, np.sort(cosines)[..., -code.least_filters, None]
    )
    margins = np.hstack(cosines - thresholds)
    decoded = set(zip(*code.decode(unit_vectors)))
    assert (
        set(zip(*np.nonzero(margins > 1e-5)))
        <= decoded
        <= set(zip(*np.nonzero(margins > -1e-5)))
    )


@pytest.mark.parametrize("vectors", [1000, 10**7])
def test_pairs_at_threshold_share_a_filter_and_dissimilar_pairs_do_not(vectors):
    rng = np.random.default_rng(2)
    code = build_product_code(64, vectors, threshold=0.9, recall=0.99)
    base_vectors = l2_normalise(rng.standard_normal((500, 64)))
    base_filters = set(zip(*code.decode(base_vectors)))
    near_collisions, far_collisions = (
        {
            row
            for row, _ in base_filters
            & set(zip(*code.decode(_make_vectors_at_cosine(rng, base_vectors, c))))
        }
        for c in (0.9, 0.2)
    )
    assert len(near_collisions) >= 485 and len(far_collisions) <= 5


def test_recall_is_high_with_no_false_positives(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalise(rng.standard_normal((1200, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3 * _make_vectors_at_cosine(rng, base_vectors[:600], 0.9001),
            _make_vectors_at_cosine(rng, base_vectors[600:], 0.8999),
        ]
    )
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (_find_duplicates(spark, vectors), _brute_force_duplicates(vectors))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() == 0.98 * 1200


def test_exact_duplicates_loose_clusters_and_chains_match_brute_force(shuffling_spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalise(rng.standard_normal((200, 48)))
    chain = [base_vectors[9:10]]
    for _ in range(30):
        chain.append(_make_vectors_at_cosine(rng, chain[-1], 0.94))
    cluster_specs = [(0, 300, 1.0), (0, 40, 0.97), (1, 400, 0.998), (2, 150, 0.96)]
    clusters = [
        _make_vectors_at_cosine(rng, base_vectors[[index] * size], cosine)
        for index, size, cosine in cluster_specs
    ]
    vectors = rng.permutation(np.vstack([base_vectors, *chain, *clusters]))
    assert _find_duplicates(
        shuffling_spark, vectors, recall=0.9995, tile_rows=64
    ) == _brute_force_duplicates(vectors)


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (30, [1.0, 2.0]),
        (30, [1.0, 2.0]),
        (None, [1e30, 2e30]),
        (31, [-1.0, -2.0]),
        (None, [5.0]),
    ]
    assert to_sorted_tuples(
        find_embedding_duplicates(
            corpus.table(spark, "embeddings", [*enumerate(invalid_vectors), *rows])
        )
    ) == [
        (None, 0, None, False),
        (None, 2, 30, False),
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(30, 2, 30, True)] * 2,
        (31, 0, 31, True),
    ]
