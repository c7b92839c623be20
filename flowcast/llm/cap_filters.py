"""Spherical-cap filters from a random product code.

A filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold. Similar vectors
pass the same filters far more often than dissimilar ones. Each direction concatenates one random codeword per
block of coordinates, so billions of directions need only a few thousand codewords, and list decoding finds the
filters a vector passes without enumerating the rest. See Becker, Ducas, Gama and Laarhoven, "New Directions in
Nearest Neighbor Searching with Applications to Lattice Sieving" (2016).
"""

import math
from typing import NamedTuple

import numpy as np

from flowcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Misses are correlated across the filters of one code, so apply it under several independent rotations.
ROTATIONS = 8

# A false-positive candidate costs on the order of a hundred filters, so size the code to leave nearly all empty.
DIRECTIONS_PER_PASS = 400

# Fewer blocks give better filters but need more codewords, all of which must be scored.
WORDS_PER_PASS = 256

# With a fixed threshold, some vectors would pass no filter and others hundreds, so it is lowered for most vectors.
_LOWERED_SHARE = 0.9
_MAX_FILTERS = 1024
_MIN_DIMENSIONS = 32
_CALIBRATION_PAIRS = 2000
_SCORES_PER_BATCH = 1 << 18


class ProductCode(NamedTuple):
    """Filter directions for vectors of a given length.

    ``words[b]`` holds the codewords of block ``b``, scaled so that the scores of one codeword per block sum to
    a cosine similarity. Under each of the ``rotations``, a vector that would pass fewer than ``least_filters``
    filters at the cosine threshold ``height`` has its threshold lowered until it passes that many.
    """

    rotations: np.ndarray
    words: np.ndarray
    height: float
    least_filters: int

    def directions(self) -> int:
        """Return the total number of filters. Filter ids start at 0."""
        return len(self.rotations) * self.words.shape[1] ** len(self.words)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids for every filter each unit vector passes."""
        num_rotations = len(self.rotations)
        filters_per_rotation = self.directions() // len(self.rotations)
        rotated = (
            (unit_vectors.astype(np.float32) @ self.rotations)
            .transpose(1, 0, 2)
            .reshape(len(unit_vectors) * num_rotations, -1)
        )
        row_indices, filter_ids = [], []
        pending = np.arange(len(rotated))
        k = self.least_filters + 1
        while len(pending):
            cosines, direction_ids = _find_nearest_directions(
                self.words, rotated[pending], k
            )
            complete = (cosines[:, -1] < self.height) | (k >= filters_per_rotation)
            passed = (cosines >= self.height) | (
                np.arange(cosines.shape[1]) < self.least_filters
            )
            row, rank = np.nonzero(passed & complete[:, None])
            row_indices.append(pending[row] // num_rotations)
            filter_ids.append(
                pending[row] % num_rotations * filters_per_rotation
                + direction_ids[row, rank]
            )
            pending, k = pending[~complete], 4 * k
        return np.concatenate(row_indices), np.concatenate(filter_ids)


def build_product_code(
    length: int, vectors: int, threshold: float, recall: float, seed: int = 0
) -> ProductCode:
    """Build a code sized for ``vectors`` vectors that achieves ``recall`` at cosine similarity ``threshold``.

    More similar pairs collide more often. The rotations are random, so the collision probability is independent
    of the data and is calibrated on random pairs. Larger datasets get a larger code to limit false positives,
    and a larger code needs more filters per vector to maintain recall.
    """
    rng = np.random.default_rng([seed, length])
    recall_per_rotation = 1 - (1 - recall) ** (1 / ROTATIONS)
    num_filters = 1
    while num_filters <= _MAX_FILTERS:
        codewords = _sample_codewords(
            rng,
            length,
            DIRECTIONS_PER_PASS * num_filters * vectors,
            WORDS_PER_PASS * num_filters,
        )
        dimensions = len(codewords) * codewords.shape[2]
        calibration_pairs = _sample_vector_pairs(rng, dimensions, threshold)
        (cosines, left_ids), (_, right_ids) = (
            _find_nearest_directions(codewords, unit_vectors, num_filters)
            for unit_vectors in calibration_pairs
        )
        collided = (np.diff(np.sort(np.hstack([left_ids, right_ids]))) == 0).any(1)
        if collided.mean() >= recall_per_rotation:
            rotations = np.linalg.qr(
                rng.standard_normal((ROTATIONS, dimensions, length), np.float32)
            ).Q.mT
            return ProductCode(
                rotations.copy(),
                codewords,
                float(np.quantile(cosines[:, -1], _LOWERED_SHARE)),
                num_filters,
            )
        num_filters = math.ceil(
            num_filters
            * recall_per_rotation
            / max(collided.mean(), recall_per_rotation / 4)
        )
    raise ValueError(
        f"a recall of {recall} at cosine {threshold} takes too many filters per vector"
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _sample_codewords(
    rng: np.random.Generator, length: int, num_directions: float, max_codewords: int
) -> np.ndarray:
    num_blocks = max(2, math.ceil(math.log(num_directions, max_codewords)))
    shape = (
        num_blocks,
        math.ceil(num_directions ** (1 / num_blocks)),
        math.ceil(max(length, _MIN_DIMENSIONS) / num_blocks),
    )
    return l2_normalise(rng.standard_normal(shape, np.float32)) / math.sqrt(num_blocks)


def _sample_vector_pairs(
    rng: np.random.Generator, dimensions: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    anchors, noise = l2_normalise(
        rng.standard_normal((2, _CALIBRATION_PAIRS, dimensions), np.float32)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * l2_normalise(
        noise - anchors * np.vecdot(noise, anchors)[:, None]
    )


def _find_nearest_directions(
    codewords: np.ndarray, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cosine similarities and ids of each vector's ``k`` nearest directions, nearest first."""
    batch_size = max(1, _SCORES_PER_BATCH // max(codewords.shape[1], 8 * k))
    batch_results = [
        _find_nearest_directions_batch(
            codewords, unit_vectors[start : start + batch_size], k
        )
        for start in range(0, len(unit_vectors), batch_size)
    ]
    return tuple(np.concatenate(parts) for parts in zip(*batch_results))


def _find_nearest_directions_batch(
    codewords: np.ndarray, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    prefix_scores = np.zeros((len(unit_vectors), 1), np.float32)
    direction_ids = np.zeros((len(unit_vectors), 1), np.int64)
    for codebook, subvectors in zip(codewords, np.hsplit(unit_vectors, len(codewords))):
        scores, codeword_ids = _top_k_sorted(subvectors @ codebook.T, k)
        # Prune to i * j <= k: the i-th best prefix with the j-th best codeword is dominated by i * j - 1 others.
        rank_limits = np.minimum(
            k // np.arange(1, prefix_scores.shape[1] + 1), scores.shape[1]
        )
        i, j = np.nonzero(np.arange(scores.shape[1]) < rank_limits[:, None])
        prefix_scores, top_indices = _top_k_sorted(
            prefix_scores[:, i] + scores[:, j], k
        )
        direction_ids = np.take_along_axis(direction_ids, i[top_indices], 1) * len(
            codebook
        ) + np.take_along_axis(codeword_ids, j[top_indices], 1)
    return prefix_scores, direction_ids


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest scores in each row and their column indices, unsorted."""
    k = min(k, scores.shape[1])
    num_groups = scores.shape[1] // 4
    if num_groups > 2 * k:
        # The top k scores must be in the k four-column groups with the highest maxima, or in the remainder columns.
        _, top_groups = _top_k(
            scores[:, : 4 * num_groups].reshape(len(scores), 4, num_groups).max(1), k
        )
        remainder_columns = np.tile(
            np.arange(4 * num_groups, scores.shape[1]), (len(scores), 1)
        )
        columns = np.hstack(
            [*(top_groups + n * num_groups for n in range(4)), remainder_columns]
        )
        top_scores, top_indices = _top_k(np.take_along_axis(scores, columns, 1), k)
        return top_scores, np.take_along_axis(columns, top_indices, 1)
    columns = np.argpartition(scores, -k, axis=1)[:, -k:]
    return np.take_along_axis(scores, columns, 1), columns


def _top_k_sorted(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest scores in each row and their column indices, in descending score order."""
    top_scores, columns = _top_k(scores, k)
    order = np.argsort(-top_scores, axis=1)
    return np.take_along_axis(top_scores, order, 1), np.take_along_axis(
        columns, order, 1
    )
