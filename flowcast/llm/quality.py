"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training runs
in parallel on shards of the examples, and the optimiser states are averaged after each round.
"""

import math
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from flowcast.llm.batches import (
    as_binary,
    as_lists,
    as_struct,
    flatten_bytes,
    flatten_lists,
    owners,
    batched_udf,
)
from flowcast.llm.documents import clean_text
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.sources.folders import scratch_tables

register_pickle_by_value(__name__)

THRESHOLD = 0.3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
EXAMPLES_PER_SHARD = 2500

_BIAS, _REPEATED_WORD, _FIRST_HASHED = 0, 1, 2
_SPACE, _WORD, _SYMBOL = 0, 1, 2
_BYTE_KIND = np.array(
    [
        (
            _SPACE
            if byte <= 32
            else _WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL
        )
        for byte in range(256)
    ],
    np.uint8,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: ``alpha`` and ``beta`` for the learning rate, and the L1 and L2 penalties."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one sparse example."""
        old_n = n[features]
        weights = self.weights(z[features], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 20_000,
    rounds: int = 2,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Fit one weight per feature on the documents that ``labels`` marks as 1 (good) or 0 (bad).

    Up to ``max_examples`` labels are sampled by a hash of the id, which bounds the broadcast size and the
    number of shards. Each shard trains for ``epochs`` epochs in each of ``rounds`` rounds, in an order that is
    independent of partitioning. Other label values and null ids are ignored, duplicate rows count once, and an
    id with both labels yields both examples. With no examples, all weights are 0 and every text scores 0.5.
    """
    int_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    valid_labels = int_labels.filter(
        col("id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    texts = documents.select(
        col(id_column).alias("id"), clean_text(text_column).alias("text")
    )
    vector_udf = batched_udf(
        _build_vector_structs, "features array<int>, values array<float>"
    )
    state = np.zeros((2, FEATURES), np.float32)
    with scratch_tables(documents.sparkSession) as materializer:
        sample = materializer(
            valid_labels.orderBy(xxhash64("id"), "label").limit(max_examples)
        )
        num_shards = max(1, math.ceil(sample.count() / EXAMPLES_PER_SHARD))
        examples = materializer(
            texts.join(broadcast(sample), "id")
            .select(
                xxhash64("label", "id", "text").alias("draw"),
                "label",
                vector_udf("text").alias("vector"),
            )
            .dropDuplicates(["draw"])
            .select(
                pmod("draw", lit(num_shards)).alias("shard"),
                "draw",
                "label",
                "vector.*",
            )
        )
        for _ in range(rounds):
            state = _train_round(examples, ftrl, epochs, state)
    return ftrl.weights(*state).astype(np.float32)


def quality_score(weights: np.ndarray, text_column: str = "text") -> Column:
    """Return the probability that the full text is high quality. Null and empty texts are scored by the bias alone."""
    return batched_udf(partial(_predict_scores, weights), "double")(
        clean_text(text_column)
    )


def score_quality(
    documents: DataFrame,
    weights: np.ndarray,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
    score = quality_score(weights, text_column)
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature indices, values and row offsets of the texts' sparse vectors.

    Tokens are case-sensitive runs of either alphanumeric or other visible characters. Features are hashed
    unigrams and bigrams; all bigrams that repeat a token share a single feature. Values are counts,
    L2-normalised per vector excluding the bias term.
    """
    token_hashes, rows = _hash_tokens(texts)
    same_row = rows[1:] == rows[:-1]
    first = token_hashes[:-1][same_row]
    second = token_hashes[1:][same_row]
    bigrams = np.where(
        first == second, _REPEATED_WORD, _bucket(first * _HASH_MULTIPLIER + second)
    )
    bias_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    keys = [
        bias_keys[:-1],
        rows << FEATURE_BITS | _bucket(token_hashes),
        rows[1:][same_row] << FEATURE_BITS | bigrams,
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = unique_keys % FEATURES
    offsets = np.searchsorted(unique_keys, bias_keys)
    norms = np.sqrt(np.maximum(np.add.reduceat(counts**2, offsets[:-1]) - 1, 1))
    return (
        features,
        np.where(features == _BIAS, 1.0, counts / norms[owners(offsets)]),
        offsets,
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and the row index of its text."""
    data, offsets = flatten_bytes(texts)
    byte_kinds = _BYTE_KIND[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_kinds[boundaries[:-1]] != _SPACE
    tokens = pc.dictionary_encode(as_binary(data, boundaries).filter(is_token))
    hashes = np.fromiter(
        map(zlib.crc32, tokens.dictionary.to_numpy(zero_copy_only=False)), np.uint32
    )
    return hashes[tokens.indices.to_numpy()], owners(
        np.searchsorted(boundaries[:-1][is_token], offsets)
    ).astype(np.uint32)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes * _HASH_MULTIPLIER >> (32 - FEATURE_BITS), _FIRST_HASHED)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _build_vector_structs(texts: pa.Array) -> pa.Array:
    features, values, offsets = extract_sparse_features(texts)
    return as_struct(
        features=as_lists(features.astype(np.int32), offsets),
        values=as_lists(values.astype(np.float32), offsets),
    )


def _predict_scores(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    features, values, offsets = extract_sparse_features(texts)
    return pa.array(_sigmoid(np.add.reduceat(weights[features] * values, offsets[:-1])))


def _train_round(
    examples: DataFrame, ftrl: FtrlParams, epochs: int, initial_state: np.ndarray
) -> np.ndarray:
    """Train every shard from the same initial state and average the resulting states."""
    shard_states = examples.groupBy("shard").applyInArrow(
        lambda shard: _train_shard(ftrl, epochs, initial_state, shard),
        "shard long, state binary",
    )
    states = [
        np.frombuffer(row.state, np.float32).reshape(initial_state.shape)
        for row in sorted(shard_states.collect())
    ]
    return np.mean(states or [initial_state], axis=0)


def _train_shard(
    ftrl: FtrlParams, epochs: int, initial_state: np.ndarray, shard: pa.Table
) -> pa.Table:
    state = initial_state.astype(np.float64)
    features, offsets = flatten_lists(shard["features"].combine_chunks())
    values, _ = flatten_lists(shard["values"].combine_chunks())
    labels = shard["label"].to_numpy()
    for row in np.tile(np.argsort(shard["draw"].to_numpy()), epochs):
        row_slice = slice(offsets[row], offsets[row + 1])
        ftrl.update(
            *state, features[row_slice].astype(np.intp), values[row_slice], labels[row]
        )
    return pa.table(
        {"shard": shard["shard"][:1], "state": [state.astype(np.float32).tobytes()]}
    )
